"""Reference-data migration on Spark: stage a vendor's securities master,
flatten its class tree, translate codes through tiered crosswalks, publish a
fixed target contract, and validate every layer with checks whose results
are DataFrames."""

__version__ = "0.1.0"
