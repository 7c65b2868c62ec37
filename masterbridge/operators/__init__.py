"""Generic DataFrame operators: lookup joins, best row per key, hierarchies,
quality checks, suites and interval logic."""
