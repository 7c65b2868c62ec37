"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames with a `doc_id` and a `text`
column (other columns are never read) and is meant for corpora far larger than
any one machine: see each module's docstring for its method and for what it
does with null, empty and repeated texts.
"""
