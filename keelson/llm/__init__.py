"""Operators that prepare text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` binds
them to a folder of tables.  Nothing outside this sub-package imports it.
"""
