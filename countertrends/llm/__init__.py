"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
that works on any table with an id and a text column.  ``queries`` applies
the operators to the tables of one folder.  Nothing outside this
subpackage imports it.
"""
