"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame
that works at any corpus size.  ``queries`` applies the operators with
production settings to the ``documents`` table of a folder of tables.
"""
