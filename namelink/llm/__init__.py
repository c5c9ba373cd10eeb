"""Operators that prepare text corpora for language-model training.

Each module holds one operator and works on DataFrames: documents with a
``text`` column or vectors with an ``embedding`` column.  :mod:`queries` applies
them to the tables of a data folder.
"""
