"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a general function over DataFrames and the
query that applies it to the corpus tables. Nothing else in the library
imports this package.
"""
