"""Operators that prepare text and embedding corpora for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs`` reads the
tables of a folder and applies them. Nothing else in the library imports this package.
"""
