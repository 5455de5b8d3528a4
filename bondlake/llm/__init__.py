"""Preparation of text corpora for language-model training: tokens, filters, de-duplication, packing.

Nothing else in the library imports this package. Each module holds one operator that takes and
returns DataFrames; `jobs` applies the operators to a folder of tables.
"""
