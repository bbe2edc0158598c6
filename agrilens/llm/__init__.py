"""Preparing text corpora for language-model training: quality, duplicates, languages, tokens, packing.

Operators take and return DataFrames. ``jobs`` applies each one to a folder of tables.
"""
