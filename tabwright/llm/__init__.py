"""Operators for preparing language-model training data.

Near-duplicate joins, benchmark decontamination, personal-data and licence
scans, language identification, main-text extraction, web archives, vector
search, source mixing and token packing.  Every operator takes and returns
Spark DataFrames; nothing else in the library depends on this package.
"""
