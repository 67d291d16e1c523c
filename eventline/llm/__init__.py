"""Operators that prepare training text: search, scans, deduplication,
filtering, mixing, archives, tokenization and scoring.

Each module holds one operator on DataFrames plus a function of
``(spark, tables_dir)`` that applies it to the stored tables. Nothing outside
this package imports it.
"""
