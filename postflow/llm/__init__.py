"""Operators that prepare text for training language models.

Each module holds one operator as a function of DataFrames, and a thin job of
``(spark, tables_dir)`` that applies it to the ``documents`` or ``pages``
table and reports what it did per row.
"""
