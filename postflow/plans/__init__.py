"""Runnable jobs.  Each ``job(spark, tables_dir)`` reads the tables in
``tables_dir`` (``<name>.parquet``), does its work on Spark and returns the
result as a DataFrame; jobs that write return what they wrote, read back.
"""
