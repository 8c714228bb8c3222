"""The housing-market jobs and reports.

Each module holds pure transforms (DataFrames in, DataFrame out) and a job
function of ``(spark, tables_dir)`` that loads the inputs from a folder of
Parquet tables and applies them.
"""
