"""End-to-end jobs composed from the operators.

Job functions take ``(spark, data_dir)`` where ``data_dir`` holds the input
tables as ``<name>.parquet``; pipeline functions take DataFrames and an
output folder.
"""
