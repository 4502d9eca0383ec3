"""End-to-end jobs and named queries over the project's tables.

Each query function takes ``(spark, data_dir)`` where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""
