"""Reports, jobs and queries, organized by domain.

A job takes input and output paths and writes tables. A query takes ``(spark, data_dir)``, where
``data_dir`` holds the input tables as ``NAME.parquet``, and returns one DataFrame.
"""
