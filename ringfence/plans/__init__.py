"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame;
jobs with a durable output also write it below the session's work folder.

Reference SQL for a job, where its result can be stated exactly, lives in
``plans/sql/<job>.sql`` (DuckDB dialect, tables as views of the same name).
"""
