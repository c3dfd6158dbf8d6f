"""Whole jobs. Each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``) and returns its result as a DataFrame; jobs that
maintain tables write them under the session's scratch root first."""
