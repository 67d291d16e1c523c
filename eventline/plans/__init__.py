"""Runnable jobs: each takes a SparkSession and the folder holding the
pipeline's tables (``<folder>/<table>.parquet``) and returns a DataFrame."""
