"""Runnable jobs: each public function takes ``(spark, root)`` where ``root`` is the folder
holding the dataset's Parquet tables, and returns a DataFrame."""
