"""Runnable jobs: each takes (spark, tables_dir), reads the named Parquet tables
under that folder and returns the job's result DataFrame."""
