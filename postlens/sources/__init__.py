"""Readers and writers: CSV dumps, the hourly JSON archive, text folders and Parquet tables."""
