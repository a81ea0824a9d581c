"""Readers and writers: Parquet tables, landed CSV files, CSV and JSON exports."""
