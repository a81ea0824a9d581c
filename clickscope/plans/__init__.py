"""Runnable queries: each takes a Spark session and a folder of tables.

Every function here has the signature ``(spark, tables_dir) -> DataFrame``; it reads
the tables it needs from ``tables_dir`` and returns a lazy result.
"""
