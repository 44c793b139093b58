"""Whole jobs: each function reads a table folder and returns a result DataFrame.

Every function takes ``(spark, folder, **parameters)``; ``folder`` holds the
raw tables as ``<name>.parquet``.
"""
