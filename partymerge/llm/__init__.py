"""Preparation of training text: cleaning, deduplication, scoring, sharding and packing.

Every operator takes DataFrames and returns one; the functions named after a
result and taking ``(spark, folder)`` read ``folder/<table>.parquet``.
"""
