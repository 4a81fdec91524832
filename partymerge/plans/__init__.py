"""The consolidation jobs and the reports built on them.

Each module exposes functions over DataFrames and, for every job, a
``*_job(spark, folder)`` that reads the job's tables from a folder of
Parquet tables.  Constants named ``*_SQL`` state in DuckDB SQL what a job
returns; the tests run them as an independent check of the Spark plans.
"""
