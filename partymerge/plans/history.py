"""Monthly customer history, built one reporting window at a time from history snapshots."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partymerge.plans.party import RANKED_COLUMNS
from partymerge.sources.tables import scan_table

HISTORY_COLUMNS = ("month_end", "snapshot_name", *RANKED_COLUMNS)
_DATES = ("month_end", "approval_date_orig")
HISTORY_SCHEMA = T.StructType([T.StructField(c, T.DateType() if c in _DATES else T.StringType()) for c in HISTORY_COLUMNS])


def months_between(start_ym: str, end_ym: str) -> list[str]:
    """Every ``YYYYMM`` from ``start_ym`` to ``end_ym``, both included."""
    months = [f"{y:04d}{m:02d}" for y in range(int(start_ym[:4]), int(end_ym[:4]) + 1) for m in range(1, 13)]
    return [m for m in months if start_ym <= m <= end_ym]


def build_party_history(
    spark: SparkSession,
    lookup: DataFrame,
    window: tuple[str, str],
    history_path: str,
    read_snapshot: Callable[[SparkSession, str], DataFrame] = scan_table,
) -> DataFrame:
    """Write the customer state of every month in ``window`` to the history table; return those months.

    ``lookup`` names the snapshots to use for a month (see
    ``plans.snapshots.snapshot_month_lookup``); ``read_snapshot`` reads one by
    name.  A month has the rows of all its snapshots, and none when it has no
    snapshot.  Each month is a partition of its own that is replaced whole;
    months outside the window stay as they are, and a stopped build is
    repaired by running it again.
    """
    start, end = window
    ym = F.concat("yyyy", "mm")
    # One row per calendar month and snapshot name.
    used = (lookup.where(ym.between(start, end) & F.col("snapshot_name").isNotNull())
            .select(ym.alias("ym"), "month_end", "snapshot_name").collect())
    for month in months_between(start, end):
        states = [read_snapshot(spark, r.snapshot_name).select(
            F.lit(r.month_end).alias("month_end"), F.lit(r.snapshot_name).alias("snapshot_name"), *RANKED_COLUMNS)
            for r in used if r.ym == month]
        rows = reduce(DataFrame.union, states) if states else spark.createDataFrame([], HISTORY_SCHEMA)
        rows.write.mode("overwrite").parquet(f"{history_path}/month={month}")
    return read_party_history(spark, history_path, window)


def read_party_history(spark: SparkSession, history_path: str, window: tuple[str, str]) -> DataFrame:
    """The history table's rows for the months of ``window``."""
    return (spark.read.parquet(history_path)
            .where(F.col("month").between(int(window[0]), int(window[1]))).select(*HISTORY_COLUMNS))
