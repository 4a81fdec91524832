"""Distinct values, newest record per key and ordered exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partymerge.sources.storage import materialize


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (partial aggregation before the shuffle)."""
    return df.select(column).distinct()


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over a projection; NULLs compare equal."""
    return (df if columns is None else df.select(*columns)).distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (NULL key values form a group).

    ``order`` holds sort expressions, e.g. ``F.col("d").desc_nulls_last()``;
    make it total (end on a unique column, or on every column) for a
    deterministic winner.  Spark plans this as a top-1 window limit that runs
    both before and after the shuffle, so a key holding a large share of the
    rows is cut to one row per map task before it moves.
    """
    rn = "__rank_in_key"
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort (range-partitioned by Spark) on sort expressions."""
    return df.orderBy(*order)


def with_position(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add a 1-based position in a global order without moving data to one task.

    The rows are range-partitioned and sorted; each partition's row count is
    aggregated (one row per partition) and the running totals give every
    partition its starting offset.  ``order`` must be total for a
    deterministic numbering.
    """
    pid, local, start = "__pid", "__local", "__start"
    sorted_df = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(pid, F.spark_partition_id())
                   .withColumn("__mono", F.monotonically_increasing_id()))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's index within the partition in the lower 33.
    sorted_df = sorted_df.withColumn(local, F.col("__mono").bitwiseAND(F.lit((1 << 33) - 1)))
    # Counts and rows must see the same partitioning (one sampling of the range
    # partitioner), so the numbered rows are written once to the shared folder.
    sorted_df = materialize(sorted_df, "positions")
    counts = sorted_df.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        pid, (F.sum("__n").over(Window.orderBy(pid)) - F.col("__n")).alias(start))
    # One row per partition: a proven bound for the broadcast.
    return (sorted_df.join(F.broadcast(offsets), pid)
            .withColumn(out, F.col(start) + F.col(local) + F.lit(1))
            .drop(pid, local, start, "__mono"))
