"""Gapless positions within groups of any size, and links reduced to a forest."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 4096


def number_within(df: DataFrame, group: str, order: list[str], total: int, name: str = "position") -> DataFrame:
    """Add the position (from 0, without gaps) of every row within its ``group``.

    A group may hold most of the rows, so rows are numbered within hashed
    chunks of it, and each chunk starts where the chunks before it end.  The
    chunks follow the ``order`` columns' values, so a stored input is numbered
    alike on every run; ``total`` is its number of rows and sets the number
    of chunks.  ``df`` is read twice: pass a stored table.
    """
    chunks = max(1, -(-total // ROWS_PER_CHUNK))
    rows = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    starts = (rows.groupBy(group, "_chunk").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy(group).orderBy("_chunk")) - F.col("count"))
              .drop("count"))
    within = Window.partitionBy(group, "_chunk").orderBy(*order)
    return (rows.join(starts, [group, "_chunk"])
            .withColumn(name, (F.row_number().over(within) - 1 + F.col("_before")).cast("long"))
            .drop("_chunk", "_before"))


def forest(a: np.ndarray, b: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Reduce links between nodes 0 to ``count`` - 1 to (node, root) pairs that connect the same nodes.

    At most one pair for each node, however many links a dense group has.
    """
    root = np.arange(count)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(root, high, low)
        while not np.array_equal(root, jumped := root[root]):
            root = jumped
    nodes = np.flatnonzero(root != np.arange(count))
    return nodes, root[nodes]
