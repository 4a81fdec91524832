"""Shards of nearly equal bytes by a k-d tree over document metadata.

The tree splits all documents at the weighted median of the dimension in which
they are spread widest, then each half again, until every leaf is one shard.
Documents that are alike in size, source, language and age therefore share a
shard, while shards hold nearly the same number of bytes.

Medians come from histograms: Spark adds up the bytes in equal bins of every
open node at once, and the bin that holds the median is divided again.  Only
those sums reach Spark's driver, at most ``BINS`` for each shard.  Equal values
(one source with a third of all rows) do not stall a split, because every
coordinate also carries a fraction drawn from the document's id.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.numbering import number_within
from partymerge.sources.storage import materialize

BINS = 1024
#: Each pass divides the bin with the median into ``BINS`` smaller ones.
PASSES = 3
SHARDS = 16
DIMENSIONS = ("size", "source", "lang", "doc_id")


def _coordinates(docs: DataFrame) -> DataFrame:
    """Size, checksum and one number per dimension; a null text is empty, other nulls share one place."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
                       F.crc32(F.coalesce("source", F.lit("")).cast("binary")).alias("source"),
                       F.crc32(F.coalesce("lang", F.lit("")).cast("binary")).alias("lang"))
    spread = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(1 << 20)) / float(1 << 20)
    places = {"size": F.log2("size") * 64, "source": F.pmod("source", F.lit(4096)), "lang": F.pmod("lang", F.lit(4096)),
              "doc_id": F.coalesce("doc_id", F.lit(0))}
    return rows.select("doc_id", "size", "text_crc32",
                       *((places[d].cast("double") + spread).alias(f"at_{d}") for d in DIMENSIONS))


class _Node:
    """A part of the documents that ``shards`` leaves share; a split gives it two children."""

    def __init__(self, number: int, shards: int):
        self.number, self.shards, self.children = number, shards, ()

    def choose(self, bounds: dict, whole: dict) -> None:
        """Split along the dimension that is widest against the whole table."""
        spread = {d: (bounds[f"high_{d}"] - bounds[f"low_{d}"]) / max(whole[f"high_{d}"] - whole[f"low_{d}"], 1e-300)
                  for d in DIMENSIONS}
        self.dimension = max(DIMENSIONS, key=spread.get)
        self.low, self.high = bounds[f"low_{self.dimension}"], math.nextafter(bounds[f"high_{self.dimension}"], math.inf)
        left = self.shards - self.shards // 2
        self.left_bytes = bounds["bytes"] * left / self.shards
        self.children = (_Node(2 * self.number, left), _Node(2 * self.number + 1, self.shards - left))

    def bin_of(self) -> Column:
        """The equal bin between ``low`` and ``high`` that holds a row; null outside."""
        at = F.col(f"at_{self.dimension}")
        place = F.floor((at - self.low) * (BINS / (self.high - self.low)))
        return F.when((at >= self.low) & (at < self.high), F.least(place, F.lit(BINS - 1)))

    def narrow(self, sums: dict[int, int], last: bool) -> None:
        """Keep only the bin in which the left side has its bytes; at last, give that bin to the nearer side."""
        width = (self.high - self.low) / BINS
        for place in sorted(sums):
            if sums[place] >= self.left_bytes:
                self.low, self.high = self.low + place * width, self.low + (place + 1) * width
                if last and 2 * self.left_bytes > sums[place]:
                    self.low = self.high
                break
            self.left_bytes -= sums[place]
        self.high = max(self.high, math.nextafter(self.low, math.inf))


def _leaf_value(node: _Node, value) -> Column:
    """``value(leaf)`` for the leaf that holds a row."""
    if not node.children:
        return value(node)
    left, right = (_leaf_value(child, value) for child in node.children)
    return F.when(F.col(f"at_{node.dimension}") < node.low, left).otherwise(right)


def _leaves(node: _Node) -> list[_Node]:
    return [leaf for child in node.children for leaf in _leaves(child)] if node.children else [node]


def kd_tree(rows: DataFrame, shards: int) -> Column:
    """Shard of every row, as an expression over its coordinates."""
    root = _Node(1, shards)
    ends = [f(f"at_{d}").alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("low", F.min), ("high", F.max))]
    whole = None
    while True:
        node = _leaf_value(root, lambda leaf: F.lit(leaf.number))
        bounds = {r["node"]: r.asDict() for r in
                  rows.groupBy(node.alias("node")).agg(F.sum("size").alias("bytes"), *ends).collect()}
        whole = whole or bounds.get(1)
        splits = {leaf.number: leaf for leaf in _leaves(root) if leaf.shards > 1 and leaf.number in bounds}
        if not splits:
            break
        grown = _leaves(root)
        for number, leaf in splits.items():
            leaf.choose(bounds[number], whole)
        for left in reversed(range(PASSES)):
            bins = _leaf_value_before(root, grown, lambda leaf: leaf.bin_of() if leaf.number in splits else F.lit(None))
            sums: dict[int, dict[int, int]] = {number: {} for number in splits}
            binned = rows.select(node.alias("node"), bins.cast("long").alias("bin"), "size").where("bin is not null")
            for r in binned.groupBy("node", "bin").agg(F.sum("size").alias("bytes")).collect():
                sums[r["node"]][r["bin"]] = r["bytes"]
            for number, leaf in splits.items():
                leaf.narrow(sums[number], last=not left)
    shard = {leaf.number: i for i, leaf in enumerate(_leaves(root))}
    return _leaf_value(root, lambda leaf: F.lit(shard[leaf.number]))


def _leaf_value_before(node: _Node, leaves: list[_Node], value) -> Column:
    """:func:`_leaf_value` for the tree as it was when ``leaves`` were its leaves."""
    if node in leaves:
        return value(node)
    left, right = (_leaf_value_before(child, leaves, value) for child in node.children)
    return F.when(F.col(f"at_{node.dimension}") < node.low, left).otherwise(right)


def shard_documents(docs: DataFrame, shards: int = SHARDS, target_bytes: int | None = None) -> DataFrame:
    """Shard and gapless slot of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, one row per input row.  With
    ``target_bytes``, the number of shards follows the total size instead.
    Columns ``source`` and ``lang`` may hold nulls.
    """
    rows = materialize(_coordinates(docs), "shards")
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    if target_bytes:
        shards = max(1, -(-(total["bytes"] or 0) // target_bytes))
    placed = rows.select("doc_id", "size", "text_crc32", kd_tree(rows, shards).cast("int").alias("shard"))
    return number_within(placed, "shard", ["doc_id", "text_crc32"], total["rows"], "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    shards = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
