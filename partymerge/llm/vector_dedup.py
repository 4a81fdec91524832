"""Near-duplicate embeddings by exact cosine, searched with int8 products.

Every pair of different vectors is compared once, tile by tile: the vectors
are dealt into blocks of bounded size, and each pair of blocks is one tile.
A tile quantises its unit vectors to int8 codes and multiplies those.  The
rounding error of each vector is known exactly, which bounds the true cosine
from both sides; only pairs whose bounds hold the threshold between them are
computed again in double precision.

Equal vectors are compared once and counted with their number.  A tile returns
the number of links of each vector and a spanning forest of the links, never
the links themselves, so dense groups stay small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.numbering import forest
from partymerge.operators.combine import join_per_key
from partymerge.operators.graph import connected_components
from partymerge.sources.storage import materialize

THRESHOLD = 0.9
#: Vectors in a block on average; a tile holds two blocks.
BLOCK = 4096
#: Rows of a tile that are multiplied at once.
STRIP = 256
#: Slack for float32 arithmetic on the scaled products.
ROUNDING = 1e-5


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, the scale of each, and the length of what rounding took away."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of int8 codes; float32 holds sums of up to 1024 of them exactly."""
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for at in range(0, a.shape[1], 1024):
        out += a[:, at:at + 1024].astype(np.float32) @ b[:, at:at + 1024].astype(np.float32).T
    return out


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float):
    """Index pairs of unit vectors with a cosine of at least ``threshold``, strip by strip."""
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    sb32, eb32 = sb.astype(np.float32), eb.astype(np.float32)
    for at in range(0, len(a), STRIP):
        near = _products(qa[at:at + STRIP], qb)
        near *= sa[at:at + STRIP, None].astype(np.float32)
        near *= sb32
        # |cos - near| <= ea + eb + ea * eb, for unit vectors
        wide = (threshold - ROUNDING - ea[at:at + STRIP]).astype(np.float32)[:, None] - eb32 * np.float32(1 + ea.max())
        i, j = np.nonzero(near >= wide)
        error = ea[at + i] + eb[j] + ea[at + i] * eb[j] + ROUNDING
        sure = near[i, j] - error >= threshold
        i += at
        unsure = np.flatnonzero(~sure)
        for part in np.array_split(unsure, len(unsure) // 65536 + 1):
            sure[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= threshold
        yield i[sure], j[sure]


def _tile(threshold: float):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        low, high = (k.as_py() for k in key)
        table = table.combine_chunks()
        ids, copies = table.column("first_id").to_numpy(), table.column("copies").to_numpy()
        values = pa.compute.list_flatten(table.column("embedding")).to_numpy().reshape(len(ids), -1).astype(np.float64)
        unit = values / np.linalg.norm(values, axis=1, keepdims=True)
        block = table.column("block").to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = np.zeros(len(ids), dtype=np.int64)
        a, b = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for i, j in linked_pairs(unit[left], unit[right], threshold) if len(left) and len(right) else ():
            i, j = left[i], right[j]
            if low == high:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(ids)).astype(np.int64) + np.bincount(j, copies[i], len(ids)).astype(np.int64)
            a, b = forest(np.concatenate([a, i]), np.concatenate([b, j]), len(ids))
        root = np.arange(len(ids))
        root[a] = b
        some = np.flatnonzero(links)
        return pa.table({"id": ids[some], "root": ids[root[some]], "links": links[some]})
    return run


def link_vectors(distinct: DataFrame, total: int, threshold: float = THRESHOLD) -> DataFrame:
    """Links of different vectors: rows (``id``, ``root``, ``links``), several for an id with links in several tiles.

    ``distinct`` has ``first_id``, ``copies`` and ``embedding`` for each of
    ``total`` different vectors.  (``id``, ``root``) pairs connect what all
    links connect; ``links`` counts linked vectors with their copies.
    """
    blocks = max(1, -(-total // BLOCK))
    block = F.pmod(F.xxhash64("first_id"), F.lit(blocks)).cast("int")
    tiles = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    return (distinct.withColumn("block", block).select("*", tiles)
            .groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .applyInArrow(_tile(threshold), "id long, root long, links long"))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Links and component of every vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors that are null, empty or zero, or that hold a null or non-finite
    component, link with nothing; so do vectors of different lengths with each
    other.  ``component_id`` is the smallest ``vec_id`` that links reach and
    ``kept`` marks that vector.  One row per input row.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    known = rows.where(usable & F.col("vec_id").isNotNull())
    distinct = materialize(known.groupBy("embedding").agg(F.min("vec_id").alias("first_id"),
                                                          F.count(F.lit(1)).alias("copies")), "vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("n")).count().collect()
    found = None
    for n, total in sizes:
        part = link_vectors(distinct.where(F.size("embedding") == n), total, threshold)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = materialize(found, "vectors")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")),
                                  distinct.select(F.col("first_id").alias("id")))
    links = found.groupBy(F.col("id").alias("first_id")).agg(F.sum("links").alias("links"))
    named = materialize(distinct.join(links, "first_id", "left").join(groups, F.col("first_id") == F.col("member_id"))
                        .select("embedding", F.col("group_id").alias("component_id"),
                                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vectors")
    out = join_per_key(rows.withColumn("embedding", F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding"))),
                       named, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
