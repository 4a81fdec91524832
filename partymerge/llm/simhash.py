"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered index.

A fingerprint has one bit per hash bit, set if it is set in more than half of
the document's word shingles.  Documents link if their fingerprints differ in
few bits.

The search works on distinct fingerprints, so exact copies cost nothing.  With
a distance of at most ``d``, two linked fingerprints agree in all but ``d`` of
any fixed bit fields.  Each fingerprint goes to one group per choice of the
agreeing fields: ``d + 1`` groups that share one field each, or, where so many
fingerprints would crowd these, more groups that share several fields.  Within a group the fingerprints are sorted by Gray rank, so neighbours share
most bits.  Nodes over runs of neighbours keep the bits that all members
share; two nodes whose shared bits already differ in more than ``d`` places
are pruned with everything below them.  Each group returns a spanning forest
of its links, never all pairs, and connected components join the forests.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.llm.numbering import forest
from partymerge.operators.graph import connected_components
from partymerge.sources.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Fingerprints that a group of the search holds on average.
GROUP_SIZE = 4096
#: Groups that a fingerprint goes to at most; with a distance of 4, enough for 10 ** 13 fingerprints.
MOST_KEYS = 100
FANOUT = 16
#: Node pairs that are expanded at once.
PAIRS_AT_ONCE = 1 << 12


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's XXH64-hashed word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1, out=edges[1:])
    span = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED)
                       for a, b in zip(edges[:-span].tolist(), (edges[span:] - 1).tolist())], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every document's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, fingerprint long"))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def close_pairs(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of distinct 64-bit values that differ in at most ``distance`` bits, piece by piece."""
    order = np.argsort(gray_rank(values), kind="stable")
    ones, zeros = [values[order]], [~values[order]]
    while len(ones[-1]) > FANOUT:
        at = np.arange(0, len(ones[-1]), FANOUT)
        ones.append(np.bitwise_and.reduceat(ones[-1], at))
        zeros.append(np.bitwise_and.reduceat(zeros[-1], at))
    step = np.arange(FANOUT)

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        differ = np.bitwise_count((ones[level][a] & zeros[level][b]) | (zeros[level][a] & ones[level][b]))
        near = differ <= distance
        a, b = a[near], b[near]
        if level == 0:
            apart = a < b
            yield order[a[apart]], order[b[apart]]
            return
        for at in range(0, len(a), PAIRS_AT_ONCE):
            left, right = np.broadcast_arrays(a[at:at + PAIRS_AT_ONCE, None, None] * FANOUT + step[:, None],
                                              b[at:at + PAIRS_AT_ONCE, None, None] * FANOUT + step)
            real = (left <= right) & (right < len(ones[level - 1]))
            yield from descend(level - 1, left[real], right[real])

    yield from descend(len(ones) - 1, *np.triu_indices(len(ones[-1])))


def _links_of_group(distance: int):
    def run(table: pa.Table) -> pa.Table:
        docs = table.column("first_doc").to_numpy()
        values = table.column("fingerprint").to_numpy().view(np.uint64)
        linked = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        held = 0
        for a, b in close_pairs(values, distance):
            linked[0].append(a)
            linked[1].append(b)
            held += len(a)
            if held > 1 << 20:
                a, b = forest(np.concatenate(linked[0]), np.concatenate(linked[1]), len(values))
                linked, held = ([a], [b]), len(a)
        a, b = forest(np.concatenate(linked[0]), np.concatenate(linked[1]), len(values))
        return pa.table({"a": docs[a], "b": docs[b]})
    return run


def link_fingerprints(distinct: DataFrame, total: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect the same ``first_doc`` ids as all pairs within ``distance`` do.

    ``distinct`` has one row per ``fingerprint`` with its ``first_doc``;
    ``total`` is its number of rows.
    """
    bits = (total // GROUP_SIZE).bit_length()
    fields = distance + 1
    while (fields - distance) * (64 // fields) < bits and comb(fields + 1, distance) <= MOST_KEYS:
        fields += 1
    width = min(64 // fields, -(-bits // (fields - distance)))
    parts = [F.shiftrightunsigned("fingerprint", i * (64 // fields)).bitwiseAND(F.lit((1 << width) - 1))
             for i in range(fields)]
    agreeing = list(combinations(parts, fields - distance)) if width else [parts[:1]]
    keys = [F.struct(F.lit(i).alias("fields"), reduce(lambda key, part: key * (1 << width) + part, some).alias("bits"))
            for i, some in enumerate(agreeing)]
    return (distinct.select("fingerprint", "first_doc", F.explode(F.array(*keys)).alias("key"))
            .groupBy("key").applyInArrow(_links_of_group(distance), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          distance: int = MAX_DISTANCE) -> DataFrame:
    """Group of near-duplicates of every document: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that links reach.  A null or
    empty text has fingerprint 0 and links like any other.  Every input row
    gives one output row, repeated rows too; a null ``doc_id`` is grouped by
    its fingerprint but names no group unless it is alone (then null).
    """
    prints = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(prints.where(F.col("doc_id").isNotNull())
                           .groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "fingerprints")
    links = link_fingerprints(distinct, distinct.count(), distance)
    groups = connected_components(links, distinct.select(F.col("first_doc").alias("id")))
    named = materialize(distinct.join(groups, F.col("first_doc") == F.col("member_id"))
                        .select("fingerprint", F.col("group_id").alias("component_id")), "fingerprints")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
