"""Shards hold every document once, in gapless slots, with nearly equal bytes."""

from __future__ import annotations

import zlib

from partymerge.llm.sharding import shard_documents
from tests.llm.conftest import DOCUMENTS


def _check(rows, documents, shards):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in documents)
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r)
    assert set(by) <= set(range(shards))
    for own in by.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    return {s: sum(r.size for r in own) for s, own in by.items()}


def test_odd_documents(frame, documents, no_documents):
    _check(shard_documents(frame).collect(), documents, 16)
    assert shard_documents(no_documents).count() == 0


def test_near_equal_bytes_with_one_hot_source(spark):
    rows = [(i, "a" * (i * 37 % 900), "en", "hot" if i % 3 else f"s{i % 40}", 0) for i in range(6000)]
    for shards in (16, 5):
        sizes = _check(shard_documents(spark.createDataFrame(rows, DOCUMENTS), shards).collect(), rows, shards)
        assert len(sizes) == shards
        assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / shards
    target = 500_000
    total = sum(len(r[1]) + 1 for r in rows)
    leaves = {r.shard for r in shard_documents(spark.createDataFrame(rows, DOCUMENTS), target_bytes=target).collect()}
    assert len(leaves) == -(-total // target)


def test_equal_rows_are_spread(spark):
    rows = [(1, "same", "en", "s", 4)] * 50
    _check(shard_documents(spark.createDataFrame(rows, DOCUMENTS)).collect(), rows, 16)
