"""Merges and streams end equal to a full rebuild, and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from partymerge.operators.merge import BUCKET, merge_newest, read_merged
from partymerge.plans import links, party, snapshots, upserts
from partymerge.plans.tables import AUDIT_LOG, CUSTOMER_LINK, CUSTOMER_LINK_LEGACY, PARTY_APPLICATION, table
from partymerge.sources.storage import shared_dir
from partymerge.streaming.link_stream import linked_customers_stream_job, start_linked_customers_stream
from partymerge.streaming.party_stream import party_latest_stream_job, start_party_latest_stream
from partymerge.streaming.snapshot_stream import snapshot_month_lookup_stream_job, start_snapshot_lookup_stream
from tests.conftest import data_dir
from tests.rows import assert_same_bag

ODD = data_dir("odd")


def test_party_upsert_equals_rebuild_and_is_idempotent(spark, tmp_path):
    apps = table(spark, ODD, PARTY_APPLICATION)
    target = str(tmp_path / "party")
    merged = upserts.party_latest_upsert(spark, apps, target)
    expected = party.party_latest([apps]).collect()
    assert_same_bag(merged, expected)
    upserts.merge_party_batch(target, apps.where(F.col("ingested_at") >= F.lit(upserts.DEFAULT_CUTOFF)))
    assert_same_bag(upserts.read_party_table(spark, target), expected)
    stored = spark.read.parquet(target)  # without the library: still one row per key
    assert stored.count() == stored.select(*party.PARTY_KEY).distinct().count() == len(expected)


def test_stopped_and_empty_batches(spark, tmp_path):
    apps = table(spark, ODD, PARTY_APPLICATION)
    early = apps.where(F.col("ingested_at") < F.lit(upserts.DEFAULT_CUTOFF))
    late = apps.where(F.col("ingested_at") >= F.lit(upserts.DEFAULT_CUTOFF))
    target = str(tmp_path / "party")
    upserts.merge_party_batch(target, apps.where("false"))
    assert upserts.read_party_table(spark, target).count() == 0
    upserts.merge_party_batch(target, early)
    before = upserts.read_party_table(spark, target).collect()
    # A merge that stops half way: one task's rows fail after others were written.
    broken = late.withColumn("serial_number", F.when(F.col("serial_number") == late.agg(F.max("serial_number")).first()[0],
                                                     F.raise_error(F.lit("stopped"))).otherwise(F.col("serial_number")))
    with pytest.raises(Exception, match="stopped"):
        upserts.merge_party_batch(target, broken)
    assert_same_bag(upserts.read_party_table(spark, target), before)
    for _ in range(2):
        upserts.merge_party_batch(target, late)
    assert_same_bag(upserts.read_party_table(spark, target), party.party_latest([apps]).collect())


def _values(spark, path):
    return {r.k: r.v for r in read_merged(spark, path).collect()}


def test_a_small_batch_rewrites_only_its_buckets(spark, tmp_path):
    target, order = str(tmp_path / "t"), [F.col("v").desc()]
    merge_newest(target, spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("v")), ["k"], order, buckets=8)
    before = {p.parent.name: p.name for p in (tmp_path / "t").glob("*/*.parquet")}
    merge_newest(target, spark.createDataFrame([(3, 2), (4, 0)], "k long, v int").where("k = 3"), ["k"], order, buckets=99)
    after = {p.parent.name: p.name for p in (tmp_path / "t").glob("*/*.parquet")}
    assert len(before) == len(after) == 8 and sum(before[b] != after[b] for b in before) == 1
    assert _values(spark, target) == {k: 2 if k == 3 else 1 for k in range(500)}


def test_a_new_table_is_computed_and_stored_once(spark, tmp_path):
    """Its rows go from the batch to the merge folder, without a copy in between; a later batch is stored by itself first."""
    def kept():
        return len(list(Path(shared_dir(spark).removeprefix("file:")).glob("merge-*")))
    target, order, start = str(tmp_path / "t"), [F.col("v").desc()], kept()
    rows = spark.range(50).select(F.when(F.col("id") > 0, F.col("id")).alias("k"), F.lit(1).alias("v"))
    merge_newest(target, rows.union(rows), ["k"], order)
    assert kept() == start + 1
    merge_newest(target, rows.where("k IS NULL OR k > 40").withColumn("v", F.lit(2)), ["k"], order)
    assert kept() == start + 3
    assert _values(spark, target) == {k: 2 if k is None or k > 40 else 1 for k in [None, *range(1, 50)]}


def test_a_merge_stopped_between_buckets_is_finished(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter
    target, order = str(tmp_path / "t"), [F.col("v").desc()]
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    merge_newest(target, rows, ["k"], order)
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path == target:
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_newest(target, rows.withColumn("v", F.lit(2)), ["k"], order)
    monkeypatch.undo()
    lost = next((tmp_path / "t").glob(f"{BUCKET}=*"))  # the old folder was gone already when the merge stopped
    lost.rename(tmp_path / "lost")
    merge_newest(target, rows.where("false"), ["k"], order)
    assert _values(spark, target) == dict.fromkeys(range(100), 2)


def test_link_upsert_in_reverse_order(spark, tmp_path):
    rows = table(spark, ODD, CUSTOMER_LINK)
    target = str(tmp_path / "links")
    upserts.merge_link_batch(target, rows.where(F.col("ingested_at") >= F.lit(upserts.DEFAULT_CUTOFF)))
    upserts.merge_link_batch(target, rows.where(F.col("ingested_at") < F.lit(upserts.DEFAULT_CUTOFF)))
    assert_same_bag(upserts.read_link_current(spark, target), links.link_current(rows).collect())


def _arrivals(name, cutoff):
    """One table's rows split into earlier and later arrivals (pyarrow tables)."""
    t = pq.read_table(f"{ODD}/{name}.parquet")
    at = pa.scalar(cutoff, type=t.schema.field("ingested_at").type)
    return t.filter(pc.less(t["ingested_at"], at)), t.filter(pc.greater_equal(t["ingested_at"], at))


def test_party_stream_survives_restart(spark, tmp_path):
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    src = str(tmp_path / "src")
    os.makedirs(src)
    early, late = _arrivals(PARTY_APPLICATION, cutoff)
    pq.write_table(early, f"{src}/part1.parquet")
    full = table(spark, ODD, PARTY_APPLICATION)
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    start_party_latest_stream(spark, src, "*.parquet", full.schema, target, ckpt).awaitTermination()
    pq.write_table(late, f"{src}/part2.parquet")
    start_party_latest_stream(spark, src, "*.parquet", full.schema, target, ckpt,
                              max_files_per_trigger=1).awaitTermination()
    start_party_latest_stream(spark, src, "*.parquet", full.schema, target, ckpt).awaitTermination()
    assert_same_bag(upserts.read_party_table(spark, target), party.party_latest([full]).collect())
    os.rename(f"{src}/part1.parquet", str(tmp_path / "old.parquet"))
    start_party_latest_stream(spark, src, "*.parquet", full.schema, target, f"{ckpt}-new").awaitTermination()
    assert_same_bag(upserts.read_party_table(spark, target), party.party_latest([full]).collect())


def test_link_stream_appends_each_row_once(spark, tmp_path):
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    src = str(tmp_path / "src")
    os.makedirs(src)
    early, late = _arrivals(CUSTOMER_LINK, cutoff)
    pq.write_table(early, f"{src}/part1.parquet")
    full = table(spark, ODD, CUSTOMER_LINK)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start_linked_customers_stream(spark, [(src, "*.parquet", full.schema)], out, ckpt).awaitTermination()
    pq.write_table(late, f"{src}/part2.parquet")
    start_linked_customers_stream(spark, [(src, "*.parquet", full.schema)], out, ckpt).awaitTermination()
    start_linked_customers_stream(spark, [(src, "*.parquet", full.schema)], out, ckpt).awaitTermination()
    expected = links.linked_customers_from([full.select(*links.link_select())]).collect()
    assert_same_bag(spark.read.parquet(out), expected)


def test_snapshot_stream_reflects_late_names(spark, tmp_path):
    src = str(tmp_path / "src")
    audit = table(spark, ODD, AUDIT_LOG)
    os.makedirs(src)
    t = pq.read_table(f"{ODD}/{AUDIT_LOG}.parquet")
    odd_ids = pc.equal(pc.bit_wise_and(t["audit_id"], pa.scalar(1, pa.int64())), pa.scalar(1, pa.int64()))
    pq.write_table(t.filter(pc.invert(odd_ids)), f"{src}/a.parquet")
    base = str(tmp_path)
    args = (src, "*.parquet", audit.schema, f"{base}/names", f"{base}/lookup", f"{base}/ckpt")
    start_snapshot_lookup_stream(spark, *args).awaitTermination()
    pq.write_table(t.filter(odd_ids), f"{src}/b.parquet")
    start_snapshot_lookup_stream(spark, *args).awaitTermination()
    assert_same_bag(spark.read.parquet(f"{base}/lookup"), snapshots.snapshot_month_lookup(audit).collect())


@pytest.mark.parametrize("stream_job, job, names", [
    (linked_customers_stream_job, links.linked_customers_job, (CUSTOMER_LINK, CUSTOMER_LINK_LEGACY)),
    (party_latest_stream_job, party.party_latest_job, (PARTY_APPLICATION,)),
    (snapshot_month_lookup_stream_job, snapshots.snapshot_month_lookup_job, (AUDIT_LOG,)),
])
def test_streams_read_tables_stored_as_folders(spark, tmp_path, stream_job, job, names):
    for name in names:
        table(spark, ODD, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_bag(stream_job(spark, str(tmp_path)), job(spark, ODD).collect())
