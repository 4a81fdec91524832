"""Merging new rows into a table of the newest row per key, stored as Parquet.

The table lies in one folder per bucket of keys.  A merge reads only the buckets
that its rows belong to, ranks old and new rows together and replaces just these
folders, so the table holds one row per key after every merge and a small batch
costs little.  "Newest per key" does not depend on order or repetition: merging
rows again, or from the start under a new checkpoint, changes nothing.

Folders cannot be replaced all at once.  The merged rows are therefore stored
elsewhere first and noted beside the table; a merge that stopped half way is
finished from there before the next one begins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partymerge.operators.dedupe import latest_per_key
from partymerge.sources.storage import fresh_dir, materialize_measured

BUCKET = "key_bucket"
#: Buckets of a new table; one for every 256 MB or so keeps both files and merges at a good size.
BUCKETS = 16


class _Note(NamedTuple):
    """What is noted beside a table: its buckets and columns, and the rows of a merge under way ('' if none)."""

    buckets: int
    schema: str
    pending: str


def _read_note(spark: SparkSession, target_path: str) -> _Note | None:
    try:
        rows = spark.read.parquet(f"{target_path}-merge").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return _Note(**rows[0].asDict()) if rows else None


def _write_note(spark: SparkSession, target_path: str, note: _Note) -> None:
    spark.createDataFrame([note], "buckets int, schema string, pending string").coalesce(1).write.mode("overwrite").parquet(
        f"{target_path}-merge")


def _replace_buckets(spark: SparkSession, target_path: str, note: _Note) -> None:
    """Put the rows of a merge in the place of their buckets; doing so again changes nothing."""
    _write_note(spark, target_path, note)
    (spark.read.parquet(note.pending).repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(target_path))
    _write_note(spark, target_path, note._replace(pending=""))


def _stored(spark: SparkSession, target_path: str, note: _Note) -> DataFrame:
    return spark.read.schema(StructType.fromDDL(note.schema)).parquet(target_path)


def merge_newest(target_path: str, incoming: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 buckets: int = BUCKETS) -> None:
    """Merge ``incoming`` into the newest-per-key table at ``target_path``, which the first call makes.

    ``order`` ranks rows newest first and must be total.  Keys absent from
    ``incoming`` keep their rows.  A batch may be empty, the first one too.
    ``buckets`` counts only for a new table.
    """
    spark = incoming.sparkSession
    note = _read_note(spark, target_path)
    if note and note.pending:
        _replace_buckets(spark, target_path, note)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(note.buckets if note else buckets)).cast("int")
    rows = latest_per_key(incoming, keys, order).withColumn(BUCKET, bucket)
    if note:
        rows, seen = materialize_measured(rows, "merge", F.collect_set(BUCKET).alias("buckets"))
        old = _stored(spark, target_path, note).where(F.col(BUCKET).isin(seen["buckets"]))
        rows = latest_per_key(old.unionByName(rows), keys, order)
    pending = fresh_dir(spark, "merge")
    rows.write.parquet(pending)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    _replace_buckets(spark, target_path, _Note(note.buckets if note else buckets, columns, pending))


def read_merged(spark: SparkSession, target_path: str) -> DataFrame:
    """The merged table: the newest row of each key."""
    return _stored(spark, target_path, _read_note(spark, target_path)).drop(BUCKET)
