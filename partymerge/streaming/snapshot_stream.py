"""The month-to-snapshot lookup maintained while audit rows arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partymerge.operators.merge import merge_newest, read_merged
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.snapshots import LOOKUP_COLUMNS, lookup_rows, snapshot_names
from partymerge.plans.tables import AUDIT_LOG
from partymerge.sources.storage import fresh_dir
from partymerge.streaming.files import stream_reader as _reader, table_source


def _refresh(batch: DataFrame, names_path: str, lookup_path: str, cfg: Consolidation) -> None:
    spark = batch.sparkSession
    merge_newest(names_path, snapshot_names(batch, cfg.snapshot_marker), ["name"], [F.col("name").asc()])
    names = read_merged(spark, names_path)
    lookup = lookup_rows(names, cfg.look_ahead).select(*LOOKUP_COLUMNS)
    lookup.write.mode("overwrite").parquet(lookup_path)


def start_snapshot_lookup_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType,
                                 names_path: str, lookup_path: str, checkpoint_path: str,
                                 cfg: Consolidation = DEFAULTS,
                                 available_now: bool = True,
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream audit rows; keep the distinct snapshot names and rebuild the lookup per batch.

    The state is the set of snapshot names (one row per snapshot table, tiny
    next to the audit log).  A late row for a new snapshot changes earlier
    months' fills, so the lookup is recomputed from all names each batch.
    """
    stream = _reader(spark, schema, file_glob, max_files_per_trigger).parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _: _refresh(batch, names_path, lookup_path, cfg))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def snapshot_month_lookup_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the audit log as a stream and return the maintained lookup."""
    base = fresh_dir(spark, "snapshot-stream")
    query = start_snapshot_lookup_stream(spark, *table_source(spark, folder, AUDIT_LOG), f"{base}/names",
                                         f"{base}/lookup", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/lookup")
