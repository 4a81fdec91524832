"""The party table kept current while applications arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partymerge.plans.tables import PARTY_APPLICATION
from partymerge.plans.upserts import merge_party_batch, read_party_table
from partymerge.sources.storage import fresh_dir
from partymerge.streaming.files import stream_reader as _reader, table_source


def start_party_latest_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType,
                              target_path: str, checkpoint_path: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream applications from ``source_dir`` (files matching ``file_glob``) into the party table.

    The table lives at ``target_path``; progress is kept at ``checkpoint_path``.

    A late application replaces its customer's record only when it ranks
    higher.  A micro-batch replayed after a stop, or a new start under another
    checkpoint, changes nothing that is already in the table.
    """
    stream = _reader(spark, schema, file_glob, max_files_per_trigger).parquet(source_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda batch, _: merge_party_batch(target_path, batch))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def party_latest_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all applications as a stream and return the resulting party table."""
    base = fresh_dir(spark, "party-stream")
    query = start_party_latest_stream(spark, *table_source(spark, folder, PARTY_APPLICATION), f"{base}/table",
                                      f"{base}/checkpoint")
    query.awaitTermination()
    return read_party_table(spark, f"{base}/table")
