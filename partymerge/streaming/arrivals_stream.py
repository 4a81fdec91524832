"""Applications per arrival day and regional source, counted while they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partymerge.functions.dates import utc_date
from partymerge.plans.tables import PARTY_APPLICATION
from partymerge.sources.storage import fresh_dir
from partymerge.streaming.files import stream_reader, table_source

#: How much older than the newest row a row may be when it arrives.
LATENESS = "2 days"


def _store_counts(batch: DataFrame, number: int, path: str) -> None:
    """Write a batch's counts to a folder of its own; a repeated batch replaces them."""
    (batch.groupBy(utc_date("day.start").alias("arrival_day"), "source_name").agg(F.count(F.lit(1)).alias("applications"))
     .write.mode("overwrite").parquet(f"{path}/batch={number}"))


def start_arrivals_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType, state_path: str,
                          lateness: str = LATENESS, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the applications that arrive in ``source_dir`` (files matching ``file_glob``).

    An application counts once for each day and source, however often it is
    delivered.  The stream remembers a day's applications until no row of that
    day can arrive any more.  Progress and counts lie together under
    ``state_path``: the same path goes on after a stop, a new one counts afresh.
    """
    arrivals = stream_reader(spark, schema, file_glob, max_files_per_trigger).parquet(source_dir)
    once = (arrivals.select("ingested_at", "source_name", "serial_number").withWatermark("ingested_at", lateness)
            .select(F.window("ingested_at", "1 day").alias("day"), "source_name", "serial_number")
            .dropDuplicates(["day", "source_name", "serial_number"]))
    writer = (once.writeStream.foreachBatch(lambda batch, number: _store_counts(batch, number, f"{state_path}/counts"))
              .option("checkpointLocation", f"{state_path}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_arrivals(spark: SparkSession, state_path: str) -> DataFrame:
    """Applications per arrival day and source, over all batches so far."""
    return (spark.read.parquet(f"{state_path}/counts").groupBy("arrival_day", "source_name")
            .agg(F.sum("applications").alias("applications")))


def application_arrivals_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume all applications as a stream and return the counts."""
    state = fresh_dir(spark, "arrivals-stream")
    start_arrivals_stream(spark, *table_source(spark, folder, PARTY_APPLICATION), state).awaitTermination()
    return read_arrivals(spark, state)


APPLICATION_ARRIVALS_STREAM_SQL = """
SELECT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS arrival_day, source_name, count(DISTINCT serial_number) AS applications
FROM party_application GROUP BY ALL"""
