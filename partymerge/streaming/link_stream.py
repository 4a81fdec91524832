"""The link table appended to as link rows arrive from the site tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from partymerge.plans.links import link_select, linked_customers_from
from partymerge.plans.tables import CUSTOMER_LINK, CUSTOMER_LINK_LEGACY
from partymerge.sources.storage import fresh_dir
from partymerge.streaming.files import stream_reader as _reader, table_source


def start_linked_customers_stream(spark: SparkSession, sources: list[tuple[str, str, StructType]], output_path: str,
                                  checkpoint_path: str, available_now: bool = True,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream every ``(folder, file glob, schema)`` source into the link table at ``output_path``.

    Ids become text per source before the streams are combined; the file
    sink records each committed batch, so no row is written twice.
    """
    streams = [_reader(spark, schema, glob, max_files_per_trigger).parquet(folder).select(*link_select())
               for folder, glob, schema in sources]
    links = linked_customers_from(streams)
    writer = (links.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def linked_customers_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Consume both link tables as streams and return the appended link table."""
    base = fresh_dir(spark, "link-stream")
    sources = [table_source(spark, folder, name) for name in (CUSTOMER_LINK, CUSTOMER_LINK_LEGACY)]
    query = start_linked_customers_stream(spark, sources, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")
