"""File stream readers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from partymerge.plans.tables import table


def stream_reader(spark: SparkSession, schema: StructType, file_glob: str,
                  max_files_per_trigger: int | None = None) -> DataStreamReader:
    """A Parquet stream reader with a declared schema, limited to matching file names.

    ``max_files_per_trigger`` bounds each micro-batch, so a large backlog is
    consumed in several batches instead of one.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def table_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str, StructType]:
    """Source folder, file pattern and schema with which a stream reads table ``name`` of ``folder``.

    ``folder/name.parquet`` may be one file or a folder of files.
    """
    stored = table(spark, folder, name)
    file_name = f"{name}.parquet"
    if all(file.endswith(f"/{file_name}") for file in stored.inputFiles()):
        return folder, file_name, stored.schema
    return f"{folder.rstrip('/')}/{file_name}", "*", stored.schema
