"""Table scans: whole tables, tolerant multi-table reads and small literals."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Whole catalog table by name; a missing table raises."""
    return spark.table(name)


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as Parquet at ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class SkippedSource:
    """A listed source that could not be read, with the reason."""

    source: str
    reason: str  # 'missing' or 'missing_column'
    detail: str


def _is_absent(spark: SparkSession, name: str, err: AnalysisException, in_catalog: bool) -> bool:
    """Whether a source that failed to open does not exist, rather than being damaged.

    A view whose own table, column or path is gone fails with the same error as
    an unknown name, so the catalog is asked whether it knows the name.
    """
    if in_catalog:
        return not spark.catalog.tableExists(name)
    return err.getCondition() == "PATH_NOT_FOUND"


def manifest_names(manifest: Mapping[str, Sequence[str]] | Iterable[str]) -> list[str]:
    """Flatten ``{database: [tables]}`` into ``database.table`` names."""
    if isinstance(manifest, Mapping):
        return [f"{db}.{t}" for db, tables in manifest.items() for t in tables]
    return list(manifest)


def scan_many_tolerant(
    spark: SparkSession,
    manifest: Mapping[str, Sequence[str]] | Iterable[str],
    columns: Sequence[Column | str],
    reader: Callable[[SparkSession, str], DataFrame] | None = None,
) -> tuple[list[tuple[str, DataFrame]], list[SkippedSource]]:
    """Read and project every listed source, skipping those that are absent.

    ``columns`` is applied to each source separately (so per-source casts run
    before any union).  A source is skipped whole, and reported, if the catalog
    does not know it or if it can be read but lacks one of the columns.  Every
    other error is raised, a damaged source's too, so that partial data is never
    published silently.  ``reader`` resolves names outside the catalog; for it,
    a source is absent if its path is.
    """
    read = reader or scan_table
    frames: list[tuple[str, DataFrame]] = []
    skipped: list[SkippedSource] = []

    def skip(name: str, reason: str, err: AnalysisException) -> None:
        log.warning("skipping source %s: %s", name, reason)
        skipped.append(SkippedSource(name, reason, str(err).splitlines()[0]))

    for name in manifest_names(manifest):
        try:
            source = read(spark, name)
            source.schema  # Spark Connect finds errors only here
        except AnalysisException as err:
            if not _is_absent(spark, name, err, reader is None):
                raise
            skip(name, "missing", err)
            continue
        try:
            df = source.select(*columns)
            df.schema
        except AnalysisException as err:
            if not (err.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
            skip(name, "missing_column", err)
            continue
        frames.append((name, df))
    return frames, skipped


def inline_months(spark: SparkSession) -> DataFrame:
    """The twelve months as two-digit strings ``'01'`` .. ``'12'`` (column ``mm``)."""
    return spark.range(1, 13).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("mm"))
