"""Publishing results: catalog tables and session views."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame | None, name: str, path: str | None = None) -> bool:
    """Replace a catalog table's rows and schema with ``df``.

    With ``path`` the table is external and stored there; otherwise it lives
    in the session's warehouse.  ``None`` writes nothing, leaves any existing
    table untouched and returns False.
    """
    if df is None:
        return False
    writer = df.write.mode("overwrite").format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return True


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register (or replace) ``df`` as a session view and return it read back by name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def temp_view_sql(spark: SparkSession, views: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame under its name, then run ``query`` over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
