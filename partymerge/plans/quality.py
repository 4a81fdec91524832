"""Source validation before consolidation: column profiles and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.functions.text import is_blank
from partymerge.plans.tables import PARTY_APPLICATION, table

PROFILED_COLUMNS = ("instance", "site_name", "global_id", "relationship_id", "customer_id", "customer_name",
                    "application_status", "approval_date", "serial_number")


def party_profile(party: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of each profiled column per source.

    The columns are unpivoted into (source, column, value) rows so that one
    aggregation computes every profile; the distinct counts are partial
    aggregations on (source, column, value) before the final one.
    """
    long = party.unpivot(
        ids=["source_name"],
        values=[F.col(c).cast("string").alias(c) for c in PROFILED_COLUMNS],
        variableColumnName="column_name", valueColumnName="value")
    v = F.col("value")
    return long.groupBy("source_name", "column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("null_count"),
        F.count(F.when(v.isNotNull() & is_blank(v), F.lit(1))).alias("blank_count"),
        F.countDistinct(v).alias("distinct_count"))


def party_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_profile`."""
    return party_profile(table(spark, folder, PARTY_APPLICATION))


PARTY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT source_name, '{c}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       count(*) FILTER (WHERE {c} IS NOT NULL AND length(trim(CAST({c} AS VARCHAR), ' ')) = 0) AS blank_count,
       count(DISTINCT {c}) AS distinct_count
FROM party_application GROUP BY source_name""" for c in PROFILED_COLUMNS)


def quarantine_reasons(party: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed checks, in check order (empty when usable)."""
    reasons = F.filter(F.array(
        F.when(is_blank("instance"), F.lit("blank_instance")),
        F.when(is_blank("customer_id"), F.lit("blank_customer_id")),
        F.when(F.col("approval_date").isNull(), F.lit("missing_approval_date")),
    ), lambda r: r.isNotNull())
    return party.withColumn("reasons", reasons)


def split_quarantine(party: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with all columns unchanged, quarantined rows with reasons)."""
    checked = quarantine_reasons(party)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    quarantined = checked.where(F.size("reasons") > 0).select(
        "source_name", "serial_number", "instance", "customer_id", "approval_date", "reasons")
    return clean, quarantined


def write_quarantine(party: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean and the quarantined rows as two Parquet tables."""
    clean, quarantined = split_quarantine(party)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)


def export_party_quarantine(spark: SparkSession, folder: str, output: str) -> None:
    """Write the usable applications to ``output/clean`` and the others to ``output/quarantine``."""
    write_quarantine(table(spark, folder, PARTY_APPLICATION), f"{output}/clean", f"{output}/quarantine")


def party_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Applications that cannot form a customer key or be dated, with the reasons."""
    return split_quarantine(table(spark, folder, PARTY_APPLICATION))[1]


PARTY_QUARANTINE_SQL = """
SELECT source_name, serial_number, instance, customer_id, approval_date, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN instance IS NULL OR length(trim(instance, ' ')) = 0 THEN 'blank_instance' END,
      CASE WHEN customer_id IS NULL OR length(trim(customer_id, ' ')) = 0 THEN 'blank_customer_id' END,
      CASE WHEN approval_date IS NULL THEN 'missing_approval_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM party_application) t
WHERE len(reasons) > 0"""
