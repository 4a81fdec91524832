"""Keeping the newest-record tables current by merging new batches in place.

The party table and the current-link table are rebuilt from scratch only
once; afterwards each batch of newly arrived rows is merged into them, and
the result equals a full rebuild (late rows win only when they rank higher).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.operators.merge import merge_newest, read_merged
from partymerge.plans import links as L
from partymerge.plans import party as P
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.tables import CUSTOMER_LINK, PARTY_APPLICATION, table
from partymerge.sources.storage import fresh_dir

# Batches in the upsert jobs split the data at this arrival instant.
DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def merge_party_batch(target_path: str, batch: DataFrame, cfg: Consolidation = DEFAULTS) -> None:
    """Merge a batch of applications into the party table's ranked (not yet renamed) rows."""
    ranked_rows = P.as_ranked_rows(P.union_sources([batch], cfg))
    merge_newest(target_path, ranked_rows, P.PARTY_KEY, P.rank_order())


def read_party_table(spark: SparkSession, target_path: str, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """The published form of the merged party table (rename after ranking, placeholders)."""
    return P.finish(read_merged(spark, target_path).select(*P.RANKED_COLUMNS), cfg)


def party_latest_upsert(spark: SparkSession, applications: DataFrame, target_path: str,
                        cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the party table from rows arrived before ``cutoff``, then merge the rest."""
    before = applications.where(F.col("ingested_at") < F.lit(cutoff))
    after = applications.where(F.col("ingested_at") >= F.lit(cutoff))
    merge_party_batch(target_path, before)
    merge_party_batch(target_path, after)
    return read_party_table(spark, target_path)


def party_latest_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Party table built from the earlier arrivals with the later ones merged in."""
    return party_latest_upsert(spark, table(spark, folder, PARTY_APPLICATION), fresh_dir(spark, "party-latest"))


def merge_link_batch(target_path: str, batch: DataFrame, cfg: Consolidation = DEFAULTS) -> None:
    """Merge a batch of link rows into the current-link table (ranking columns kept)."""
    merge_newest(target_path, L.link_rows_for_ranking(batch, cfg), L.LINK_KEY, L.link_rank())


def read_link_current(spark: SparkSession, target_path: str) -> DataFrame:
    return read_merged(spark, target_path).select(*L.LINK_KEY, "manager_id", "update_date", "update_time")


def link_current_upsert(spark: SparkSession, links: DataFrame, target_path: str,
                        cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the current-link table from earlier arrivals, then merge the later ones."""
    merge_link_batch(target_path, links.where(F.col("ingested_at") < F.lit(cutoff)))
    merge_link_batch(target_path, links.where(F.col("ingested_at") >= F.lit(cutoff)))
    return read_link_current(spark, target_path)


def link_current_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_current_upsert`."""
    return link_current_upsert(spark, table(spark, folder, CUSTOMER_LINK), fresh_dir(spark, "link-current"))


#: Columns whose difference makes a customer record a changed one.
COMPARED_COLUMNS = ("region", "site_name", "global_id", "relationship_id", "customer_name", "approval_date_orig",
                    "serial_number_orig")


def party_publish_changes(applications: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF,
                          cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Customer records that applications arriving from ``cutoff`` on add or change.

    Compares, per instance and customer id as delivered, the newest
    application before the cutoff with the newest one overall.  Both are found
    in one aggregation, which each task starts on its own rows.
    """
    record = F.struct(*[F.col(c) for c in P.RANK_FIELDS])  # the greatest one is the newest record
    rows = applications.select(*P.region_select(cfg), F.col("ingested_at") < F.lit(cutoff)).toDF(
        "region", *P.PARTY_SOURCE_COLUMNS, "_early").withColumnsRenamed(
        {"approval_date": "approval_date_orig", "serial_number": "serial_number_orig"})
    states = rows.groupBy(*P.PARTY_KEY).agg(F.max(F.when(F.col("_early"), record)).alias("old"), F.max(record).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED_COLUMNS]))
    added = F.col("old").isNull()
    return states.select(
        *P.PARTY_KEY, F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
        F.col("old.serial_number_orig").alias("old_serial_number"),
        F.col("new.serial_number_orig").alias("new_serial_number"),
    ).where((F.col("change") == "added") | (F.size("changed_columns") > 0))


def party_publish_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_publish_changes`."""
    return party_publish_changes(table(spark, folder, PARTY_APPLICATION))


_EARLY_SQL = "(SELECT * FROM party_application WHERE ingested_at < TIMESTAMPTZ '2024-01-01 00:00:00+00')"
_DIFFERING_SQL = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in COMPARED_COLUMNS)

PARTY_PUBLISH_CHANGES_SQL = f"""
WITH o AS (SELECT *, true AS known FROM ({P.RANKED_SQL.format(source=_EARLY_SQL)}) a),
n AS ({P.RANKED_SQL.format(source="party_application")}),
d AS (SELECT n.instance, n.customer_id, o.known, list_filter([{_DIFFERING_SQL}], lambda x: x IS NOT NULL) AS names,
             o.serial_number_orig AS old_serial_number, n.serial_number_orig AS new_serial_number
      FROM n LEFT JOIN o ON o.instance IS NOT DISTINCT FROM n.instance AND o.customer_id IS NOT DISTINCT FROM n.customer_id)
SELECT instance, customer_id, CASE WHEN known THEN 'changed' ELSE 'added' END AS change,
       CASE WHEN known THEN names ELSE [] END AS changed_columns, old_serial_number, new_serial_number
FROM d WHERE known IS NULL OR len(names) > 0"""
