"""Live sites of the site dimension, and the rows the live-site filter drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.functions.text import is_blank
from partymerge.operators.dedupe import distinct_values
from partymerge.operators.filters import filter_not_blank, filter_not_equal, filter_prefix
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.tables import PARTY_APPLICATION, SITE_CODE, table

SITE_COLUMNS = ("instance", "region", "regional_mart", "site_name", "site_acronym", "site_code", "currency",
                "path", "reg", "ra", "pilot_flag", "model", "model_description", "model_flag",
                "economy_flag", "root_name")


def active_sites(sites: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Sites of live core instances with a usable root name (rows unchanged)."""
    kept = filter_prefix(sites, "instance", cfg.site_prefix)
    kept = filter_not_blank(kept, "root_name")
    kept = filter_not_equal(kept, "instance", cfg.retired_instance)
    return kept.select(*SITE_COLUMNS)


def active_sites_job(spark: SparkSession, folder: str) -> DataFrame:
    """Live sites; also registered as the session view ``active_sites``."""
    sites = active_sites(table(spark, folder, SITE_CODE))
    sites.createOrReplaceTempView("active_sites")
    return sites


ACTIVE_SITES_SQL = f"""
SELECT {', '.join(SITE_COLUMNS)} FROM site_code
WHERE starts_with(instance, 'CORE') AND root_name IS NOT NULL AND length(trim(root_name, ' ')) > 0
  AND instance <> 'CORE_JX'"""


def site_rejections(sites: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Rows the live-site filter drops, with every reason that applies, in check order."""
    inst = F.col("instance")
    reasons = F.filter(F.array(
        F.when(inst.isNull() | ~inst.startswith(cfg.site_prefix), F.lit("prefix")),
        F.when(is_blank("root_name"), F.lit("blank_root")),
        F.when(inst.isNull() | (inst == F.lit(cfg.retired_instance)), F.lit("excluded")),
    ), lambda r: r.isNotNull())
    return (sites.select("instance", "site_name", "root_name", reasons.alias("reasons"))
            .where(F.size("reasons") > 0))


def site_rejections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`site_rejections`."""
    return site_rejections(table(spark, folder, SITE_CODE))


SITE_REJECTIONS_SQL = """
SELECT instance, site_name, root_name, reasons FROM (
  SELECT instance, site_name, root_name, list_filter([
      CASE WHEN instance IS NULL OR NOT starts_with(instance, 'CORE') THEN 'prefix' END,
      CASE WHEN root_name IS NULL OR length(trim(root_name, ' ')) = 0 THEN 'blank_root' END,
      CASE WHEN instance IS NULL OR instance = 'CORE_JX' THEN 'excluded' END], lambda x: x IS NOT NULL) AS reasons
  FROM site_code) t
WHERE len(reasons) > 0"""


def party_unknown_sites(party: DataFrame, sites: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Booking sites of applications that are not an active site, with their use count."""
    used = (party.where(F.col("site_name").isNotNull())
            .groupBy("site_name").agg(F.count(F.lit(1)).alias("row_count")))
    live = distinct_values(active_sites(sites, cfg), "site_name")
    return used.join(live, "site_name", "left_anti")


def party_unknown_sites_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_unknown_sites`."""
    return party_unknown_sites(table(spark, folder, PARTY_APPLICATION), table(spark, folder, SITE_CODE))


PARTY_UNKNOWN_SITES_SQL = f"""
SELECT site_name, count(*) AS row_count FROM party_application
WHERE site_name IS NOT NULL AND site_name NOT IN (SELECT site_name FROM ({ACTIVE_SITES_SQL}) a
                                                  WHERE site_name IS NOT NULL)
GROUP BY site_name"""
