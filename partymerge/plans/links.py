"""Customer links: the published link table and the reports on it.

Links between a customer and its underlying customers come from fifty site
tables (ids as integers) and two legacy site tables (ids as text, another
column order).  The published table keeps every delivered row with ids as
text; the other jobs count, deduplicate and normalise those links.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partymerge.functions.dates import utc_date
from partymerge.functions.text import canonical_instance, digits_value, recode_trimmed_expr
from partymerge.operators.combine import union_by_name
from partymerge.operators.dedupe import distinct_rows, distinct_values, latest_per_key, sort_rows
from partymerge.operators.projection import project_cast
from partymerge.operators.recode import recode_trimmed
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.tables import CUSTOMER_LINK, CUSTOMER_LINK_DELIVERY, CUSTOMER_LINK_LEGACY, PARTY_APPLICATION, table
from partymerge.sources.storage import materialize
from partymerge.sources.tables import SkippedSource, read_folder_table, scan_many_tolerant

LINK_COLUMNS = ("instance", "underlying_customer_id", "relationship_id", "customer_id",
                "manager_id", "update_date", "update_time")
LINK_ID_COLUMNS = ("underlying_customer_id", "relationship_id", "customer_id", "manager_id")
LINK_KEY = ("instance", "underlying_customer_id", "relationship_id", "customer_id")


def link_select() -> list[Column | str]:
    """Per-source projection: ids become text before any union."""
    return ["instance", *[F.col(c).cast("string").alias(c) for c in LINK_ID_COLUMNS],
            "update_date", "update_time"]


def linked_customers_from(frames: Iterable[DataFrame], cfg: Consolidation = DEFAULTS) -> DataFrame | None:
    """Union already-projected link sources and rename migrated instance codes."""
    unioned = union_by_name(list(frames))
    if unioned is None:
        return None
    return recode_trimmed(unioned, "instance", cfg.instance_renames).select(*LINK_COLUMNS)


def linked_customers(spark: SparkSession, sources: Mapping[str, Sequence[str]] | Iterable[str], reader=None,
                     cfg: Consolidation = DEFAULTS) -> tuple[DataFrame | None, list[SkippedSource]]:
    """Read every listed link source that can be read and combine them.

    ``sources`` is a list of table names or a ``{database: [tables]}``
    manifest; ``reader`` resolves a name (catalog tables by default).
    Returns the combined links (``None`` when no source was readable) and the
    sources that were skipped as missing or lacking a column.
    """
    frames, skipped = scan_many_tolerant(spark, sources, link_select(), reader)
    return linked_customers_from([f for _, f in frames], cfg), skipped


def folder_reader(folder: str):
    """Reader resolving a source name to ``folder/<name>.parquet``."""
    return lambda spark, name: read_folder_table(spark, folder, name)


def linked_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered links with ids as text, from the site and legacy tables."""
    links, _ = linked_customers(spark, [CUSTOMER_LINK, CUSTOMER_LINK_LEGACY], folder_reader(folder))
    if links is None:
        raise RuntimeError("no link source could be read")
    return links


LINKED_CUSTOMERS_SQL = """
SELECT CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance,
       underlying_customer_id, relationship_id, customer_id, manager_id, update_date, update_time
FROM (
  SELECT instance, CAST(underlying_customer_id AS VARCHAR) AS underlying_customer_id,
         CAST(relationship_id AS VARCHAR) AS relationship_id, CAST(customer_id AS VARCHAR) AS customer_id,
         CAST(manager_id AS VARCHAR) AS manager_id, update_date, update_time
  FROM customer_link
  UNION ALL
  SELECT instance, underlying_customer_id, relationship_id, customer_id, manager_id, update_date, update_time
  FROM customer_link_legacy) u"""


def linked_customers_distinct_job(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows of the published link table."""
    return distinct_rows(linked_customers_job(spark, folder))


LINKED_CUSTOMERS_DISTINCT_SQL = f"SELECT DISTINCT * FROM ({LINKED_CUSTOMERS_SQL}) l"


def link_duplicate_rows(links: DataFrame) -> DataFrame:
    """Rows of the link table delivered more than once, with the copy count."""
    return (links.groupBy(*LINK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def link_duplicate_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_duplicate_rows`."""
    return link_duplicate_rows(linked_customers_job(spark, folder))


LINK_DUPLICATE_ROWS_SQL = f"""
SELECT instance, underlying_customer_id, relationship_id, customer_id, manager_id, update_date,
       update_time, count(*) AS copies
FROM ({LINKED_CUSTOMERS_SQL}) l GROUP BY ALL HAVING count(*) >= 2"""


# ------------------------------------------------------------- source report

def link_source_names(links: DataFrame, legacy: DataFrame) -> DataFrame:
    """Source name of every link row: ``db.table`` or ``legacy.table``."""
    return (links.select(F.concat(F.col("source_db"), F.lit("."), F.col("source_table")).alias("source"))
            .unionByName(legacy.select(F.concat(F.lit("legacy."), F.col("source_table")).alias("source"))))


def link_source_report(links: DataFrame, legacy: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per listed source: read or skipped, and how many rows it delivered.

    ``manifest`` has one column ``source``.  A listed source with no rows is
    reported as skipped because it is missing.
    """
    counts = link_source_names(links, legacy).groupBy("source").agg(F.count(F.lit(1)).alias("row_count"))
    listed = distinct_values(manifest, "source")
    joined = listed.join(counts, "source", "left")
    read = F.col("row_count").isNotNull()
    return joined.select(
        "source",
        F.when(read, F.lit("read")).otherwise(F.lit("skipped")).alias("status"),
        F.when(read, F.lit(None).cast("string")).otherwise(F.lit("missing")).alias("reason"),
        F.col("row_count").cast("bigint").alias("row_count"))


# --------------------------------------------------------------- current link

def link_rank() -> list:
    """Most recent first: update date, time, arrival, manager; then source ascending."""
    return [F.col("update_date").desc_nulls_last(), F.col("update_time").desc_nulls_last(),
            F.col("ingested_at").desc_nulls_last(), F.col("manager_id").desc_nulls_last(),
            F.col("source_db").asc_nulls_first(), F.col("source_table").asc_nulls_first()]

LINK_STATE_COLUMNS = (*LINK_KEY, "manager_id", "update_date", "update_time", "ingested_at",
                      "source_db", "source_table")


def link_rows_for_ranking(links: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Link rows with the instance renamed and only the columns ranking needs."""
    return recode_trimmed(links, "instance", cfg.instance_renames).select(*LINK_STATE_COLUMNS)


def link_current(links: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Most recently updated row per link key across all site tables."""
    ranked = latest_per_key(link_rows_for_ranking(links, cfg), LINK_KEY, link_rank())
    return ranked.select(*LINK_KEY, "manager_id", "update_date", "update_time")


def link_current_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_current`."""
    return link_current(table(spark, folder, CUSTOMER_LINK))


LINK_CURRENT_SQL = """
SELECT instance, underlying_customer_id, relationship_id, customer_id, manager_id, update_date, update_time
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY instance, underlying_customer_id, relationship_id, customer_id
      ORDER BY update_date DESC NULLS LAST, update_time DESC NULLS LAST, ingested_at DESC NULLS LAST,
               manager_id DESC NULLS LAST, source_db ASC NULLS FIRST, source_table ASC NULLS FIRST) AS rn
  FROM (SELECT CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance,
               underlying_customer_id, relationship_id, customer_id, manager_id, update_date,
               update_time, ingested_at, source_db, source_table FROM customer_link) l
) r WHERE rn = 1"""


# ------------------------------------------------------------------ legacy ids

def legacy_links_normalized(legacy: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Legacy link rows with text ids read as integers (NULL when not a number)."""
    return legacy.select(
        "source_table",
        recode_trimmed_expr("instance", cfg.instance_renames).alias("instance"),
        digits_value("underlying_customer_id").alias("underlying_customer_id"),
        digits_value("relationship_id").alias("relationship_id"),
        digits_value("customer_id").alias("customer_id"),
        digits_value("manager_id").try_cast("int").alias("manager_id"),
        "update_date", "update_time")


def legacy_links_normalized_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`legacy_links_normalized`."""
    return legacy_links_normalized(table(spark, folder, CUSTOMER_LINK_LEGACY))


def _digits_sql(c: str) -> str:
    t = f"regexp_replace(trim({c}, ' '), '\\.0$', '')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


LEGACY_LINKS_NORMALIZED_SQL = f"""
SELECT source_table,
       CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance,
       {_digits_sql('underlying_customer_id')} AS underlying_customer_id,
       {_digits_sql('relationship_id')} AS relationship_id,
       {_digits_sql('customer_id')} AS customer_id,
       CAST({_digits_sql('manager_id')} AS INTEGER) AS manager_id,
       update_date, update_time
FROM customer_link_legacy"""


def link_id_variants(legacy: DataFrame) -> DataFrame:
    """Customer ids spelled in several ways by the legacy tables, with the spellings."""
    spelled = (legacy.where(F.col("customer_id").isNotNull())
               .select(digits_value("customer_id").alias("value"), F.col("customer_id").alias("text"))
               .where(F.col("value").isNotNull())
               .distinct())
    return (spelled.groupBy("value")
            .agg(F.count(F.lit(1)).alias("variant_count"),
                 F.array_sort(F.collect_list("text")).alias("variants"))
            .where(F.col("variant_count") >= 2)
            .select(F.col("value").alias("customer_id"), "variant_count", "variants"))


def link_id_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_id_variants`."""
    return link_id_variants(table(spark, folder, CUSTOMER_LINK_LEGACY))


LINK_ID_VARIANTS_SQL = f"""
SELECT value AS customer_id, count(*) AS variant_count, list_sort(list(text)) AS variants
FROM (SELECT DISTINCT {_digits_sql('customer_id')} AS value, customer_id AS text
      FROM customer_link_legacy WHERE customer_id IS NOT NULL) t
WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""


# --------------------------------------------------------------------- counts

def customer_link_counts(links: DataFrame) -> DataFrame:
    """Link rows, distinct underlying customers and relationships per customer."""
    return (links.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("link_rows"),
                 F.countDistinct("underlying_customer_id").alias("distinct_underlying"),
                 F.countDistinct("relationship_id").alias("distinct_relationships")))


def customer_link_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`customer_link_counts`."""
    return customer_link_counts(table(spark, folder, CUSTOMER_LINK))


CUSTOMER_LINK_COUNTS_SQL = """
SELECT customer_id, count(*) AS link_rows, count(DISTINCT underlying_customer_id) AS distinct_underlying,
       count(DISTINCT relationship_id) AS distinct_relationships
FROM customer_link WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def _fanout(links: DataFrame) -> DataFrame:
    return (links.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.countDistinct("underlying_customer_id").alias("distinct_underlying")))


def top_linked_customers(links: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most distinct underlying customers.

    A sort with a limit runs as a per-partition top-n merged once, so
    only ``n`` rows per partition ever move.
    """
    order = [F.col("distinct_underlying").desc(), F.col("customer_id").asc()]
    top = sort_rows(_fanout(links), order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "distinct_underlying")


def top_linked_customers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`top_linked_customers`."""
    return top_linked_customers(table(spark, folder, CUSTOMER_LINK))


TOP_LINKED_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY distinct_underlying DESC, customer_id ASC) AS INTEGER) AS rank,
       customer_id, distinct_underlying
FROM (SELECT customer_id, count(DISTINCT underlying_customer_id) AS distinct_underlying
      FROM customer_link WHERE customer_id IS NOT NULL GROUP BY customer_id) t
ORDER BY distinct_underlying DESC, customer_id ASC LIMIT 20"""


def manager_portfolio(links: DataFrame) -> DataFrame:
    """Link rows, distinct customers and distinct underlying customers per manager."""
    return (links.where(F.col("manager_id").isNotNull())
            .groupBy("manager_id")
            .agg(F.count(F.lit(1)).alias("link_rows"),
                 F.countDistinct("customer_id").alias("distinct_customers"),
                 F.countDistinct("underlying_customer_id").alias("distinct_underlying")))


def manager_portfolio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`manager_portfolio`."""
    return manager_portfolio(table(spark, folder, CUSTOMER_LINK))


MANAGER_PORTFOLIO_SQL = """
SELECT manager_id, count(*) AS link_rows, count(DISTINCT customer_id) AS distinct_customers,
       count(DISTINCT underlying_customer_id) AS distinct_underlying
FROM customer_link WHERE manager_id IS NOT NULL GROUP BY manager_id"""


def link_orphans(links: DataFrame, party: DataFrame) -> DataFrame:
    """Link customers with no party application under any spelling of their id."""
    link_customers = (links.where(F.col("customer_id").isNotNull())
                      .groupBy("customer_id").agg(F.count(F.lit(1)).alias("link_rows")))
    party_ids = (party.select(digits_value("customer_id", strip_decimal_zero=False).alias("customer_id"))
                 .where(F.col("customer_id").isNotNull()).distinct())
    return link_customers.join(party_ids, "customer_id", "left_anti")


def link_orphans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_orphans`."""
    return link_orphans(table(spark, folder, CUSTOMER_LINK), table(spark, folder, PARTY_APPLICATION))


LINK_ORPHANS_SQL = """
SELECT customer_id, count(*) AS link_rows FROM customer_link
WHERE customer_id IS NOT NULL AND customer_id NOT IN (
  SELECT TRY_CAST(trim(customer_id, ' ') AS HUGEINT) FROM party_application
  WHERE regexp_full_match(trim(customer_id, ' '), '[0-9]+'))
GROUP BY customer_id"""


def link_source_freshness(links: DataFrame) -> DataFrame:
    """Volume, newest update and arrival, and undated rows per link site table."""
    return links.groupBy("source_db", "source_table").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.max("update_date").alias("last_update_date"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.when(F.col("update_date").isNull(), F.lit(1))).alias("null_update_dates"))


def link_source_freshness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_source_freshness`."""
    return link_source_freshness(table(spark, folder, CUSTOMER_LINK))


LINK_SOURCE_FRESHNESS_SQL = """
SELECT source_db, source_table, count(*) AS row_count, max(update_date) AS last_update_date,
       max(ingested_at) AS last_ingested_at, count(*) FILTER (WHERE update_date IS NULL) AS null_update_dates
FROM customer_link GROUP BY source_db, source_table"""


def link_late_arrivals(links: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per site table: rows that arrived more than a week after their update date."""
    delay = F.datediff(utc_date("ingested_at"), F.col("update_date"))
    return (links.withColumn("_delay", delay)
            .groupBy("source_db", "source_table")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("_delay") > late_after_days, F.lit(1))).alias("late_rows"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


def link_late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_late_arrivals`."""
    return link_late_arrivals(table(spark, folder, CUSTOMER_LINK))


LINK_LATE_ARRIVALS_SQL = """
SELECT source_db, source_table, count(*) AS row_count,
       count(*) FILTER (WHERE d > 7) AS late_rows, CAST(max(d) AS INTEGER) AS max_delay_days
FROM (SELECT source_db, source_table,
             CAST(timezone('UTC', ingested_at) AS DATE) - update_date AS d FROM customer_link) t
GROUP BY source_db, source_table"""


def approx_distinct_customers_by_instance(links: DataFrame, cfg: Consolidation = DEFAULTS,
                                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers and underlying customers per (renamed) instance."""
    return (recode_trimmed(links, "instance", cfg.instance_renames)
            .groupBy("instance")
            .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                 F.approx_count_distinct("underlying_customer_id", rsd).alias("approx_underlying")))


def approx_distinct_customers_by_instance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`approx_distinct_customers_by_instance`."""
    return approx_distinct_customers_by_instance(table(spark, folder, CUSTOMER_LINK))


def approx_link_fanout_quantiles(links: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of customer fan-out."""
    q = F.percentile_approx("distinct_underlying", [0.5, 0.9, 0.99], accuracy)
    return _fanout(links).agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("q50"), F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"))


def approx_link_fanout_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`approx_link_fanout_quantiles`."""
    return approx_link_fanout_quantiles(table(spark, folder, CUSTOMER_LINK))


def instance_code_profile(party: DataFrame, links: DataFrame, legacy: DataFrame,
                          cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Every raw instance code per source table, its rows and canonical code."""
    tagged = (party.select(F.lit("party_application").alias("table_name"), "instance")
              .unionByName(links.select(F.lit("customer_link").alias("table_name"), "instance"))
              .unionByName(legacy.select(F.lit("customer_link_legacy").alias("table_name"), "instance")))
    return (tagged.groupBy("table_name", "instance").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("canonical", canonical_instance("instance", cfg.instance_renames)))


def instance_code_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`instance_code_profile`."""
    return instance_code_profile(table(spark, folder, PARTY_APPLICATION), table(spark, folder, CUSTOMER_LINK),
                                 table(spark, folder, CUSTOMER_LINK_LEGACY))


INSTANCE_CODE_PROFILE_SQL = """
SELECT table_name, instance, count(*) AS row_count,
       CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE trim(instance, ' ') END AS canonical
FROM (SELECT 'party_application' AS table_name, instance FROM party_application
      UNION ALL SELECT 'customer_link', instance FROM customer_link
      UNION ALL SELECT 'customer_link_legacy', instance FROM customer_link_legacy) t
GROUP BY table_name, instance"""


# ------------------------------------------------------------- portfolio report

def link_portfolio_subtotals(links: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Links and distinct customers by instance, by relationship manager, by both and in total.

    ``level`` names what a row is grouped by.  It tells a subtotal, whose other
    columns are NULL, from a group of links without an instance or manager.
    Links are counted per customer before the groups are formed, so a customer
    with a large share of them is one row in each.  Every level starts from
    these counts by itself: a task then holds the customers of one level, not
    of all four at once.
    """
    links = links.select(recode_trimmed_expr("instance", cfg.instance_renames).alias("instance"), "manager_id", "customer_id")
    per_customer = materialize(links.groupBy("instance", "manager_id", "customer_id")
                               .agg(F.count(F.lit(1)).alias("links")), "portfolio")

    def subtotals(level: str, *keys: str) -> DataFrame:
        customers = per_customer
        if len(keys) < 2:
            customers = per_customer.groupBy(*keys, "customer_id").agg(F.sum("links").alias("links"))
        columns = [F.col(c) if c in keys else F.lit(None).cast(per_customer.schema[c].dataType).alias(c)
                   for c in ("instance", "manager_id")]
        return (customers.groupBy(*keys)
                .agg(F.coalesce(F.sum("links"), F.lit(0)).alias("link_rows"), F.count("customer_id").alias("distinct_customers"))
                .select(F.lit(level).alias("level"), *columns, "link_rows", "distinct_customers"))

    return (subtotals("instance_manager", "instance", "manager_id").union(subtotals("instance", "instance"))
            .union(subtotals("manager", "manager_id")).union(subtotals("total")))


def link_portfolio_subtotals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_portfolio_subtotals`."""
    return link_portfolio_subtotals(table(spark, folder, CUSTOMER_LINK))


LINK_PORTFOLIO_SUBTOTALS_SQL = """
WITH l AS (SELECT CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance, manager_id, customer_id
           FROM customer_link)
SELECT 'total' AS level, NULL AS instance, NULL AS manager_id, count(*) AS link_rows, count(DISTINCT customer_id) AS distinct_customers FROM l
UNION ALL SELECT 'instance', instance, NULL, count(*), count(DISTINCT customer_id) FROM l GROUP BY instance
UNION ALL SELECT 'manager', NULL, manager_id, count(*), count(DISTINCT customer_id) FROM l GROUP BY manager_id
UNION ALL SELECT 'instance_manager', instance, manager_id, count(*), count(DISTINCT customer_id) FROM l GROUP BY instance, manager_id"""


# ------------------------------------------------------------- next delivery

SITE_TABLE = ("source_db", "source_table")


def link_table_changes(links: DataFrame, delivery: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Published links that a delivery of whole site tables adds or removes, with the number of copies.

    A delivered site table replaces all that was published of it; the others
    stay and cancel out.  Every old row of a replaced table counts -1 and every
    delivered row +1, so copies are compared, not just links, and a link that
    moves to another site table is no change.
    """
    replaced = links.join(delivery.select(*SITE_TABLE).distinct(), list(SITE_TABLE), "left_semi")

    def published(rows: DataFrame, copies: int) -> DataFrame:
        as_text = project_cast(rows, [(c, "string") if c in LINK_ID_COLUMNS else c for c in LINK_COLUMNS])
        return linked_customers_from([as_text], cfg).withColumn("copies", F.lit(copies))
    change = F.col("copies")
    return (published(replaced, -1).unionByName(published(delivery, 1)).groupBy(*LINK_COLUMNS).agg(F.sum("copies").alias("copies"))
            .where(change != 0)
            .select(*LINK_COLUMNS, F.when(change > 0, "added").otherwise("removed").alias("change"), F.abs(change).alias("copies")))


def link_table_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_table_changes`."""
    return link_table_changes(table(spark, folder, CUSTOMER_LINK), table(spark, folder, CUSTOMER_LINK_DELIVERY))


_PUBLISHED_SQL = """
SELECT CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance,
       CAST(underlying_customer_id AS VARCHAR) AS underlying_customer_id, CAST(relationship_id AS VARCHAR) AS relationship_id,
       CAST(customer_id AS VARCHAR) AS customer_id, CAST(manager_id AS VARCHAR) AS manager_id, update_date, update_time"""

LINK_TABLE_CHANGES_SQL = f"""
WITH before AS ({_PUBLISHED_SQL}, count(*) AS n FROM customer_link GROUP BY ALL),
after AS ({_PUBLISHED_SQL}, count(*) AS n FROM (
            SELECT {', '.join(SITE_TABLE + LINK_COLUMNS)} FROM customer_link
            WHERE (source_db, source_table) NOT IN (SELECT source_db, source_table FROM customer_link_delivery)
            UNION ALL SELECT {', '.join(SITE_TABLE + LINK_COLUMNS)} FROM customer_link_delivery) t GROUP BY ALL),
d AS (SELECT {', '.join(LINK_COLUMNS)}, sum(n) AS n
      FROM (SELECT * FROM after UNION ALL SELECT * REPLACE (-n AS n) FROM before) u GROUP BY ALL)
SELECT {', '.join(LINK_COLUMNS)}, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, CAST(abs(n) AS BIGINT) AS copies
FROM d WHERE n <> 0"""
