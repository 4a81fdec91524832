"""Newest application per customer, and the reports built around it.

Credit applications arrive from twelve regional sources.  The consolidated
party table keeps, per (instance, customer id) as delivered, the application
with the newest approval date, classifies it into a region by booking site
and renames migrated instance codes *after* ranking, exactly as downstream
identifier matching expects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partymerge.functions.dates import first_of_month, yyyymm_of_date
from partymerge.functions.regions import classify_expr
from partymerge.functions.text import canonical_instance, digits_value, normalized_name, not_blank, recode_exact_expr
from partymerge.operators.combine import join_per_key, union_all
from partymerge.operators.dedupe import latest_per_key, with_position
from partymerge.operators.filters import filter_date_in_months, window_bounds
from partymerge.operators.projection import project_rename_drop, typed_null_columns
from partymerge.operators.recode import classify_with_fallback, recode_exact
from partymerge.operators.sequence import lag_columns
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.graph import LINK_GROUPS_SQL, link_groups
from partymerge.plans.links import customer_link_counts
from partymerge.plans.tables import CUSTOMER_LINK, PARTY_APPLICATION, REPORTING_WINDOW, table

# Columns every regional source provides, in order.
PARTY_SOURCE_COLUMNS = ("instance", "site_name", "global_id", "relationship_id", "customer_id",
                        "customer_name", "application_status", "approval_date", "serial_number")

# Columns of a ranked (not yet renamed) party record.
RANKED_COLUMNS = ("region", "instance", "site_name", "global_id", "relationship_id", "customer_id",
                  "customer_name", "approval_date_orig", "serial_number_orig")

PARTY_KEY = ("instance", "customer_id")

# Placeholders the published table carries for the downstream matching step.
PLACEHOLDERS = {"effective_from": "date", "effective_to": "date",
                "approval_date": "date", "serial_number": "string"}

# Newest first: approval date, then serial number, then every other column,
# all descending with NULLs last, so the winner is deterministic.
RANK_FIELDS = ("approval_date_orig", "serial_number_orig", "region", "instance", "site_name",
                "global_id", "relationship_id", "customer_id", "customer_name")


def rank_order() -> list[Column]:
    """Sort expressions ranking party records newest first."""
    return [F.col(c).desc_nulls_last() for c in RANK_FIELDS]


def region_select(cfg: Consolidation = DEFAULTS) -> list[Column | str]:
    """The one column list applied to every regional source."""
    return [classify_expr("site_name", cfg.region_rules, "instance").alias("region"),
            *PARTY_SOURCE_COLUMNS]


def union_sources(sources: Sequence[DataFrame], cfg: Consolidation = DEFAULTS) -> DataFrame:
    """All regional sources under one column list, with their region.

    Sources must agree on column types; a disagreement raises and names the
    column instead of letting Spark coerce ids.
    """
    return union_all(sources, region_select(cfg))


def as_ranked_rows(unioned: DataFrame) -> DataFrame:
    """Rename approval date and serial to their ``_orig`` names; drop status."""
    return project_rename_drop(
        unioned, keep=["region", *PARTY_SOURCE_COLUMNS], drop=["application_status"],
        rename={"approval_date": "approval_date_orig", "serial_number": "serial_number_orig"})


def rank_newest(rows: DataFrame) -> DataFrame:
    """Winner per raw (instance, customer_id); NULL key values form groups."""
    return latest_per_key(rows, PARTY_KEY, rank_order())


def finish(ranked: DataFrame, cfg: Consolidation = DEFAULTS, placeholders: bool = True) -> DataFrame:
    """Rename migrated instance codes (exact match) and append the placeholders."""
    out = recode_exact(ranked.select(*RANKED_COLUMNS), "instance", cfg.instance_renames)
    return typed_null_columns(out, PLACEHOLDERS) if placeholders else out


def party_latest(sources: Sequence[DataFrame], cfg: Consolidation = DEFAULTS) -> DataFrame:
    """The consolidated party table from the regional sources."""
    return finish(rank_newest(as_ranked_rows(union_sources(sources, cfg))), cfg)


def party_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Newest application per (instance, customer) over all regional sources."""
    return party_latest([table(spark, folder, PARTY_APPLICATION)])


_REGION_SQL = """CASE
    WHEN site_name IN ('Arvenland', 'Belmora', 'Castavia', 'Dorvik', 'Eskaria', 'Fenmoor',
                       'Galdria', 'Halvoria', 'Istrena', 'Jorvale', 'Kestria') THEN 'ZONE_W'
    WHEN site_name = 'Lunmark' THEN 'ZONE_E'
    WHEN site_name IN ('Morvane (Hub)', 'Morvane (Stand Alone)') THEN 'ZONE_N'
    ELSE instance END"""

RANKED_SQL = f"""
SELECT region, instance, site_name, global_id, relationship_id, customer_id, customer_name,
       approval_date_orig, serial_number_orig
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY instance, customer_id
      ORDER BY approval_date_orig DESC NULLS LAST, serial_number_orig DESC NULLS LAST,
               region DESC NULLS LAST, site_name DESC NULLS LAST, global_id DESC NULLS LAST,
               relationship_id DESC NULLS LAST, customer_name DESC NULLS LAST) AS rn
  FROM (SELECT {_REGION_SQL} AS region, instance, site_name, global_id, relationship_id,
               customer_id, customer_name, approval_date AS approval_date_orig,
               serial_number AS serial_number_orig
        FROM {{source}}) u
) r WHERE rn = 1"""

_FINISH_SQL = """
SELECT region, CASE WHEN instance = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance,
       site_name, global_id, relationship_id, customer_id, customer_name,
       approval_date_orig, serial_number_orig"""

PARTY_LATEST_SQL = f"""{_FINISH_SQL},
       CAST(NULL AS DATE) AS effective_from, CAST(NULL AS DATE) AS effective_to,
       CAST(NULL AS DATE) AS approval_date, CAST(NULL AS VARCHAR) AS serial_number
FROM ({RANKED_SQL.format(source="party_application")}) w"""


# ---------------------------------------------------------------- ordered export

def export_order() -> list[Column]:
    return [F.col("instance").asc_nulls_first(), F.col("customer_id").asc_nulls_first(),
            F.col("approval_date_orig").desc_nulls_last(), F.col("serial_number_orig").desc_nulls_last(),
            F.col("region").asc_nulls_first(), F.col("site_name").asc_nulls_first(),
            F.col("global_id").asc_nulls_first(), F.col("relationship_id").asc_nulls_first(),
            F.col("customer_name").asc_nulls_first()]


def party_latest_ordered(latest: DataFrame) -> DataFrame:
    """The party table numbered 1..n in report order, without a single-task sort."""
    rows = latest.select(*RANKED_COLUMNS)
    return with_position(rows, export_order()).select("position", *RANKED_COLUMNS)


def party_latest_ordered_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered export of the party table with a position column."""
    return party_latest_ordered(party_latest_job(spark, folder))


def write_ordered_export(ordered: DataFrame, path: str) -> None:
    """Write the export as Parquet, range-partitioned so files follow the order."""
    ordered.repartitionByRange("position").sortWithinPartitions("position") \
        .write.mode("errorifexists").parquet(path)


def export_party_latest_ordered(spark: SparkSession, folder: str, output: str) -> None:
    """Write the ordered export to ``output``, which must not exist."""
    write_ordered_export(party_latest_ordered_job(spark, folder), output)


PARTY_LATEST_ORDERED_SQL = f"""
SELECT row_number() OVER (ORDER BY instance ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         approval_date_orig DESC NULLS LAST, serial_number_orig DESC NULLS LAST,
         region ASC NULLS FIRST, site_name ASC NULLS FIRST, global_id ASC NULLS FIRST,
         relationship_id ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS position,
       region, instance, site_name, global_id, relationship_id, customer_id, customer_name,
       approval_date_orig, serial_number_orig
FROM ({PARTY_LATEST_SQL}) p"""


# ------------------------------------------------------------ per group-wide id

def party_latest_per_global_id(party: DataFrame) -> DataFrame:
    """One record per group-wide party id: its newest application anywhere."""
    rows = party.where(F.col("global_id").isNotNull()).select(
        "global_id", "instance", "customer_id", "customer_name", "approval_date", "serial_number")
    order = [F.col(c).desc_nulls_last() for c in
             ("approval_date", "serial_number", "instance", "customer_id", "customer_name")]
    return latest_per_key(rows, ["global_id"], order)


def party_latest_per_global_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_latest_per_global_id`."""
    return party_latest_per_global_id(table(spark, folder, PARTY_APPLICATION))


PARTY_LATEST_PER_GLOBAL_ID_SQL = """
SELECT global_id, instance, customer_id, customer_name, approval_date, serial_number FROM (
  SELECT *, row_number() OVER (PARTITION BY global_id ORDER BY approval_date DESC NULLS LAST,
      serial_number DESC NULLS LAST, instance DESC NULLS LAST, customer_id DESC NULLS LAST,
      customer_name DESC NULLS LAST) AS rn
  FROM party_application WHERE global_id IS NOT NULL) t
WHERE rn = 1"""


# ------------------------------------------------------------------- crosswalk

def global_id_crosswalk(party: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Every (canonical instance, customer id) each group-wide id is known under."""
    rows = party.where(F.col("global_id").isNotNull()).select(
        "global_id", canonical_instance("instance", cfg.instance_renames).alias("instance"),
        "customer_id", "approval_date")
    return rows.groupBy("global_id", "instance", "customer_id").agg(
        F.count(F.lit(1)).alias("application_count"),
        F.max("approval_date").alias("last_approval_date"))


def global_id_crosswalk_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`global_id_crosswalk`."""
    return global_id_crosswalk(table(spark, folder, PARTY_APPLICATION))


GLOBAL_ID_CROSSWALK_SQL = """
SELECT global_id, instance, customer_id, count(*) AS application_count,
       max(approval_date) AS last_approval_date
FROM (SELECT global_id,
             CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE trim(instance, ' ') END AS instance,
             customer_id, approval_date
      FROM party_application WHERE global_id IS NOT NULL) t
GROUP BY global_id, instance, customer_id"""


# ---------------------------------------------------------- versions of a key

def _versions(party: DataFrame) -> DataFrame:
    """Distinct approval dates per raw key, each with its greatest serial's row."""
    dated = party.where(F.col("approval_date").isNotNull())
    return latest_per_key(dated, ["instance", "customer_id", "approval_date"],
                          [F.col("serial_number").desc_nulls_last(),
                           F.col("customer_name").desc_nulls_last()])


def party_name_changes(party: DataFrame) -> DataFrame:
    """Name changes between consecutive versions (by approval date) of each customer."""
    versions = _versions(party).select(
        "instance", "customer_id", "approval_date",
        F.struct(F.col("customer_name").alias("name")).alias("_version"))
    lagged = lag_columns(versions, "_version", [F.col("approval_date").asc()], "approval_date", (1,),
                         by=["instance", "customer_id"], prefix="_prev")
    prev = F.col("_prev1")
    return (lagged.where(prev.isNotNull()
                         & ~prev.getField("name").eqNullSafe(F.col("_version").getField("name")))
                  .select("instance", "customer_id", "approval_date",
                          prev.getField("name").alias("previous_name"),
                          F.col("_version").getField("name").alias("customer_name")))


def party_name_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_name_changes`."""
    return party_name_changes(table(spark, folder, PARTY_APPLICATION))


_VERSIONS_SQL = """
SELECT instance, customer_id, approval_date, customer_name, serial_number FROM (
  SELECT *, row_number() OVER (PARTITION BY instance, customer_id, approval_date
                               ORDER BY serial_number DESC NULLS LAST, customer_name DESC NULLS LAST) AS rn
  FROM party_application WHERE approval_date IS NOT NULL) t WHERE rn = 1"""

PARTY_NAME_CHANGES_SQL = f"""
SELECT instance, customer_id, approval_date, previous_name, customer_name FROM (
  SELECT instance, customer_id, approval_date, customer_name,
         lag(customer_name) OVER (PARTITION BY instance, customer_id ORDER BY approval_date) AS previous_name,
         row_number() OVER (PARTITION BY instance, customer_id ORDER BY approval_date) AS k
  FROM ({_VERSIONS_SQL}) v) t
WHERE k > 1 AND previous_name IS DISTINCT FROM customer_name"""


def party_validity_intervals(party: DataFrame) -> DataFrame:
    """Each version's validity: from its approval date to the day before the next one."""
    versions = _versions(party).select("instance", "customer_id", "approval_date", "serial_number")
    lagged = lag_columns(versions, "approval_date", [F.col("approval_date").desc()], "approval_date", (1,),
                         by=["instance", "customer_id"], prefix="_next")
    return lagged.select(
        "instance", "customer_id", F.col("approval_date").alias("effective_from"),
        F.date_sub(F.col("_next1"), 1).alias("effective_to"), "serial_number")


def party_validity_intervals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_validity_intervals`."""
    return party_validity_intervals(table(spark, folder, PARTY_APPLICATION))


PARTY_VALIDITY_INTERVALS_SQL = f"""
SELECT instance, customer_id, approval_date AS effective_from,
       CAST(lead(approval_date) OVER (PARTITION BY instance, customer_id ORDER BY approval_date)
            - INTERVAL 1 DAY AS DATE) AS effective_to,
       serial_number
FROM ({_VERSIONS_SQL}) v"""


def party_latest_ties(party: DataFrame) -> DataFrame:
    """Keys whose newest approval date is carried by two or more serial numbers."""
    per_date = (party.where(F.col("approval_date").isNotNull())
                .groupBy("instance", "customer_id", "approval_date")
                .agg(F.countDistinct("serial_number").alias("serial_count")))
    newest = latest_per_key(per_date, ["instance", "customer_id"], [F.col("approval_date").desc()])
    return newest.where(F.col("serial_count") >= 2)


def party_latest_ties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_latest_ties`."""
    return party_latest_ties(table(spark, folder, PARTY_APPLICATION))


PARTY_LATEST_TIES_SQL = """
WITH d AS (
  SELECT instance, customer_id, approval_date, count(DISTINCT serial_number) AS serial_count
  FROM party_application WHERE approval_date IS NOT NULL
  GROUP BY instance, customer_id, approval_date),
n AS (SELECT *, row_number() OVER (PARTITION BY instance, customer_id ORDER BY approval_date DESC) AS rn FROM d)
SELECT instance, customer_id, approval_date, serial_count FROM n WHERE rn = 1 AND serial_count >= 2"""


# ------------------------------------------------------- reports on the table

def party_recode_collisions(latest: DataFrame) -> DataFrame:
    """Final keys that repeat because the instance rename happens after ranking."""
    return (latest.groupBy("instance", "customer_id").agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") >= 2))


def party_recode_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_recode_collisions`."""
    return party_recode_collisions(party_latest_job(spark, folder))


PARTY_RECODE_COLLISIONS_SQL = f"""
SELECT instance, customer_id, count(*) AS row_count FROM ({PARTY_LATEST_SQL}) p
GROUP BY instance, customer_id HAVING count(*) >= 2"""


def region_customer_counts(latest: DataFrame) -> DataFrame:
    """Records and distinct customers of the party table per region."""
    return latest.groupBy("region").agg(
        F.count(F.lit(1)).alias("party_rows"),
        F.countDistinct("customer_id").alias("distinct_customers"))


def region_customer_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`region_customer_counts`."""
    return region_customer_counts(party_latest_job(spark, folder))


REGION_CUSTOMER_COUNTS_SQL = f"""
SELECT region, count(*) AS party_rows, count(DISTINCT customer_id) AS distinct_customers
FROM ({PARTY_LATEST_SQL}) p GROUP BY region"""


def application_monthly_counts(party: DataFrame) -> DataFrame:
    """Applications and distinct serials per source and approval month."""
    return (party.withColumn("approval_month", first_of_month("approval_date"))
            .groupBy("source_name", "approval_month")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.countDistinct("serial_number").alias("distinct_serials")))


def application_monthly_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`application_monthly_counts`."""
    return application_monthly_counts(table(spark, folder, PARTY_APPLICATION))


APPLICATION_MONTHLY_COUNTS_SQL = """
SELECT source_name, CAST(date_trunc('month', approval_date) AS DATE) AS approval_month,
       count(*) AS applications, count(DISTINCT serial_number) AS distinct_serials
FROM party_application GROUP BY 1, 2"""


def approx_distinct_global_ids_by_region(party: DataFrame, cfg: Consolidation = DEFAULTS,
                                         rsd: float = 0.01) -> DataFrame:
    """Estimated distinct group-wide ids per region (HyperLogLog++, ~1% error)."""
    return (classify_with_fallback(party, "site_name", cfg.region_rules, "instance", "region")
            .groupBy("region")
            .agg(F.approx_count_distinct("global_id", rsd).alias("approx_parties")))


def approx_distinct_global_ids_by_region_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`approx_distinct_global_ids_by_region`."""
    return approx_distinct_global_ids_by_region(table(spark, folder, PARTY_APPLICATION))


def party_duplicate_copies(party: DataFrame) -> DataFrame:
    """Serial numbers delivered more than once, with their sources and statuses."""
    return (party.groupBy("serial_number")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("source_name").alias("source_count"),
                 F.countDistinct("application_status").alias("status_count"))
            .where(F.col("row_count") >= 2))


def party_duplicate_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_duplicate_copies`."""
    return party_duplicate_copies(table(spark, folder, PARTY_APPLICATION))


PARTY_DUPLICATE_COPIES_SQL = """
SELECT serial_number, count(*) AS row_count, count(DISTINCT source_name) AS source_count,
       count(DISTINCT application_status) AS status_count
FROM party_application GROUP BY serial_number HAVING count(*) >= 2"""


# ------------------------------------------------------------ reporting windows

def _windows(periods: DataFrame) -> DataFrame:
    return periods.select("part_no", "start_ym", "end_ym")


def party_latest_in_period(party: DataFrame, periods: DataFrame, part_no: int,
                           cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Party table over applications approved inside one reporting window."""
    start, end = window_bounds(periods, part_no)
    kept = filter_date_in_months(party, "approval_date", start, end)
    return finish(rank_newest(as_ranked_rows(union_sources([kept], cfg))), cfg, placeholders=False)


def party_latest_in_period_job(spark: SparkSession, folder: str, part_no: int = 9) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_latest_in_period`."""
    return party_latest_in_period(table(spark, folder, PARTY_APPLICATION),
                                  table(spark, folder, REPORTING_WINDOW), part_no)


PARTY_LATEST_IN_PERIOD_SQL = f"""{_FINISH_SQL}
FROM ({RANKED_SQL.format(source='''(SELECT p.* FROM party_application p, reporting_window w
      WHERE w.part_no = 9 AND strftime(p.approval_date, '%Y%m') BETWEEN w.start_ym AND w.end_ym)''')}) x"""


def party_latest_as_of_periods(party: DataFrame, periods: DataFrame,
                               cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Party table as known at the end of every reporting window.

    Rows are first reduced to the newest per (key, approval month), with the
    pre-shuffle top-1 limit.  A running maximum over each key's months (a
    window bounded by the calendar, so a busy customer cannot skew it) gives
    the winner as known after each month.  Windows are numbered by their end;
    each month's winner holds from the first window that ends in or after the
    month to the one before the key's next month, so the work is proportional
    to the output, never to windows times rows.
    """
    ranked_rows = as_ranked_rows(union_sources([party.where(F.col("approval_date").isNotNull())], cfg))
    ranked_rows = ranked_rows.withColumn("_ym", yyyymm_of_date("approval_date_orig"))
    per_month = latest_per_key(ranked_rows, [*PARTY_KEY, "_ym"], rank_order())
    # One row per reporting window, a dimension of a few dozen rows.
    numbered = _windows(periods).where(F.col("end_ym").isNotNull()).select(
        "part_no", F.col("end_ym").alias("_end"),
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("end_ym", "part_no")).alias("_window"))
    months = (party.select(yyyymm_of_date("approval_date").alias("_ym")).distinct()
              .join(numbered, F.col("_end") >= F.col("_ym"))
              .groupBy("_ym").agg(F.min("_window").alias("_first"), F.max("_window").alias("_last")))
    by_month = Window.partitionBy(*PARTY_KEY).orderBy("_ym")
    # Descending with NULLs last on every field is what ``max`` of a struct
    # gives, since NULL fields compare lowest.
    best = F.max(F.struct(*RANK_FIELDS)).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    # A month after every window has no first one, and none after it has.
    running = (per_month.join(months, "_ym", "left")
               .select("_first", "_last", F.lead("_first").over(by_month).alias("_next"), best.alias("_best"))
               .withColumn("_to", F.coalesce(F.col("_next") - 1, F.col("_last"))).where("_first <= _to"))
    expanded = (running.select("_best", F.explode(F.sequence("_first", "_to")).alias("_window"))
                .join(numbered, "_window"))
    winner = [F.col("_best").getField(c).alias(c) for c in RANKED_COLUMNS]
    return expanded.select("part_no", *winner).select(
        "part_no", "region", recode_exact_expr("instance", cfg.instance_renames).alias("instance"),
        *RANKED_COLUMNS[2:])


def party_latest_as_of_periods_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_latest_as_of_periods`."""
    return party_latest_as_of_periods(table(spark, folder, PARTY_APPLICATION),
                                      table(spark, folder, REPORTING_WINDOW))


PARTY_LATEST_AS_OF_PERIODS_SQL = f"""
SELECT part_no, region, CASE WHEN instance = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance,
       site_name, global_id, relationship_id, customer_id, customer_name, approval_date_orig, serial_number_orig
FROM (
  SELECT w.part_no, u.*, row_number() OVER (
      PARTITION BY w.part_no, u.instance, u.customer_id
      ORDER BY approval_date_orig DESC NULLS LAST, serial_number_orig DESC NULLS LAST,
               region DESC NULLS LAST, site_name DESC NULLS LAST, global_id DESC NULLS LAST,
               relationship_id DESC NULLS LAST, customer_name DESC NULLS LAST) AS rn
  FROM (SELECT {_REGION_SQL} AS region, instance, site_name, global_id, relationship_id,
               customer_id, customer_name, approval_date AS approval_date_orig,
               serial_number AS serial_number_orig
        FROM party_application WHERE approval_date IS NOT NULL) u
  JOIN reporting_window w ON strftime(u.approval_date_orig, '%Y%m') <= w.end_ym
) r WHERE rn = 1"""


# ---------------------------------------------------------------- link sizes

def _join_by_number(latest: DataFrame, per_customer: DataFrame, number: str) -> DataFrame:
    """Left join party records with rows of numeric customers, by the value of their id.

    An id without a numeric value matches nothing; it gets a hash in place of
    the number, so that such records spread over all tasks.
    """
    value = digits_value("customer_id", strip_decimal_zero=False)
    keyed = latest.select("instance", "customer_id", "serial_number_orig",
                          F.coalesce(value, F.xxhash64("instance", "customer_id", "serial_number_orig")).alias("_num"),
                          value.isNotNull().alias("_numeric"))
    return keyed.join(per_customer.withColumn("_is_number", F.lit(1) == F.lit(1)),
                      (F.col("_num") == F.col(number)) & (F.col("_numeric") == F.col("_is_number")), "left")


def party_link_enriched(latest: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Party records with the link rows and distinct underlying customers of their id.

    The party id matches a link customer when its digits (spaces trimmed)
    have the same decimal value; unmatched records get zeros.
    """
    counts = link_counts.select(F.col("customer_id").alias("_link_customer"), "link_rows",
                                "distinct_underlying")
    return _join_by_number(latest, counts, "_link_customer").select(
        "instance", "customer_id", "serial_number_orig",
        F.coalesce("link_rows", F.lit(0)).cast("bigint").alias("link_rows"),
        F.coalesce("distinct_underlying", F.lit(0)).cast("bigint").alias("distinct_underlying"))


def party_link_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_link_enriched`."""
    return party_link_enriched(party_latest_job(spark, folder),
                               customer_link_counts(table(spark, folder, CUSTOMER_LINK)))


PARTY_LINK_ENRICHED_SQL = f"""
WITH c AS (
  SELECT customer_id, count(*) AS link_rows, count(DISTINCT underlying_customer_id) AS distinct_underlying
  FROM customer_link WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT p.instance, p.customer_id, p.serial_number_orig,
       coalesce(c.link_rows, 0) AS link_rows, coalesce(c.distinct_underlying, 0) AS distinct_underlying
FROM ({PARTY_LATEST_SQL}) p
LEFT JOIN c ON c.customer_id = CASE WHEN regexp_full_match(trim(p.customer_id, ' '), '[0-9]+')
                                    THEN TRY_CAST(trim(p.customer_id, ' ') AS HUGEINT) END"""


# ------------------------------------------------------------- id spellings

def party_id_variants(party: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Customer ids that applications spell in several ways within one instance.

    Per canonical instance and numeric id value (spaces trimmed, leading
    zeros ignored), the distinct raw spellings when there are two or more:
    the keys that consolidation keeps apart but identifier matching must
    join.  Only distinct (instance, value, text) triples are shuffled.
    """
    spelled = (party.select(canonical_instance("instance", cfg.instance_renames).alias("instance"),
                            digits_value("customer_id", strip_decimal_zero=False).alias("value"),
                            F.col("customer_id").alias("text"))
               .where(F.col("value").isNotNull())
               .distinct())
    return (spelled.groupBy("instance", "value")
            .agg(F.count(F.lit(1)).alias("variant_count"), F.array_sort(F.collect_list("text")).alias("variants"))
            .where(F.col("variant_count") >= 2)
            .select("instance", F.col("value").alias("customer_id"), "variant_count", "variants"))


def party_id_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_id_variants`."""
    return party_id_variants(table(spark, folder, PARTY_APPLICATION))


PARTY_ID_VARIANTS_SQL = """
SELECT instance, value AS customer_id, count(*) AS variant_count, list_sort(list(text)) AS variants
FROM (SELECT DISTINCT
        CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE trim(instance, ' ') END AS instance,
        CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+')
             THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END AS value,
        customer_id AS text
      FROM party_application) t
WHERE value IS NOT NULL GROUP BY instance, value HAVING count(*) >= 2"""


# ------------------------------------------------------------- link groups

def party_link_groups(latest: DataFrame, groups: DataFrame) -> DataFrame:
    """Party records with the link group of their customer id and the group's size.

    ``groups`` holds ``member_id`` and ``group_id`` (see
    :func:`partymerge.plans.graph.link_groups`).  A record joins the group of
    the link customer with the same numeric id; records without one get a
    NULL group and size 0.
    """
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    members = groups.join(sizes, "group_id").select(F.col("member_id").alias("_member"), "group_id", "group_size")
    return _join_by_number(latest, members, "_member").select(
        "instance", "customer_id", "serial_number_orig", "group_id",
        F.coalesce("group_size", F.lit(0)).cast("bigint").alias("group_size"))


def party_link_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_link_groups`."""
    return party_link_groups(party_latest_job(spark, folder), link_groups(table(spark, folder, CUSTOMER_LINK)))



PARTY_LINK_GROUPS_SQL = f"""
WITH s AS (SELECT g.member_id, g.group_id, count(*) OVER (PARTITION BY g.group_id) AS group_size
           FROM ({LINK_GROUPS_SQL}) g)
SELECT p.instance, p.customer_id, p.serial_number_orig, s.group_id, coalesce(s.group_size, 0) AS group_size
FROM ({PARTY_LATEST_SQL}) p
LEFT JOIN s ON s.member_id = CASE WHEN regexp_full_match(trim(p.customer_id, ' '), '[0-9]+')
                                  THEN TRY_CAST(trim(p.customer_id, ' ') AS HUGEINT) END"""


# ------------------------------------------------------------- name groups

def party_name_groups(party: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Records whose normalised name is shared by two or more instances.

    Entries are distinct (canonical instance, trimmed customer id, normalised
    name) from rows whose instance, id and name are not blank; the name is
    lower-cased with spaces collapsed (case and extra spaces never matter,
    accents do).  Each entry of a name shared across instances is returned
    once with its group's entry and instance counts — the input identifier
    matching needs, in output linear in the entries rather than one row per
    pair.  The group counts are partial aggregations joined back on the
    name in a join that Spark can split when one name is very common.
    """
    usable = party.where(not_blank("instance") & not_blank("customer_id") & not_blank("customer_name"))
    entries = usable.select(
        normalized_name("customer_name").alias("name_norm"),
        canonical_instance("instance", cfg.instance_renames).alias("instance"),
        F.trim(F.col("customer_id")).alias("customer_id")).distinct()
    stats = (entries.groupBy("name_norm")
             .agg(F.count(F.lit(1)).alias("entry_count"), F.countDistinct("instance").alias("instance_count"))
             .where(F.col("instance_count") >= 2))
    return join_per_key(entries, stats, "name_norm").select(
        "name_norm", "instance", "customer_id", "entry_count", "instance_count")


def party_name_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_name_groups`."""
    return party_name_groups(table(spark, folder, PARTY_APPLICATION))


PARTY_NAME_GROUPS_SQL = """
WITH e AS (
  SELECT DISTINCT regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name_norm,
         CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE trim(instance, ' ') END AS instance,
         trim(customer_id, ' ') AS customer_id
  FROM party_application
  WHERE length(trim(coalesce(instance, ''), ' ')) > 0 AND length(trim(coalesce(customer_id, ''), ' ')) > 0
    AND length(trim(coalesce(customer_name, ''), ' ')) > 0),
s AS (SELECT name_norm, count(*) AS entry_count, count(DISTINCT instance) AS instance_count
      FROM e GROUP BY name_norm HAVING count(DISTINCT instance) >= 2)
SELECT e.name_norm, e.instance, e.customer_id, s.entry_count, s.instance_count
FROM e JOIN s ON s.name_norm = e.name_norm"""


# ------------------------------------------------------- unique-key variant

def party_current_view(sources: Sequence[DataFrame], cfg: Consolidation = DEFAULTS) -> DataFrame:
    """The party table with migrated instance codes renamed *before* ranking.

    Same columns, region rule and ranking as :func:`party_latest`, but old and
    new codes of one customer compete in one group, so (instance,
    customer_id) is unique — for consumers that need a key.  The region still
    comes from the row as delivered.
    """
    rows = recode_exact(as_ranked_rows(union_sources(sources, cfg)), "instance", cfg.instance_renames)
    return finish(rank_newest(rows), cfg)


def party_current_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_current_view`."""
    return party_current_view([table(spark, folder, PARTY_APPLICATION)])


PARTY_CURRENT_VIEW_SQL = f"""
SELECT region, instance, site_name, global_id, relationship_id, customer_id, customer_name,
       approval_date_orig, serial_number_orig,
       CAST(NULL AS DATE) AS effective_from, CAST(NULL AS DATE) AS effective_to,
       CAST(NULL AS DATE) AS approval_date, CAST(NULL AS VARCHAR) AS serial_number
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY instance, customer_id
      ORDER BY approval_date_orig DESC NULLS LAST, serial_number_orig DESC NULLS LAST,
               region DESC NULLS LAST, site_name DESC NULLS LAST, global_id DESC NULLS LAST,
               relationship_id DESC NULLS LAST, customer_name DESC NULLS LAST) AS rn
  FROM (SELECT {_REGION_SQL} AS region,
               CASE WHEN instance = 'CORE_KLX' THEN 'CORE_KL' ELSE instance END AS instance,
               site_name, global_id, relationship_id, customer_id, customer_name,
               approval_date AS approval_date_orig, serial_number AS serial_number_orig
        FROM party_application) u
) r WHERE rn = 1"""
