"""Month-to-snapshot lookup from the load audit of history snapshot tables.

Each history snapshot table is named by its month.  For every month of each
year that has snapshots, the lookup names the snapshot to use: the month's
own, or else a later one at most three rows ahead in (year, month, name)
descending order, and it always reports the next snapshot.  Months after the
last snapshot stay empty, and filled names never fill further months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.operators.calendar import add_month_end, month_spine, period_from_suffix
from partymerge.operators.combine import left_join_trimmed
from partymerge.operators.dedupe import distinct_values
from partymerge.operators.projection import coalesce_keys
from partymerge.operators.filters import filter_contains, window_bounds
from partymerge.operators.sequence import next_available
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.tables import AUDIT_LOG, REPORTING_WINDOW, table

LOOKUP_COLUMNS = ("snapshot_name", "yyyy", "mm", "month_end", "next_snapshot")


def snapshot_names(audit: DataFrame, marker: str = DEFAULTS.snapshot_marker) -> DataFrame:
    """Distinct snapshot names with their year and month text.

    Names whose year part is not four digits are dropped, so junk suffixes
    never create calendar years.
    """
    names = distinct_values(filter_contains(audit, "detail_table", marker), "detail_table").toDF("name")
    return period_from_suffix(names, "name").where(F.col("yyyy").rlike(r"^[0-9]{4}\z")).select("name", "yyyy", "mm")


def lookup_rows(names: DataFrame, look_ahead: int = DEFAULTS.look_ahead) -> DataFrame:
    """Calendar months with their own name (``own_name``), fill and next snapshot."""
    calendar = month_spine(names, "yyyy")
    claimed = names.select(F.col("name").alias("own_name"), "yyyy", "mm")
    joined = left_join_trimmed(calendar, claimed, ["yyyy", "mm"], right_prefix="n_")
    rows = coalesce_keys(joined, {"yyyy": ("yyyy", "n_yyyy"), "mm": ("mm", "n_mm")}).select("own_name", "yyyy", "mm")
    order = [F.col("yyyy").desc(), F.col("mm").desc(), F.col("own_name").asc_nulls_first()]
    rows = next_available(rows, "own_name", order, "yyyy", "next_snapshot", look_ahead)
    rows = add_month_end(rows, "yyyy", "mm")
    return rows.withColumn("snapshot_name", F.coalesce("own_name", "next_snapshot"))


def snapshot_month_lookup(audit: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """The month-to-snapshot lookup over the audit log."""
    return lookup_rows(snapshot_names(audit, cfg.snapshot_marker), cfg.look_ahead).select(*LOOKUP_COLUMNS)


def snapshot_month_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-snapshot lookup; also registered as the session view ``snapshot_month_lookup``."""
    lookup = snapshot_month_lookup(table(spark, folder, AUDIT_LOG))
    lookup.createOrReplaceTempView("snapshot_month_lookup")
    return lookup


_NAMES_SQL = """
q AS (SELECT name, substr(yyyymm, 1, 4) AS yyyy, substr(yyyymm, 5, 2) AS mm
      FROM (SELECT name, right(trim(name, ' '), 6) AS yyyymm
            FROM (SELECT DISTINCT detail_table AS name FROM audit_log
                  WHERE contains(detail_table, 'CRD_HIST_SNAP_')) n) p
      WHERE regexp_full_match(substr(yyyymm, 1, 4), '[0-9]{4}'))"""

_LOOKUP_ROWS_SQL = f"""
WITH {_NAMES_SQL},
cal AS (SELECT y.yyyy, lpad(CAST(i AS VARCHAR), 2, '0') AS mm
        FROM (SELECT DISTINCT yyyy FROM q) y CROSS JOIN range(1, 13) t(i)),
r AS (SELECT q.name AS own_name, cal.yyyy, cal.mm FROM cal LEFT JOIN q ON q.yyyy = cal.yyyy AND q.mm = cal.mm),
l AS (SELECT *, coalesce(lag(own_name, 1) OVER w, lag(own_name, 2) OVER w, lag(own_name, 3) OVER w) AS next_snapshot
      FROM r WINDOW w AS (ORDER BY yyyy DESC, mm DESC, own_name ASC NULLS FIRST))
SELECT own_name, coalesce(own_name, next_snapshot) AS snapshot_name, yyyy, mm,
       last_day(make_date(CAST(yyyy AS INTEGER), CAST(mm AS INTEGER), 1)) AS month_end, next_snapshot
FROM l"""

SNAPSHOT_MONTH_LOOKUP_SQL = f"""
SELECT snapshot_name, yyyy, mm, month_end, next_snapshot FROM ({_LOOKUP_ROWS_SQL}) x"""


def snapshot_gaps(audit: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Calendar months without a snapshot of their own, and whether the lookup fills them."""
    rows = lookup_rows(snapshot_names(audit, cfg.snapshot_marker), cfg.look_ahead)
    return rows.where(F.col("own_name").isNull()).select(
        "yyyy", "mm",
        F.when(F.col("snapshot_name").isNotNull(), F.lit("filled")).otherwise(F.lit("missing")).alias("status"),
        F.col("snapshot_name").alias("filled_from"))


def snapshot_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`snapshot_gaps`."""
    return snapshot_gaps(table(spark, folder, AUDIT_LOG))


SNAPSHOT_GAPS_SQL = f"""
SELECT yyyy, mm, CASE WHEN snapshot_name IS NOT NULL THEN 'filled' ELSE 'missing' END AS status,
       snapshot_name AS filled_from
FROM ({_LOOKUP_ROWS_SQL}) x WHERE own_name IS NULL"""


def snapshot_month_conflicts(audit: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Months claimed by two or more snapshot names, with the names in code-point order."""
    names = snapshot_names(audit, cfg.snapshot_marker).where(
        F.col("mm").isin([f"{m:02d}" for m in range(1, 13)]))
    return (names.groupBy("yyyy", "mm")
            .agg(F.count(F.lit(1)).alias("name_count"), F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("name_count") >= 2))


def snapshot_month_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`snapshot_month_conflicts`."""
    return snapshot_month_conflicts(table(spark, folder, AUDIT_LOG))


SNAPSHOT_MONTH_CONFLICTS_SQL = f"""
WITH {_NAMES_SQL}
SELECT yyyy, mm, count(*) AS name_count, list_sort(list(name)) AS names
FROM q WHERE mm IN ('01','02','03','04','05','06','07','08','09','10','11','12')
GROUP BY yyyy, mm HAVING count(*) >= 2"""


def snapshot_load_summary(audit: DataFrame) -> DataFrame:
    """Loads, successful loads, first and last load, and latest good row count per table."""
    ok = F.upper(F.trim(F.col("load_status"))) == F.lit("SUCCESS")
    latest_ok = F.max(F.when(ok, F.struct("loaded_at", "audit_id", "row_count")))
    return (audit.where(F.col("detail_table").isNotNull())
            .groupBy("detail_table")
            .agg(F.count(F.lit(1)).alias("loads"),
                 F.count(F.when(ok, F.lit(1))).alias("successful_loads"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"),
                 latest_ok.getField("row_count").alias("last_success_row_count")))


def snapshot_load_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`snapshot_load_summary`."""
    return snapshot_load_summary(table(spark, folder, AUDIT_LOG))


SNAPSHOT_LOAD_SUMMARY_SQL = """
WITH s AS (SELECT *, upper(trim(load_status, ' ')) = 'SUCCESS' AS ok FROM audit_log WHERE detail_table IS NOT NULL),
g AS (SELECT detail_table, row_count,
             row_number() OVER (PARTITION BY detail_table ORDER BY loaded_at DESC, audit_id DESC) AS rn
      FROM s WHERE ok)
SELECT s.detail_table, count(*) AS loads, count(*) FILTER (WHERE ok) AS successful_loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       any_value(g.row_count) AS last_success_row_count
FROM s LEFT JOIN g ON g.detail_table = s.detail_table AND g.rn = 1
GROUP BY s.detail_table"""


def snapshot_lookup_for_period(audit: DataFrame, periods: DataFrame, part_no: int,
                               cfg: Consolidation = DEFAULTS) -> DataFrame:
    """The full lookup, restricted afterwards to the months of one reporting window."""
    lookup = snapshot_month_lookup(audit, cfg)
    start, end = window_bounds(periods, part_no)
    return lookup.where(F.concat(F.col("yyyy"), F.col("mm")).between(F.lit(start), F.lit(end)))


def snapshot_lookup_for_period_job(spark: SparkSession, folder: str, part_no: int = 12) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`snapshot_lookup_for_period`."""
    return snapshot_lookup_for_period(table(spark, folder, AUDIT_LOG), table(spark, folder, REPORTING_WINDOW),
                                      part_no)


SNAPSHOT_LOOKUP_FOR_PERIOD_SQL = f"""
SELECT x.* FROM ({SNAPSHOT_MONTH_LOOKUP_SQL}) x, reporting_window w
WHERE w.part_no = 12 AND x.yyyy || x.mm BETWEEN w.start_ym AND w.end_ym"""
