"""Reporting windows: their month spans and period filters over ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partymerge.operators.calendar import period_span
from partymerge.operators.filters import filter_period
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.tables import MONTHLY_RATING, REPORTING_WINDOW, table


def period_span_job(spark: SparkSession, folder: str) -> DataFrame:
    """First day of each window's start and end month, and its month count."""
    windows = table(spark, folder, REPORTING_WINDOW).select("part_no", "start_ym", "end_ym")
    return period_span(windows)


PERIOD_SPAN_SQL = """
SELECT part_no, start_ym, end_ym,
       CASE WHEN length(start_ym) = 6 AND length(end_ym) = 6
            THEN make_date(CAST(substr(start_ym, 1, 4) AS INTEGER), CAST(substr(start_ym, 5, 2) AS INTEGER), 1) END
         AS start_month,
       CASE WHEN length(start_ym) = 6 AND length(end_ym) = 6
            THEN make_date(CAST(substr(end_ym, 1, 4) AS INTEGER), CAST(substr(end_ym, 5, 2) AS INTEGER), 1) END
         AS end_month,
       CASE WHEN length(start_ym) = 6 AND length(end_ym) = 6
            THEN CAST((CAST(substr(end_ym, 1, 4) AS INTEGER) - CAST(substr(start_ym, 1, 4) AS INTEGER)) * 12
                      + (CAST(substr(end_ym, 5, 2) AS INTEGER) - CAST(substr(start_ym, 5, 2) AS INTEGER)) + 1
                      AS INTEGER) END AS num_months
FROM reporting_window"""


def period_filter(ratings: DataFrame, periods: DataFrame, part_no: int,
                  cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Ratings inside one reporting window (or the default window for an unknown number)."""
    return filter_period(ratings, "yyyymm", periods, part_no, cfg.default_window)


def period_filter_job(spark: SparkSession, folder: str, part_no: int = 1) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`period_filter`."""
    return period_filter(table(spark, folder, MONTHLY_RATING), table(spark, folder, REPORTING_WINDOW), part_no)


PERIOD_FILTER_SQL = """
SELECT r.* FROM monthly_rating r,
  (SELECT coalesce((SELECT start_ym FROM reporting_window WHERE part_no = 1), '200709') AS s,
          coalesce((SELECT end_ym FROM reporting_window WHERE part_no = 1), '202512') AS e) w
WHERE r.yyyymm BETWEEN w.s AND w.e"""
