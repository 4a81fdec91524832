"""Periods named by a ``YYYYMM`` suffix, month calendars and window spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partymerge.functions.dates import month_end, month_start_from_yyyymm
from partymerge.sources.tables import inline_months


def period_from_suffix(df: DataFrame, column: str) -> DataFrame:
    """Add ``yyyymm`` (last six characters after trimming), ``yyyy`` and ``mm``.

    The parts are unvalidated text; callers decide what to do with junk.
    """
    t = F.trim(F.col(column))
    yyyymm = F.when(F.length(t) >= 6, F.substring(t, -6, 6)).otherwise(t)
    return (df.withColumn("yyyymm", yyyymm)
              .withColumn("yyyy", F.substring("yyyymm", 1, 4))
              .withColumn("mm", F.substring("yyyymm", 5, 2)))


def month_spine(df: DataFrame, year_col: str = "yyyy", by: Sequence[str] = ()) -> DataFrame:
    """Every month ``'01'``..``'12'`` of every observed year, per ``by`` group.

    Only years that occur are expanded; a year between two observed years
    with no rows of its own stays absent.  The distinct years are found with a
    partial aggregation and the twelve months are broadcast, so the only
    shuffle is that of the distinct (group, year) pairs.
    """
    years = df.select(*by, year_col).distinct()
    return years.crossJoin(F.broadcast(inline_months(df.sparkSession)))


def add_month_end(df: DataFrame, year_col: str, month_col: str, out: str = "month_end") -> DataFrame:
    """Add the last day of the month given by year and month text (NULL if invalid)."""
    return df.withColumn(out, month_end(year_col, month_col))


def period_span(df: DataFrame, start_col: str = "start_ym", end_col: str = "end_ym") -> DataFrame:
    """Add ``start_month``, ``end_month`` and the inclusive ``num_months`` of each window.

    All three are NULL unless both bounds have exactly six characters.  A
    reversed window gives zero or a negative count.
    """
    s, e = F.col(start_col), F.col(end_col)
    ok = (F.length(s) == 6) & (F.length(e) == 6)
    n = ((F.substring(e, 1, 4).try_cast("int") - F.substring(s, 1, 4).try_cast("int")) * 12
         + (F.substring(e, 5, 2).try_cast("int") - F.substring(s, 5, 2).try_cast("int")) + 1)
    return df.withColumns({
        "start_month": F.when(ok, month_start_from_yyyymm(s)),
        "end_month": F.when(ok, month_start_from_yyyymm(e)),
        "num_months": F.when(ok, n).cast("int"),
    })
