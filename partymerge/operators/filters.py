"""Row filters.  Each is a plain ``where`` so Catalyst merges and pushes it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partymerge.functions.text import not_blank


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose value holds ``text`` literally (no wildcards); NULL is dropped."""
    return df.where(F.col(column).contains(text))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose value starts with ``prefix`` exactly; NULL is dropped.

    Written as ``startswith`` rather than a substring comparison so the
    predicate reaches the Parquet scan.
    """
    return df.where(F.col(column).startswith(prefix))


def filter_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is not NULL, empty or only spaces (a tab is content)."""
    return df.where(not_blank(column))


def filter_not_equal(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose value differs from ``value``; NULL is dropped."""
    return df.where(F.col(column) != F.lit(value))


def window_bounds(periods: DataFrame, part_no: int, default: tuple[str, str] | None = None) -> tuple[str, str]:
    """``(start_ym, end_ym)`` of one reporting window, or ``default`` when it is not defined.

    Reads at most two rows of the small window table: the bounds become
    literals, so period filters reach the Parquet scan.
    """
    rows = (periods.where(F.col("part_no") == F.lit(part_no))
            .select("start_ym", "end_ym").limit(2).collect())
    if len(rows) > 1:
        raise ValueError(f"reporting window {part_no} is defined more than once")
    if not rows:
        if default is None:
            raise ValueError(f"reporting window {part_no} is not defined")
        return default
    return rows[0]["start_ym"], rows[0]["end_ym"]


def filter_period(
    df: DataFrame,
    period_col: Column | str,
    periods: DataFrame,
    part_no: int,
    default: tuple[str, str],
) -> DataFrame:
    """Rows whose ``YYYYMM`` text lies in one reporting window, ends included.

    The window is the ``periods`` row (``part_no``, ``start_ym``, ``end_ym``)
    with the given number; when there is none, ``default`` applies.  The
    comparison is on text, so malformed months fall outside and NULL is
    dropped.  The bounds are literals, so the filter is pushed to the scan.
    """
    pc = F.col(period_col) if isinstance(period_col, str) else period_col
    start, end = window_bounds(periods, part_no, default)
    return df.where(pc.between(F.lit(start), F.lit(end)))


def filter_date_in_months(df: DataFrame, date_col: str, start_ym: str | None, end_ym: str | None) -> DataFrame:
    """Rows whose date's ``YYYYMM`` lies between two ``YYYYMM`` texts, ends included.

    The text comparison decides; when both bounds are real months an
    equivalent date range is added, which Parquet can use to skip row groups.
    """
    ym = F.date_format(F.col(date_col), "yyyyMM")
    out = df.where(ym.between(F.lit(start_ym), F.lit(end_ym)))
    if _is_month(start_ym) and _is_month(end_ym):
        first = f"{start_ym[:4]}-{start_ym[4:]}-01"
        after = F.add_months(F.lit(f"{end_ym[:4]}-{end_ym[4:]}-01").cast("date"), 1)
        out = out.where((F.col(date_col) >= F.lit(first).cast("date")) & (F.col(date_col) < after))
    return out


def _is_month(ym: str | None) -> bool:
    return ym is not None and len(ym) == 6 and ym.isdigit() and 1 <= int(ym[4:]) <= 12 and int(ym[:4]) >= 1
