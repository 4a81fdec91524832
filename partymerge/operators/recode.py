"""Code mappings applied to a column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from partymerge.functions.regions import RegionRule, classify_expr
from partymerge.functions.text import recode_exact_expr, recode_trimmed_expr


def recode_exact(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace codes on exact match; other values and NULL pass through."""
    return df.withColumn(column, recode_exact_expr(column, mapping))


def recode_trimmed(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace codes matched after trimming spaces; unmatched values keep padding."""
    return df.withColumn(column, recode_trimmed_expr(column, mapping))


def classify_with_fallback(
    df: DataFrame, column: str, rules: Sequence[RegionRule], fallback: str, out: str
) -> DataFrame:
    """Add ``out``: the first rule whose value list holds ``column``, else ``fallback``'s value."""
    return df.withColumn(out, classify_expr(column, rules, fallback))
