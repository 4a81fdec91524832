"""Projections: fixed select lists, casts, renames and placeholder columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_cast(df: DataFrame, columns: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Select a fixed column list, casting the ``(name, type)`` entries.

    Used per source before a union, so that sources storing an id as a number
    in one table and as text in another agree on text.
    """
    out = []
    for c in columns:
        if isinstance(c, tuple):
            name, dtype = c
            out.append(F.col(name).cast(dtype).alias(name))
        else:
            out.append(F.col(c))
    return df.select(*out)


def project_rename_drop(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    rename: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Keep (in the given order), then rename, then drop columns."""
    if keep is not None:
        df = df.select(*keep)
    if rename:
        df = df.withColumnsRenamed(dict(rename))
    if drop:
        df = df.drop(*drop)
    return df


def typed_null_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Append always-NULL columns of the given types, in mapping order."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in types.items()})


def zero_pad(df: DataFrame, column: str, width: int, out: str | None = None) -> DataFrame:
    """Integer to zero-padded text of ``width`` characters; longer values are cut."""
    return df.withColumn(out or column, F.lpad(F.col(column).cast("string"), width, "0"))


def coalesce_keys(df: DataFrame, pairs: Mapping[str, tuple[Column | str, Column | str]]) -> DataFrame:
    """Add ``out = coalesce(a, b)`` for each ``out: (a, b)`` pair (keys after an outer join)."""
    def c(x: Column | str) -> Column:
        return F.col(x) if isinstance(x, str) else x
    return df.withColumns({out: F.coalesce(c(a), c(b)) for out, (a, b) in pairs.items()})
