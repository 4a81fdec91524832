"""Unions and the trimmed-key outer join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """Sources disagree on the type of a column."""


def check_same_types(frames: Sequence[DataFrame]) -> None:
    """Raise :class:`SchemaMismatch` naming the first column whose type differs."""
    if not frames:
        return
    first = frames[0].schema
    for i, f in enumerate(frames[1:], start=1):
        other = f.schema
        for a, b in zip(first.fields, other.fields):
            if a.dataType != b.dataType:
                raise SchemaMismatch(
                    f"column {a.name!r}: source 0 has {a.dataType.simpleString()}, "
                    f"source {i} has {b.dataType.simpleString()} (as {b.name!r})")


def union_all(frames: Sequence[DataFrame], select: Sequence[Column | str]) -> DataFrame:
    """Apply one select list to every source and union them by position.

    Duplicates are kept.  Nothing is cast: sources must agree on every
    column's type, otherwise :class:`SchemaMismatch` names the column, so
    that Spark never coerces ids silently (which could merge two customers).
    """
    if not frames:
        raise ValueError("union_all needs at least one source")
    projected = [f.select(*select) for f in frames]
    check_same_types(projected)
    return reduce(DataFrame.union, projected)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame | None:
    """Union by column name, keeping duplicates and NULL-filling missing columns.

    Returns ``None`` when there is nothing to union.
    """
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def left_join_trimmed(left: DataFrame, right: DataFrame, keys: Sequence[str],
                      right_prefix: str = "r_") -> DataFrame:
    """Left outer join on keys compared after trimming spaces.

    Every left row is kept; several matches fan out; NULL keys never match.
    The right side's key columns come back renamed with ``right_prefix`` (so
    both sides' keys survive for :func:`partymerge.operators.coalesce_keys`),
    which also keeps the join unambiguous when both sides derive from the
    same source.  Trimmed keys stay equi-join keys, so Spark can hash or
    broadcast.
    """
    renamed = right.withColumnsRenamed({k: f"{right_prefix}{k}" for k in keys})
    cond = [F.trim(left[k]) == F.trim(renamed[f"{right_prefix}{k}"]) for k in keys]
    return left.join(renamed, cond, "left")


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows with a table of one row per ``key``, so that a hot key can be split over tasks.

    Adaptive execution splits a skewed join only if both sides are shuffled
    for it.  A ``per_key`` that comes from an aggregation is already laid out
    by the key and would not be shuffled again; the second join key, derived
    from the first, asks for a layout of its own.
    """
    part = F.pmod(F.xxhash64(key), F.lit(1 << 20))
    return rows.withColumn("_part", part).join(per_key.withColumn("_part", part), [key, "_part"], how).drop("_part")
