"""Facts that hold over time: the last one known at a date, unbroken runs, and periods of one state.

Time is a whole number here, such as a count of months.  All operators first
reduce the rows to one for each key and time, so a key has no more rows than
there are times, however many rows it came with; a window over a key's times
is then small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_known(facts: DataFrame, asked: DataFrame, by: Sequence[str], at: str, order: Sequence[str], reach: int) -> DataFrame:
    """For every key and time that ``asked`` names: the latest fact at that time or at most ``reach`` before it.

    Both inputs have the columns ``by`` and ``at``.  Of several facts at one
    time the one with the greatest ``order`` columns counts; these come first
    in the struct ``fact``, followed by the other columns of ``facts``.
    Returns one row per distinct key and time asked for that has such a fact.
    """
    fields = [*order, *(c for c in facts.columns if c not in (*by, at, *order))]
    known = facts.groupBy(*by, at).agg(F.max(F.struct(at, *fields)).alias("_fact")).withColumn("_asked", F.lit(False))
    wanted = asked.select(*by, at).distinct().withColumns({"_fact": F.lit(None).cast(known.schema["_fact"].dataType),
                                                           "_asked": F.lit(True)})
    times = known.unionByName(wanted).groupBy(*by, at).agg(F.max("_fact").alias("_fact"), F.max("_asked").alias("_asked"))
    before = Window.partitionBy(*by).orderBy(at).rangeBetween(-reach, 0)
    return (times.withColumn("fact", F.last("_fact", ignorenulls=True).over(before))
            .where(F.col("_asked") & F.col("fact").isNotNull()).select(*by, at, "fact"))


def unbroken_runs(df: DataFrame, by: Sequence[str], at: str) -> DataFrame:
    """Longest runs of consecutive times of each key: ``first``, ``last`` and their ``length``."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(at))
    return (df.select(*by, at).distinct().withColumn("_run", F.col(at) - place).groupBy(*by, "_run")
            .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("length")).drop("_run"))


def state_periods(states: DataFrame, by: Sequence[str], at: str, holds: Column) -> DataFrame:
    """Periods in which ``holds`` is true of a key's state: ``first``, and ``until``, when another state begins.

    ``states`` has one row per key and time; a state lasts until the key's
    next one.  ``until`` is NULL for a period that has not ended.
    """
    in_time = Window.partitionBy(*by).orderBy(at)
    changes = (states.withColumn("_holds", holds).withColumn("_before", F.lag("_holds").over(in_time))
               .where(F.col("_holds") != F.coalesce("_before", F.lit(False))))
    return (changes.withColumn("until", F.lead(at).over(in_time)).where("_holds")
            .select(*by, F.col(at).alias("first"), "until"))
