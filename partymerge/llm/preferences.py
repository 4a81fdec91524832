"""Preference pairs for training: a shared prompt with a chosen and a rejected completion.

Two versions of a conversation usually share their first turns.  The longest
common prefix of turns is rendered once as the prompt; what follows is rendered
for each version in segments that say whether training should learn them.

Turns are gathered in runs of ``TURNS`` turn numbers.  An ordinary pair is one
run and gives one row; a longer one continues in further rows, so no row and
no task holds an unbounded conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that one output row covers.
TURNS = 256
LEARNED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|im_end|>\n"))


def _segments(turns: Column) -> Column:
    """Headers, which are never learned, and texts, which are if they are the assistant's."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("learn")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == LEARNED_ROLE, F.lit(False)).alias("learn")))))


def preference_pairs(chosen: DataFrame, rejected: DataFrame, turns: int = TURNS) -> DataFrame:
    """Prompt and masked completions of every pair of conversations.

    Both tables have ``conv_id``, ``turn``, ``role`` and ``text``; rows of one
    ``conv_id`` form a pair.  Returns ``conv_id``, ``part`` (0, more for
    turn numbers from ``turns`` on, -1 for null ones), ``prompt``, ``chosen`` and ``rejected``
    (segments with ``text`` and ``learn``).

    Turns are ordered by number, role and text, with a null number last; exact
    repeats of a turn count once.  A conversation without a partner has an
    empty prompt and an empty other side; equal versions are all prompt.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col("conv_id").cast("long"), F.struct(
            F.coalesce(F.col("turn").cast("long"), F.lit((1 << 62))).alias("turn"),
            F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")).alias("at"), F.lit(name).alias("side"))

    def of(name: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("side") == name, F.col("at")))).alias(name)

    runs = (side(chosen, "chosen").unionByName(side(rejected, "rejected"))
            .groupBy("conv_id", F.floor(F.col("at.turn") / turns).alias("part")).agg(of("chosen"), of("rejected")))
    equal = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    first = F.array_position(equal, False)
    runs = runs.withColumn("same", F.when(first > 0, first - 1).otherwise(F.size(equal)).cast("int"))
    differs = F.when((F.col("same") < F.size("chosen")) | (F.col("same") < F.size("rejected")), F.col("part"))
    split = F.min(differs).over(Window.partitionBy("conv_id"))
    shared = F.when(F.col("part") > F.col("split"), 0).otherwise(F.col("same"))
    rest = {name: F.slice(name, F.col("same") + 1, F.greatest(F.size(name) - F.col("same"), F.lit(0)))
            for name in ("chosen", "rejected")}
    return (runs.withColumn("split", split).withColumn("same", shared)
            .select("conv_id", F.when(F.col("part") >= (1 << 62) // turns, -1).otherwise(F.col("part")).alias("part"),
                    F.array_join(F.transform(F.slice("chosen", 1, F.col("same")),
                                             lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
                    *(_segments(turns_left).alias(name) for name, turns_left in rest.items())))
