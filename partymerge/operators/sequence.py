"""Row lags within ordered groups of any size.

``lag`` over ``Window.partitionBy(group)`` moves a whole group into one task,
so one customer holding a third of the rows would stall the job.  Here every
group is cut into pieces by the value it is sorted by first (a month, a date).
Lags are computed inside each piece; the first rows of a piece take their
missing neighbours from the last rows of the pieces before it, which travel
through a small table with at most ``max(offsets)`` values per piece.

Ordering note: the lag of ``n`` is the value ``n`` rows *earlier* in the
order.  With a descending month order, earlier rows are later months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partymerge.functions.text import is_blank


def lag_columns(
    df: DataFrame,
    column: str,
    order: Sequence[Column],
    piece: str,
    offsets: Sequence[int] = (1, 2, 3),
    by: Sequence[str] = (),
    prefix: str | None = None,
) -> DataFrame:
    """Add ``{prefix}{n}`` = value of ``column`` ``n`` rows earlier within ``by``.

    NULL where no such row exists.  ``order`` holds sort expressions and should
    be total within a group for a deterministic result; the first one must sort
    by the column ``piece``.  ``by=()`` treats all rows as one group.
    """
    prefix = prefix or f"{column}_lag"
    k = max(offsets)
    # Structs with equal NULL fields are equal, so NULL keys behave like any other.  The group's columns travel only
    # in there: rows stay narrow, and both uses of them below need the same columns, so they are shuffled once.
    rows = df.select(F.struct(F.col(piece).alias("at"), *by).alias("_piece"), *[c for c in df.columns if c not in by])
    inside = Window.partitionBy("_piece").orderBy(*order)
    rows = rows.select("*", F.row_number().over(inside).alias("_pos"),
                       F.lead(F.lit(1), k).over(inside).isNull().alias("_last"),
                       *[F.lag(column, i).over(inside).alias(f"_lag{i}") for i in range(1, k + 1)])
    # The last rows of each piece, nearest first, as structs so a NULL value is told apart from a missing row.
    last = F.sort_array(F.collect_list(F.struct("_pos", F.col(column).alias("value"))), asc=False)
    tails = (rows.where("_last").groupBy("_piece").agg(last.alias("_tail"))
             .select(*[F.col("_piece")[c].alias(c) for c in by], F.col("_piece.at").alias(piece),
                     F.transform("_tail", lambda row: F.struct(row["value"].alias("value"))).alias("_tail")))
    pieces = Window.partitionBy(*by).orderBy(order[0])
    none = F.slice("_tail", 1, 0)
    before = F.concat(*[F.coalesce(F.lag("_tail", i).over(pieces), none) for i in range(1, k + 1)])
    carried = tails.select(F.struct(F.col(piece).alias("at"), *by).alias("_piece"), F.slice(before, 1, k).alias("_before"))

    def lagged(n: int) -> Column:
        return F.when(F.col("_pos") > n, F.col(f"_lag{n}")).otherwise(F.get("_before", F.lit(n) - F.col("_pos"))["value"])

    return (rows.join(carried, "_piece", "left")
            .select(*[F.col("_piece")[c].alias(c) if c in by else c for c in df.columns],
                    *[lagged(n).alias(f"{prefix}{n}") for n in offsets]))


def next_available(
    df: DataFrame,
    column: str,
    order: Sequence[Column],
    piece: str,
    out: str,
    limit: int = 3,
    by: Sequence[str] = (),
    count: str | None = None,
) -> DataFrame:
    """Add ``out``: nearest non-blank value among the ``limit`` preceding rows.

    The row's own value is never used; NULL when none of them qualifies.

    With ``count``, a row with a blank value may stand for a run of such rows:
    the column of that name says how many.  The rows come back one by one, with
    their place in the run, from 0, in ``count``.
    """
    prefix = f"__na_{column}_"
    lags = [F.col(f"{prefix}{i}") for i in range(1, limit + 1)]
    if count is None:
        lagged = lag_columns(df, column, order, piece, range(1, limit + 1), by, prefix)
        return (lagged.withColumn(out, F.coalesce(*[F.when(~is_blank(lag), lag) for lag in lags]))
                      .drop(*[f"{prefix}{i}" for i in range(1, limit + 1)]))
    run = f"__run_{column}"
    runs = df.select(*[c for c in df.columns if c not in (column, count)],
                     F.struct(F.col(column).alias("value"), F.col(count).alias("count")).alias(run))
    lagged = lag_columns(runs, run, order, piece, range(1, limit + 1), by, prefix)
    picks, away = [], F.lit(1)
    for lag in lags:
        picks.append(F.when(~is_blank(lag["value"]), F.struct(lag["value"].alias("value"), away.alias("away"))))
        away = away + lag["count"]
    own = {column: F.col(run)["value"], count: F.explode(F.sequence(F.lit(0), F.col(run)["count"] - 1))}
    found = F.col("__found")
    return (lagged.withColumn("__found", F.coalesce(*picks))
            .select("__found", *[own[c].alias(c) if c in own else c for c in df.columns])
            .select(*df.columns, F.when(found["away"] + F.col(count) <= limit, found["value"]).alias(out)))


def bounded_backfill(
    df: DataFrame,
    column: str,
    order: Sequence[Column],
    piece: str,
    limit: int = 3,
    by: Sequence[str] = (),
    next_col: str | None = None,
) -> DataFrame:
    """Replace a blank value with the nearest non-blank one at most ``limit`` rows earlier.

    Only original values fill, so a filled value never fills another row;
    non-blank values never change and a blank with no donor stays as it was.
    With ``next_col`` the donor column is kept under that name.
    """
    nxt = next_col or f"__next_{column}"
    filled = next_available(df, column, order, piece, nxt, limit, by)
    filled = filled.withColumn(
        column, F.when(is_blank(F.col(column)) & F.col(nxt).isNotNull(), F.col(nxt)).otherwise(F.col(column)))
    return filled if next_col else filled.drop(nxt)
