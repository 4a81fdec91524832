"""Row lags, next-available and backfill against a brute-force computation.

All rows are made up for the test.

One group is much larger than the others, and many pieces hold fewer rows than
the lags reach back, so lags must cross several pieces.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from partymerge.operators.sequence import bounded_backfill, lag_columns, next_available


def _blank(v):
    return v is None or v.strip(" ") == ""


def _brute(rows, k):
    """rows: (id, grp, ord, val); order by ord desc, id asc within grp."""
    by_group = {}
    for r in rows:
        by_group.setdefault(r[1], []).append(r)
    out = {}
    for grp_rows in by_group.values():
        grp_rows.sort(key=lambda r: (-r[2], r[0]))
        for i, r in enumerate(grp_rows):
            lags = [grp_rows[i - n][3] if i - n >= 0 else None for n in range(1, k + 1)]
            nxt = next((v for v in lags if not _blank(v)), None)
            filled = nxt if _blank(r[3]) and nxt is not None else r[3]
            out[r[0]] = (lags, nxt, filled)
    return out


def _rows(seed, n=600):
    rnd = random.Random(seed)
    values = [None, "", "   ", "\t", "A", "B", "C", "7"]
    rows = []
    for i in range(n):
        grp = 1 if rnd.random() < 0.6 else rnd.randint(2, 12)   # group 1 dominates
        if rnd.random() < 0.05:
            grp = None                                           # NULL is a group too
        rows.append((i, grp, rnd.randint(0, 40), rnd.choice(values)))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_lags_cross_pieces(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "id long, grp long, ord long, val string").repartition(7)
    order = [F.col("ord").desc(), F.col("id").asc()]
    got = {r["id"]: [r["val_lag1"], r["val_lag2"], r["val_lag3"]]
           for r in lag_columns(df, "val", order, "ord", (1, 2, 3), by=["grp"]).collect()}
    exp = _brute(rows, 3)
    assert got == {i: v[0] for i, v in exp.items()}


def test_next_available_and_backfill(spark):
    rows = _rows(9)
    df = spark.createDataFrame(rows, "id long, grp long, ord long, val string")
    order = [F.col("ord").desc(), F.col("id").asc()]
    exp = _brute(rows, 3)
    nxt = {r["id"]: r["nxt"] for r in next_available(df, "val", order, "ord", "nxt", 3, by=["grp"]).collect()}
    assert nxt == {i: v[1] for i, v in exp.items()}
    filled = {r["id"]: r["val"] for r in bounded_backfill(df, "val", order, "ord", 3, by=["grp"]).collect()}
    assert filled == {i: v[2] for i, v in exp.items()}


def test_lags_without_groups(spark):
    rows = [(i, 0, i % 17, str(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, grp long, ord long, val string")
    got = {r["id"]: r["val_lag2"] for r in
           lag_columns(df, "val", [F.col("ord").desc(), F.col("id").asc()], "ord", (2,)).collect()}
    assert got == {i: v[0][1] for i, v in _brute(rows, 3).items()}


def _shuffled_row_sets(df):
    """Exchanges in the plan that runs, without those whose rows an earlier one already has."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return sum(line.lstrip(" :+-").startswith("Exchange") for line in plan.splitlines())


def test_rows_are_shuffled_once(spark):
    """Once by piece; the few last rows of each piece once more by group."""
    df = spark.createDataFrame(_rows(5), "id long, grp long, ord long, val string")
    assert _shuffled_row_sets(lag_columns(df, "val", [F.col("ord").desc(), F.col("id").asc()], "ord", by=["grp"])) == 2


@pytest.mark.parametrize("limit", [1, 3, 5])
def test_runs_of_blank_rows(spark, limit):
    """Runs give what their rows give one by one, also across pieces and next to single blank rows."""
    rnd = random.Random(limit)
    runs, rows = [], []
    for i, grp, ord_, val in _rows(limit):
        n = rnd.randint(1, 6) if _blank(val) else 1
        runs.append((i, grp, ord_, val, n))
        rows += [((i, k), grp, ord_, val) for k in range(n)]
    df = spark.createDataFrame(runs, "id long, grp long, ord long, val string, n int")
    order = [F.col("ord").desc(), F.col("id").asc()]
    got = next_available(df, "val", order, "ord", "nxt", limit, by=["grp"], count="n")
    assert got.columns == ["id", "grp", "ord", "val", "n", "nxt"]
    exp = _brute(rows, limit)
    found = got.collect()
    assert len(found) == len(rows)
    assert {((r.id, r.n), r.grp, r.ord, r.val): r.nxt for r in found} == {r: exp[r[0]][1] for r in rows}
