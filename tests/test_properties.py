"""Properties that must hold for any input (generated rows, made up for the test)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partymerge.operators import latest_per_key, month_spine, union_all
from partymerge.operators.sequence import bounded_backfill

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from(["A", "B", " A", "a"]))
rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10**6)),
                min_size=0, max_size=60)


@SETTINGS
@given(rows, st.integers(1, 6))
def test_newest_per_key_is_one_row_per_key(spark, data, parts):
    df = spark.createDataFrame(data, "k string, d int, s long").repartition(parts)
    out = latest_per_key(df, ["k"], [F.col("d").desc_nulls_last(), F.col("s").desc()]).collect()
    assert sorted((r["k"] is None, r["k"] or "") for r in out) == \
        sorted({(k is None, k or "") for k, _, _ in data})
    for r in out:
        same = [x for x in data if x[0] == r["k"]]
        best = max(same, key=lambda x: (x[1] is not None, x[1] if x[1] is not None else 0, x[2]))
        assert (r["d"], r["s"]) == (best[1], best[2])


@SETTINGS
@given(st.lists(rows, min_size=1, max_size=4))
def test_union_count_is_sum(spark, parts):
    frames = [spark.createDataFrame(p, "k string, d int, s long") for p in parts]
    assert union_all(frames, ["k", "d", "s"]).count() == sum(len(p) for p in parts)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["2019", "2020", "2023"])), max_size=40))
def test_spine_has_twelve_months_per_observed_year(spark, data):
    df = spark.createDataFrame(data, "c int, yyyy string")
    out = month_spine(df, "yyyy", by=["c"])
    assert out.count() == 12 * len(set(data))


values = st.sampled_from([None, "", "  ", "\t", "1", "D", "7"])


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 30), values), max_size=50))
def test_backfill_never_changes_usable_values_or_reaches_past_three(spark, data):
    indexed = [(i, c, o, v) for i, (c, o, v) in enumerate(data)]
    df = spark.createDataFrame(indexed, "id long, c int, o int, v string")
    order = [F.col("o").desc(), F.col("id").asc()]
    out = {r["id"]: r["v"] for r in bounded_backfill(df, "v", order, "o", 3, by=["c"]).collect()}
    for i, c, o, v in indexed:
        if v is not None and v.strip(" ") != "":
            assert out[i] == v
        elif out[i] != v:
            earlier = sorted((x for x in indexed if x[1] == c and (-x[2], x[0]) < (-o, i)),
                             key=lambda x: (-x[2], x[0]))[-3:]
            assert out[i] in [x[3] for x in earlier]


def _digits_py(text):
    if text is None:
        return None
    t = text.strip(" ")
    if t.endswith(".0"):
        t = t[:-2]
    if not t or not all("0" <= ch <= "9" for ch in t):
        return None
    v = int(t)
    return v if v < 2**63 else None


id_texts = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.x\t\n-", max_size=12),
    st.integers(0, 2**64).map(str),
    st.integers(0, 10**6).map(lambda i: f"{i:014d}"),
    st.integers(0, 10**6).map(lambda i: f" {i}.0 "),
)


@SETTINGS
@given(st.lists(id_texts, min_size=1, max_size=40))
def test_digit_ids_parse_like_python(spark, texts):
    from partymerge.functions.text import digits_value
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(digits_value("t")).collect()] == [_digits_py(t) for t in texts]


months = st.builds(lambda y, m: f"{y:04d}{m:02d}", st.integers(1990, 2030), st.integers(1, 12))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(months, st.none(), st.just("20201")), st.one_of(months, st.none())),
                min_size=1, max_size=20))
def test_period_span_matches_month_arithmetic(spark, bounds):
    from partymerge.operators.calendar import period_span
    rows = [(i, s, e) for i, (s, e) in enumerate(bounds)]
    got = {r["part_no"]: r["num_months"] for r in
           period_span(spark.createDataFrame(rows, "part_no int, start_ym string, end_ym string")).collect()}
    for i, s, e in rows:
        if s is None or e is None or len(s) != 6 or len(e) != 6:
            assert got[i] is None
        else:
            assert got[i] == (int(e[:4]) - int(s[:4])) * 12 + int(e[4:]) - int(s[4:]) + 1


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(0, 3)),
                          st.sampled_from(["db_a", "db_b"]), st.sampled_from(["t1", "t2"])), max_size=40))
def test_newest_per_key_with_mixed_directions(spark, data):
    df = spark.createDataFrame(data, "k int, d int, db string, tb string").repartition(3)
    order = [F.col("d").desc_nulls_last(), F.col("db").asc(), F.col("tb").asc()]
    got = {r["k"]: (r["d"], r["db"], r["tb"]) for r in latest_per_key(df, ["k"], order).collect()}
    expected = {}
    for k, d, db, tb in data:
        rank = (0 if d is not None else 1, -(d or 0), db, tb)
        if k not in expected or rank < expected[k][0]:
            expected[k] = (rank, (d, db, tb))
    assert got == {k: v for k, (_, v) in expected.items()}
