"""The small operators, each on a few rows the test builds (odd values included).

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from partymerge.functions.regions import RegionRule
from partymerge.functions.text import digits_value, is_blank, normalized_name
from partymerge.functions.dates import month_end, utc_date
from partymerge.operators import (
    add_month_end, classify_with_fallback, coalesce_keys, distinct_rows, distinct_values, filter_contains,
    filter_not_blank, filter_not_equal, filter_prefix, left_join_trimmed, month_spine, period_from_suffix,
    project_cast, project_rename_drop, recode_exact, recode_trimmed, sort_rows, typed_null_columns,
    union_by_name, with_position, zero_pad)
from partymerge.operators.combine import union_all
from partymerge.sources import inline_months, temp_view_sql


def test_blank_and_digits(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("\t",), (" 0042 ",), ("42.0",), ("4 2",), ("x1",),
                                ("00000000000000000000000000000000000000000007",), ("99999999999999999999",)], "v string")
    got = df.select("v", is_blank("v").alias("b"), digits_value("v").alias("n")).collect()
    assert [r["b"] for r in got] == [True, True, True, False, False, False, False, False, False, False]
    assert [r["n"] for r in got] == [None, None, None, None, 42, 42, None, None, 7, None]


def test_names_months_and_utc_dates(spark):
    df = spark.createDataFrame([("  Ärzte   GmbH  ", "2020", "02"), ("X", "2021", "13"), ("Y", "20x1", "01")],
                               "n string, y string, m string")
    got = df.select(normalized_name("n").alias("n"), month_end("y", "m").alias("e")).collect()
    assert [tuple(r) for r in got] == [("ärzte gmbh", dt.date(2020, 2, 29)), ("x", None), ("y", None)]
    ts = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)


def test_projections_and_placeholders(spark):
    df = spark.createDataFrame([(1, 2.0, "a", "x")], "i long, d double, s string, junk string")
    out = project_cast(df, [("i", "string"), ("d", "string"), "s"])
    assert out.collect()[0] == ("1", "2.0", "a") and out.columns == ["i", "d", "s"]
    out = project_rename_drop(df, keep=["i", "s", "junk"], rename={"s": "t"}, drop=["junk"])
    assert out.columns == ["i", "t"]
    out = typed_null_columns(out, {"e": "date", "n": "string"})
    assert [f.dataType.simpleString() for f in out.schema.fields][-2:] == ["date", "string"]
    assert out.first()["e"] is None


def test_filters(spark):
    df = spark.createDataFrame([("CORE_1",), ("CORExx",), ("core_1",), (" CORE",), (None,), ("a_b",), ("aXb",)], "v string")
    assert sorted(r[0] for r in filter_prefix(df, "v", "CORE").collect()) == ["CORE_1", "CORExx"]
    assert [r[0] for r in filter_contains(df, "v", "_b").collect()] == ["a_b"]
    assert None not in [r[0] for r in filter_not_equal(df, "v", "CORE_1").collect()]
    assert filter_not_blank(df, "v").count() == 6


def test_recodes_and_classification(spark):
    df = spark.createDataFrame([("OLD",), (" OLD ",), ("NEW",), (None,)], "c string")
    assert [r[0] for r in recode_exact(df, "c", {"OLD": "NEW"}).collect()] == ["NEW", " OLD ", "NEW", None]
    assert [r[0] for r in recode_trimmed(df, "c", {"OLD": "NEW"}).collect()] == ["NEW", "NEW", "NEW", None]
    sites = spark.createDataFrame([("A", "i1"), ("B ", "i2"), (None, "i3"), ("C", None)], "site string, inst string")
    rules = [RegionRule("R1", ("A", "C")), RegionRule("R2", ("B",))]
    got = [r["region"] for r in classify_with_fallback(sites, "site", rules, "inst", "region").collect()]
    assert got == ["R1", "i2", "i3", "R1"]


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([("y", 2, True)], "s string, id long, extra boolean")
    out = union_by_name([a, b, a])
    assert out.count() == 3 and set(out.columns) == {"id", "s", "extra"}
    assert union_by_name([]) is None
    assert union_all([a, a], ["s", "id"]).count() == 2


def test_calendar_and_trimmed_join(spark):
    names = spark.createDataFrame([("SNAP_202003",), ("SNAP_B_202003 ",), ("S",)], "name string")
    parsed = period_from_suffix(names, "name")
    assert [tuple(r) for r in parsed.select("yyyymm", "yyyy", "mm").collect()] == [
        ("202003", "2020", "03"), ("202003", "2020", "03"), ("S", "S", "")]
    assert [r[0] for r in inline_months(spark).collect()] == [f"{m:02d}" for m in range(1, 13)]
    spine = month_spine(parsed.where("yyyy = '2020'"), "yyyy")
    assert spine.count() == 12
    left = spine.withColumn("yyyy", F.concat(F.lit(" "), "yyyy"))
    joined = left_join_trimmed(left, parsed.select("name", "yyyy", "mm"), ["yyyy", "mm"])
    assert joined.count() == 13          # March matches two names, the other months none
    keyed = coalesce_keys(joined, {"k": ("r_mm", "mm")})
    assert keyed.where("k IS NULL").count() == 0
    ends = add_month_end(spine, "yyyy", "mm").where("mm = '02'").first()["month_end"]
    assert ends == dt.date(2020, 2, 29)
    assert zero_pad(spark.range(3, 4), "id", 2, "p").first()["p"] == "03"
    assert zero_pad(spark.range(123, 124), "id", 2, "p").first()["p"] == "12"


def test_distinct_sort_position_and_views(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "b"), (None, "c")], "a long, b string")
    assert distinct_values(df, "a").count() == 3
    assert distinct_rows(df).count() == 3
    ordered = sort_rows(df, [F.col("a").asc_nulls_last(), F.col("b").desc_nulls_first()]).collect()
    assert [r["a"] for r in ordered] == [1, 1, 2, None]
    pos = with_position(spark.range(0, 500).withColumn("k", (F.col("id") * 7) % 500), [F.col("k").asc()])
    assert sorted((r["k"], r["position"]) for r in pos.collect()) == [(k, k + 1) for k in range(500)]
    out = temp_view_sql(spark, {"v_a": df}, "SELECT count(*) AS n FROM v_a WHERE b IS NULL")
    assert out.first()["n"] == 2


def test_window_bounds(spark):
    import pytest
    from partymerge.operators.filters import window_bounds
    w = spark.createDataFrame([(1, "201606", "201612"), (2, "201701", "201706"), (2, "201707", "201712")],
                              "part_no int, start_ym string, end_ym string")
    assert window_bounds(w, 1) == ("201606", "201612")
    assert window_bounds(w, 9, ("200709", "202512")) == ("200709", "202512")
    with pytest.raises(ValueError):
        window_bounds(w, 2)
    with pytest.raises(ValueError):
        window_bounds(w, 9)
