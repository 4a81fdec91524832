"""Hand-written cases for the rules that differ from what names suggest.

All codes, names and ids here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partymerge.operators.calendar import period_span
from partymerge.operators.combine import SchemaMismatch
from partymerge.operators.filters import filter_period
from partymerge.plans import links, party, sites, snapshots

D = dt.date


def _audit(spark, names):
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "audit_id long, detail_table string")


def test_snapshot_lookup_fills_from_later_months_only(spark):
    m = "CRD_HIST_SNAP_"
    names = [m + "202001", m + "202001", m + "202002", m + "202007", m + "A_202009", m + "B_202009",
             "crd_hist_snap_202004", None]
    got = {(r["mm"], r["snapshot_name"]): r for r in snapshots.snapshot_month_lookup(_audit(spark, names)).collect()}
    short = {(mm, (name or "").replace(m, "") or None, (r["next_snapshot"] or "").replace(m, "") or None)
             for (mm, name), r in got.items()}
    assert short == {
        ("01", "202001", "202002"), ("02", "202002", None), ("03", None, None),
        ("04", "202007", "202007"), ("05", "202007", "202007"), ("06", "202007", "202007"),
        ("07", "202007", "B_202009"), ("08", "B_202009", "B_202009"), ("09", "B_202009", "A_202009"),
        ("09", "A_202009", None), ("10", None, None), ("11", None, None), ("12", None, None)}
    feb = [r for (mm, _), r in got.items() if mm == "02"][0]
    assert feb["month_end"] == D(2020, 2, 29)


def test_snapshot_lookup_skips_absent_years_and_junk(spark):
    m = "CRD_HIST_SNAP_"
    names = [m + "202007", m + "202201", m + "NOTES", m + "2O2011"]
    rows = snapshots.snapshot_month_lookup(_audit(spark, names)).collect()
    assert {r["yyyy"] for r in rows} == {"2020", "2022"}
    late_2020 = {r["mm"]: r["snapshot_name"] for r in rows if r["yyyy"] == "2020"}
    assert late_2020["10"] == late_2020["11"] == late_2020["12"] == m + "202201"


def test_snapshot_lookup_empty_input(spark):
    out = snapshots.snapshot_month_lookup(_audit(spark, [None]).where("false"))
    assert out.columns == list(snapshots.LOOKUP_COLUMNS) and out.count() == 0


PARTY_SCHEMA = ("instance string, site_name string, global_id string, relationship_id string, "
                "customer_id string, customer_name string, application_status string, approval_date date, "
                "serial_number string")


def test_party_latest_rules(spark):
    rows = [
        ("INST_1", "Arvenland", "1", "s01", "F", D(2020, 1, 1)),
        ("INST_1", "Arvenland", "1", "s02", "F", D(2021, 1, 1)),
        ("INST_1", "Arvenland", "1", "s02", "X", D(2021, 1, 1)),
        ("INST_1", "Arvenland", "1", "s03", "F", None),
        ("INST_2", "Lunmark", "2", "s04", "F", None),
        ("CORE_KLX", "Nowhere", "3", "s05", "F", D(2019, 1, 1)),
        ("CORE_KL", "Morvane (Hub)", "3", "s06", "F", D(2020, 1, 1)),
        (" CORE_KLX", None, "4", "s07", "F", D(2020, 1, 1)),
        ("INST_1", "Arvenland", None, "s08", "F", D(2018, 1, 1)),
        ("INST_1", "Arvenland", None, "s09", "F", D(2019, 1, 1)),
        ("INST_1", "Arvenland", "5", "s10", "F", D(2022, 1, 1)),
        ("INST_1", "Arvenland", "5", "s9", "F", D(2022, 1, 1)),
    ]
    df = spark.createDataFrame([(i, s, "G", "R", c, "N", st, d, sn) for i, s, c, sn, st, d in rows], PARTY_SCHEMA)
    got = {r["serial_number_orig"]: (r["region"], r["instance"]) for r in party.party_latest([df]).collect()}
    assert got == {
        "s02": ("ZONE_W", "INST_1"), "s04": ("ZONE_E", "INST_2"), "s05": ("CORE_KLX", "CORE_KL"),
        "s06": ("ZONE_N", "CORE_KL"), "s07": (" CORE_KLX", " CORE_KLX"), "s09": ("ZONE_W", "INST_1"),
        "s9": ("ZONE_W", "INST_1")}


def test_party_sources_must_agree_on_types(spark):
    a = spark.createDataFrame([("I", "S", "G", "R", "42", "N", "F", D(2020, 1, 1), "1")], PARTY_SCHEMA)
    b = a.withColumn("customer_id", F.col("customer_id").cast("bigint"))
    with pytest.raises(SchemaMismatch, match="customer_id"):
        party.party_latest([a, b])


def test_active_sites_and_rejections(spark):
    cols = ["instance", "root_name"]
    rows = [("CORE_0", "x"), ("COREANT", "\t"), ("CORE_JX ", "x"), ("core_1", "x"), (" CORE_2", "x"),
            ("CORE_JX", "x"), (None, "x"), ("CORE_5", None), ("CORE_6", ""), ("CORE_7", "   ")]
    df = spark.createDataFrame(rows, cols)
    for c in sites.SITE_COLUMNS:
        if c not in cols:
            df = df.withColumn(c, F.lit("v"))
    kept = sorted(r["instance"] for r in sites.active_sites(df).collect())
    assert kept == ["COREANT", "CORE_0", "CORE_JX "]
    reasons = {r["instance"]: r["reasons"] for r in sites.site_rejections(df).collect()}
    assert reasons[None] == ["prefix", "excluded"]
    assert reasons["CORE_JX"] == ["excluded"] and reasons["CORE_7"] == ["blank_root"]
    assert len(reasons) == 7


def test_periods_span_and_filter(spark):
    w = spark.createDataFrame([(1, "201606", "201612"), (2, "202003", "202001"), (3, None, "202001"),
                               (4, "20201", "202001")], "part_no int, start_ym string, end_ym string")
    got = {r["part_no"]: (r["start_month"], r["end_month"], r["num_months"]) for r in period_span(w).collect()}
    assert got == {1: (D(2016, 6, 1), D(2016, 12, 1), 7), 2: (D(2020, 3, 1), D(2020, 1, 1), -1),
                   3: (None, None, None), 4: (None, None, None)}
    r = spark.createDataFrame([("201605",), ("201606",), ("2016-7",), ("201612",), (None,), ("200801",)], "ym string")
    assert sorted(x["ym"] for x in filter_period(r, "ym", w, 1, ("200709", "202512")).collect()) == ["201606", "201612"]
    assert sorted(x["ym"] for x in filter_period(r, "ym", w, 99, ("200709", "202512")).collect()) == \
        ["200801", "2016-7", "201605", "201606", "201612"]


def test_linked_customers_skips_unreadable_sources(spark):
    good = spark.createDataFrame([("CORE_KLX", 42, 7, 1, 5, D(2020, 1, 1), "10:00:00")],
                                 "instance string, underlying_customer_id long, relationship_id long, "
                                 "customer_id long, manager_id int, update_date date, update_time string")
    text = spark.createDataFrame([(" CORE_KLX ", "0042", "7.0", " 1", None, D(2020, 1, 2), "7:5", "x")],
                                 "instance string, underlying_customer_id string, relationship_id string, "
                                 "customer_id string, manager_id string, update_date date, update_time string, "
                                 "extra string")
    good.createOrReplaceTempView("lnk_good")
    text.createOrReplaceTempView("lnk_text")
    good.drop("manager_id").createOrReplaceTempView("lnk_no_manager")
    out, skipped = links.linked_customers(spark, ["lnk_good", "lnk_text", "lnk_no_manager", "lnk_absent"])
    assert {(s.source, s.reason) for s in skipped} == {("lnk_no_manager", "missing_column"),
                                                        ("lnk_absent", "missing")}
    assert sorted(out.collect(), key=lambda r: r["update_date"]) == [
        ("CORE_KL", "42", "7", "1", "5", D(2020, 1, 1), "10:00:00"),
        ("CORE_KL", "0042", "7.0", " 1", None, D(2020, 1, 2), "7:5")]
    none, skipped = links.linked_customers(spark, ["lnk_absent"])
    assert none is None and len(skipped) == 1


def test_other_read_errors_are_raised(spark):
    from pyspark.errors import AnalysisException
    with pytest.raises(AnalysisException) as err:
        links.linked_customers(spark, ["lnk good", "not a valid name!"])
    assert "PARSE" in (err.value.getCondition() or "")
