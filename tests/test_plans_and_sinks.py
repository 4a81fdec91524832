"""Plan shape (no Python in the hot path, pushdown, pre-shuffle top-1) and publishing."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from partymerge.plans import links, party, ratings, sites
from partymerge.plans.quality import write_quarantine
from partymerge.plans.tables import PARTY_APPLICATION, table
from partymerge.sources.sinks import publish_table
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [party.party_latest_job, links.linked_customers_job, sites.active_sites_job,
                                 ratings.rating_month_lookup_job, links.link_current_job])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, SMALL))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_newest_record_is_cut_before_the_shuffle(spark):
    plan = _plan(party.party_latest_job(spark, SMALL))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_link_table_and_sites_need_no_shuffle(spark):
    assert "Exchange" not in _plan(links.linked_customers_job(spark, SMALL))
    assert "Exchange" not in _plan(sites.active_sites_job(spark, SMALL))


def test_missing_folder_table_is_skipped(spark):
    out, skipped = links.linked_customers(spark, ["customer_link", "no_such_table"], links.folder_reader(SMALL))
    assert [(s.source, s.reason) for s in skipped] == [("no_such_table", "missing")]
    assert out.count() == spark.read.parquet(f"{SMALL}/customer_link.parquet").count()


def test_site_filter_reaches_the_scan(spark):
    plan = sites.active_sites_job(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(instance,CORE)" in plan


def test_publish_overwrites_rows_and_schema(spark, tmp_path):
    path = str(tmp_path / "t")
    assert publish_table(spark.range(3), "pub_t", path)
    assert publish_table(spark.range(5).selectExpr("id", "'x' AS s"), "pub_t", path)
    t = spark.table("pub_t")
    assert t.count() == 5 and t.columns == ["id", "s"]
    assert not publish_table(None, "pub_t", path)
    assert spark.table("pub_t").count() == 5


def test_quarantine_split_adds_up(spark, tmp_path):
    apps = table(spark, data_dir("odd"), PARTY_APPLICATION)
    write_quarantine(apps, str(tmp_path / "clean"), str(tmp_path / "bad"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert clean.count() + bad.count() == apps.count()
    assert clean.columns == apps.columns


def test_single_window_filters_reach_the_scan(spark):
    from partymerge.plans import periods
    plan = _plan(periods.period_filter_job(spark, SMALL))
    assert "PushedFilters: [IsNotNull(yyyymm), GreaterThanOrEqual(yyyymm," in plan
    plan = _plan(party.party_latest_in_period_job(spark, SMALL))
    assert "GreaterThanOrEqual(approval_date," in plan and "LessThan(approval_date," in plan


def test_manifest_of_catalog_tables(spark, tmp_path):
    import datetime as dt
    spark.sql("CREATE DATABASE IF NOT EXISTS lnk_site_a")
    cols = ("instance string, underlying_customer_id long, relationship_id long, customer_id long, "
            "manager_id int, update_date date, update_time string")
    # Made-up link rows for the test.
    spark.createDataFrame([("CORE_KLX", 2, 3, 1, 9, dt.date(2021, 5, 1), "08:00:00")], cols) \
        .write.option("path", str(tmp_path / "t1")).saveAsTable("lnk_site_a.t1")
    spark.createDataFrame([(" CORE_KLX ", "0002", "3", "1", None, dt.date(2021, 5, 2), "8:0")],
                          cols.replace("long", "string").replace("int,", "string,")) \
        .write.option("path", str(tmp_path / "t2")).saveAsTable("lnk_site_a.t2")
    out, skipped = links.linked_customers(spark, {"lnk_site_a": ["t1", "t2", "t3"], "lnk_site_none": ["t1"]})
    assert sorted((s.source, s.reason) for s in skipped) == [("lnk_site_a.t3", "missing"),
                                                             ("lnk_site_none.t1", "missing")]
    assert sorted(tuple(r) for r in out.select("instance", "underlying_customer_id", "manager_id").collect()) == \
        [("CORE_KL", "0002", None), ("CORE_KL", "2", "9")]


@pytest.mark.parametrize("damage", ["table", "column", "path"])
def test_a_damaged_link_source_stops_the_run(spark, tmp_path, damage):
    """A listed view whose own table, column or files are gone is damaged, not absent."""
    cols = "instance string, underlying_customer_id long, relationship_id long, customer_id long, manager_id int, update_date date, update_time string"
    spark.sql("CREATE DATABASE IF NOT EXISTS lnk_damaged")
    for name in ("good", "view_" + damage, "base_" + damage):
        spark.sql(f"DROP VIEW IF EXISTS lnk_damaged.{name}" if name.startswith("view") else f"DROP TABLE IF EXISTS lnk_damaged.{name}")
    rows = spark.createDataFrame([("CORE_KL", 2, 3, 1, 9, None, None)], cols)
    rows.write.option("path", str(tmp_path / "good")).saveAsTable("lnk_damaged.good")
    base, view = f"lnk_damaged.base_{damage}", f"lnk_damaged.view_{damage}"
    if damage == "path":
        rows.write.parquet(str(tmp_path / "files"))
        spark.sql(f"CREATE VIEW {view} AS SELECT * FROM parquet.`{tmp_path}/files`")
        (tmp_path / "files").rename(tmp_path / "moved")
    else:
        rows.write.option("path", str(tmp_path / "base")).saveAsTable(base)
        spark.sql(f"CREATE VIEW {view} AS SELECT * FROM {base}")
        spark.sql(f"DROP TABLE {base}")
        if damage == "column":
            rows.drop("manager_id").write.option("path", str(tmp_path / "new")).saveAsTable(base)
    with pytest.raises(AnalysisException):
        links.linked_customers(spark, ["lnk_damaged.good", view])
    _, skipped = links.linked_customers(spark, ["lnk_damaged.good", "lnk_damaged.none"])
    assert [(s.source, s.reason) for s in skipped] == [("lnk_damaged.none", "missing")]


def test_planning_lags_runs_no_job(spark):
    from partymerge.plans import ratings
    rows = spark.createDataFrame([(1, 1, "202101", "3"), (2, 1, "202102", "4")],
                                 "rating_id long, customer_id long, yyyymm string, rating string")
    spark.sparkContext.setJobGroup("planning", "only planned")
    lagged = ratings.rating_lags(rows)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert {r["rating_id"]: r["rating_lag1"] for r in lagged.collect()} == {1: "4", 2: None}


@pytest.mark.parametrize("step", ["hub", "name"])
def test_a_hot_key_is_split(spark, step):
    """Made-up rows in which one key holds most rows: Spark must deal them to several tasks."""
    from pyspark.sql import functions as F
    from partymerge.operators.graph import _large_star
    from partymerge.plans.party import party_name_groups
    low = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.maxPartitionBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        many = spark.range(0, 60_000, 1, 12)
        if step == "hub":
            out = _large_star(many.select((F.col("id") + 10).alias("a"), F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).alias("b")))
        else:
            out = party_name_groups(many.select(
                F.concat(F.lit("I"), F.col("id") % 3).alias("instance"), F.col("id").cast("string").alias("customer_id"),
                F.when(F.col("id") % 10 > 0, "Same Name").otherwise(F.col("id").cast("string")).alias("customer_name")))
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_link_source_report_over_a_manifest(spark):
    from partymerge.plans.tables import CUSTOMER_LINK, CUSTOMER_LINK_LEGACY
    from partymerge.plans.tables import table as read
    lk, legacy = read(spark, SMALL, CUSTOMER_LINK), read(spark, SMALL, CUSTOMER_LINK_LEGACY)
    some = lk.select("source_db", "source_table").first()
    listed = [f"{some['source_db']}.{some['source_table']}", "nowhere.none"]   # second name made up for the test
    manifest = spark.createDataFrame([(n,) for n in listed], "source string")
    rows = {r["source"]: r for r in links.link_source_report(lk, legacy, manifest).collect()}
    expected = lk.where((lk.source_db == some["source_db"]) & (lk.source_table == some["source_table"])).count()
    assert (rows[listed[0]]["status"], rows[listed[0]]["reason"], rows[listed[0]]["row_count"]) == \
        ("read", None, expected)
    assert (rows["nowhere.none"]["status"], rows["nowhere.none"]["reason"], rows["nowhere.none"]["row_count"]) == \
        ("skipped", "missing", None)
    assert len(rows) == 2
