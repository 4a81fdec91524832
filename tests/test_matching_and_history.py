"""Hand-made cases for identifier matching, publish changes, histories and the catalog run."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from partymerge.cli import main
from partymerge.functions.text import normalized_name
from partymerge.plans import graph, matching, party, ratings, upserts
from partymerge.plans.history import HISTORY_COLUMNS, build_party_history, read_party_history
from partymerge.plans.links import LINK_COLUMNS
from partymerge.plans.run import CatalogSources, Targets, catalog_consolidation_run
from partymerge.plans.tables import AUDIT_LOG, PARTY_APPLICATION, SITE_CODE, table
from tests.conftest import data_dir
from tests.rows import assert_same_bag

PARTY = ", ".join(f"{c} {'date' if c == 'approval_date' else 'string'}" for c in party.PARTY_SOURCE_COLUMNS)


def application(spark, rows, extra=""):
    """Applications from dicts (made up for the test); absent columns are NULL."""
    names = [*party.PARTY_SOURCE_COLUMNS, *([extra.split()[0]] if extra else [])]
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], PARTY + (f", {extra}" if extra else ""))


def one_change(a: str, b: str) -> bool:
    """Brute force: does one inserted, missing or replaced character turn ``a`` into ``b``?"""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def near_pairs(names):
    names = sorted(names)
    return {(a, b) for i, a in enumerate(names) for b in names[i + 1:] if one_change(a, b)}


def test_near_names_on_made_up_names(spark):
    # Names made up for the test.
    names = ["Ann", "ann ", "anne", "aann", "Anm", "nan", "a", "b", "ab", "é", "  ", None, "", "aaaa", "aaa",
             "x" * 700, "x" * 701, "\U0001f600nn", "Zoé  Li", "zoe li", "zo li"]
    rows = application(spark, [{"customer_name": n, "instance": "I", "customer_id": str(i)} for i, n in enumerate(names)] * 2)
    found = {(r.name_a, r.name_b): (r.customers_a, r.customers_b) for r in matching.party_name_near_matches(rows).collect()}
    assert set(found) == near_pairs({n for n, in rows.select(normalized_name("customer_name")).collect() if n})
    assert found["ann", "anne"] == (2, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_near_names_on_the_tables(spark, folder):
    rows = table(spark, data_dir(folder), PARTY_APPLICATION)
    result = matching.party_name_near_matches(rows).collect()
    names = {r[0] for r in rows.select(normalized_name("customer_name")).distinct().collect() if r[0]}
    assert len(result) == len({(r.name_a, r.name_b) for r in result})
    assert {(r.name_a, r.name_b) for r in result} == near_pairs(names)


def test_global_id_match_statuses(spark):
    links = spark.createDataFrame([
        (" CORE_KLX", "007", "1.0"), ("CORE_KL", "7", "2"), ("CORE_KL", "3", "x"), (None, "9", "9"),
        ("CORE_KL", "0" * 40 + "5", None)], "instance string, customer_id string, underlying_customer_id string")
    latest = spark.createDataFrame([
        ("CORE_KL", "07", "G1"), ("CORE_KL", "7", "G1"), ("CORE_KL", "1", "G1"), ("CORE_KL", "01", "G2"),
        ("CORE_KL ", "2", "  ")], "instance string, customer_id string, global_id string")
    assert_same_bag(matching.customer_global_id_match(links, latest), [
        ("CORE_KL", "7", "matched", "G1", 1), ("CORE_KL", "1", "ambiguous", None, 2),
        ("CORE_KL", "2", "no_global_id", None, 0), ("CORE_KL", "3", "unmatched", None, 0),
        ("CORE_KL", "5", "unmatched", None, 0)])


def test_publish_changes(spark):
    early, late = dt.datetime(2023, 5, 1), dt.datetime(2024, 5, 1)
    base = {"instance": "I", "customer_id": "1", "approval_date": dt.date(2020, 1, 1), "serial_number": "s1"}
    rows = application(spark, [
        base | {"ingested_at": early},
        base | {"ingested_at": late, "serial_number": "s2", "customer_name": "N"},
        base | {"customer_id": "2", "ingested_at": early},
        base | {"customer_id": "2", "ingested_at": late, "approval_date": dt.date(2019, 1, 1), "site_name": "late loser"},
        base | {"customer_id": None, "ingested_at": late},
    ], "ingested_at timestamp")
    assert_same_bag(upserts.party_publish_changes(rows), [
        ("I", "1", "changed", ["customer_name", "serial_number_orig"], "s1", "s2"),
        ("I", None, "added", [], None, "s1")])


def test_rating_transitions(spark):
    rows = spark.createDataFrame([
        (1, 1, "202001", "3"), (2, 1, "202012", "4"), (3, 1, "202101", "D"), (4, 2, "202005", "4"), (5, 2, "202206", "1"),
        (6, 3, "202005", " 4"), (7, 3, "202013", "4"), (8, 3, "202013", "5"), (9, 3, "2021-1", "5")],
        "rating_id long, customer_id long, yyyymm string, rating string")
    assert_same_bag(ratings.rating_transition_matrix(rows), [
        (2020, "4", "D", 1, 0.5), (2020, "4", None, 1, 0.5), (2020, "5", None, 1, 1.0), (2021, "D", None, 1, 1.0)])


def test_group_ratings(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 1), (5, 5)], "member_id long, group_id long")
    latest = spark.createDataFrame([(1, "9"), (2, "10"), (3, "\t"), (8, "D")], "customer_id long, rating string")
    rows = {r.group_id: r.asDict() for r in graph.link_group_ratings(groups, latest).collect()}
    assert (rows[1]["members"], rows[1]["rated_members"], rows[1]["worst_rating"]) == (4, 3, "10")
    assert (rows[1]["class_9"], rows[1]["class_10"], rows[1]["class_d"], rows[1]["other_ratings"]) == (1, 1, 0, 1)
    assert (rows[5]["members"], rows[5]["rated_members"], rows[5]["worst_rating"]) == (1, 0, None)


def test_history_replaces_only_the_windows_months(spark, tmp_path):
    def lookup(*rows):
        return spark.createDataFrame([(n, m[:4], m[4:], dt.date(int(m[:4]), int(m[4:]), 28)) for m, n in rows],
                                     "snapshot_name string, yyyy string, mm string, month_end date")

    def snapshot(_, name):
        return spark.createDataFrame([(name, *[None] * 8)], ", ".join(
            f"{c} {'date' if c == 'approval_date_orig' else 'string'}" for c in party.RANKED_COLUMNS))

    path = str(tmp_path / "history")
    first = build_party_history(spark, lookup(("202001", "a"), ("202002", "b"), ("202003", "c")), ("202001", "202003"), path, snapshot)
    assert first.columns == list(HISTORY_COLUMNS)
    assert sorted(r.region for r in first.collect()) == ["a", "b", "c"]
    again = lookup(("202002", None), ("202003", "d"), ("202003", "e"), ("202004", "f"))
    second = build_party_history(spark, again, ("202002", "202003"), path, snapshot)
    assert sorted(r.region for r in second.collect()) == ["d", "e"]
    assert sorted(r.region for r in read_party_history(spark, path, ("202001", "202012")).collect()) == ["a", "d", "e"]


@pytest.fixture
def catalog(spark):
    """Catalog views over the odd tables, in a database of the test."""
    spark.sql("CREATE DATABASE IF NOT EXISTS run_in")
    for name in (PARTY_APPLICATION, "customer_link", AUDIT_LOG, SITE_CODE):
        spark.sql(f"CREATE OR REPLACE VIEW run_in.{name} AS SELECT * FROM parquet.`{data_dir('odd')}/{name}.parquet`")
    return {"party_tables": [f"run_in.{PARTY_APPLICATION}"], "audit_table": f"run_in.{AUDIT_LOG}",
            "site_table": f"run_in.{SITE_CODE}"}


def test_catalog_run_reports_and_publishes(spark, catalog, tmp_path):
    targets = Targets("cat_party", "cat_links", "cat_lookup", "cat_sites", str(tmp_path))
    sources = CatalogSources(link_tables=["run_in.customer_link", "run_in.none", "run_in.site_code"], **catalog)
    report = {(r.job, r.role, r.table_name): (r.status, r.reason, r.row_count)
              for r in catalog_consolidation_run(spark, sources, targets).collect()}
    links = spark.table("run_in.customer_link").count()
    assert report["linked_customers", "input", "run_in.none"] == ("skipped", "missing", None)
    assert report["linked_customers", "input", "run_in.site_code"] == ("skipped", "missing_column", None)
    assert report["linked_customers", "input", "run_in.customer_link"] == ("read", None, links)
    assert report["linked_customers", "output", "cat_links"] == ("published", None, links)
    assert spark.table("cat_links").columns == list(LINK_COLUMNS)
    assert spark.table("cat_lookup").count() and spark.table("cat_sites").count()

    # No readable link source: the old table stays.
    report = catalog_consolidation_run(spark, CatalogSources(link_tables=["run_in.none"], **catalog), targets)
    assert report.where("job = 'linked_customers' AND role = 'output'").count() == 0
    assert spark.table("cat_links").count() == links


def test_catalog_run_writes_nothing_without_a_required_table(spark, catalog, tmp_path):
    targets = Targets("never_party", "never_links", location=str(tmp_path))
    broken = CatalogSources(link_tables=["run_in.customer_link"], **catalog | {"site_table": "run_in.no_sites"})
    with pytest.raises(AnalysisException):
        catalog_consolidation_run(spark, broken, targets)
    assert not spark.catalog.tableExists("never_party") and not spark.catalog.tableExists("never_links")


def test_catalog_run_from_the_command_line(spark, catalog, tmp_path):
    names = catalog | {"link_tables": {"run_in": ["customer_link"]},
                       "targets": {"party_table": "cli_party", "link_table": "cli_links", "location": str(tmp_path / "t")}}
    (tmp_path / "tables.json").write_text(json.dumps(names))
    assert main(["--catalog", str(tmp_path / "tables.json"), "--output", str(tmp_path / "report")]) == 0
    assert spark.read.parquet(str(tmp_path / "report")).where("status = 'published'").count() == 2
