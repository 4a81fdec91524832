"""Small made-up inputs with the rows each report must give, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from partymerge import cli
from partymerge.plans import links, party, quality, ratings, sites, snapshots
from partymerge.plans.tables import PARTY_APPLICATION, table
from tests.conftest import data_dir
from tests.rows import assert_same_bag

D, T = dt.date, dt.datetime
LINKS = ("instance string, underlying_customer_id long, relationship_id long, customer_id long, manager_id int, "
         "update_date date, update_time string, ingested_at timestamp, source_db string, source_table string")
RATINGS = "rating_id long, customer_id long, yyyymm string, rating string"
WINDOWS = "part_no int, start_ym string, end_ym string"


def applications(spark, *rows):
    """Applications given by the columns that matter; the others are NULL."""
    columns = (*party.PARTY_SOURCE_COLUMNS, "source_name")
    schema = ", ".join(f"{c} {'date' if c == 'approval_date' else 'string'}" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)


def versions(spark, *rows):
    """Applications from (instance, customer id, approval date, serial number, name)."""
    names = ("instance", "customer_id", "approval_date", "serial_number", "customer_name")
    return applications(spark, *(dict(zip(names, r)) for r in rows))


def test_current_link_breaks_ties_in_order(spark):
    day, seen = D(2020, 1, 2), T(2020, 1, 3)
    rows = [
        ("CORE_KL", 1, 2, 3, 10, D(2020, 1, 1), "23:00", T(2021, 1, 1), "a", "t"),
        (" CORE_KLX ", 1, 2, 3, 11, day, "09:00", seen, "a", "t"),
        ("CORE_KL", 1, 2, 3, 12, day, "7:5", seen, "a", "t"),       # text order: "7" after "0"
        ("CORE_KL", 1, 2, 3, None, None, "99", T(2022, 1, 1), "a", "t"),
        ("I", None, 2, 3, 5, None, None, seen, "b", "t"),
        ("I", None, 2, 3, 6, None, None, seen, "a", "t"),           # greater manager wins
        ("I", None, 2, 3, None, None, None, seen, "a", "a"),
        (" I", None, 2, 3, 1, None, None, seen, "a", "t"),          # padding makes another key
    ]
    assert_same_bag(links.link_current(spark.createDataFrame(rows * 2, LINKS)), [
        ("CORE_KL", 1, 2, 3, 12, day, "7:5"), ("I", None, 2, 3, 6, None, None), (" I", None, 2, 3, 1, None, None)])


def test_late_arrivals_count_days_after_the_update(spark):
    def row(table, updated, arrived):
        return ("I", 1, 1, 1, 1, updated, None, arrived, "db", table)
    rows = [row("a", D(2020, 1, 1), T(2020, 1, 8, 23, 59)), row("a", D(2020, 1, 1), T(2020, 1, 9)), row("a", None, T(2020, 1, 1)),
            row("b", None, T(2020, 1, 1)), row("c", D(2020, 1, 5), T(2020, 1, 4))]
    assert_same_bag(links.link_late_arrivals(spark.createDataFrame(rows, LINKS)), [
        ("db", "a", 3, 1, 8), ("db", "b", 1, 0, None), ("db", "c", 1, 0, -1)])


def test_versions_of_a_customer(spark):
    rows = versions(
        spark,
        ("I", "1", D(2020, 1, 1), "s1", "Ann"), ("I", "1", D(2020, 1, 1), "s2", "Bea"), ("I", "1", D(2020, 1, 1), "s2", "Bea"),
        ("I", "1", D(2020, 3, 1), "s10", "bea"), ("I", "1", D(2020, 4, 1), "s3", None), ("I", "1", D(2020, 5, 1), "s3", None),
        ("I", "1", None, "s9", "Eve"), ("I", "01", D(2020, 6, 1), "s4", "Zoe"), (None, None, D(2020, 1, 1), "s5", None),
        (None, None, D(2021, 1, 1), "s6", "Kim"), (None, None, D(2021, 1, 1), "s60", "Kim"), ("J", "1", None, "s7", "Lea"))
    assert_same_bag(party.party_name_changes(rows), [
        ("I", "1", D(2020, 3, 1), "Bea", "bea"), ("I", "1", D(2020, 4, 1), "bea", None), (None, None, D(2021, 1, 1), None, "Kim")])
    assert_same_bag(party.party_validity_intervals(rows), [
        ("I", "1", D(2020, 1, 1), D(2020, 2, 29), "s2"), ("I", "1", D(2020, 3, 1), D(2020, 3, 31), "s10"),
        ("I", "1", D(2020, 4, 1), D(2020, 4, 30), "s3"), ("I", "1", D(2020, 5, 1), None, "s3"),
        ("I", "01", D(2020, 6, 1), None, "s4"), (None, None, D(2020, 1, 1), D(2020, 12, 31), "s5"),
        (None, None, D(2021, 1, 1), None, "s60")])
    # Only the newest date counts, and a repeated serial number is no tie.
    assert_same_bag(party.party_latest_ties(rows), [(None, None, D(2021, 1, 1), 2)])


def test_party_table_at_the_end_of_each_window(spark):
    rows = versions(spark, ("I", "1", D(2020, 1, 31), "s1", "a"), ("I", "1", D(2020, 2, 1), "s2", "b"),
                    ("CORE_KLX", "2", D(2020, 3, 31), "s3", "c"), ("I", "1", None, "s4", "d"))
    windows = spark.createDataFrame([(1, "201901", "201912"), (2, "202001", "202001"), (3, "202002", "202003"),
                                     (4, "202003", "202002")], WINDOWS)
    result = party.party_latest_as_of_periods(rows, windows)
    assert_same_bag(result.select("part_no", "region", "instance", "customer_id", "serial_number_orig"), [
        (2, "I", "I", "1", "s1"), (3, "I", "I", "1", "s2"), (3, "CORE_KLX", "CORE_KL", "2", "s3"), (4, "I", "I", "1", "s2")])


def test_crosswalk_of_group_wide_ids(spark):
    def row(party_id, instance, customer, day=None):
        return {"global_id": party_id, "instance": instance, "customer_id": customer, "approval_date": day}
    rows = applications(spark, row("G1", " CORE_KLX", "1"), row("G1", "CORE_KL", "1", D(2020, 1, 1)), row("G1", "CORE_KL ", "01"),
                        row("G2", None, None), row("G2", None, None), row(None, "I", "1"))
    assert_same_bag(party.global_id_crosswalk(rows), [
        ("G1", "CORE_KL", "1", 2, D(2020, 1, 1)), ("G1", "CORE_KL", "01", 1, None), ("G2", None, None, 2, None)])


def test_profile_counts_nulls_blanks_and_values(spark):
    rows = applications(spark, *({"source_name": "a", "site_name": s} for s in ("X", "x", "X ", " ", "", None, "\t", "X")),
                        {"source_name": "b", "approval_date": D(2020, 1, 1)})
    found = {(r.source_name, r.column_name): tuple(r)[2:] for r in quality.party_profile(rows).collect()}
    assert len(found) == 2 * 9
    assert found["a", "site_name"] == (8, 1, 2, 6)
    assert found["a", "approval_date"] == (8, 8, 0, 0)
    assert found["b", "approval_date"] == (1, 0, 0, 1)


def test_load_summary_takes_the_latest_good_load(spark):
    rows = [(1, "t", " success", 10, T(2020, 1, 1)), (2, "t", "SUCCESS", 20, T(2020, 1, 2)), (3, "t", "Success ", 30, T(2020, 1, 2)),
            (4, "t", "FAILED", None, T(2020, 1, 3)), (5, "t ", None, 5, T(2020, 1, 1)), (6, None, "SUCCESS", 1, T(2020, 1, 1))]
    audit = spark.createDataFrame(rows, "audit_id long, detail_table string, load_status string, row_count long, loaded_at timestamp")
    summary = snapshots.snapshot_load_summary(audit)
    assert_same_bag(summary.select("detail_table", "loads", "successful_loads", "last_success_row_count"),
                    [("t", 4, 3, 30), ("t ", 1, 0, None)])
    assert summary.where("detail_table = 't'").selectExpr("day(first_loaded_at)", "day(last_loaded_at)").first() == (1, 3)


def test_rating_months_are_filled_from_later_readings(spark):
    rows = [(1, 7, "202003", "A"), (2, 7, "202003", " "), (3, 7, "202008", "B"), (4, 7, "2020-9", "C"), (5, 8, "202001", "\t")]
    found = {(r.customer_id, r.mm, r.rating_id): (r.rating, r.next_rating)
             for r in ratings.rating_month_lookup(spark.createDataFrame(rows, RATINGS)).collect()}
    assert len(found) == 13 + 12
    # Newest first, the rows are 12 to 04, then reading 1 and reading 2 of March, then 02 and 01.
    assert {mm: found[7, mm, None] for mm in ("09", "07", "06", "05", "04")} == {
        "09": (None, None), "07": ("B", "B"), "06": ("B", "B"), "05": ("B", "B"), "04": (None, None)}
    assert found[7, "08", 3] == ("B", None)
    assert (found[7, "03", 1], found[7, "03", 2]) == (("A", None), ("A", "A"))
    assert found[7, "02", None] == found[7, "01", None] == ("A", "A")
    assert found[8, "01", 5] == ("\t", None)


def test_rating_months_of_odd_readings(spark):
    """No customer, repeated readings and a year whose only reading has no real month (made up for the test)."""
    rows = [(1, None, "202112", "A"), (1, None, "202112", "A"), (2, None, "202013", "B"), (3, None, "202013", "C"),
            (4, None, "201911", None), (5, 7, "202101", "D")]
    found = ratings.rating_month_lookup(spark.createDataFrame(rows, RATINGS)).where("customer_id IS NULL").collect()
    assert len(found) == 13 + 12 + 12
    assert all(r.rating_id is None for r in found if r.yyyy == "2020")
    assert {(r.yyyy + r.mm, r.rating, r.next_rating) for r in found if r.rating or r.next_rating} == {
        ("202112", "A", None), *((month, "A", "A") for month in ("202112", "202111", "202110", "202109"))}


def test_window_coverage_compares_months_as_text(spark):
    rows = [(1, 1, "202001", "3"), (2, 1, "202003", "\t"), (3, 2, "202003", " "), (4, 2, "20202", "4"), (5, 3, None, "4")]
    windows = spark.createDataFrame([(1, "202001", "202002"), (2, "202001", "202003"), (3, "202101", "202112")], WINDOWS)
    assert_same_bag(ratings.rating_period_coverage(spark.createDataFrame(rows, RATINGS), windows), [(1, 1, 1), (2, 1, 2), (3, 0, 0)])


def test_link_counts_per_customer_and_manager(spark):
    def row(customer, under, relation, manager):
        return ("I", under, relation, customer, manager, None, None, T(2020, 1, 1), "db", "t")
    rows = spark.createDataFrame([row(1, 10, 5, 7), row(1, 10, 5, 7), row(1, 11, None, None), row(2, None, 6, 7), row(None, 12, 6, 8),
                                  row(3, 10, 5, 7), row(3, 11, 5, 7)], LINKS)
    assert_same_bag(links.customer_link_counts(rows), [(1, 3, 2, 1), (2, 1, 0, 1), (3, 2, 2, 1)])
    assert_same_bag(links.manager_portfolio(rows), [(7, 5, 3, 2), (8, 1, 0, 1)])
    assert_same_bag(links.top_linked_customers(rows, 2), [(1, 1, 2), (2, 3, 2)])
    known = applications(spark, {"customer_id": " 001 "}, {"customer_id": "2x"}, {"customer_id": None}, {"customer_id": "3.0"})
    assert_same_bag(links.link_orphans(rows, known), [(2, 1), (3, 2)])


def test_freshness_per_site_table(spark):
    rows = [("I", 1, 1, 1, 1, d, None, T(2020, 1, 1), "db", t) for t, d in (("a", D(2020, 1, 1)), ("a", None), ("b", None))]
    found = links.link_source_freshness(spark.createDataFrame(rows, LINKS))
    assert_same_bag(found.drop("last_ingested_at"), [("db", "a", 2, D(2020, 1, 1), 1), ("db", "b", 1, None, 1)])


def test_repeated_links_equal_in_every_column(spark):
    rows = spark.createDataFrame([("I", "1", None, "2", "3", None, "7:5")] * 3 + [("I", "01", None, "2", "3", None, "7:5")],
                                 "instance string, underlying_customer_id string, relationship_id string, customer_id string, "
                                 "manager_id string, update_date date, update_time string")
    assert_same_bag(links.link_duplicate_rows(rows), [("I", "1", None, "2", "3", None, "7:5", 3)])


def test_ids_of_legacy_links(spark):
    texts = ["7", "007", " 7.0", "7.0.0", "7 0", "-7", "", None, "\u0667", "8", "8", "7\n"]
    rows = (spark.createDataFrame([(t,) for t in texts], "customer_id string")
            .select("customer_id", *(F.lit("1").alias(c) for c in ("underlying_customer_id", "relationship_id", "manager_id")),
                    F.lit(" CORE_KLX").alias("instance"), F.lit("t").alias("source_table"), F.lit("x").alias("branch_code"),
                    F.lit(None).cast("date").alias("update_date"), F.lit("7:5").alias("update_time")))
    found = links.legacy_links_normalized(rows)
    assert "branch_code" not in found.columns
    assert {r.instance for r in found.collect()} == {"CORE_KL"}
    assert_same_bag(found.select("customer_id"), [(v,) for v in (7, 7, 7, None, None, None, None, None, None, 8, 8, None)])
    assert_same_bag(links.link_id_variants(rows), [(7, 3, [" 7.0", "007", "7"])])


def test_party_counts(spark):
    latest = spark.createDataFrame([("Z", "I", "1"), ("Z", "I", "1"), ("Z", "J", None), (None, None, "01")],
                                   "region string, instance string, customer_id string")
    assert_same_bag(party.region_customer_counts(latest), [("Z", 3, 1), (None, 1, 1)])
    assert_same_bag(party.party_recode_collisions(latest), [("I", "1", 2)])
    rows = applications(spark, {"source_name": "a", "approval_date": D(2020, 2, 29), "serial_number": "s", "application_status": "F"},
                        {"source_name": "a", "approval_date": D(2020, 2, 1), "serial_number": "s", "application_status": "f"},
                        {"source_name": "b", "serial_number": "s"}, {"source_name": "b", "serial_number": "s "})
    assert_same_bag(party.application_monthly_counts(rows), [("a", D(2020, 2, 1), 2, 1), ("b", None, 2, 2)])
    assert_same_bag(party.party_duplicate_copies(rows), [("s", 3, 2, 2)])


def test_newest_record_per_group_wide_id(spark):
    def row(party_id, instance, day, serial, name=None):
        return {"global_id": party_id, "instance": instance, "approval_date": day, "serial_number": serial, "customer_name": name}
    rows = applications(spark, row("G1", "CORE_KLX", D(2020, 1, 2), "s1"), row("G1", "I", D(2020, 1, 2), "s09"), row("G1", "J", None, "s9"),
                        row("G2", None, None, None, "b"), row("G2", None, None, None, "c"), row(None, "I", D(2022, 1, 1), "s"))
    assert_same_bag(party.party_latest_per_global_id(rows), [
        ("G1", "CORE_KLX", None, None, D(2020, 1, 2), "s1"), ("G2", None, None, "c", None, None)])


def test_gaps_and_conflicts_of_snapshots(spark):
    mark = "CRD_HIST_SNAP_"
    names = [mark + "202001", mark + "202006", mark + "B_202006", mark + "202006", "db." + mark + "202006 ", mark + "202013", None]
    audit = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "audit_id long, detail_table string")
    assert_same_bag(snapshots.snapshot_month_conflicts(audit), [
        ("2020", "06", 3, [mark + "202006", mark + "B_202006", "db." + mark + "202006 "])])
    gaps = {r.mm: r.status for r in snapshots.snapshot_gaps(audit).collect()}
    assert gaps == {m: "filled" if m in ("03", "04", "05") else "missing"
                    for m in ("02", "03", "04", "05", "07", "08", "09", "10", "11", "12")}


def test_sites_that_no_active_row_names(spark):
    used = applications(spark, *({"site_name": s} for s in ("A", "A ", "B", "B", None)))
    known = spark.createDataFrame([("CORE_1", "A", "r"), ("CORE_1", "B", " ")], "instance string, site_name string, root_name string")
    for column in sites.SITE_COLUMNS:
        if column not in known.columns:
            known = known.withColumn(column, F.lit("x"))
    assert_same_bag(sites.party_unknown_sites(used, known), [("A ", 1), ("B", 2)])


def test_latest_usable_rating(spark):
    rows = [(1, 1, "202001", "3"), (2, 1, "202002", " "), (3, 1, "20203", "4"), (5, 2, "202001", "\t"), (4, 2, "202001", "1"), (6, 3, None, "1")]
    assert_same_bag(ratings.rating_latest(spark.createDataFrame(rows, RATINGS)), [(1, "202001", "3", 1), (2, "202001", "\t", 5)])


def test_exports_and_tables_from_the_command_line(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "checked")
    assert cli.main(["party_quarantine", folder, "--output", out]) == 0
    clean, bad = (spark.read.parquet(f"{out}/{part}") for part in ("clean", "quarantine"))
    source = table(spark, folder, PARTY_APPLICATION)
    assert clean.columns == source.columns and clean.count() + bad.count() == source.count()
    assert cli.main(["party_latest_ordered", folder, "--output", str(tmp_path / "ordered")]) == 0
    assert [r.position for r in spark.read.parquet(str(tmp_path / "ordered")).limit(3).collect()] == [1, 2, 3]
    for _ in range(2):
        assert cli.main(["linked_customers", folder, "--table", "cli_published_links"]) == 0
    assert_same_bag(spark.table("cli_published_links"), links.linked_customers_job(spark, folder).collect())
