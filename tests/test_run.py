"""The consolidation run publishes both tables and gives the same result when repeated."""

from __future__ import annotations

from partymerge.plans import links, party
from partymerge.plans.run import consolidation_run_job
from partymerge.plans.tables import PARTY_APPLICATION, table
from tests.conftest import data_dir
from tests.rows import assert_same_bag


def test_run_twice(spark):
    folder = data_dir("odd")
    first = {r["output_name"]: (r["row_count"], r["published"]) for r in consolidation_run_job(spark, folder).collect()}
    second = {r["output_name"]: (r["row_count"], r["published"]) for r in consolidation_run_job(spark, folder).collect()}
    assert first == second
    assert set(first) == {"snapshot_month_lookup", "party_latest", "active_sites", "linked_customers"}
    assert first["party_latest"][1] and first["linked_customers"][1] and not first["active_sites"][1]
    assert_same_bag(spark.table("party_latest"),
                    party.party_latest([table(spark, folder, PARTY_APPLICATION)]).collect())
    assert_same_bag(spark.table("linked_customers"), links.linked_customers_job(spark, folder).collect())
    assert spark.table("snapshot_month_lookup").count() == first["snapshot_month_lookup"][0]


def test_unreadable_link_sources_leave_the_link_table(spark, tmp_path):
    from partymerge.plans.run import Targets, consolidation_run
    from partymerge.plans.tables import AUDIT_LOG, SITE_CODE
    folder = data_dir("odd")
    targets = Targets(party_table="pl_keep", link_table="lc_keep", lookup_view="sl_keep", sites_view="as_keep",
                      location=str(tmp_path))
    args = (spark, [table(spark, folder, PARTY_APPLICATION)])
    rest = (table(spark, folder, AUDIT_LOG), table(spark, folder, SITE_CODE), targets)
    first = consolidation_run(*args, ["customer_link"], links.folder_reader(folder), *rest)
    before = spark.table("lc_keep").count()
    second = consolidation_run(*args, ["no_such_table"], links.folder_reader(folder), *rest)
    assert "linked_customers" in {r["output_name"] for r in first.collect()}
    assert "linked_customers" not in {r["output_name"] for r in second.collect()}
    assert spark.table("lc_keep").count() == before


def test_ordered_export_is_written_in_position_order(spark, tmp_path):
    latest = party.party_latest_job(spark, data_dir("sf0.001"))
    out = str(tmp_path / "export")
    party.write_ordered_export(party.party_latest_ordered(latest), out)
    back = spark.read.parquet(out)
    positions = [r["position"] for r in back.collect()]
    assert positions == list(range(1, latest.count() + 1))
