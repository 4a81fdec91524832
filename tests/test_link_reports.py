"""Portfolio subtotals and delivery changes on made-up links."""

from __future__ import annotations

from partymerge.plans.links import link_portfolio_subtotals, link_table_changes

LINKS = ("source_db string, source_table string, instance string, underlying_customer_id long, relationship_id long, "
         "customer_id long, manager_id int, update_date date, update_time string")


def _links(spark, rows):
    return spark.createDataFrame([(db, t, i, 1, 1, c, m, None, None) for db, t, i, c, m in rows], LINKS)


def test_missing_values_are_told_from_subtotals(spark):
    rows = [("d", "t", i, c, m) for i, c, m in [("CORE_NA", 1, 9), ("CORE_NA", 1, None), (None, 2, None), (None, None, 9), ("CORE_KLX ", 1, 9)]]
    got = sorted(map(repr, map(tuple, link_portfolio_subtotals(_links(spark, rows)).collect())))
    assert got == sorted(map(repr, [
        ("total", None, None, 5, 2),
        ("instance", "CORE_NA", None, 2, 1), ("instance", None, None, 2, 1), ("instance", "CORE_KL", None, 1, 1),
        ("manager", None, 9, 3, 1), ("manager", None, None, 2, 2),
        ("instance_manager", "CORE_NA", 9, 1, 1), ("instance_manager", "CORE_NA", None, 1, 1), ("instance_manager", None, None, 1, 1),
        ("instance_manager", None, 9, 1, 0), ("instance_manager", "CORE_KL", 9, 1, 1)]))


def test_total_of_no_links(spark):
    assert [tuple(r) for r in link_portfolio_subtotals(_links(spark, [])).collect()] == [("total", None, None, 0, 0)]


def test_copies_moves_and_new_site_tables(spark):
    before = [("d", "a", "X", 1, 1)] * 3 + [("d", "a", "X", 2, 1), ("d", "b", "X", 3, 1), ("d", "a", "CORE_KLX", 4, 1), ("d", "c", "X", 2, 1)]
    delivery = [("d", "a", "X", 1, 1)] * 2 + [("d", "new", "X", 2, 1), ("d", "new", "X", 5, None), ("d", "new", "X", 5, None), ("d", "a", "CORE_KL", 4, 1)]
    got = {(r.customer_id, r.manager_id, r.change, r.copies) for r in link_table_changes(_links(spark, before), _links(spark, delivery)).collect()}
    assert got == {("1", "1", "removed", 1), ("5", None, "added", 2)}
    assert link_table_changes(_links(spark, before), _links(spark, [])).count() == 0
