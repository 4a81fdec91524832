"""Groups and ultimate parents against brute force; estimates within their error.

The small link graphs are made up for the test.
"""

from __future__ import annotations

import math
import random

from partymerge.plans import graph, links, party
from partymerge.plans.tables import CUSTOMER_LINK, PARTY_APPLICATION, table
from tests.conftest import data_dir


def _components(pairs, singles):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for s in singles:
        find(s)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_link_groups_match_union_find(spark):
    rnd = random.Random(5)
    rows = []
    for _ in range(400):
        c = rnd.choice([1, *range(2, 300)])          # customer 1 is a hub
        u = rnd.choice([None, *range(2, 300)])
        rows.append((c if rnd.random() > 0.02 else None, u))
    df = spark.createDataFrame(rows, "customer_id long, underlying_customer_id long")
    got = {r["member_id"]: r["group_id"] for r in graph.link_groups(df).collect()}
    pairs = [(c, u) for c, u in rows if c is not None and u is not None]
    singles = [x for r in rows for x in r if x is not None]
    assert got == _components(pairs, singles)


def test_ultimate_parent_with_chains_branches_and_cycles(spark):
    # (underlying, customer): 1 <- 2 <- 3, 4 -> 3 and 4 -> 9, cycle 5 <-> 6 above 7
    rows = [(2, 1), (3, 2), (4, 3), (4, 9), (5, 6), (6, 5), (7, 6), (8, None)]
    df = spark.createDataFrame([(c, u) for u, c in rows], "customer_id long, underlying_customer_id long")
    got = {r["customer_id"]: (r["ultimate_parent_id"], r["is_top"]) for r in graph.ultimate_parent(df).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (1, False), 4: (1, False), 9: (9, True),
                   5: (None, False), 6: (None, False), 7: (None, False), 8: (8, True)}


def test_deep_chains_settle_in_few_rounds(spark, monkeypatch):
    from partymerge.operators import graph as steps
    stored, write = [], steps.materialize_measured
    monkeypatch.setattr(steps, "materialize_measured", lambda *a: stored.append(a[1]) or write(*a))
    # A made-up chain of 2,000 links under customer 0, and a cycle with a tail.
    rows = [(i, i + 1) for i in range(2000)] + [(9001, 9002), (9002, 9001), (9002, 9003)]
    df = spark.createDataFrame(rows, "customer_id long, underlying_customer_id long")
    got = {r["customer_id"]: r["ultimate_parent_id"] for r in graph.ultimate_parent(df).collect()}
    assert got == {i: 0 for i in range(2001)} | {9001: None, 9002: None, 9003: None}
    assert len(stored) <= 15


def _within(est, exact, frac=0.05):
    return abs(est - exact) <= math.ceil(frac * exact)


def test_approx_distinct_within_five_percent(spark):
    folder = data_dir("sf0.01")
    lk = table(spark, folder, CUSTOMER_LINK)
    est = {r["instance"]: r for r in links.approx_distinct_customers_by_instance(lk).collect()}
    from pyspark.sql import functions as F
    from partymerge.functions.text import recode_trimmed_expr
    exact = (lk.withColumn("instance", recode_trimmed_expr("instance", {"CORE_KLX": "CORE_KL"}))
             .groupBy("instance").agg(F.countDistinct("customer_id").alias("c"),
                                      F.countDistinct("underlying_customer_id").alias("u")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert _within(est[r["instance"]]["approx_customers"], r["c"])
        assert _within(est[r["instance"]]["approx_underlying"], r["u"])
    pa = table(spark, folder, PARTY_APPLICATION)
    est = {r["region"]: r["approx_parties"] for r in party.approx_distinct_global_ids_by_region(pa).collect()}
    from partymerge.functions.regions import classify_expr
    from partymerge.plans.config import DEFAULT_REGION_RULES
    exact = (pa.select(classify_expr("site_name", DEFAULT_REGION_RULES, "instance").alias("region"), "global_id")
             .groupBy("region").agg(F.countDistinct("global_id").alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert _within(est[r["region"]], r["n"])


def test_fanout_quantiles_within_rank_error(spark):
    lk = table(spark, data_dir("sf0.01"), CUSTOMER_LINK)
    q = links.approx_link_fanout_quantiles(lk).first()
    fan = sorted(r["distinct_underlying"] for r in links.customer_link_counts(lk).collect())
    n = len(fan)
    for frac, v in ((0.5, q["q50"]), (0.9, q["q90"]), (0.99, q["q99"])):
        at_most = sum(1 for f in fan if f <= v) / n
        below = sum(1 for f in fan if f < v) / n
        assert at_most >= frac - 0.01 and below <= frac + 0.01


def _top_ancestors_brute(edges, vertices):
    parents = {}
    for child, parent in edges:
        if child != parent:
            parents.setdefault(child, set()).add(parent)
    out = {}
    for v in vertices:
        seen, stack, tops = {v}, [v], set()
        while stack:
            x = stack.pop()
            if not parents.get(x):
                tops.add(x)
            for p in parents.get(x, ()):
                if p not in seen:
                    seen.add(p)
                    stack.append(p)
        out[v] = (min(tops) if tops else None, not parents.get(v))
    return out


def test_ultimate_parent_on_odd_tables(spark):
    lk = table(spark, data_dir("odd"), CUSTOMER_LINK)
    pairs = [(r[0], r[1]) for r in lk.select("underlying_customer_id", "customer_id").collect()]
    edges = [(u, c) for u, c in pairs if u is not None and c is not None]
    vertices = {x for pair in pairs for x in pair if x is not None}
    got = {r["customer_id"]: (r["ultimate_parent_id"], r["is_top"]) for r in graph.ultimate_parent(lk).collect()}
    assert got == _top_ancestors_brute(edges, vertices)
