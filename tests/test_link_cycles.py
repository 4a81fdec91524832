"""Customers that own each other in a circle, against reachability worked out one customer at a time."""

from __future__ import annotations

import random

from partymerge.plans.graph import link_cycles


def _expected(links):
    below = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            below.setdefault(a, set()).add(b)

    def reached(start):
        seen, todo = set(), [start]
        while todo:
            new = below.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        return seen
    reach = {a: reached(a) for a in below}
    groups = {a: {b for b in reach[a] if a in reach.get(b, ())} | {a} for a in reach}
    return {(a, min(group), len(group)) for a, group in groups.items() if len(group) > 1}


def _found(spark, links):
    rows = [tuple(r) for r in link_cycles(spark.createDataFrame(links, "customer_id long, underlying_customer_id long")).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_nested_touching_and_joined_circles(spark):
    ring = lambda *ids: list(zip(ids, (*ids[1:], ids[0])))
    links = [*ring(10, 11, 12), *ring(11, 13), *ring(12, 14, 15, 16),  # touching and nested: one group
             *ring(30, 31), (12, 30), (31, 40), (40, 41), *ring(41, 42, 43), *ring(20, 21),  # apart, joined one way
             (1, 10), (43, 2), (2, 3), (5, 5), (None, 10), (10, None), (30, 31)]
    found = _found(spark, links)
    assert found == _expected(links)
    assert {(a, g) for a, g, _ in found if a in (16, 13, 31, 43, 21)} == {(16, 10), (13, 10), (31, 30), (43, 41), (21, 20)}


def test_random_links(spark):
    rnd = random.Random(8)
    links = [(rnd.randrange(160), rnd.randrange(160)) for _ in range(190)] + [(200, i) for i in range(60)] + [(59, 200)]
    assert _found(spark, links) == _expected(links)


def test_no_circles(spark):
    assert _found(spark, [(1, 2), (2, 3), (1, 3), (4, 4)]) == set()
