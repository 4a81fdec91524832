"""Graph operators on id pairs: connected components and top-most ancestors.

Both iterate plain joins and aggregations until nothing changes.  Every round
is written to the shared folder and read back, which cuts the lineage (so
plans stay small) and lets a lost executor cost one round, not the job.  A
hub vertex with a large share of the edges only meets joins whose other side
has one row per vertex; :func:`join_per_key` lets Spark split those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partymerge.operators.combine import join_per_key
from partymerge.sources.storage import materialize, materialize_measured

# Edges are kept as (a, b) with a > b throughout: the inputs are oriented that
# way and both star steps only ever link a vertex to a smaller one.


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to its smallest neighbour (or itself).

    A vertex's smallest neighbour is the least ``b`` among its edges as ``a``;
    its larger neighbours are the ``a`` of its edges as ``b``.
    """
    low = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("m"))
    linked = join_per_key(edges, low, "b", "left")
    return (linked.select("a", F.coalesce(F.least("m", "b"), F.col("b")).alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (join_per_key(edges, low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where(F.col("a") != F.col("b")))
    return moved.unionByName(low.select("a", F.col("m").alias("b"))).distinct()


def _stored_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The edges, written out, with their number and an order-free hash of them."""
    return materialize_measured(edges, "components", F.count(F.lit(1)).alias("edges"),
                                F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash"))


def connected_components(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Component of every vertex, labelled by its smallest member.

    ``edges`` has columns ``a`` and ``b`` (undirected, repeats and direction
    ignored); ``vertices`` has ``id`` and may hold isolated vertices.
    Returns ``member_id`` and ``group_id``.  Uses alternating large-star and
    small-star rounds (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), which settle in a logarithmic number of rounds.
    """
    current, before = _stored_edges(
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while before["edges"]:
        current, after = _stored_edges(_small_star(_large_star(current)))
        if after == before:
            break
        before = after
    labels = current.groupBy(F.col("a").alias("member_id")).agg(F.min("b").alias("group_id"))
    ids = vertices.select(F.col("id").alias("member_id")).where(F.col("member_id").isNotNull()).distinct()
    return (ids.join(labels, "member_id", "left")
            .select("member_id", F.coalesce("group_id", "member_id").alias("group_id")))


def _end_of_runs(single: DataFrame) -> DataFrame:
    """Follow each ``id`` through vertices with one parent to the first vertex, ``end``, that has none or several.

    ``single`` has ``id`` and ``end`` (the parent) for every vertex with one
    parent.  Each round doubles the distance that every pointer has covered,
    so a chain of n links takes about log2(n) rounds.  While any pointer can
    still reach an end, some pointer does so in each round; those that remain
    when none did run in a cycle and are left out.
    """
    open_before = None
    while True:
        ahead = single.select(F.col("id").alias("end"), F.col("end").alias("further"))
        moved = single.join(ahead, "end", "left")
        single, seen = materialize_measured(
            moved.select("id", F.coalesce("further", "end").alias("end"), F.col("further").isNotNull().alias("open")),
            "ancestors", F.count_if("open").alias("open"))
        if not seen["open"] or seen["open"] == open_before:
            return single.where("not open").select("id", "end")
        open_before = seen["open"]


def _spread_labels(up: DataFrame, tops: DataFrame) -> DataFrame:
    """Smallest top-most vertex above every vertex of ``up`` (``child``, ``parent``), and the tops themselves.

    Labels only ever decrease, so each round spreads just the labels that
    improved in the round before, until none does.
    """
    labels = changed = tops
    while True:
        offers = (join_per_key(up, changed.select(F.col("id").alias("parent"), "top_id"), "parent")
                  .groupBy(F.col("child").alias("id")).agg(F.min("top_id").alias("offer")))
        improved, seen = materialize_measured(
            offers.join(labels, "id", "left").where(F.col("top_id").isNull() | (F.col("offer") < F.col("top_id")))
            .select("id", F.col("offer").alias("top_id")), "ancestors", F.count(F.lit(1)).alias("rows"))
        if not seen["rows"]:
            return labels
        labels = materialize(labels.join(improved, "id", "left_anti").unionByName(improved), "ancestors")
        changed = improved


def top_ancestors(parent_edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Smallest top-most ancestor of every vertex, following child -> parent edges.

    ``parent_edges`` has ``child`` and ``parent``; a vertex without parents is
    top-most and its own ancestor.  Vertices that reach no top-most vertex
    (only cycles above them) get NULL.  Returns ``id``, ``top_id``, ``is_top``.

    Runs of vertices with a single parent are shortened first, so the rounds
    that spread labels follow the branchings above a vertex, not its depth.
    """
    up = materialize(parent_edges.where(F.col("child").isNotNull() & F.col("parent").isNotNull()
                                        & (F.col("child") != F.col("parent")))
                     .select("child", "parent").distinct(), "ancestors")
    ids = vertices.select("id").where(F.col("id").isNotNull()).distinct()
    parents = materialize(up.groupBy(F.col("child").alias("id"))
                          .agg(F.count(F.lit(1)).alias("parents"), F.min("parent").alias("end")), "ancestors")
    tops = materialize(ids.join(parents, "id", "left_anti").select("id", F.col("id").alias("top_id")), "ancestors")
    single = parents.where("parents = 1").select("id", "end")
    ends = _end_of_runs(single)
    branching = parents.where("parents > 1").select(F.col("id").alias("child"))
    targets = (single.select(F.col("id").alias("parent")).join(ends.withColumnRenamed("id", "parent"), "parent", "left")
               .withColumn("single", F.lit(True)))
    short = materialize(up.join(branching, "child", "left_semi").join(targets, "parent", "left")
                        .select("child", F.when(F.col("single"), F.col("end")).otherwise(F.col("parent")).alias("parent"))
                        .where("parent is not null and child != parent").distinct(), "ancestors")
    labels = _spread_labels(short, tops)
    below = ends.join(labels.select(F.col("id").alias("end"), "top_id"), "end").select("id", "top_id")
    return (ids.join(labels.unionByName(below), "id", "left").join(tops.select("id", F.lit(True).alias("is_top")), "id", "left")
            .select("id", "top_id", F.coalesce("is_top", F.lit(False)).alias("is_top")))


def _least_above(edges: DataFrame) -> DataFrame:
    """Per vertex of ``a`` -> ``b``: ``least``, the smallest vertex that leads to it, itself included.

    A vertex takes the smallest label of the vertices just above it, and that
    which its own label has by now; the latter shortens long paths.  Only labels
    that changed in the round before go along the edges: once they are few,
    Spark sends them to the edges and no longer shuffles those.
    """
    labels = materialize(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("least", F.col("id")), "circles")
    moved = labels
    while True:
        offers = (join_per_key(edges, moved.withColumnRenamed("id", "a"), "a")
                  .groupBy(F.col("b").alias("id")).agg(F.min("least").alias("offer")))
        ahead = join_per_key(labels, labels.select(F.col("id").alias("least"), F.col("least").alias("further")), "least")
        new = F.least("further", "offer")
        labels, seen = materialize_measured(
            ahead.join(offers, "id", "left").select("id", new.alias("least"), (new < F.col("least")).alias("changed")),
            "circles", F.count_if("changed").alias("changed"))
        if not seen["changed"]:
            return labels.drop("changed")
        moved = materialize(labels.where("changed").select("id", "least"), "circles")
        labels = labels.drop("changed")


def circle_groups(edges: DataFrame) -> DataFrame:
    """Vertices that can reach each other along ``a`` -> ``b``: ``member_id`` and ``group_id``, the group's smallest.

    Only vertices that share a group with another one are returned.  Every
    vertex looks for the smallest vertex that leads to it and the smallest one
    that it leads to.  If both are the same, it lies on a circle with that one.
    All members of a group find the same two, so the search goes on only along
    edges whose ends agree on both, without the groups found.
    """
    left = edges.where("a is not null and b is not null and a != b").select("a", "b").distinct()
    groups = None
    while True:
        # A vertex that nothing leads to, or that leads nowhere, is on no circle.
        inner = left.select(F.col("a").alias("id")).intersect(left.select(F.col("b").alias("id")))
        for end in ("a", "b"):
            left = join_per_key(left, inner.withColumnRenamed("id", end), end)
        left, size = materialize_measured(left.select("a", "b"), "circles", F.count(F.lit(1)).alias("edges"))
        if not size["edges"]:
            break
        below = _least_above(left.select(F.col("b").alias("a"), F.col("a").alias("b"))).withColumnRenamed("least", "below")
        found = materialize(_least_above(left).join(below, "id"), "circles")
        group = found.where("least = below").select("id", "least")
        groups = group if groups is None else groups.unionByName(group)
        rest = found.where("least != below").select("id", F.struct("least", "below").alias("both"))
        left = (join_per_key(join_per_key(left, rest.toDF("a", "both_a"), "a"), rest.toDF("b", "both_b"), "b")
                .where("both_a = both_b").select("a", "b"))
    if groups is None:
        return edges.sparkSession.createDataFrame([], "member_id long, group_id long")
    several = groups.groupBy("least").count().where("count > 1").select("least")
    return join_per_key(groups, several, "least").select(F.col("id").alias("member_id"), F.col("least").alias("group_id"))
