"""Customer groups and ultimate parents from the customer links.

Links connect customers to their underlying customers.  Groups are the
connected components of that graph (used for matching and group exposure);
the ultimate parent of a customer is the top-most customer reached by
following links from underlying customer up to customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.operators.graph import circle_groups, connected_components, top_ancestors
from partymerge.functions.text import digits_value
from partymerge.plans.ratings import RATING_CLASSES, RATING_LATEST_SQL, rating_latest
from partymerge.plans.tables import CUSTOMER_LINK, MONTHLY_RATING, PARTY_APPLICATION, table


def _vertices(links: DataFrame) -> DataFrame:
    return (links.select(F.col("customer_id").alias("id"))
            .unionByName(links.select(F.col("underlying_customer_id").alias("id"))))


def link_groups(links: DataFrame) -> DataFrame:
    """Group of every customer id: the smallest id connected to it by links."""
    edges = links.select(F.col("customer_id").alias("a"), F.col("underlying_customer_id").alias("b"))
    return connected_components(edges, _vertices(links))


def link_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_groups`."""
    return link_groups(table(spark, folder, CUSTOMER_LINK))


def link_group_sizes(groups: DataFrame) -> DataFrame:
    """How many groups have each size."""
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return sizes.groupBy("group_size").agg(F.count(F.lit(1)).alias("group_count"))


def link_group_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_group_sizes`."""
    return link_group_sizes(link_groups_job(spark, folder))


def ultimate_parent(links: DataFrame) -> DataFrame:
    """Top-most customer above every customer id (smallest one when several).

    ``ultimate_parent_id`` is NULL when only a cycle of links lies above the
    customer; ``is_top`` marks customers that are nobody's underlying customer.
    """
    edges = links.select(F.col("underlying_customer_id").alias("child"), F.col("customer_id").alias("parent"))
    tops = top_ancestors(edges, _vertices(links))
    return tops.select(F.col("id").alias("customer_id"), F.col("top_id").alias("ultimate_parent_id"), "is_top")


def ultimate_parent_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`ultimate_parent`."""
    return ultimate_parent(table(spark, folder, CUSTOMER_LINK))


_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT customer_id AS a, underlying_customer_id AS b FROM customer_link
  WHERE customer_id IS NOT NULL AND underlying_customer_id IS NOT NULL
  UNION SELECT underlying_customer_id, customer_id FROM customer_link
  WHERE customer_id IS NOT NULL AND underlying_customer_id IS NOT NULL),
v AS (SELECT customer_id AS id FROM customer_link WHERE customer_id IS NOT NULL
      UNION SELECT underlying_customer_id FROM customer_link WHERE underlying_customer_id IS NOT NULL),
r(id, g) AS (SELECT id, id FROM v UNION SELECT e.b, r.g FROM r JOIN e ON e.a = r.id WHERE r.g < e.b)
SELECT id AS member_id, min(g) AS group_id FROM r GROUP BY id"""

LINK_GROUPS_SQL = _GROUPS_SQL

LINK_GROUP_SIZES_SQL = f"""
SELECT group_size, count(*) AS group_count
FROM (SELECT group_id, count(*) AS group_size FROM ({_GROUPS_SQL}) g GROUP BY group_id) s
GROUP BY group_size"""


def link_group_exposure(groups: DataFrame, party: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Per link group: members, members with a party application, and the top member's rating.

    ``groups`` holds ``member_id``/``group_id`` (see :func:`link_groups`);
    a member has a party record when some application's customer id (spaces
    trimmed, digits) has its value.  The group's top member is its smallest
    id (the ``group_id``); its latest usable rating comes from
    ``latest_ratings`` (``customer_id``, ``yyyymm``, ``rating``), NULL when it
    has none.  All joins are one row per id on at least one side.
    """
    party_ids = (party.select(digits_value("customer_id", strip_decimal_zero=False).alias("member_id"))
                 .where(F.col("member_id").isNotNull()).distinct()
                 .withColumn("_has_party", F.lit(1)))
    sized = (groups.join(party_ids, "member_id", "left")
             .groupBy("group_id")
             .agg(F.count(F.lit(1)).alias("members"), F.count("_has_party").alias("members_with_party")))
    top = latest_ratings.select(F.col("customer_id").alias("group_id"), F.col("yyyymm").alias("top_rating_month"),
                                F.col("rating").alias("top_rating"))
    return sized.join(top, "group_id", "left").select(
        "group_id", "members", "members_with_party", "top_rating", "top_rating_month")


def link_group_exposure_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_group_exposure`."""
    return link_group_exposure(link_groups(table(spark, folder, CUSTOMER_LINK)),
                               table(spark, folder, PARTY_APPLICATION),
                               rating_latest(table(spark, folder, MONTHLY_RATING)))


LINK_GROUP_EXPOSURE_SQL = f"""
WITH g AS ({_GROUPS_SQL}),
p AS (SELECT DISTINCT TRY_CAST(trim(customer_id, ' ') AS HUGEINT) AS member_id FROM party_application
      WHERE regexp_full_match(trim(customer_id, ' '), '[0-9]+')),
s AS (SELECT g.group_id, count(*) AS members, count(p.member_id) AS members_with_party
      FROM g LEFT JOIN p ON p.member_id = g.member_id GROUP BY g.group_id),
r AS ({RATING_LATEST_SQL})
SELECT s.group_id, s.members, s.members_with_party, r.rating AS top_rating, r.yyyymm AS top_rating_month
FROM s LEFT JOIN r ON r.customer_id = s.group_id"""


def link_group_ratings(groups: DataFrame, latest_ratings: DataFrame) -> DataFrame:
    """Per link group: how many members have each rating class, and the worst class among them.

    ``groups`` holds ``member_id``/``group_id``, ``latest_ratings`` one
    ``rating`` per ``customer_id``.  Members without a rating count only in
    ``members``; ratings outside the classes count in ``other_ratings`` and are
    never the worst.  Both join sides have one row per customer.
    """
    rated = groups.join(latest_ratings.select(F.col("customer_id").alias("member_id"), "rating"), "member_id", "left")
    rank = F.array_position(F.array(*map(F.lit, RATING_CLASSES)), F.col("rating"))
    counts = {f"class_{c.lower()}": F.count_if(F.col("rating") == c) for c in RATING_CLASSES}
    worst = F.max(F.when(rank > 0, F.struct(rank.alias("rank"), "rating")))
    return (rated.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("members"), F.count("rating").alias("rated_members"),
                 worst["rating"].alias("worst_rating"), *[n.alias(name) for name, n in counts.items()],
                 F.count_if(rank == 0).alias("other_ratings")))


def link_group_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_group_ratings`."""
    return link_group_ratings(link_groups(table(spark, folder, CUSTOMER_LINK)),
                              rating_latest(table(spark, folder, MONTHLY_RATING)))


_CLASS_COUNTS_SQL = ", ".join(f"count(*) FILTER (WHERE rating = '{c}') AS class_{c.lower()}" for c in RATING_CLASSES)

LINK_GROUP_RATINGS_SQL = f"""
WITH m AS (SELECT g.group_id, r.rating, TRY_CAST(replace(r.rating, 'D', '11') AS INTEGER) AS level
           FROM ({_GROUPS_SQL}) g LEFT JOIN ({RATING_LATEST_SQL}) r ON r.customer_id = g.member_id),
k AS (SELECT group_id, rating, CASE WHEN rating IN {RATING_CLASSES} THEN level END AS level FROM m)
SELECT group_id, count(*) AS members, count(rating) AS rated_members, arg_max(rating, level) AS worst_rating,
       {_CLASS_COUNTS_SQL}, count(rating) - count(level) AS other_ratings
FROM k GROUP BY group_id"""


def link_cycles(links: DataFrame) -> DataFrame:
    """Customers that own each other in a circle, each with its group's smallest member and size.

    Above such a customer there may be no top-most one, so its links need a
    check.  Circles that touch or contain one another are one group.
    """
    groups = circle_groups(links.select(F.col("customer_id").alias("a"), F.col("underlying_customer_id").alias("b")))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "group_id").select("member_id", F.col("group_id").alias("cycle_id"), "members")


def link_cycles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`link_cycles`."""
    return link_cycles(table(spark, folder, CUSTOMER_LINK))


LINK_CYCLES_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT customer_id AS a, underlying_customer_id AS b FROM customer_link
                     WHERE customer_id <> underlying_customer_id),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
c AS (SELECT x.a AS member_id, least(x.a, min(x.b)) AS cycle_id
      FROM r x JOIN r y ON y.a = x.b AND y.b = x.a WHERE x.a <> x.b GROUP BY x.a)
SELECT member_id, cycle_id, count(*) OVER (PARTITION BY cycle_id) AS members FROM c"""
