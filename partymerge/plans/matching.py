"""Matching customers to group-wide parties: by linked ids and by misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partymerge.functions.text import canonical_instance, digits_text, normalized_name, not_blank
from partymerge.operators.combine import join_per_key
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.links import LINKED_CUSTOMERS_SQL, linked_customers_job
from partymerge.plans.party import PARTY_LATEST_SQL, party_latest_job
from partymerge.plans.tables import PARTY_APPLICATION, table
from partymerge.sources.storage import materialize


def customer_global_id_match(links: DataFrame, latest: DataFrame, cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Group-wide party id of every customer in the published link table.

    Customers on either end of a link are matched to the records of the party
    table with the same instance and the same number as id, however it is
    padded.  ``match_status`` is ``matched`` when those records agree on one
    group-wide id, ``ambiguous`` when they name several, ``no_global_id`` when
    they name none and ``unmatched`` when there is no record.  Both join sides
    have one row per customer.
    """
    instance = canonical_instance("instance", cfg.instance_renames).alias("instance")
    local = (links.select(instance, F.explode(F.array("customer_id", "underlying_customer_id")).alias("id"))
             .select("instance", digits_text("id").alias("customer_id")).dropna().distinct())
    known = (latest.select(instance, digits_text("customer_id").alias("customer_id"),
                           F.when(not_blank("global_id"), F.col("global_id")).alias("global_id"))
             .dropna(subset=["instance", "customer_id"])
             .groupBy("instance", "customer_id")
             .agg(F.countDistinct("global_id").alias("candidates"), F.min("global_id").alias("global_id")))
    n = F.col("candidates")
    status = (F.when(n.isNull(), "unmatched").when(n == 0, "no_global_id").when(n == 1, "matched").otherwise("ambiguous"))
    return local.join(known, ["instance", "customer_id"], "left").select(
        "instance", "customer_id", status.alias("match_status"),
        F.when(n == 1, F.col("global_id")).alias("global_id"), F.coalesce(n, F.lit(0)).cast("bigint").alias("candidates"))


def customer_global_id_match_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`customer_global_id_match`."""
    return customer_global_id_match(linked_customers_job(spark, folder), party_latest_job(spark, folder))


def _number_sql(c: str) -> str:
    t = f"regexp_replace(trim({c}, ' '), '\\.0$', '')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN coalesce(nullif(ltrim({t}, '0'), ''), '0') END"


_INSTANCE_SQL = "CASE WHEN trim(instance, ' ') = 'CORE_KLX' THEN 'CORE_KL' ELSE trim(instance, ' ') END AS instance"

CUSTOMER_GLOBAL_ID_MATCH_SQL = f"""
WITH links AS ({LINKED_CUSTOMERS_SQL}),
c AS (SELECT {_INSTANCE_SQL}, {_number_sql('customer_id')} AS customer_id FROM links
      UNION SELECT {_INSTANCE_SQL}, {_number_sql('underlying_customer_id')} FROM links),
p AS (SELECT {_INSTANCE_SQL}, {_number_sql('customer_id')} AS customer_id,
             CASE WHEN trim(global_id, ' ') <> '' THEN global_id END AS global_id, true AS known FROM ({PARTY_LATEST_SQL}) l),
m AS (SELECT c.instance, c.customer_id, count(DISTINCT global_id) AS candidates, min(global_id) AS one, max(known) AS known
      FROM c LEFT JOIN p ON p.instance = c.instance AND p.customer_id = c.customer_id
      WHERE c.instance IS NOT NULL AND c.customer_id IS NOT NULL GROUP BY ALL)
SELECT instance, customer_id,
       CASE WHEN known IS NULL THEN 'unmatched' WHEN candidates = 0 THEN 'no_global_id'
            WHEN candidates = 1 THEN 'matched' ELSE 'ambiguous' END AS match_status,
       CASE WHEN candidates = 1 THEN one END AS global_id, candidates
FROM m"""


def _without_each_character(name: Column) -> Column:
    """Per character position: that position and a hash of the text without that character."""
    return F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.struct(
        i.alias("position"),
        F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))).alias("rest")))


def party_name_near_matches(party: DataFrame) -> DataFrame:
    """Pairs of customer names that differ by one inserted, missing or replaced character.

    Names are compared without regard to case and extra spaces; each comes with
    the number of customers that carry it.  Two names with one character
    replaced are equal once that position is taken out of both; a name with one
    character too many equals the other once it is taken out.  So equal hashes
    of shortened names give the candidates, nearly all of them true pairs
    however common the names' parts are, and the edit distance decides.  There
    is a hash per character, so only numbers stand beside them; the names
    themselves join the candidates.
    """
    customers = (party.select(normalized_name("customer_name").alias("name"), F.struct("instance", "customer_id").alias("key"))
                 .where(not_blank("name")).groupBy("name").agg(F.countDistinct("key").alias("customers")))
    names = materialize(customers.withColumn("id", F.monotonically_increasing_id()), "names")
    shorter = names.select("id", F.length("name").alias("size"), _without_each_character(F.col("name")).alias("cut"))
    slots = (shorter.select("id", "size", F.inline("cut"))
             .select("id", F.xxhash64("size", "position", "rest").alias("slot")))
    replaced = slots.alias("a").join(slots.alias("b"), "slot").where("a.id < b.id")
    extra = shorter.select("id", F.explode(F.array_distinct("cut.rest")).alias("rest"))
    whole = names.select("id", F.xxhash64("name").alias("rest"))
    inserted = extra.alias("a").join(whole.alias("b"), "rest").where("a.id != b.id")
    pairs = replaced.select("a.id", "b.id").union(inserted.select("a.id", "b.id")).toDF("id_1", "id_2")
    named = (pairs.join(names.toDF("name_1", "customers_1", "id_1"), "id_1")
             .join(names.toDF("name_2", "customers_2", "id_2"), "id_2"))
    in_order = F.col("name_1") < F.col("name_2")

    def side(column: str, first: str, second: str) -> Column:
        return F.when(in_order, F.col(f"{column}_{first}")).otherwise(F.col(f"{column}_{second}"))

    return named.where(F.levenshtein("name_1", "name_2", 1) == 1).select(
        side("name", "1", "2").alias("name_a"), side("name", "2", "1").alias("name_b"),
        side("customers", "1", "2").alias("customers_a"), side("customers", "2", "1").alias("customers_b"))


def party_name_near_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_name_near_matches`."""
    return party_name_near_matches(table(spark, folder, PARTY_APPLICATION))


def _least_shared(a: Column, b: Column, share: tuple[int, int]) -> Column:
    """Words that two sets of ``a`` and ``b`` words must share for ``share`` (a fraction) of all their words."""
    part, whole = share
    return F.ceil((a + b) * part / F.lit(part + whole)).cast("int")


def _similar_word_sets(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Pairs of different word sets, ``a`` and ``b``, that share enough of their words, with both counts.

    The words of a set stand in one order, rarest first.  Two sets that share
    enough words have their first common word near the front of both: at most
    as far back as each may have words that the other lacks.  So sets meet only
    by the words at their fronts, together with both sizes; common words stand
    at the back and bring nothing together unless a name has no others.  A set
    is sent once for each way to meet, so its words are numbers by then.
    """
    part, whole = share
    words = sets.select("id", F.explode("words").alias("word"))
    frequency = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
                            .withColumn("number", F.monotonically_increasing_id()), "words")
    ordered = materialize(
        join_per_key(words, frequency, "word").groupBy("id")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("sets", "number"))), lambda w: w["number"]).alias("words"))
        .withColumn("size", F.size("words")), "names")

    def fronts(name: str, own: str, other: str, low: Column, high: Column) -> DataFrame:
        """Every set with each size that a partner may have, and each word by which they can meet."""
        sized = (ordered.where(low <= high)
                 .select(F.col("id").alias(name), F.col("words").alias(f"{name}_words"), F.col("size").alias(own),
                         F.explode(F.sequence(low, high)).alias(other)))
        front = F.col(own) - _least_shared(F.col(own), F.col(other), share) + 1
        return sized.select("*", F.explode(F.slice(f"{name}_words", F.lit(1), front)).alias("word"))

    size = F.col("size")
    larger = fronts("a", "more", "fewer", F.ceil(size * part / F.lit(whole)).cast("int"), size)
    smaller = fronts("b", "fewer", "more", size, F.floor(size * whole / F.lit(part)).cast("int"))
    shared = F.array_intersect("a_words", "b_words")
    met = (larger.join(smaller, ["word", "more", "fewer"])
           .where((F.col("more") > F.col("fewer")) | (F.col("a") < F.col("b")))
           .withColumn("shared", shared).where(F.get("shared", F.lit(0)) == F.col("word")))  # each pair once, by its first common word
    both = F.size("shared")
    every = F.col("more") + F.col("fewer") - both
    return met.where(both * whole >= every * part).select("a", "b", both.alias("shared_words"), every.alias("all_words"))


#: Share of their words that two names must have in common, as a fraction.
LEAST_WORDS_SHARED = (4, 5)


def party_name_token_matches(party: DataFrame, share: tuple[int, int] = LEAST_WORDS_SHARED) -> DataFrame:
    """Pairs of customer names that share most of their words, in any order.

    Finds reordered and extended names, whatever their length.  Names are
    compared without regard to case, extra spaces and repeated words; those with
    the same words are matched as one set first, so each set is compared once.
    Sets go by a number, that of one of their names.
    """
    names = party.select(normalized_name("customer_name").alias("name")).where(not_blank("name")).distinct()
    words = F.array_distinct(F.split("name", " "))
    in_set = Window.partitionBy("_words")
    names = materialize(names.withColumn("_words", F.array_join(F.array_sort(words), " "))
                        .withColumn("names", F.count(F.lit(1)).over(in_set))
                        .withColumn("number", F.monotonically_increasing_id())
                        .withColumn("id", F.min("number").over(in_set)).drop("_words"), "names")
    pairs = _similar_word_sets(names.where("number = id").select("id", words.alias("words")), share)
    named = names.select("id", "name")
    across = (pairs.join(named.toDF("a", "name_1"), "a").join(named.toDF("b", "name_2"), "b")
              .select("name_1", "name_2", "shared_words", "all_words"))
    alike = names.where("names > 1").select("id", "name")
    size = F.size(F.array_distinct(F.split("name_1", " ")))
    same = (alike.withColumnRenamed("name", "name_1").join(alike.withColumnRenamed("name", "name_2"), "id")
            .where("name_1 < name_2").select("name_1", "name_2", size.alias("shared_words"), size.alias("all_words")))
    return across.unionByName(same).select(
        F.least("name_1", "name_2").alias("name_a"), F.greatest("name_1", "name_2").alias("name_b"),
        F.col("shared_words").cast("bigint"), F.col("all_words").cast("bigint"))


def party_name_token_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`party_name_token_matches`."""
    return party_name_token_matches(table(spark, folder, PARTY_APPLICATION))


PARTY_NAME_TOKEN_MATCHES_SQL = """
WITH n AS (SELECT DISTINCT regexp_replace(trim(lower(customer_name), ' '), ' +', ' ', 'g') AS name
           FROM party_application WHERE trim(customer_name, ' ') <> ''),
w AS (SELECT name, list_distinct(string_split(name, ' ')) AS words FROM n),
p AS (SELECT a.name AS name_a, b.name AS name_b, len(list_intersect(a.words, b.words)) AS shared_words,
             len(a.words) + len(b.words) AS both_words
      FROM w a JOIN w b ON a.name < b.name AND 4 * len(a.words) <= 5 * len(b.words) AND 4 * len(b.words) <= 5 * len(a.words))
SELECT name_a, name_b, shared_words, both_words - shared_words AS all_words
FROM p WHERE 5 * shared_words >= 4 * (both_words - shared_words)"""
