"""Ratings over time, beside the applications: as of an approval, coverage and defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.functions.text import digits_value, not_blank
from partymerge.operators.combine import join_per_key
from partymerge.operators.projection import zero_pad
from partymerge.operators.timeline import last_known, state_periods, unbroken_runs
from partymerge.plans.party import PARTY_VALIDITY_INTERVALS_SQL, party_validity_intervals
from partymerge.plans.tables import MONTHLY_RATING, PARTY_APPLICATION, table

#: A rating this many months old still counts for an approval.
OLDEST_RATING = 12
DEFAULT_CLASS = "D"


def usable_readings(ratings: DataFrame) -> DataFrame:
    """Readings with a real month and a rating, with ``month`` counted from year 0."""
    usable = ratings.where(F.col("yyyymm").rlike(r"^[0-9]{4}(0[1-9]|1[0-2])\z") & not_blank("rating"))
    year, month = (F.substring("yyyymm", start, size).cast("int") for start, size in ((1, 4), (5, 2)))
    return usable.withColumn("month", year * 12 + month - 1)


def _month_of(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _first_day(month: Column | str) -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def _customer_number() -> Column:
    return digits_value("customer_id", strip_decimal_zero=False)


def application_rating_as_of(party: DataFrame, ratings: DataFrame, oldest: int = OLDEST_RATING) -> DataFrame:
    """Each application with its customer's rating as it was known when the application was approved.

    That is the last usable reading of the approval month or of the ``oldest``
    months before it, NULL if there is none.  The reading is looked up once per
    customer and month; applications then join it by that pair, and those that
    name no customer or date are spread by a hash instead.
    """
    readings = usable_readings(ratings).select(F.col("customer_id").alias("_customer"), F.col("month").alias("_month"),
                                               "rating_id", "yyyymm", "rating")
    rows = party.select("source_name", "serial_number", "instance", "customer_id", "approval_date",
                        _customer_number().alias("_customer"), _month_of("approval_date").alias("_month"))
    found = last_known(readings, rows.dropna(subset=["_customer", "_month"]), ["_customer"], "_month", ["rating_id"], oldest)
    key = F.concat_ws(" ", F.col("_customer"), F.col("_month"))
    spread = F.concat(F.lit("no reading "), F.xxhash64("source_name", "serial_number", "customer_id"))
    rows = rows.withColumn("_key", F.when(F.col("_customer").isNotNull() & F.col("_month").isNotNull(), key).otherwise(spread))
    per_key = found.select(key.alias("_key"), "fact")
    return join_per_key(rows, per_key, "_key", "left").select(
        "source_name", "serial_number", "instance", "customer_id", "approval_date",
        F.col("fact.yyyymm").alias("rating_yyyymm"), F.col("fact.rating").alias("rating"),
        (F.col("_month") - F.col("fact._month")).alias("rating_age"))


def application_rating_as_of_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`application_rating_as_of`."""
    return application_rating_as_of(table(spark, folder, PARTY_APPLICATION), table(spark, folder, MONTHLY_RATING))


_USABLE_SQL = """
SELECT *, CAST(substr(yyyymm, 1, 4) AS INTEGER) * 12 + CAST(substr(yyyymm, 5, 2) AS INTEGER) - 1 AS month
FROM monthly_rating WHERE regexp_full_match(yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') AND trim(rating, ' ') <> ''"""

_CUSTOMER_SQL = """CASE WHEN regexp_full_match(trim(customer_id, ' '), '[0-9]+')
                        THEN TRY_CAST(trim(customer_id, ' ') AS BIGINT) END"""

APPLICATION_RATING_AS_OF_SQL = f"""
WITH r AS ({_USABLE_SQL}),
a AS (SELECT *, row_number() OVER () AS n, {_CUSTOMER_SQL} AS customer,
             year(approval_date) * 12 + month(approval_date) - 1 AS approved FROM party_application)
SELECT source_name, serial_number, instance, customer_id, approval_date, rating_yyyymm, rating, rating_age FROM (
  SELECT a.*, r.yyyymm AS rating_yyyymm, r.rating, CAST(approved - r.month AS INTEGER) AS rating_age,
         row_number() OVER (PARTITION BY n ORDER BY r.month DESC NULLS LAST, r.rating_id DESC) AS k
  FROM a LEFT JOIN r ON r.customer_id = a.customer AND r.month BETWEEN approved - 12 AND approved) t
WHERE k = 1"""


def rating_coverage_spans(ratings: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a customer has a usable rating; gaps between them need a new one."""
    def digits(month: str) -> Column:
        return F.floor(F.col(month) / 12) * 100 + F.col(month) % 12 + 1
    spans = unbroken_runs(usable_readings(ratings), ["customer_id"], "month").select(
        "customer_id", digits("first").alias("first_ym"), digits("last").alias("last_ym"), F.col("length").cast("int").alias("months"))
    return zero_pad(zero_pad(spans, "first_ym", 6), "last_ym", 6)


def rating_coverage_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_coverage_spans`."""
    return rating_coverage_spans(table(spark, folder, MONTHLY_RATING))


RATING_COVERAGE_SPANS_SQL = f"""
SELECT customer_id, min(yyyymm) AS first_ym, max(yyyymm) AS last_ym, CAST(count(*) AS INTEGER) AS months
FROM (SELECT customer_id, yyyymm, month - row_number() OVER (PARTITION BY customer_id ORDER BY month) AS run
      FROM (SELECT DISTINCT customer_id, yyyymm, month FROM ({_USABLE_SQL}) u) d) t
GROUP BY customer_id, run"""


def default_periods(ratings: DataFrame) -> DataFrame:
    """Per customer: the periods of default, from the first day rated so to the day before another rating."""
    monthly = (usable_readings(ratings).groupBy("customer_id", "month")
               .agg(F.max(F.struct("rating_id", "rating"))["rating"].alias("rating")))
    return (state_periods(monthly, ["customer_id"], "month", F.col("rating") == DEFAULT_CLASS)
            .select("customer_id", _first_day("first").alias("start"), F.date_sub(_first_day("until"), 1).alias("end")))


def validity_default_overlap(party: DataFrame, ratings: DataFrame) -> DataFrame:
    """Parts of each application version's validity in which its customer was in default.

    A customer's default periods, at most one for every two months, travel as
    one row, so versions meet only those of their own customer and each
    version picks the ones it overlaps; ``default_to`` is NULL while both last.
    """
    periods = (default_periods(ratings).groupBy(F.col("customer_id").alias("_customer"))
               .agg(F.collect_list(F.struct("start", "end")).alias("_periods")))
    versions = party_validity_intervals(party).withColumn("_customer", _customer_number()).where("_customer is not null")
    overlapping = F.filter("_periods", lambda p: (
        (p["start"] <= F.coalesce("effective_to", p["start"])) & (F.coalesce(p["end"], F.col("effective_from")) >= F.col("effective_from"))))
    return (join_per_key(versions, periods, "_customer").withColumn("_period", F.explode(overlapping))
            .select("instance", "customer_id", "effective_from", "serial_number",
                    F.greatest("effective_from", "_period.start").alias("default_from"),
                    F.least("effective_to", "_period.end").alias("default_to")))


def validity_default_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`validity_default_overlap`."""
    return validity_default_overlap(table(spark, folder, PARTY_APPLICATION), table(spark, folder, MONTHLY_RATING))


VALIDITY_DEFAULT_OVERLAP_SQL = f"""
WITH m AS (SELECT customer_id, make_date(CAST(month // 12 AS INTEGER), CAST(month % 12 + 1 AS INTEGER), 1) AS start, rating
           FROM ({_USABLE_SQL}) u QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY rating_id DESC) = 1),
n AS (SELECT *, lead(start) OVER (PARTITION BY customer_id ORDER BY start) AS until,
             count_if(rating <> 'D') OVER (PARTITION BY customer_id ORDER BY start) AS block FROM m),
p AS (SELECT customer_id, min(start) AS start, CASE WHEN count(until) = count(*) THEN max(until) - 1 END AS stop
      FROM n WHERE rating = 'D' GROUP BY customer_id, block),
v AS (SELECT *, {_CUSTOMER_SQL} AS customer FROM ({PARTY_VALIDITY_INTERVALS_SQL}) i)
SELECT instance, v.customer_id, effective_from, serial_number, greatest(effective_from, start) AS default_from,
       CASE WHEN effective_to IS NULL THEN stop WHEN stop IS NULL THEN effective_to ELSE least(effective_to, stop) END AS default_to
FROM v JOIN p ON p.customer_id = v.customer
WHERE (effective_to IS NULL OR start <= effective_to) AND (stop IS NULL OR stop >= effective_from)"""
