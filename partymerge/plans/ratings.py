"""Monthly credit ratings: lags, gap fills, calendars and latest usable rating.

Readings of a customer are ordered by month descending (then rating id), so
"earlier" rows in that order are later months: a blank reading is filled
from the nearest later usable reading at most three readings away.  All the
windowed steps use the skew-safe lag operator, so a customer with a very
large share of the readings does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partymerge.functions.dates import month_end
from partymerge.functions.text import is_blank, not_blank
from partymerge.operators.calendar import month_spine
from partymerge.operators.dedupe import latest_per_key
from partymerge.operators.sequence import bounded_backfill, lag_columns, next_available
from partymerge.plans.config import DEFAULTS
from partymerge.plans.tables import MONTHLY_RATING, REPORTING_WINDOW, table

# Rating classes from best to worst; D is default.
RATING_CLASSES = ("1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "D")


def reading_order() -> list:
    """Month descending (malformed-but-present before NULL), then rating id."""
    return [F.col("yyyymm").desc_nulls_last(), F.col("rating_id").asc()]


READING_COLUMNS = ("rating_id", "customer_id", "yyyymm", "rating")


def valid_readings(ratings: DataFrame) -> DataFrame:
    """Readings whose month is exactly six ASCII digits, with ``yyyy`` and ``mm``."""
    return (ratings.where(F.col("yyyymm").rlike(r"^[0-9]{6}\z"))
            .withColumn("yyyy", F.substring("yyyymm", 1, 4))
            .withColumn("mm", F.substring("yyyymm", 5, 2)))


def rating_month_spine(ratings: DataFrame) -> DataFrame:
    """Every month of every year in which each customer has a reading."""
    return month_spine(valid_readings(ratings), "yyyy", by=["customer_id"]).select("customer_id", "yyyy", "mm")


def rating_month_spine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_month_spine`."""
    return rating_month_spine(table(spark, folder, MONTHLY_RATING))


RATING_MONTH_SPINE_SQL = """
SELECT DISTINCT customer_id, substr(yyyymm, 1, 4) AS yyyy, lpad(CAST(i AS VARCHAR), 2, '0') AS mm
FROM monthly_rating CROSS JOIN range(1, 13) t(i) WHERE regexp_full_match(yyyymm, '[0-9]{6}')"""


def rating_lags(ratings: DataFrame, look_ahead: int = DEFAULTS.look_ahead) -> DataFrame:
    """Each reading with the raw ratings of the next readings in time."""
    return lag_columns(ratings.select(*READING_COLUMNS), "rating", reading_order(), "yyyymm",
                       range(1, look_ahead + 1), by=["customer_id"], prefix="rating_lag")


def rating_lags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_lags`."""
    return rating_lags(table(spark, folder, MONTHLY_RATING))


_LAGS_SQL = """
SELECT rating_id, customer_id, yyyymm, rating,
       lag(rating, 1) OVER w AS rating_lag1, lag(rating, 2) OVER w AS rating_lag2,
       lag(rating, 3) OVER w AS rating_lag3
FROM monthly_rating WINDOW w AS (PARTITION BY customer_id ORDER BY yyyymm DESC NULLS LAST, rating_id ASC)"""

RATING_LAGS_SQL = _LAGS_SQL


def _usable_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL AND length(trim({c}, ' ')) > 0 THEN {c} END"


_NEXT_SQL = f"""
SELECT rating_id, customer_id, yyyymm, rating,
       coalesce({_usable_sql('rating_lag1')}, {_usable_sql('rating_lag2')}, {_usable_sql('rating_lag3')})
         AS next_rating
FROM ({_LAGS_SQL}) l"""


def rating_next_available(ratings: DataFrame, look_ahead: int = DEFAULTS.look_ahead) -> DataFrame:
    """Each reading with the nearest usable rating among the next readings."""
    return next_available(ratings.select(*READING_COLUMNS), "rating", reading_order(), "yyyymm", "next_rating",
                          look_ahead, by=["customer_id"])


def rating_next_available_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_next_available`."""
    return rating_next_available(table(spark, folder, MONTHLY_RATING))


RATING_NEXT_AVAILABLE_SQL = _NEXT_SQL


def rating_backfill(ratings: DataFrame, look_ahead: int = DEFAULTS.look_ahead) -> DataFrame:
    """Blank readings filled from the nearest later usable reading (original values only)."""
    return bounded_backfill(ratings.select(*READING_COLUMNS), "rating", reading_order(), "yyyymm", look_ahead,
                            by=["customer_id"])


def rating_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_backfill`."""
    return rating_backfill(table(spark, folder, MONTHLY_RATING))


RATING_BACKFILL_SQL = f"""
SELECT rating_id, customer_id, yyyymm,
       CASE WHEN (rating IS NULL OR length(trim(rating, ' ')) = 0) AND next_rating IS NOT NULL
            THEN next_rating ELSE rating END AS rating
FROM ({_NEXT_SQL}) n"""


def rating_month_lookup(ratings: DataFrame, look_ahead: int = DEFAULTS.look_ahead) -> DataFrame:
    """Per customer, every month of observed years with its reading and gap fill.

    Months without a reading are found where a year's months are gathered (at
    most twelve), without a join.  Neighbouring ones travel as one row and part
    only when their gap fill is known.
    """
    readings = valid_readings(ratings).select("customer_id", "yyyy", "mm", "rating_id", "rating")
    # A reading's year is observed by definition, so it lies in the calendar
    # exactly when its month is a real month: a filter, not a join.
    in_calendar = F.col("mm").between("01", "12")
    # Going back from each month with a reading, and from the year's end, to the month with a reading before it.
    years = readings.groupBy("customer_id", "yyyy").agg(F.collect_set(F.when(in_calendar, F.col("mm").cast("int"))).alias("seen"))
    before = F.coalesce(F.array_max(F.filter("seen", lambda m: m < F.col("end"))), F.lit(0))
    gaps = (years.select("customer_id", "yyyy", "seen", F.explode(F.array_union("seen", F.array(F.lit(13)))).alias("end"))
            .select("customer_id", "yyyy", F.lpad((F.col("end") - 1).cast("string"), 2, "0").alias("mm"),
                    F.lit(None).cast("bigint").alias("rating_id"), F.lit(None).cast("string").alias("rating"),
                    (F.col("end") - 1 - before).alias("months"))
            .where("months > 0"))
    rows = readings.where(in_calendar).withColumn("months", F.lit(1)).unionByName(gaps)
    order = [F.col("yyyy").desc(), F.col("mm").desc(), F.col("rating_id").asc_nulls_first()]
    rows = next_available(rows, "rating", order, "yyyy", "next_rating", look_ahead, by=["customer_id"], count="months")
    rows = rows.withColumn("mm", F.lpad((F.col("mm").cast("int") - F.col("months")).cast("string"), 2, "0"))
    filled = (F.when(not_blank("rating"), F.col("rating"))
              .when(F.col("next_rating").isNotNull(), F.col("next_rating"))
              .otherwise(F.col("rating")))
    return rows.select("customer_id", "yyyy", "mm", month_end("yyyy", "mm").alias("month_end"),
                       "rating_id", filled.alias("rating"), "next_rating")


def rating_month_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_month_lookup`."""
    return rating_month_lookup(table(spark, folder, MONTHLY_RATING))


RATING_MONTH_LOOKUP_SQL = f"""
WITH v AS (SELECT customer_id, substr(yyyymm, 1, 4) AS yyyy, substr(yyyymm, 5, 2) AS mm, rating_id, rating
           FROM monthly_rating WHERE regexp_full_match(yyyymm, '[0-9]{{6}}')),
cal AS (SELECT DISTINCT customer_id, yyyy, lpad(CAST(i AS VARCHAR), 2, '0') AS mm FROM v CROSS JOIN range(1, 13) t(i)),
r AS (SELECT cal.customer_id, cal.yyyy, cal.mm, v.rating_id, v.rating FROM cal
      LEFT JOIN v ON v.customer_id = cal.customer_id AND v.yyyy = cal.yyyy AND v.mm = cal.mm),
l AS (SELECT *, coalesce({_usable_sql('lag(rating, 1) OVER w')}, {_usable_sql('lag(rating, 2) OVER w')},
                         {_usable_sql('lag(rating, 3) OVER w')}) AS next_rating
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY yyyy DESC, mm DESC, rating_id ASC NULLS FIRST))
SELECT customer_id, yyyy, mm, last_day(make_date(CAST(yyyy AS INTEGER), CAST(mm AS INTEGER), 1)) AS month_end,
       rating_id,
       CASE WHEN rating IS NOT NULL AND length(trim(rating, ' ')) > 0 THEN rating
            WHEN next_rating IS NOT NULL THEN next_rating ELSE rating END AS rating,
       next_rating
FROM l"""


def rating_latest(ratings: DataFrame) -> DataFrame:
    """Each customer's most recent usable rating (ties: greatest rating id)."""
    usable = valid_readings(ratings).where(not_blank("rating")).select(
        "customer_id", "yyyymm", "rating", "rating_id")
    return latest_per_key(usable, ["customer_id"], [F.col("yyyymm").desc(), F.col("rating_id").desc()])


def rating_latest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_latest`."""
    return rating_latest(table(spark, folder, MONTHLY_RATING))


RATING_LATEST_SQL = """
SELECT customer_id, yyyymm, rating, rating_id FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY yyyymm DESC, rating_id DESC) AS rn
  FROM monthly_rating
  WHERE regexp_full_match(yyyymm, '[0-9]{6}') AND rating IS NOT NULL AND length(trim(rating, ' ')) > 0) t
WHERE rn = 1"""


def rating_period_coverage(ratings: DataFrame, periods: DataFrame) -> DataFrame:
    """Per reporting window: customers with a usable rating and usable readings.

    Only the distinct month texts are compared with the windows; readings then
    join them by month.  Every window gets a row, with zeros when nothing falls in it.
    """
    windows = periods.select("part_no", "start_ym", "end_ym")
    usable = ratings.where(~is_blank("rating")).select("customer_id", "yyyymm")
    months = (ratings.select("yyyymm").distinct()
              .join(windows, F.col("yyyymm").between(F.col("start_ym"), F.col("end_ym"))).select("yyyymm", "part_no"))
    hits = usable.join(months, "yyyymm")
    counts = hits.groupBy("part_no").agg(F.countDistinct("customer_id").alias("customers"),
                                         F.count(F.lit(1)).alias("readings"))
    return (windows.select("part_no").join(counts, "part_no", "left")
            .select("part_no", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")))


def rating_period_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_period_coverage`."""
    return rating_period_coverage(table(spark, folder, MONTHLY_RATING), table(spark, folder, REPORTING_WINDOW))


RATING_PERIOD_COVERAGE_SQL = """
SELECT w.part_no, count(DISTINCT r.customer_id) AS customers, count(r.customer_id) AS readings
FROM reporting_window w
LEFT JOIN (SELECT customer_id, yyyymm FROM monthly_rating
           WHERE rating IS NOT NULL AND length(trim(rating, ' ')) > 0) r
  ON r.yyyymm BETWEEN w.start_ym AND w.end_ym
GROUP BY w.part_no"""


def rating_migrations(ratings: DataFrame) -> DataFrame:
    """Changes between consecutive usable ratings of each customer (rating migrations).

    Usable readings (six-digit month, non-blank rating) are ordered by month,
    then rating id; a row is kept when its rating differs from the previous
    usable reading's (exact text), with both values.
    """
    usable = valid_readings(ratings).where(not_blank("rating")).select(
        "customer_id", "yyyymm", "rating_id", F.struct(F.col("rating").alias("r")).alias("_reading"))
    lagged = lag_columns(usable, "_reading", [F.col("yyyymm").asc(), F.col("rating_id").asc()], "yyyymm", (1,),
                         by=["customer_id"], prefix="_prev")
    prev = F.col("_prev1").getField("r")
    return (lagged.where(F.col("_prev1").isNotNull() & (prev != F.col("_reading").getField("r")))
            .select("customer_id", "yyyymm", "rating_id", prev.alias("previous_rating"),
                    F.col("_reading").getField("r").alias("rating")))


def rating_migrations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_migrations`."""
    return rating_migrations(table(spark, folder, MONTHLY_RATING))


RATING_MIGRATIONS_SQL = """
SELECT customer_id, yyyymm, rating_id, previous_rating, rating FROM (
  SELECT customer_id, yyyymm, rating_id, rating,
         lag(rating) OVER (PARTITION BY customer_id ORDER BY yyyymm, rating_id) AS previous_rating
  FROM monthly_rating
  WHERE regexp_full_match(yyyymm, '[0-9]{6}') AND rating IS NOT NULL AND length(trim(rating, ' ')) > 0) t
WHERE previous_rating IS NOT NULL AND previous_rating <> rating"""


def rating_transition_matrix(ratings: DataFrame) -> DataFrame:
    """How the customers of each rating class are rated one year later.

    A customer's rating for a year is that of its last reading in the year
    that names one of the :data:`RATING_CLASSES`.  ``to_rating`` is NULL for
    customers without a rating in the following year; the latest rated year
    has no following one yet and is left out.  Each yearly rating is counted
    once as a start and offered once as the year before's outcome, so one
    aggregation pairs them without a join.
    """
    yearly = latest_per_key(
        valid_readings(ratings).where(F.col("rating").isin(*RATING_CLASSES))
        .select("customer_id", F.col("yyyy").cast("int").alias("year"), "yyyymm", "rating_id", "rating"),
        ["customer_id", "year"], [F.col("yyyymm").desc(), F.col("rating_id").desc()])
    ends = F.array(F.struct(F.col("year").alias("from_year"), F.col("rating").alias("start"),
                            F.lit(None).cast("string").alias("end")),
                   F.struct((F.col("year") - 1).alias("from_year"), F.lit(None).cast("string").alias("start"),
                            F.col("rating").alias("end")))
    moves = (yearly.select("customer_id", F.inline(ends))
             .groupBy("customer_id", "from_year").agg(F.max("start").alias("from_rating"), F.max("end").alias("to_rating"))
             .where(F.col("from_rating").isNotNull()))
    counts = moves.groupBy("from_year", "from_rating", "to_rating").agg(F.count(F.lit(1)).alias("customers"))
    # At most 11 x 12 rows a year are left here.
    total = F.sum("customers").over(Window.partitionBy("from_year", "from_rating"))
    return (counts.withColumn("_latest", F.max("from_year").over(Window.partitionBy()))
            .withColumn("share", F.col("customers") / total)
            .where(F.col("from_year") < F.col("_latest")).drop("_latest"))


def rating_transition_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tables from ``folder`` and run :func:`rating_transition_matrix`."""
    return rating_transition_matrix(table(spark, folder, MONTHLY_RATING))


RATING_TRANSITION_MATRIX_SQL = """
WITH y AS (
  SELECT customer_id, CAST(substr(yyyymm, 1, 4) AS INTEGER) AS year, rating FROM monthly_rating
  WHERE regexp_full_match(yyyymm, '[0-9]{6}') AND rating IN ('1', '2', '3', '4', '5', '6', '7', '8', '9', '10', 'D')
  QUALIFY row_number() OVER (PARTITION BY customer_id, substr(yyyymm, 1, 4) ORDER BY yyyymm DESC, rating_id DESC) = 1)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_year, from_rating) AS share
FROM (SELECT a.year AS from_year, a.rating AS from_rating, b.rating AS to_rating, count(*) AS customers
      FROM y a LEFT JOIN y b ON b.customer_id = a.customer_id AND b.year = a.year + 1
      WHERE a.year < (SELECT max(year) FROM y) GROUP BY ALL) t"""
