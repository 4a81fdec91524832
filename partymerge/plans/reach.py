"""Distinct customers of any reporting window, estimated from stored monthly summaries.

A summary is a sketch of the month's customers.  Sketches can be united without
counting anyone twice, so a window of any length is answered from one small row
for each of its months, and the applications are read only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partymerge.functions.dates import yyyymm_of_date
from partymerge.plans.tables import PARTY_APPLICATION, REPORTING_WINDOW, table
from partymerge.sources.storage import fresh_dir

#: Binary logarithm of a sketch's registers: a standard error of 0.8 % in at most 16 kB.
SKETCH_SIZE = 14


def add_monthly_reach(party: DataFrame, path: str) -> None:
    """Add a summary of the customers of each approval month to the table at ``path``.

    Later arrivals are added by another call.  Customers that a month already
    holds change nothing, so a call can also be repeated.
    """
    missing = (F.col(c).isNull() for c in ("instance", "customer_id"))
    customer = F.xxhash64("instance", next(missing), "customer_id", next(missing))
    (party.where("approval_date is not null").groupBy(yyyymm_of_date("approval_date").alias("month"))
     .agg(F.hll_sketch_agg(customer, F.lit(SKETCH_SIZE)).alias("customers")).write.mode("append").parquet(path))


def party_reach_by_window(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Approximate number of distinct customers with an application in each reporting window."""
    windows = periods.select("part_no", "start_ym", "end_ym")
    united = (windows.join(summaries, F.col("month").between(F.col("start_ym"), F.col("end_ym")))
              .groupBy("part_no").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")))
    return (windows.select("part_no").join(united, "part_no", "left")
            .select("part_no", F.coalesce("approx_customers", F.lit(0)).cast("bigint").alias("approx_customers")))


def party_reach_by_window_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the applications in ``folder`` by month and answer its reporting windows from the summaries."""
    path = fresh_dir(spark, "monthly-reach")
    add_monthly_reach(table(spark, folder, PARTY_APPLICATION), path)
    return party_reach_by_window(spark.read.parquet(path), table(spark, folder, REPORTING_WINDOW))
