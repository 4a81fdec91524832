"""Source tables of the consolidation, read from a folder of Parquet tables.

Every job has a function of ``(spark, folder)`` that reads what it needs from
``folder/<table>.parquet`` and returns its result as a DataFrame.  The same
jobs take DataFrames directly for callers that read from a catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partymerge.sources.tables import read_folder_table

PARTY_APPLICATION = "party_application"
CUSTOMER_LINK = "customer_link"
CUSTOMER_LINK_LEGACY = "customer_link_legacy"
CUSTOMER_LINK_DELIVERY = "customer_link_delivery"
AUDIT_LOG = "audit_log"
SITE_CODE = "site_code"
REPORTING_WINDOW = "reporting_window"
MONTHLY_RATING = "monthly_rating"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from the folder."""
    return read_folder_table(spark, folder, name)
