"""The consolidation run: the four jobs in order, with their outputs published.

The party table and the link table are written as catalog tables; the
month-to-snapshot lookup and the live sites are registered as session views
for later queries.  Each write is a full overwrite computed from the
sources, so rerunning after a stop between the writes leaves both tables
current.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partymerge.plans import links as L
from partymerge.plans import party as P
from partymerge.plans import sites as S
from partymerge.plans import snapshots as N
from partymerge.plans.config import DEFAULTS, Consolidation
from partymerge.plans.tables import AUDIT_LOG, CUSTOMER_LINK, CUSTOMER_LINK_LEGACY, PARTY_APPLICATION, SITE_CODE, table
from partymerge.sources.sinks import publish_table, register_view, temp_view_sql
from partymerge.sources.tables import scan_many_tolerant, scan_table

RUN_SCHEMA = T.StructType([
    T.StructField("output_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
    T.StructField("published", T.BooleanType(), False),
])

CATALOG_RUN_SCHEMA = "job string, role string, table_name string, status string, reason string, row_count bigint"


@dataclass(frozen=True)
class Targets:
    """Names of the published tables and views, and where tables are stored."""

    party_table: str = "party_latest"
    link_table: str = "linked_customers"
    lookup_view: str = "snapshot_month_lookup"
    sites_view: str = "active_sites"
    location: str | None = None  # folder for external tables; None = warehouse

    def path(self, name: str) -> str | None:
        """Where the table ``name`` is stored; None for the warehouse."""
        return None if self.location is None else f"{self.location.rstrip('/')}/{name}"


def consolidation_run(
    spark: SparkSession,
    party_sources: list[DataFrame],
    link_sources: list[str],
    link_reader,
    audit: DataFrame,
    sites: DataFrame,
    targets: Targets = Targets(),
    cfg: Consolidation = DEFAULTS,
) -> DataFrame:
    """Run lookup, party table, live sites and link table; report row counts."""
    views = {targets.lookup_view: N.snapshot_month_lookup(audit, cfg), targets.sites_view: S.active_sites(sites, cfg)}
    sizes = temp_view_sql(spark, views, f"SELECT (SELECT count(*) FROM {targets.lookup_view}) AS lookup, "
                                        f"(SELECT count(*) FROM {targets.sites_view}) AS sites").first()
    publish_table(P.party_latest(party_sources, cfg), targets.party_table, targets.path(targets.party_table))
    links, _skipped = L.linked_customers(spark, link_sources, link_reader, cfg)
    link_published = publish_table(links, targets.link_table, targets.path(targets.link_table))

    rows = [
        ("snapshot_month_lookup", sizes.lookup, False),
        ("party_latest", spark.table(targets.party_table).count(), True),
        ("active_sites", sizes.sites, False),
    ]
    if link_published:
        rows.append(("linked_customers", spark.table(targets.link_table).count(), True))
    return spark.createDataFrame(rows, RUN_SCHEMA)


def consolidation_run_job(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Run the consolidation on the folder's tables, publishing into ``location``.

    The default is the folder ``consolidation`` in the session's warehouse.
    A later run replaces the tables there.
    """
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/consolidation"
    return consolidation_run(
        spark,
        [table(spark, folder, PARTY_APPLICATION)],
        [CUSTOMER_LINK, CUSTOMER_LINK_LEGACY],
        L.folder_reader(folder),
        table(spark, folder, AUDIT_LOG),
        table(spark, folder, SITE_CODE),
        Targets(location=location),
    )


CONSOLIDATION_RUN_SQL = f"""
SELECT 'snapshot_month_lookup' AS output_name, (SELECT count(*) FROM ({N.SNAPSHOT_MONTH_LOOKUP_SQL}) a) AS row_count,
       false AS published
UNION ALL SELECT 'party_latest', (SELECT count(*) FROM ({P.PARTY_LATEST_SQL}) b), true
UNION ALL SELECT 'active_sites', (SELECT count(*) FROM ({S.ACTIVE_SITES_SQL}) c), false
UNION ALL SELECT 'linked_customers', (SELECT count(*) FROM ({L.LINKED_CUSTOMERS_SQL}) d), true"""


@dataclass(frozen=True)
class CatalogSources:
    """Catalog tables a run reads, by name."""

    party_tables: Sequence[str]
    link_tables: Mapping[str, Sequence[str]] | Iterable[str]
    audit_table: str
    site_table: str


def catalog_consolidation_run(spark: SparkSession, sources: CatalogSources, targets: Targets = Targets(),
                              cfg: Consolidation = DEFAULTS) -> DataFrame:
    """Run the consolidation from catalog tables to catalog tables; report every table.

    All inputs are resolved before anything is written, so a missing party,
    audit or site table fails the run and leaves the published tables as they
    are.  Link tables that are missing or lack a column are skipped and
    reported; when none can be read the old link table stays.  The lookup and
    the live sites become session views.
    """
    party = {name: scan_table(spark, name) for name in sources.party_tables}
    audit, sites = scan_table(spark, sources.audit_table), scan_table(spark, sources.site_table)
    link_frames, skipped = scan_many_tolerant(spark, sources.link_tables, L.link_select())
    latest = P.party_latest(list(party.values()), cfg)
    lookup, live = N.snapshot_month_lookup(audit, cfg), S.active_sites(sites, cfg)

    read = [("party_latest", name, df) for name, df in party.items()]
    read += [("snapshot_month_lookup", sources.audit_table, audit), ("active_sites", sources.site_table, sites)]
    read += [("linked_customers", name, df) for name, df in link_frames]
    # One job counts all inputs.
    labels = [df.select(F.lit(i).alias("i")) for i, (_, _, df) in enumerate(read)]
    counts = {r["i"]: r["count"] for r in reduce(DataFrame.union, labels).groupBy("i").count().collect()}
    rows = [(job, "input", name, "read", None, counts.get(i, 0)) for i, (job, name, _) in enumerate(read)]
    rows += [("linked_customers", "input", s.source, "skipped", s.reason, None) for s in skipped]

    register_view(lookup, targets.lookup_view)
    register_view(live, targets.sites_view)
    outputs = [("party_latest", latest, targets.party_table),
               ("linked_customers", L.linked_customers_from([df for _, df in link_frames], cfg), targets.link_table)]
    for job, df, name in outputs:
        if publish_table(df, name, targets.path(name)):
            rows.append((job, "output", name, "published", None, spark.table(name).count()))
    return spark.createDataFrame(rows, CATALOG_RUN_SCHEMA)
