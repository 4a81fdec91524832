"""Results do not depend on the session's ANSI mode or time zone."""

from __future__ import annotations

import pytest

from partymerge.plans import links, party, periods, ratings, snapshots
from tests.conftest import data_dir, duck_for
from tests.rows import assert_same_bag

CASES = [
    (links.legacy_links_normalized_job, links.LEGACY_LINKS_NORMALIZED_SQL),
    (links.link_late_arrivals_job, links.LINK_LATE_ARRIVALS_SQL),
    (links.link_source_freshness_job, links.LINK_SOURCE_FRESHNESS_SQL),
    (party.party_link_enriched_job, party.PARTY_LINK_ENRICHED_SQL),
    (party.application_monthly_counts_job, party.APPLICATION_MONTHLY_COUNTS_SQL),
    (party.party_latest_in_period_job, party.PARTY_LATEST_IN_PERIOD_SQL),
    (snapshots.snapshot_month_lookup_job, snapshots.SNAPSHOT_MONTH_LOOKUP_SQL),
    (snapshots.snapshot_load_summary_job, snapshots.SNAPSHOT_LOAD_SUMMARY_SQL),
    (ratings.rating_month_lookup_job, ratings.RATING_MONTH_LOOKUP_SQL),
    (periods.period_span_job, periods.PERIOD_SPAN_SQL),
]


@pytest.fixture(scope="module")
def other_session(spark):
    s = spark.newSession()
    s.conf.set("spark.sql.ansi.enabled", "false")
    s.conf.set("spark.sql.session.timeZone", "America/New_York")
    return s


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_without_ansi_in_another_zone(other_session, job, sql):
    folder = data_dir("odd")
    assert_same_bag(job(other_session, folder), duck_for(folder).execute(sql).fetchall())
