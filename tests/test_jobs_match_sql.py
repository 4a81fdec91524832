"""Every job that states its result as DuckDB SQL returns exactly what that SQL returns.

Runs on the small data set and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from partymerge.plans import graph, links, matching, party, periods, quality, rating_history, ratings, sites, snapshots, upserts
from tests.rows import assert_same_bag

CASES = [
    (party.party_latest_job, party.PARTY_LATEST_SQL),
    (party.party_latest_ordered_job, party.PARTY_LATEST_ORDERED_SQL),
    (party.party_latest_per_global_id_job, party.PARTY_LATEST_PER_GLOBAL_ID_SQL),
    (party.global_id_crosswalk_job, party.GLOBAL_ID_CROSSWALK_SQL),
    (party.party_name_changes_job, party.PARTY_NAME_CHANGES_SQL),
    (party.party_validity_intervals_job, party.PARTY_VALIDITY_INTERVALS_SQL),
    (party.party_latest_ties_job, party.PARTY_LATEST_TIES_SQL),
    (party.party_recode_collisions_job, party.PARTY_RECODE_COLLISIONS_SQL),
    (party.region_customer_counts_job, party.REGION_CUSTOMER_COUNTS_SQL),
    (party.application_monthly_counts_job, party.APPLICATION_MONTHLY_COUNTS_SQL),
    (party.party_duplicate_copies_job, party.PARTY_DUPLICATE_COPIES_SQL),
    (party.party_latest_in_period_job, party.PARTY_LATEST_IN_PERIOD_SQL),
    (party.party_latest_as_of_periods_job, party.PARTY_LATEST_AS_OF_PERIODS_SQL),
    (party.party_link_enriched_job, party.PARTY_LINK_ENRICHED_SQL),
    (links.linked_customers_job, links.LINKED_CUSTOMERS_SQL),
    (links.linked_customers_distinct_job, links.LINKED_CUSTOMERS_DISTINCT_SQL),
    (links.link_duplicate_rows_job, links.LINK_DUPLICATE_ROWS_SQL),
    (links.link_current_job, links.LINK_CURRENT_SQL),
    (links.legacy_links_normalized_job, links.LEGACY_LINKS_NORMALIZED_SQL),
    (links.link_id_variants_job, links.LINK_ID_VARIANTS_SQL),
    (links.customer_link_counts_job, links.CUSTOMER_LINK_COUNTS_SQL),
    (links.top_linked_customers_job, links.TOP_LINKED_CUSTOMERS_SQL),
    (links.manager_portfolio_job, links.MANAGER_PORTFOLIO_SQL),
    (links.link_orphans_job, links.LINK_ORPHANS_SQL),
    (links.link_source_freshness_job, links.LINK_SOURCE_FRESHNESS_SQL),
    (links.link_late_arrivals_job, links.LINK_LATE_ARRIVALS_SQL),
    (links.instance_code_profile_job, links.INSTANCE_CODE_PROFILE_SQL),
    (snapshots.snapshot_month_lookup_job, snapshots.SNAPSHOT_MONTH_LOOKUP_SQL),
    (snapshots.snapshot_gaps_job, snapshots.SNAPSHOT_GAPS_SQL),
    (snapshots.snapshot_month_conflicts_job, snapshots.SNAPSHOT_MONTH_CONFLICTS_SQL),
    (snapshots.snapshot_load_summary_job, snapshots.SNAPSHOT_LOAD_SUMMARY_SQL),
    (snapshots.snapshot_lookup_for_period_job, snapshots.SNAPSHOT_LOOKUP_FOR_PERIOD_SQL),
    (sites.active_sites_job, sites.ACTIVE_SITES_SQL),
    (sites.site_rejections_job, sites.SITE_REJECTIONS_SQL),
    (sites.party_unknown_sites_job, sites.PARTY_UNKNOWN_SITES_SQL),
    (ratings.rating_month_spine_job, ratings.RATING_MONTH_SPINE_SQL),
    (ratings.rating_lags_job, ratings.RATING_LAGS_SQL),
    (ratings.rating_next_available_job, ratings.RATING_NEXT_AVAILABLE_SQL),
    (ratings.rating_backfill_job, ratings.RATING_BACKFILL_SQL),
    (ratings.rating_month_lookup_job, ratings.RATING_MONTH_LOOKUP_SQL),
    (ratings.rating_latest_job, ratings.RATING_LATEST_SQL),
    (ratings.rating_period_coverage_job, ratings.RATING_PERIOD_COVERAGE_SQL),
    (periods.period_span_job, periods.PERIOD_SPAN_SQL),
    (periods.period_filter_job, periods.PERIOD_FILTER_SQL),
    (quality.party_profile_job, quality.PARTY_PROFILE_SQL),
    (quality.party_quarantine_job, quality.PARTY_QUARANTINE_SQL),
    (graph.link_groups_job, graph.LINK_GROUPS_SQL),
    (graph.link_group_sizes_job, graph.LINK_GROUP_SIZES_SQL),
    (party.party_id_variants_job, party.PARTY_ID_VARIANTS_SQL),
    (party.party_link_groups_job, party.PARTY_LINK_GROUPS_SQL),
    (ratings.rating_migrations_job, ratings.RATING_MIGRATIONS_SQL),
    (party.party_name_groups_job, party.PARTY_NAME_GROUPS_SQL),
    (party.party_current_view_job, party.PARTY_CURRENT_VIEW_SQL),
    (graph.link_group_exposure_job, graph.LINK_GROUP_EXPOSURE_SQL),
    (graph.link_group_ratings_job, graph.LINK_GROUP_RATINGS_SQL),
    (ratings.rating_transition_matrix_job, ratings.RATING_TRANSITION_MATRIX_SQL),
    (matching.customer_global_id_match_job, matching.CUSTOMER_GLOBAL_ID_MATCH_SQL),
    (upserts.party_publish_changes_job, upserts.PARTY_PUBLISH_CHANGES_SQL),
    (links.link_portfolio_subtotals_job, links.LINK_PORTFOLIO_SUBTOTALS_SQL),
    (links.link_table_changes_job, links.LINK_TABLE_CHANGES_SQL),
    (graph.link_cycles_job, graph.LINK_CYCLES_SQL),
    (matching.party_name_token_matches_job, matching.PARTY_NAME_TOKEN_MATCHES_SQL),
    (rating_history.application_rating_as_of_job, rating_history.APPLICATION_RATING_AS_OF_SQL),
    (rating_history.rating_coverage_spans_job, rating_history.RATING_COVERAGE_SPANS_SQL),
    (rating_history.validity_default_overlap_job, rating_history.VALIDITY_DEFAULT_OVERLAP_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__.removesuffix("_job") for c in CASES])
def test_job_matches_sql(spark, data, job, sql):
    folder, con = data
    assert_same_bag(job(spark, folder), con.execute(sql).fetchall())
