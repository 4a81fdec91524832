"""Reusable DataFrame -> DataFrame steps; all usable with ``df.transform``."""

from partymerge.operators.calendar import add_month_end, month_spine, period_from_suffix, period_span
from partymerge.operators.combine import (
    SchemaMismatch,
    check_same_types,
    left_join_trimmed,
    union_all,
    union_by_name,
)
from partymerge.operators.dedupe import (
    distinct_rows,
    distinct_values,
    latest_per_key,
    sort_rows,
    with_position,
)
from partymerge.operators.filters import (
    filter_contains,
    filter_not_blank,
    filter_not_equal,
    filter_period,
    filter_prefix,
)
from partymerge.operators.projection import (
    coalesce_keys,
    project_cast,
    project_rename_drop,
    typed_null_columns,
    zero_pad,
)
from partymerge.operators.recode import classify_with_fallback, recode_exact, recode_trimmed
from partymerge.operators.sequence import bounded_backfill, lag_columns, next_available

__all__ = [
    "add_month_end", "month_spine", "period_from_suffix", "period_span",
    "SchemaMismatch", "check_same_types", "left_join_trimmed", "union_all", "union_by_name",
    "distinct_rows", "distinct_values", "latest_per_key", "sort_rows", "with_position",
    "filter_contains", "filter_not_blank", "filter_not_equal", "filter_period", "filter_prefix",
    "coalesce_keys", "project_cast", "project_rename_drop", "typed_null_columns", "zero_pad",
    "classify_with_fallback", "recode_exact", "recode_trimmed",
    "bounded_backfill", "lag_columns", "next_available",
]
