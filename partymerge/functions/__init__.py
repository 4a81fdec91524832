"""Column expressions shared by the operators and jobs."""

from partymerge.functions.text import (
    canonical_instance,
    digits_value,
    is_blank,
    normalized_name,
    not_blank,
    recode_exact_expr,
    recode_trimmed_expr,
)
from partymerge.functions.dates import (
    first_of_month,
    month_end,
    utc_date,
    yyyymm_of_date,
)
from partymerge.functions.regions import RegionRule, classify_expr

__all__ = [
    "canonical_instance",
    "digits_value",
    "is_blank",
    "normalized_name",
    "not_blank",
    "recode_exact_expr",
    "recode_trimmed_expr",
    "first_of_month",
    "month_end",
    "utc_date",
    "yyyymm_of_date",
    "RegionRule",
    "classify_expr",
]
