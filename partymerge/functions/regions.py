"""Region classification by booking site."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RegionRule:
    """Rows whose site is exactly one of ``sites`` get ``region``."""

    region: str
    sites: tuple[str, ...]


def classify_expr(site: Column | str, rules: Sequence[RegionRule], fallback: Column | str) -> Column:
    """First matching rule's region, else the fallback column's value.

    Matching is exact (case and spaces count); a NULL site matches nothing and
    takes the fallback.  Long site lists become a hash-set lookup in Catalyst.
    """
    site = F.col(site) if isinstance(site, str) else site
    fallback = F.col(fallback) if isinstance(fallback, str) else fallback
    if not rules:
        return fallback
    out = None
    for rule in rules:
        hit = site.isin(list(rule.sites))
        out = F.when(hit, F.lit(rule.region)) if out is None else out.when(hit, F.lit(rule.region))
    return out.otherwise(fallback)
