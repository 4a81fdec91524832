"""Comparing result rows as bags, with values normalised across engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def bag(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def assert_same_bag(spark_df, expected_rows) -> None:
    got = bag(spark_df.collect())
    exp = bag(expected_rows)
    if got != exp:
        only_got = [r for r in got if r not in exp][:5]
        only_exp = [r for r in exp if r not in got][:5]
        raise AssertionError(f"{len(got)} rows vs {len(exp)} expected; "
                             f"only in result: {only_got}; only expected: {only_exp}")
