"""String predicates and normalisations, all built from JVM-side expressions.

Spark's ``trim`` removes only the ASCII space, so a tab or a no-break space
counts as content everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, the empty string or only spaces; never NULL itself."""
    c = _col(c)
    return c.isNull() | (F.length(F.trim(c)) == 0)


def not_blank(c: Column | str) -> Column:
    """Negation of :func:`is_blank`; a tab is content."""
    c = _col(c)
    return c.isNotNull() & (F.length(F.trim(c)) > 0)


def _when_chain(pairs: list[tuple[Column, Column]], otherwise: Column) -> Column:
    if not pairs:
        return otherwise
    cond, val = pairs[0]
    out = F.when(cond, val)
    for cond, val in pairs[1:]:
        out = out.when(cond, val)
    return out.otherwise(otherwise)


def recode_exact_expr(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others and NULL pass through."""
    c = _col(c)
    return _when_chain([(c == F.lit(old), F.lit(new)) for old, new in mapping.items()], c)


def recode_trimmed_expr(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Like :func:`recode_exact_expr` but matches after trimming spaces.

    Values that match become the new code; values that do not match keep
    their padding.
    """
    c = _col(c)
    return _when_chain([(F.trim(c) == F.lit(old), F.lit(new)) for old, new in mapping.items()], c)


def canonical_instance(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Instance code with surrounding spaces removed, then renamed by ``mapping``."""
    return recode_exact_expr(F.trim(_col(c)), mapping)


def digits_text(c: Column | str, strip_decimal_zero: bool = True) -> Column:
    """Number that an id spells, as digits without leading zeros, or NULL when it is no number.

    Surrounding spaces are removed and, optionally, one trailing ``.0``; what
    remains must be one or more ASCII digits, of any length.
    """
    t = F.trim(_col(c))
    if strip_decimal_zero:
        t = F.regexp_replace(t, r"\.0\z", "")
    return F.when(t.rlike(r"^[0-9]+\z"), F.regexp_replace(t, r"^0+(?=[0-9])", ""))


def digits_value(c: Column | str, strip_decimal_zero: bool = True) -> Column:
    """:func:`digits_text` as a ``bigint``; values beyond its range become NULL."""
    return digits_text(c, strip_decimal_zero).try_cast("decimal(38,0)").try_cast("bigint")


def normalized_name(c: Column | str) -> Column:
    """Unicode lower case, surrounding spaces removed, inner space runs collapsed."""
    return F.regexp_replace(F.trim(F.lower(_col(c))), " +", " ")
