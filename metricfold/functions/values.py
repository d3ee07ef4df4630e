"""Value checks and conversions shared by the parsers and exporters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the parsers accept it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent; or inf, infinity
# and nan in any case.
NUMBER = r"^[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf(?:inity)?|nan))$"
INTEGER = r"^[+-]?\d+$"


# Length that takes the rest of a string or of bytes, however long.
REST = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text) -> Column:
    """Double value of number text; NULL unless the whole text is a number."""
    t = _col(text)
    low = F.lower(t)
    special = (
        F.when(low.rlike(r"^[+]?inf(inity)?$"), F.lit(float("inf")))
        .when(low.rlike(r"^-inf(inity)?$"), F.lit(float("-inf")))
        .when(low.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
    )
    return F.when(t.rlike(NUMBER), F.coalesce(t.try_cast("double"), special))


def is_finite(c) -> Column:
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def nonfinite_to_null(c) -> Column:
    """NaN, +Inf and -Inf become NULL; other values, NULL included, are unchanged."""
    c = _col(c)
    return F.when(is_finite(c), c)


def trunc_to_long(c) -> Column:
    """Truncate a double toward zero; NULL when it is not finite or out of range."""
    c = _col(c)
    return F.when(is_finite(c) & (F.abs(c) < F.lit(9.2e18)), c.try_cast("bigint"))


def hex_lower(c) -> Column:
    """Lower-case hex text of binary bytes (AA BB CC gives aabbcc)."""
    return F.lower(F.hex(_col(c)))


def items_from(array: Column, start: int) -> Column:
    """All items of an array from position ``start`` (1-based) on."""
    return F.slice(array, start, F.greatest(F.size(array), F.lit(0)))


def kv(k: Column, v: Column) -> Column:
    """A (k, v) entry struct; safe to build inside higher-order lambdas."""
    return F.named_struct(F.lit("k"), k, F.lit("v"), v)


def last_wins_entries(entries) -> Column:
    """Keep, for each key of an array of (k, v) structs, only its last entry.

    One left fold: each entry drops any earlier entry of its key from the
    accumulator and is appended. The input expression is evaluated once, not
    once per element. Maps built from the result never see a repeated key,
    whatever the session's map key policy.
    """
    e = _col(entries)
    return F.aggregate(
        e,
        F.slice(e, 1, 0),
        lambda acc, x: F.concat(F.filter(acc, lambda y: y["k"] != x["k"]), F.array(x)),
    )


def entries_to_map(entries) -> Column:
    """Map from an array of (k, v) structs; a repeated key keeps its last value."""
    return F.map_from_entries(last_wins_entries(entries))
