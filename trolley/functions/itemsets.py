"""Column expressions shared by the mining operators.

Everything here returns a ``Column`` built from Spark's own SQL functions, so
the work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import math
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def parse_support(value) -> Decimal:
    """Return a minimum support as an exact ``Decimal`` in [0, 1].

    Floats are converted through their shortest text form, so ``0.07`` stays
    exactly 7/100 instead of the nearest binary fraction.  NaN, infinities and
    values outside the range raise ``ValueError``.
    """
    if isinstance(value, bool) or value is None:
        raise ValueError(f"minimum support must be a number from 0 to 1, got {value!r}")
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            raise ValueError(f"minimum support must be a number from 0 to 1, got {value!r}")
        value = repr(value)
    try:
        dec = Decimal(str(value).strip())
    except InvalidOperation as exc:
        raise ValueError(f"minimum support is not a number: {value!r}") from exc
    if not dec.is_finite() or dec < 0 or dec > 1:
        raise ValueError(f"minimum support must be a number from 0 to 1, got {value!r}")
    return dec


def min_count_value(basket_count: int, support, floor: int = 1) -> int:
    """``max(floor, ceil(N * s))`` in exact decimal arithmetic, on the driver."""
    s = parse_support(support)
    return max(floor, int((Decimal(basket_count) * s).to_integral_value(rounding="ROUND_CEILING")))


def min_count_col(basket_count: Column, support: Column | Decimal, floor: int = 1) -> Column:
    """``max(floor, ceil(N * s))`` as a Spark expression over exact decimals.

    ``support`` is either a decimal column or a ``Decimal``; a ``Decimal``
    literal keeps its exact scale, so no binary floating point is involved.
    A column is taken to 18 decimals: Spark keeps all digits of a product
    only while both precisions fit in 38 digits.
    """
    s = support.cast("decimal(19,18)") if isinstance(support, Column) else F.lit(support)
    return F.greatest(F.lit(floor).cast("long"), F.ceil(basket_count.cast("decimal(18,0)") * s).cast("long"))


def itemset_text(items: Column, sep: str = ",") -> Column:
    """Render an ascending item array as text, e.g. ``[2, 10]`` -> ``"2,10"``."""
    return F.array_join(F.transform(items, lambda x: x.cast("string")), sep)


def last_item(items: Column) -> Column:
    return F.element_at(items, -1)


def prefix(items: Column) -> Column:
    """All items but the last (empty for a one-item set)."""
    return F.slice(items, 1, F.size(items) - 1)


def drop_each(items: Column) -> Column:
    """Every subset one item smaller, as an array of arrays (items are distinct)."""
    return F.transform(items, lambda x: F.array_remove(items, x))


def k_subsets(items: Column, k: int) -> Column:
    """Every ``k``-item subset of a sorted, distinct array, as an array of arrays.

    Built level by level with ``aggregate``: each partial subset is extended by
    every larger item.  ``k`` must be at least 1.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    seed = F.array(F.slice(items, 1, 0))

    def grow(acc, _n):
        return F.flatten(
            F.transform(
                acc,
                lambda p: F.transform(
                    F.filter(items, lambda x: (F.size(p) == 0) | (x > F.try_element_at(p, F.lit(-1)))),
                    lambda x: F.concat(p, F.array(x)),
                ),
            )
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(k)), seed, grow)


def binomial(n: Column, k) -> Column:
    """C(n, k) as a BIGINT, exact (0 when n < k); ``k`` is a number or a column."""
    kk = F.lit(k) if isinstance(k, int) else k
    value = F.aggregate(
        F.sequence(F.lit(1), F.greatest(kk, F.lit(1))),
        F.lit(1).cast("decimal(38,0)"),
        lambda acc, i: (acc * (n.cast("decimal(38,0)") - kk + i) / i).cast("decimal(38,0)"),
    )
    return (
        F.when(kk == 0, F.lit(1).cast("long"))
        .when(n < kk, F.lit(0).cast("long"))
        .otherwise(value.cast("long"))
    )


def normalized_label(col: Column) -> Column:
    """Trim surrounding white space and lower-case a label, e.g. ``' Dairy '`` -> ``'dairy'``."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def clean_name(col: Column) -> Column:
    """Trim a display name and collapse inner runs of white space to one space."""
    return F.regexp_replace(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC starting the day of a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def micros_of(year: int, month: int, day: int) -> int:
    """Epoch microseconds of midnight UTC on a date."""
    import datetime as _dt

    delta = _dt.datetime(year, month, day, tzinfo=_dt.timezone.utc) - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000
