"""Percentile rounding, activity bands and ordinals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names for report tables, lowest first; cut at 20, 40, 60 and 80 percent.
TABLE_BANDS = ["low", "low/medium", "medium", "medium/high", "high"]

# Band names for single typed-in counts, lowest first; same cuts.
PROBE_BANDS = ["low", "low/moderate", "moderate", "moderate/high", "high"]

BAND_CUTS = [20, 40, 60, 80]


def half_even_percent(num: Column, den: Column) -> Column:
    """round-half-even(100 * num / den) computed exactly in integers (NULL when den is 0)."""
    n = num.cast("long") * 100
    d = den.cast("long")
    q = F.floor(n / d).cast("long")
    r = n - q * d
    up = F.when(r * 2 > d, 1).when((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1), 1).otherwise(0)
    return F.when(d > 0, (q + up).cast("int"))


def rank_percentile(lower: Column, total: Column) -> Column:
    """Percentile of a percent rank: 0 when the cohort has one row."""
    return F.when(total == 1, F.lit(0)).otherwise(half_even_percent(lower, total - 1))


def rank_fraction(lower: Column, total: Column) -> Column:
    return F.when(total == 1, F.lit(0.0)).otherwise(lower.cast("double") / (total - 1).cast("double"))


def band_from_ratio(num: Column, den: Column, names: list[str] = TABLE_BANDS) -> Column:
    """Band of the unrounded percentage 100*num/den; a boundary goes to the upper band."""
    expr = F.when(F.lit(False), F.lit(None))
    n = num.cast("long") * 100
    d = den.cast("long")
    for cut, name in zip(BAND_CUTS, names):
        expr = expr.when(n < d * cut, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def rank_band(lower: Column, total: Column, names: list[str] = TABLE_BANDS) -> Column:
    return F.when(total == 1, F.lit(names[0])).otherwise(band_from_ratio(lower, total - 1, names))


def band_from_percent(pct: Column, names: list[str] = PROBE_BANDS) -> Column:
    expr = F.when(pct.isNull(), F.lit(None))
    for cut, name in zip(BAND_CUTS, names):
        expr = expr.when(pct < cut, F.lit(name))
    return expr.otherwise(F.lit(names[-1]))


def ordinal(n: Column) -> Column:
    """21 -> '21st'; 11, 12 and 13 take 'th'."""
    last2 = F.pmod(n, F.lit(100))
    last = F.pmod(n, F.lit(10))
    suffix = (
        F.when(last2.between(11, 13), "th")
        .when(last == 1, "st")
        .when(last == 2, "nd")
        .when(last == 3, "rd")
        .otherwise("th")
    )
    return F.when(n.isNotNull(), F.concat(n.cast("string"), suffix))


def plain_number(value: Column) -> Column:
    """A number as text without trailing zeros: 1.50 gives 1.5, 2.00 gives 2, 10 stays."""
    return F.regexp_replace(value.cast("string"), r"\.0*$|(\.\d*?[1-9])0+$", "$1")
