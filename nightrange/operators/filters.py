"""Reference-range filters. Each returns a boolean predicate for ``filter``; a
NULL in a filtered column makes it NULL, which excludes the row. Combine them
with ``&``. They are kept free of ``coalesce`` so Catalyst can push the parts
it can (pass definition, day of year, taxon key, the distance box) into the
Parquet scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def within_radius(x, y, km, east: str = "easting", north: str = "northing") -> Column:
    """Planar distance strictly below ``km * 1000`` metres from (x, y).

    The bounding box comes first so Parquet statistics can skip data; the
    exact test uses doubles so squares cannot overflow.
    """
    x, y, km = _c(x).cast("double"), _c(y).cast("double"), _c(km).cast("double")
    r = km * 1000.0
    e, n = F.col(east).cast("double"), F.col(north).cast("double")
    box = (e > x - r) & (e < x + r) & (n > y - r) & (n < y + r)
    exact = (e - x) * (e - x) + (n - y) * (n - y) < r * r
    return box & exact


def season_span(doy_from, doy_to, days: int = 30, col: str = "day_of_year") -> Column:
    """Day of year within [from - days, to + days]; does not wrap at New Year."""
    d = F.col(col)
    return d.between(_c(doy_from) - days, _c(doy_to) + days)


def season_circular(day, days: int = 30, col: str = "day_of_year") -> Column:
    """Within ``days`` of day-of-year ``day``, wrapping around New Year.

    ``day`` may be a date, a day number or a Column of either.
    """
    if isinstance(day, (_dt.date, str)):
        day = F.dayofyear(F.lit(day).cast("date"))
    elif not isinstance(day, Column):
        day = F.lit(int(day))
    d = F.col(col)
    span = 365 - days
    rule = (
        F.when(day < days, (d <= day + days) | (d >= day + span))
        .when(day > span, (d >= day - days) | (d <= day - span))
        .otherwise(d.between(day - days, day + days))
    )
    return rule


def weather_close(temp=None, wind=None, margin: float = 2) -> Column:
    """Temperature and wind within ``margin`` of a value or a (low, high) span, inclusive."""
    cond = None
    for col, spec in (("temperature_c", temp), ("wind_speed_mph", wind)):
        if spec is None:
            continue
        lo, hi = spec if isinstance(spec, (tuple, list)) else (spec, spec)
        part = F.col(col).between(_c(lo) - margin, _c(hi) + margin)
        cond = part if cond is None else cond & part
    return F.lit(True) if cond is None else cond


def method_matches(make=None, pass_definitions=None) -> Column:
    """Equal detector make and a pass definition equal to or in a list."""
    cond = F.lit(True)
    if make is not None:
        cond = F.col("detector_make_id") == _c(make)
    if pass_definitions is not None:
        if isinstance(pass_definitions, Column):
            cond = cond & F.array_contains(pass_definitions, F.col("pass_definition_id"))
        elif isinstance(pass_definitions, (list, tuple, set, frozenset)):
            cond = cond & F.col("pass_definition_id").isin(sorted(pass_definitions))
        else:
            cond = cond & (F.col("pass_definition_id") == _c(pass_definitions))
    return cond


def taxa_in(keys: Sequence[str], col: str = "external_key") -> Column:
    """Stored taxon key equal to one of ``keys``; NULL keys never match."""
    return F.col(col).isin(list(keys))


@dataclass(frozen=True)
class RangeFilters:
    """Which reference-range filters are on, as chosen on the scoring forms."""

    radius_km: float | None = 100
    season: bool = True
    season_days: int = 30
    detector_make_id: int | None = None
    match_pass_definition: bool = True
    temperature: bool = False
    wind: bool = False
    weather_margin: float = 2

    def settings(self) -> dict[str, str]:
        yes = {True: "Yes", False: "No"}
        return {
            "location_filter": yes[self.radius_km is not None],
            "date_filter": yes[self.season],
            "detector_make_filter": yes[self.detector_make_id is not None],
        }
