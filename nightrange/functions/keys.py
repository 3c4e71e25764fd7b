"""Key expressions: null-aware hashes and NULL-to-sentinel normalisation."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightrange.schema import TEXT_COLUMNS


def null_mask(cols: Iterable[str]) -> Column:
    """A string of 0/1 flags telling which columns are NULL."""
    return F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])


def key_hash(cols: Iterable[str]) -> Column:
    """64-bit hash of a composite key where NULLs are equal to each other.

    Spark's hash skips NULL fields, so (NULL, 'a') and ('a', NULL) would agree;
    the NULL mask separates them. Collisions are possible at billions of keys;
    ``check_integrity`` reports repeated ids.
    """
    cols = list(cols)
    return F.abs(F.xxhash64(null_mask(cols), *[F.col(c) for c in cols]))


def blank_text(cols: Iterable[str]) -> list[Column]:
    """Key columns with NULL text read as ''; other columns unchanged."""
    return [F.coalesce(F.col(c), F.lit("")).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in cols]


# Values a missing condition takes when nights are matched into families.
FAMILY_SENTINELS = {
    "detector_height_m": 0,
    "temperature_c": -100,
}


def family_columns(prefix: str = "") -> list[Column]:
    """The family key: equal conditions, place, night, notes and import, as two 64-bit hashes.

    NULL equals NULL and also the sentinel (height 0, text '', temperature
    -100, ids and wind -1). Some twenty columns would make up most of what
    travels through the shuffles; 128 bits tell all families apart. Rows without
    position, night or import never match anything; see ``family_matchable``.
    """
    from nightrange.schema import COND

    out = []
    for c in COND:
        col = F.col(c)
        if c in TEXT_COLUMNS:
            v = F.coalesce(col, F.lit(""))
        elif c in FAMILY_SENTINELS:
            v = F.coalesce(col.cast("decimal(6,2)"), F.lit(FAMILY_SENTINELS[c]).cast("decimal(6,2)"))
        elif c in ("roost_within_25m", "activity_elevated_by_roost"):
            v = F.coalesce(col.cast("int"), F.lit(-1))
        else:
            v = F.coalesce(col.cast("long"), F.lit(-1).cast("long"))
        out.append(v)
    out += [F.col("easting"), F.col("northing"), F.col("date_start"), F.coalesce(F.col("notes"), F.lit("")), F.col("import_guid")]
    return [F.xxhash64(*out).alias(f"{prefix}a"), F.xxhash64(F.lit(1), *out).alias(f"{prefix}b")]


def family_matchable() -> Column:
    columns = ("easting", "northing", "date_start", "import_guid")
    return reduce(and_, [F.col(c).isNotNull() for c in columns])
