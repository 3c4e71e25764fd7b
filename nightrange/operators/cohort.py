"""Cohort building blocks: targets, dedupe, profiles, counts and range sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.functions.geo import grid_ref_1m
from nightrange.functions.keys import blank_text
from nightrange.schema import IMPORT_KEY, LIST_KEY, SIZE_KEY


def first_import_guid(nights: DataFrame) -> DataFrame:
    """One row: the import of the smallest-id row that has an import."""
    return (
        nights.filter(F.col("import_guid").isNotNull())
        .select(F.min(F.struct("id", "import_guid")).alias("m"))
        .select(F.col("m.import_guid").alias("target_guid"))
    )


def select_target(nights: DataFrame, import_guid) -> DataFrame:
    """Rows of one import (exact, case-sensitive); ``import_guid`` may be a one-row DataFrame."""
    if isinstance(import_guid, DataFrame):
        # A global aggregate's result: exactly one row, so broadcasting it is bounded.
        return nights.join(F.broadcast(import_guid), nights.import_guid == import_guid.target_guid, "left_semi")
    return nights.filter(F.col("import_guid") == F.lit(import_guid))


def dedupe_nights(nights: DataFrame, key: Sequence[str] = IMPORT_KEY, value: str = "passes_summed") -> DataFrame:
    """One row per key (NULLs group together) with the largest ``value``."""
    return nights.groupBy(*key).agg(F.max(value).alias(value))


def with_grid_ref(df: DataFrame, out: str = "grid_ref") -> DataFrame:
    """OSGB rows: the entered reference without spaces (case kept); others from
    stored easting and northing at 1 m precision (NULL off grid)."""
    osgb = F.upper(F.trim(F.col("entered_sref_system"))) == "OSGB"
    return df.withColumn(
        out,
        F.when(osgb, F.regexp_replace(F.col("entered_sref"), " ", "")).otherwise(
            grid_ref_1m(F.col("easting"), F.col("northing"))
        ),
    )


def _profile_aggs():
    both = F.col("easting").isNotNull() & F.col("northing").isNotNull()
    doy = F.dayofyear("date_start")
    return [
        F.min(doy).alias("doy_from"),
        F.max(doy).alias("doy_to"),
        F.avg(F.when(both, F.col("easting").cast("double"))).alias("x_avg"),
        F.avg(F.when(both, F.col("northing").cast("double"))).alias("y_avg"),
        F.min("temperature_c").alias("temperature_c_low"),
        F.max("temperature_c").alias("temperature_c_high"),
        F.min("wind_speed_mph").alias("wind_speed_mph_low"),
        F.max("wind_speed_mph").alias("wind_speed_mph_high"),
        F.array_sort(F.collect_set(F.when(~F.col("autogenerated"), F.col("external_key")))).alias("taxon_keys"),
        F.array_sort(F.collect_set("pass_definition_id")).alias("pass_definition_ids"),
    ]


def profile_imports(nights: DataFrame) -> DataFrame:
    """Per import: season span, mean grid position, weather span, taxa and pass definitions."""
    return nights.filter(F.col("import_guid").isNotNull()).groupBy("import_guid").agg(*_profile_aggs())


def sample_key_columns(df: DataFrame) -> DataFrame:
    return with_grid_ref(df).withColumn("location_name", F.coalesce(F.col("location_name"), F.lit("")))


def profile_samples(nights: DataFrame) -> DataFrame:
    """Per sample (grid reference, date, location name with NULL as '')."""
    return sample_key_columns(nights).groupBy("grid_ref", "date_start", "location_name").agg(*_profile_aggs())


def check_pass_definitions(nights: DataFrame) -> DataFrame:
    """Per import: number of pass definitions; only imports with one can be scored."""
    return (
        nights.filter(F.col("import_guid").isNotNull())
        .groupBy("import_guid")
        .agg(F.count_distinct("pass_definition_id").alias("pass_definitions"))
        .withColumn("scorable", F.col("pass_definitions") == 1)
    )


def range_size(nights: DataFrame, key: Sequence[str] = SIZE_KEY) -> DataFrame:
    """Distinct nights per taxon key, NULL text equal to ''; rows need a key and coordinates."""
    rows = nights.filter(
        F.col("external_key").isNotNull() & F.col("easting").isNotNull() & F.col("northing").isNotNull()
    )
    distinct = rows.select("external_key", *blank_text(key)).distinct()
    return distinct.groupBy("external_key").agg(F.count(F.lit(1)).alias("size"))


def approx_range_size(nights: DataFrame, key: Sequence[str] = SIZE_KEY, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog estimate of ``range_size`` without a distinct shuffle."""
    from nightrange.functions.keys import TEXT_COLUMNS, null_mask

    rows = nights.filter(
        F.col("external_key").isNotNull() & F.col("easting").isNotNull() & F.col("northing").isNotNull()
    )
    cols = blank_text(key)
    missing = null_mask([k for k in key if k not in TEXT_COLUMNS])  # NULL text equals ''
    h = F.xxhash64(missing, *cols)
    h2 = F.xxhash64(F.lit("salt"), missing, *cols)
    return rows.groupBy("external_key").agg(
        F.approx_count_distinct(F.struct(h.alias("a"), h2.alias("b")), rsd).cast("double").alias("size_estimate")
    )


def count_rows(df: DataFrame, cond) -> DataFrame:
    return df.filter(cond).agg(F.count(F.lit(1)).alias("filtercount"))


def samples_listing(nights: DataFrame, user: int | None = None) -> DataFrame:
    """Per (grid reference, date, location name): distinct uploaded nights (optionally one uploader's)."""
    if user is not None:
        nights = nights.filter(F.col("created_by_id") == user)
    rows = with_grid_ref(
        nights.filter(~F.col("autogenerated") & F.col("external_key").isNotNull())
    )
    distinct = rows.select("grid_ref", "date_start", F.col("location_name").alias("_loc"),
                           *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias("_k_" + c) for c in LIST_KEY])
    distinct = distinct.distinct()
    return distinct.groupBy("grid_ref", "date_start", F.col("_loc").alias("location_name")).agg(
        F.count(F.lit(1)).alias("records")
    )


__all__ = [
    "COND", "SAMPLE_KEY", "SIZE_KEY", "IMPORT_KEY", "first_import_guid", "select_target", "dedupe_nights",
    "profile_imports", "profile_samples", "check_pass_definitions", "range_size", "approx_range_size",
    "count_rows", "samples_listing", "with_grid_ref", "sample_key_columns",
]
