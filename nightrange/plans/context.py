"""Reference ranges around every single night or place, counted in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.functions.bands import rank_band, rank_fraction, rank_percentile
from nightrange.operators.common import null_safe_join
from nightrange.operators.ranges import circular_days, range_counts
from nightrange.operators.spatial import add_national_grid, dealt_evenly
from nightrange.operators.taxonomy import sum_taxon_passes, with_taxon_key
from nightrange.plans.scoring import SMALL_COHORT
from nightrange.sources.tables import stage


def score_nights_in_context(nights: DataFrame, taxa: DataFrame, radius_km: int = 100, season_days: int = 30,
                            margin: int = 2) -> DataFrame:
    """Each uploaded night's rank among all nights near it, around its day of the year and in like weather.

    Temperature and wind may differ by ``margin``. What is unknown of a night does not limit
    its range; nights without a place, temperature or wind are only in ranges that do not ask for it.
    """
    placed = stage(add_national_grid(dealt_evenly(nights.drop("geom"))), "placed-nights")
    summed = sum_taxon_passes(placed, taxa)
    rows = stage(summed.select(
        "id", "autogenerated", F.lit(0).alias("key"), F.col("easting").alias("x"), F.col("northing").alias("y"), F.col("day_of_year").alias("day"),
        (F.col("temperature_c") * 100).cast("long").alias("temperature"), F.col("wind_speed_mph").alias("wind"),
        F.lit(None).cast("long").alias("make"), F.col("passes_summed").alias("value")), "nights-in-context")
    first, last = circular_days(F.col("day"), season_days)
    placed = F.col("x").isNotNull() & F.col("y").isNotNull()
    targets = rows.filter("not autogenerated").select(
        "id", "key", "x", "y", F.when(placed, F.lit(1000 * radius_km)).alias("radius"), first.alias("day_from"), last.alias("day_to"),
        *[(F.col(c) + sign * step).alias(f"{c}_{end}") for c, step in (("temperature", 100 * margin), ("wind", margin))
          for end, sign in (("from", -1), ("to", 1))], "make", "value")
    counts = range_counts(rows, targets, 1000 * radius_km)
    return counts.select(
        "id", F.col("size").alias("cohort_size"), rank_fraction(F.col("lower"), F.col("size")).alias("fraction"),
        rank_percentile(F.col("lower"), F.col("size")).alias("percentile"), rank_band(F.col("lower"), F.col("size")).alias("band"))


#: Day of the year of each month's 15th.
MID_MONTH = [15, 46, 74, 105, 135, 166, 196, 227, 258, 288, 319, 349]


def map_reference_coverage(nights: DataFrame, taxa: DataFrame, radius_km: int = 100, square: int = 10_000) -> DataFrame:
    """How many nights a comparison could rest on, per surveyed square, taxon, pass definition and month.

    x and y are the square's centre. Below 1000 records the status is small, at 0 empty.
    """
    placed = stage(with_taxon_key(add_national_grid(dealt_evenly(nights.select(
        "autogenerated", "taxa_taxon_list_id", "external_key", "entered_sref", "entered_sref_system", "easting", "northing", "day_of_year",
        "pass_definition_id"))), taxa), "placed-nights")
    centre = [(F.floor(F.col(c) / square) * square + square // 2).cast("int").alias(name) for c, name in (("easting", "x"), ("northing", "y"))]
    surveyed = placed.filter("not autogenerated and taxon_key is not null and easting is not null and northing is not null").select(
        *centre, "taxon_key", "pass_definition_id").distinct()
    months = surveyed.select("*", F.posexplode(F.array(*map(F.lit, MID_MONTH))).alias("month", "day")).withColumn("month", F.col("month") + 1)

    def unused(*names: str) -> list:
        return [F.lit(None).cast("long").alias(n) for n in names]

    key = F.concat("pass_definition_id", F.lit(" "), "taxon_key").alias("key")
    first, last = circular_days(F.col("day"))
    place = ["x", "y", "taxon_key", "pass_definition_id", "month"]
    targets = months.select(F.struct(*place).alias("id"), key, "x", "y", F.lit(1000 * radius_km).alias("radius"), first.alias("day_from"),
                            last.alias("day_to"), *unused("temperature_from", "temperature_to", "wind_from", "wind_to", "make", "value"))
    held = placed.select(key, F.col("easting").alias("x"), F.col("northing").alias("y"), F.col("day_of_year").alias("day"),
                         *unused("temperature", "wind", "make", "value"))
    counts = range_counts(held, targets, 1000 * radius_km).select("id.*", F.col("size").alias("records"))
    out = null_safe_join(months.select(*place), counts, place, "left").fillna(0, ["records"])
    status = F.when(F.col("records") == 0, "empty").when(F.col("records") < SMALL_COHORT, "small").otherwise("ok")
    return out.withColumn("status", status)
