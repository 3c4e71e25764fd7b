"""Reports over individual passes: import profiles and per-pass scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrange.functions.geo import valid_latlon
from nightrange.operators.filters import RangeFilters
from nightrange.operators.labels import with_species, with_term_labels, yes_no
from nightrange.operators.ranking import with_percent_rank
from nightrange.operators.rollup import assign_night
from nightrange.operators.spatial import pass_positions_bng
from nightrange.operators.taxonomy import with_taxon_key
from nightrange.plans.scoring import cohort_for
from nightrange.schema import META


def profile_pass_imports(passes: DataFrame, taxa: DataFrame) -> DataFrame:
    """Per pass import: night span, mean National Grid position, taxa, pass definitions, passes."""
    rows = passes.filter(F.col("import_guid").isNotNull() & valid_latlon(F.col("lat"), F.col("lon")))
    rows = with_taxon_key(assign_night(rows), taxa)
    per_pos = rows.groupBy("import_guid", "lat", "lon").agg(F.count(F.lit(1)).alias("_n"))
    proj = pass_positions_bng(per_pos.select("lat", "lon"))
    pos = per_pos.join(proj, ["lat", "lon"]).groupBy("import_guid").agg(
        (F.sum(F.col("bng_e") * F.col("_n")) / F.sum("_n")).alias("x_avg"),
        (F.sum(F.col("bng_n") * F.col("_n")) / F.sum("_n")).alias("y_avg"),
    )
    prof = rows.groupBy("import_guid").agg(
        F.min("day_of_year").alias("doy_from"),
        F.max("day_of_year").alias("doy_to"),
        F.array_sort(F.collect_set("taxon_key")).alias("taxon_keys"),
        F.array_sort(F.collect_set("pass_definition_id")).alias("pass_definition_ids"),
        F.count(F.lit(1)).alias("passes"),
    )
    return prof.join(pos, "import_guid", "left").select(
        "import_guid", "doy_from", "doy_to", "x_avg", "y_avg", "taxon_keys", "pass_definition_ids", "passes")


def score_pass_import(passes: DataFrame, nights: DataFrame, taxa: DataFrame, terms: DataFrame, import_guid: str | None,
                      radius_km: float = 100) -> DataFrame:
    """The passes of one import with the percentile and activity band of their nights.

    Nights are ranked in the import's range without merging. Passes that read alike give one
    row with the highest score. ``in_range`` is false, and the score NULL, when none of their
    nights lies in the range. Passes without a stored night are left out.
    """
    own = passes.filter(F.col("import_guid") == F.lit(import_guid))
    profile = profile_pass_imports(own, taxa).first()
    cohort = cohort_for(nights, taxa, profile.asDict() if profile else {}, RangeFilters(radius_km=radius_km))
    ranked = with_percent_rank(cohort, "passes_summed", band=True).select(
        F.col("id").alias("_night"), "passes_summed", "percentile", "band", "_lower")
    sizes = cohort.filter(F.col("external_key").isNotNull()).groupBy(F.col("external_key").alias("_key")).agg(
        F.count("*").alias("_size"))

    stored = own.join(nights.select(F.col("id").alias("_stored")), F.col("night_id") == F.col("_stored"), "left_semi")
    named = with_term_labels(with_species(stored, taxa), terms)
    rows = named.join(ranked, named.night_id == ranked._night, "left").select(
        F.col("detector_identity").alias("location_name"), "lat", "lon", F.col("date_start").alias("date"),
        F.col("pass_time").alias("time"), "species_tvk", "species", "pass_definition", "detector_make", "detector_model",
        "detector_height_m", yes_no("roost_within_25m").alias("roost_within_25m"),
        yes_no("activity_elevated_by_roost").alias("activity_elevated_by_roost"), "roost_species",
        "linear_feature_adjacent", "linear_feature_25m", "anthropogenic_feature_adjacent", "anthropogenic_feature_25m",
        "temperature_c", "rainfall", "wind_speed_mph", *META, "_night", "passes_summed", "percentile", "band", "_lower")
    alike = rows.columns[:rows.columns.index("_night")]
    merged = rows.groupBy(*alike).agg(
        F.max(F.col("_night").isNotNull()).alias("in_range"), F.max("passes_summed").alias("passes"),
        F.max("percentile").alias("percentile"), F.max_by("band", "_lower").alias("activity_level"))
    return merged.join(sizes, merged.species_tvk == sizes._key, "left").select(
        *merged.columns, F.coalesce("_size", F.lit(0)).cast("long").alias("reference_range_size"),
        F.lit(f"{radius_km:g}").alias("location_filter"), F.lit("1").alias("date_filter"),
        F.lit("No").alias("detector_make_filter"))


def within_night_activity(passes: DataFrame, taxa: DataFrame) -> DataFrame:
    """Activity by hour since noon for each import, detector and species, with the hour's share of all bats."""
    group = ["import_guid", "detector_identity", "species"]
    clock = F.split("pass_time", ":")[0].cast("int")
    hours = with_species(assign_night(passes), taxa, how="left").groupBy(
        *group, F.pmod(clock + 12, F.lit(24)).alias("hour")).agg(
        F.count("*").alias("passes"), F.sum("number_of_bats").alias("bats"), F.count_distinct("night").alias("nights"))
    total = F.sum("bats").over(Window.partitionBy(*group))  # at most 24 rows a group
    return hours.withColumn("share", F.when(total != 0, F.col("bats") / total))
