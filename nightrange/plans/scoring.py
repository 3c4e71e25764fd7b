"""Scoring nights against their reference range.

A reference range is the set of stored nights near the target (distance),
in the same season (day of year), recorded the same way (pass definition,
optionally make) and optionally in similar weather. Each target night's
summed count is ranked within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrange.functions.bands import PROBE_BANDS, TABLE_BANDS, band_from_percent, half_even_percent, ordinal, plain_number
from nightrange.operators import cohort as C
from nightrange.operators.filters import (
    RangeFilters,
    method_matches,
    season_circular,
    season_span,
    within_radius,
)
from nightrange.operators.labels import with_species, with_term_labels, yes_no
from nightrange.operators.ranges import circular_days, range_counts
from nightrange.operators.ranking import rank_against, with_percent_rank
from nightrange.operators.spatial import add_national_grid, dealt_evenly
from nightrange.operators.common import broadcast_if_small, null_safe_join
from nightrange.operators.taxonomy import sum_taxon_passes, with_taxon_key
from nightrange.schema import IMPORT_KEY, META, SAMPLE_KEY
from nightrange.functions.bands import rank_band, rank_percentile
from nightrange.sources.tables import stage

# Cohort size below which a typed-in record's percentile is flagged as uncertain.
SMALL_COHORT = 1000


def _range_condition(profile: dict, filters: RangeFilters):
    """Filters of one target's range, from its bounded one-row profile."""
    spatial = F.lit(True)
    if filters.radius_km is not None:
        if profile.get("x_avg") is None or profile.get("y_avg") is None:
            spatial = F.lit(False)
        else:
            spatial = within_radius(float(profile["x_avg"]), float(profile["y_avg"]), filters.radius_km)
    method = F.lit(True)
    if filters.match_pass_definition:
        method = method_matches(pass_definitions=list(profile.get("pass_definition_ids") or []) or [None])
    if filters.detector_make_id is not None:
        method = method & method_matches(make=filters.detector_make_id)
    season = F.lit(True)
    if filters.season:
        if profile.get("doy_from") is None:
            season = F.lit(False)
        else:
            season = season_span(int(profile["doy_from"]), int(profile["doy_to"]), filters.season_days)
    weather = F.lit(True)
    for on, col, lo, hi in ((filters.temperature, "temperature_c", "temperature_c_low", "temperature_c_high"),
                            (filters.wind, "wind_speed_mph", "wind_speed_mph_low", "wind_speed_mph_high")):
        if on:
            if profile.get(lo) is None:
                weather = F.lit(False)
            else:
                m = filters.weather_margin
                weather = weather & F.col(col).between(F.lit(profile[lo]) - m, F.lit(profile[hi]) + m)
    # Spatial and method filters hold for whole families; season and weather are applied after summing.
    return spatial & method, season & weather


def cohort_for(nights: DataFrame, taxa: DataFrame, profile: dict, filters: RangeFilters) -> DataFrame:
    """Nights in the range of one profile, with ``passes_summed``.

    Family members share position and conditions, so the spatial and method
    filters are applied before summing (and pushed to the scan); season and
    weather filters follow, on the stored columns.
    """
    family_level, row_level = _range_condition(profile, filters)
    return sum_taxon_passes(nights.filter(family_level), taxa).filter(row_level)


def _one(df: DataFrame) -> dict:
    row = df.first()
    return row.asDict() if row is not None else {}


def target_import(nights: DataFrame) -> str | None:
    return _one(C.first_import_guid(nights)).get("target_guid")


def first_scorable_import(nights: DataFrame) -> str | None:
    """The import of the smallest-id night whose import keeps to one pass definition."""
    imports = nights.filter(F.col("import_guid").isNotNull()).groupBy("import_guid").agg(
        F.min("id").alias("id"), F.count_distinct("pass_definition_id").alias("n"))
    return _one(imports.filter("n = 1").select(F.min_by("import_guid", "id").alias("guid"))).get("guid")


def refuse_mixed(profile: dict, target: str) -> None:
    """Counts under different pass definitions can't be compared, so such a target has no score."""
    if len(profile.get("pass_definition_ids") or []) > 1:
        raise ValueError(f"{target} mixes pass definitions {profile['pass_definition_ids']} and cannot be scored")


def import_profile(nights: DataFrame, import_guid: str | None) -> dict:
    if import_guid is None:
        return {}
    return _one(C.profile_imports(nights.filter(F.col("import_guid") == import_guid)))


def _ranked(deduped: DataFrame, taxa: DataFrame, by_taxon: bool) -> DataFrame:
    """Pooled percent rank, or within each taxon key (the key of the row's checklist entry)."""
    if not by_taxon:
        return with_percent_rank(deduped, "passes_summed", band=True)
    keys = taxa.select(F.col("id").alias("_tid"), F.col("external_key").alias("_taxon_key"))
    from nightrange.operators.common import broadcast_if_small

    keyed = deduped.join(broadcast_if_small(keys), deduped.taxa_taxon_list_id == F.col("_tid"), "left").drop("_tid")
    return with_percent_rank(keyed, "passes_summed", by=["_taxon_key"], band=True)


def score_import_basic(nights: DataFrame, taxa: DataFrame, import_guid: str | None = None,
                       filters: RangeFilters = RangeFilters(), by_taxon: bool = False) -> DataFrame:
    """Percentile of each deduplicated night of one import in its range, all taxa
    pooled (or, with ``by_taxon``, among nights of the same taxon key)."""
    guid = import_guid if import_guid is not None else target_import(nights)
    profile = import_profile(nights, guid)
    cohort = cohort_for(nights, taxa, profile, filters)
    deduped = C.dedupe_nights(cohort, IMPORT_KEY)
    ranked = _ranked(deduped, taxa, by_taxon)
    own = ranked.filter(F.col("import_guid") == F.lit(guid))
    return own.select(*IMPORT_KEY, "passes_summed", "percentile", "band")


def _full_report(scored: DataFrame, cohort: DataFrame, taxa: DataFrame, terms: DataFrame, size_key,
                 filters: RangeFilters, extra: list[str]) -> DataFrame:
    sizes = C.range_size(cohort, size_key).withColumnRenamed("external_key", "_size_key")
    df = with_term_labels(with_species(scored, taxa), terms)
    df = df.join(sizes, df.species_tvk == sizes._size_key, "left").drop("_size_key")
    settings = filters.settings()
    cols = [
        "species_tvk", "species", "passes_summed", "percentile", F.col("band").alias("activity_level"),
        "pass_definition", "detector_make", "detector_model", "detector_height_m",
        yes_no("roost_within_25m").alias("roost_within_25m"),
        yes_no("activity_elevated_by_roost").alias("activity_elevated_by_roost"), "roost_species",
        "linear_feature_adjacent", "linear_feature_25m", "anthropogenic_feature_adjacent",
        "anthropogenic_feature_25m", "temperature_c", "rainfall", "wind_speed_mph",
        F.coalesce("size", F.lit(0)).alias("reference_range_size"),
        *[F.lit(v).alias(k) for k, v in settings.items()],
        "location_name", F.col("entered_sref").alias("sref"), F.col("entered_sref_system").alias("sref_system"),
        F.col("date_start").alias("date"), *extra,
    ]
    df = df.select(*cols)
    group = [c for c in df.columns if c not in ("passes_summed", "percentile", "activity_level")]
    out = df.groupBy(*group).agg(F.max("passes_summed").alias("passes"), F.max("percentile").alias("percentile"),
                                 F.max_by("activity_level", F.struct("percentile", "passes_summed")).alias("activity_level"))
    first = ["species_tvk", "species", "passes", "percentile", "activity_level"]
    return out.select(*first, *[c for c in group if c not in first]).orderBy("species", "date")


def score_import(nights: DataFrame, taxa: DataFrame, terms: DataFrame, import_guid: str | None = None,
                 filters: RangeFilters = RangeFilters(), by_taxon: bool = False) -> DataFrame:
    """The import report: decoded conditions, percentile, band and range size per night.

    An import that mixes pass definitions is refused; without ``import_guid``, the first
    import that can be scored is taken.
    """
    guid = import_guid if import_guid is not None else first_scorable_import(nights)
    profile = import_profile(nights, guid)
    refuse_mixed(profile, f"import {guid}")
    cohort = cohort_for(nights, taxa, profile, filters)
    deduped = C.dedupe_nights(cohort, IMPORT_KEY)
    ranked = _ranked(deduped, taxa, by_taxon).drop("_taxon_key")
    own = ranked.filter(F.col("import_guid") == F.lit(guid)).filter(~F.col("autogenerated"))
    from nightrange.schema import SIZE_KEY
    return _full_report(own, cohort, taxa, terms, SIZE_KEY, filters, META)


def target_sample(nights: DataFrame, scorable: bool = False) -> dict:
    """(grid_ref, date_start, location_name) of the smallest-id night with a grid reference.

    With ``scorable``, only samples that keep to one pass definition count.
    """
    keyed = C.sample_key_columns(nights).filter(F.col("grid_ref").isNotNull())
    if scorable:
        keyed = keyed.groupBy("grid_ref", "date_start", "location_name").agg(
            F.min("id").alias("id"), F.count_distinct("pass_definition_id").alias("n")).filter("n = 1")
    row = keyed.select(F.min(F.struct("id", "grid_ref", "date_start", "location_name")).alias("m")).first()
    if row is None or row["m"] is None:
        return {}
    m = row["m"]
    return {"grid_ref": m["grid_ref"], "date_start": m["date_start"], "location_name": m["location_name"]}


def sample_profile(nights: DataFrame, sample: dict) -> dict:
    if not sample:
        return {}
    keyed = C.sample_key_columns(nights)
    rows = keyed.filter(
        (F.col("grid_ref") == F.lit(sample["grid_ref"]))
        & (F.col("date_start") == F.lit(sample["date_start"]))
        & (F.col("location_name") == F.lit(sample["location_name"]))
    )
    return _one(rows.groupBy("grid_ref", "date_start", "location_name").agg(*C._profile_aggs()))


def _sample_scored(nights: DataFrame, taxa: DataFrame, sample: dict, filters: RangeFilters):
    profile = sample_profile(nights, sample)
    cohort = cohort_for(nights, taxa, profile, filters)
    merged = C.dedupe_nights(cohort, SAMPLE_KEY)
    ranked = with_percent_rank(merged, "passes_summed", band=True)
    keyed = C.with_grid_ref(ranked).withColumn("_loc_key", F.coalesce("location_name", F.lit("")))
    own = keyed.filter(
        (F.col("grid_ref") == F.lit(sample.get("grid_ref")))
        & (F.col("date_start") == F.lit(sample.get("date_start")))
        & (F.col("_loc_key") == F.lit(sample.get("location_name")))
    )
    return own, cohort


def score_sample_basic(nights: DataFrame, taxa: DataFrame, sample: dict | None = None,
                       filters: RangeFilters = RangeFilters()) -> DataFrame:
    """Percentile of each merged night of one sample; re-uploads across imports merge."""
    sample = sample if sample is not None else target_sample(nights)
    own, _ = _sample_scored(nights, taxa, sample, filters)
    return own.select(*SAMPLE_KEY, "passes_summed", "percentile", "band")


def score_sample(nights: DataFrame, taxa: DataFrame, terms: DataFrame, sample: dict | None = None,
                 filters: RangeFilters = RangeFilters()) -> DataFrame:
    """The sample report: as the import report, without analysis metadata."""
    sample = sample if sample is not None else target_sample(nights, scorable=True)
    refuse_mixed(sample_profile(nights, sample), f"sample {sample}")
    own, cohort = _sample_scored(nights, taxa, sample, filters)
    own = own.filter(~F.col("autogenerated"))
    return _full_report(own, cohort, taxa, terms, SAMPLE_KEY, filters, [])


def rank_all(nights: DataFrame, taxa: DataFrame, by_taxon: bool = False, within: Column | None = None) -> DataFrame:
    """Every stored night ranked among all nights (or among nights of its taxon key).

    ``within`` is a condition on the nights to keep and rank, applied after counts are summed.
    """
    summed = sum_taxon_passes(nights, taxa)
    if within is not None:
        summed = summed.filter(within)
    # Few columns feed the histogram and the join back: staged once in the shared folder.
    summed = stage(summed.select("id", "date_start", "taxa_taxon_list_id", "external_key", "autogenerated", "passes_summed"),
                   "summed_nights")
    if by_taxon:
        summed = with_taxon_key(summed, taxa)
        return with_percent_rank(summed, "passes_summed", by=["taxon_key"], band=True)
    return with_percent_rank(summed, "passes_summed", band=True)


def score_night_ids(nights: DataFrame, taxa: DataFrame, ids: DataFrame, within: Column | None = None) -> DataFrame:
    """Chosen nights ranked among all stored nights, or among those ``within`` a condition (no dedupe).

    Chosen nights outside the condition have no row.
    """
    ranked = rank_all(nights, taxa, within=within)
    chosen = ranked.join(ids.select(F.col("id").alias("_cid")).distinct(), F.col("id") == F.col("_cid"), "left_semi")
    named = with_species(chosen, taxa, how="left")
    return named.select("id", F.col("date_start").alias("night"), "species", "passes_summed", "percentile",
                        "autogenerated")


def rank_probes(probes: DataFrame, nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Each hypothetical count ranked among nights of its taxon key and pass definition."""
    cohort = with_taxon_key(sum_taxon_passes(nights, taxa), taxa)
    asks = probes.select(F.col("probe_id").alias("_probe_id"), F.col("external_key").alias("taxon_key"),
                         "pass_definition_id", "passes")
    ranked = rank_against(asks, cohort, ["taxon_key", "pass_definition_id"], "passes", "passes_summed")
    return ranked.select(F.col("_probe_id").alias("probe_id"), F.col("n").cast("long").alias("n"),
                         half_even_percent(F.col("lower"), F.col("n")).alias("percentile"))


def assess_probes(probes: DataFrame, nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Cohort size, percentile, band, ordinal and status for each hypothetical count."""
    return _assessed(probes, nights, taxa).select("probe_id", "cohort_size", "percentile", "band", "ordinal", "status")


def describe_probes(probes: DataFrame, nights: DataFrame, taxa: DataFrame, terms: DataFrame) -> DataFrame:
    """Each assessed count as a sentence that names the filters in force; invalid and empty ones have none."""
    names = taxa.filter(F.col("preferred") & (F.col("taxon_list_id") == 1)).groupBy(
        F.col("external_key").alias("_key")).agg(F.min_by("preferred_taxon", "id").alias("_name"))
    makes = terms.select(F.col("id").alias("_make_id"), F.col("term").alias("_make"))
    rows = _assessed(probes, nights, taxa)
    rows = rows.join(broadcast_if_small(names, bound_by=[taxa]), rows.external_key == names._key, "left")
    rows = rows.join(broadcast_if_small(makes), rows.detector_make_id == makes._make_id, "left")

    def around(column: str):
        return F.concat(plain_number(F.col(column) - 2), F.lit(" to "), plain_number(F.col(column) + 2))

    filters = F.array_compact(F.array(
        F.when(F.col("use_season"), "within 30 days of that date"),
        F.concat(F.lit("within "), F.col("radius_km").cast("string"), F.lit(" km")),
        F.concat(F.lit("with detectors by "), F.coalesce("_make", F.col("detector_make_id").cast("string"))),
        F.when(F.col("use_temperature"), F.concat(F.lit("at sunset temperatures of "), around("temperature_c"), F.lit(" °C"))),
        F.when(F.col("use_wind"), F.concat(F.lit("at sunset winds of "), around("wind_speed_mph"), F.lit(" mph"))),
    ))
    sentence = F.format_string(
        "%d %s %s on %s: %s percentile, %s activity, compared with %d records%s",
        "passes", F.coalesce("_name", "external_key"), F.when(F.col("passes") == 1, "pass").otherwise("passes"),
        F.date_format("date_start", "yyyy-MM-dd"), "ordinal", "band", "cohort_size",
        F.when(F.size("filters") > 0, F.concat(F.lit(" "), F.array_join("filters", " and "))).otherwise(""))
    return rows.withColumn("filters", F.when(F.col("status") != "invalid", filters)).select(
        "probe_id", "status", "filters", F.when(~F.col("status").isin("invalid", "empty"), sentence).alias("summary"))


def _assessed(probes: DataFrame, nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """The probes with cohort_size, percentile, band, ordinal and status.

    Each probe has its own filters over the nights of its taxon and pass definition.
    """
    def key(taxon: str) -> Column:
        return F.concat("pass_definition_id", F.lit(" "), taxon).alias("key")

    def hundredths(value: Column) -> Column:
        return (value * 100).cast("long")

    cohort = with_taxon_key(sum_taxon_passes(nights, taxa), taxa).select(
        key("taxon_key"), F.col("easting").alias("x"), F.col("northing").alias("y"), F.col("day_of_year").alias("day"),
        hundredths(F.col("temperature_c")).alias("temperature"), F.col("wind_speed_mph").alias("wind"),
        F.col("detector_make_id").alias("make"), F.col("passes_summed").alias("value"))
    invalid = (F.col("use_temperature") & F.col("temperature_c").isNull()) | (
        F.col("use_wind") & F.col("wind_speed_mph").isNull())
    asks = probes.withColumn("_invalid", F.coalesce(invalid, F.lit(False)))
    first, last = circular_days(F.dayofyear("date_start"))
    nowhere = F.col("radius_km").isNotNull() & (F.col("easting").isNull() | F.col("northing").isNull())
    targets = asks.filter(~F.col("_invalid") & ~nowhere).select(
        F.col("probe_id").alias("id"), key("external_key"), F.col("easting").alias("x"), F.col("northing").alias("y"),
        (F.col("radius_km") * 1000).alias("radius"), F.when(F.col("use_season"), first).alias("day_from"),
        F.when(F.col("use_season"), last).alias("day_to"),
        *[F.when(F.col("use_temperature"), hundredths(F.col("temperature_c") + step)).alias(f"temperature_{end}") for end, step in (("from", -2), ("to", 2))],
        *[F.when(F.col("use_wind"), F.col("wind_speed_mph") + step).alias(f"wind_{end}") for end, step in (("from", -2), ("to", 2))],
        F.col("detector_make_id").alias("make"), F.col("passes").alias("value"))
    largest = probes.agg(F.max("radius_km")).first()[0] or 1
    counts = range_counts(cohort, targets, 1000 * largest).withColumnRenamed("id", "_pid")
    out = asks.join(counts, asks.probe_id == counts._pid, "left")
    size = F.when(~F.col("_invalid"), F.coalesce(F.col("size"), F.lit(0)).cast("long"))
    pct = half_even_percent(F.coalesce(F.col("lower"), F.lit(0)), size)
    status = (F.when(F.col("_invalid"), "invalid").when(size == 0, "empty")
              .when(size < SMALL_COHORT, "small").otherwise("ok"))
    return out.select(
        *probes.columns, size.alias("cohort_size"), pct.alias("percentile"),
        band_from_percent(pct, PROBE_BANDS).alias("band"), ordinal(pct).alias("ordinal"), status.alias("status"),
    )


def reference_count(nights: DataFrame, taxon_key: str, x: float, y: float, radius_km: float, date,
                    pass_definition_id: int) -> DataFrame:
    """Cohort size of one typed-in record under point filters."""
    cond = ((F.col("external_key") == taxon_key)
            & method_matches(pass_definitions=pass_definition_id)
            & within_radius(x, y, radius_km) & season_circular(date))
    return C.count_rows(nights, cond)


def reference_counts_by_taxon(nights: DataFrame, keys: DataFrame, x: float, y: float, radius_km: float,
                              doy_from: int, doy_to: int, pass_definitions: list[int]) -> DataFrame:
    """Cohort size per taxon key under span filters; keys with no nights are absent."""
    cond = within_radius(x, y, radius_km) & season_span(doy_from, doy_to) & method_matches(
        pass_definitions=pass_definitions)
    wanted = broadcast_if_small(keys.select(F.col("external_key").alias("_k")).distinct(), bound_by=[keys])
    rows = nights.filter(cond).join(wanted, F.col("external_key") == F.col("_k"), "left_semi")
    return rows.groupBy("external_key").agg(F.count(F.lit(1)).alias("filtercount"))


def score_all_imports(nights: DataFrame, taxa: DataFrame, radius_km: float = 100, season_days: int = 30
                      ) -> DataFrame:
    """Every import's nights scored against that import's own range, in one run.

    Imports that mix pass definitions are refused; ``import_activity_report`` names them.

    Each import's distinct values are counted in the range of that import.
    """
    summed = sum_taxon_passes(nights, taxa)
    # Read twice (the ranges and the targets): staged once in the shared folder.
    deduped = stage(summed.groupBy(*IMPORT_KEY, "day_of_year").agg(F.max("passes_summed").alias("passes_summed")),
                    "deduped_nights")
    profiles = C.profile_imports(nights).filter(F.col("x_avg").isNotNull() & (F.size("pass_definition_ids") == 1))
    own = profiles.select(F.col("import_guid").alias("_g"), "x_avg", "y_avg", "doy_from", "doy_to", "pass_definition_ids")
    in_range = within_radius(F.col("x_avg"), F.col("y_avg"), radius_km) & F.col("day_of_year").between(
        F.col("doy_from") - season_days, F.col("doy_to") + season_days)
    scored = deduped.join(own, F.col("import_guid") == F.col("_g")).filter(
        in_range & F.array_contains("pass_definition_ids", F.col("pass_definition_id")))

    def millimetres(column: str) -> Column:
        return F.round(F.col(column) * 1000).cast("long")  # an import's mean position lies between whole metres

    none = [F.lit(None).cast("long").alias(c) for c in ("temperature_from", "temperature_to", "wind_from", "wind_to", "make")]
    targets = scored.select("_g", "passes_summed", "x_avg", "y_avg", "doy_from", "doy_to", "pass_definition_id").distinct().select(
        F.struct("_g", "passes_summed").alias("id"), F.col("pass_definition_id").alias("key"), millimetres("x_avg").alias("x"),
        millimetres("y_avg").alias("y"), F.lit(int(radius_km * 1_000_000)).alias("radius"), (F.col("doy_from") - season_days).alias("day_from"),
        (F.col("doy_to") + season_days).alias("day_to"), *none, F.col("passes_summed").alias("value"))
    cohort = deduped.select(
        F.col("pass_definition_id").alias("key"), millimetres("easting").alias("x"), millimetres("northing").alias("y"),
        F.col("day_of_year").alias("day"), *[F.lit(None).cast("long").alias(c) for c in ("temperature", "wind", "make")],
        F.col("passes_summed").alias("value"))
    ranks = range_counts(cohort, targets, radius_km * 1_000_000).select("id.*", "size", "lower")
    out = null_safe_join(scored, ranks, ["_g", "passes_summed"])
    return out.select(
        *IMPORT_KEY, "passes_summed", rank_percentile(F.col("lower"), F.col("size")).alias("percentile"),
        rank_band(F.col("lower"), F.col("size")).alias("band"), F.col("size").alias("cohort_size"),
    )


def import_activity_report(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """Every import's nights in each activity band, by site and species, with their percentiles.

    Imports that mix pass definitions are refused (status mixed) but stay in the ranges of
    others; those without a night to score are empty. Both have one row without figures.
    """
    nights = nights.drop("id", "geom", "sensitivity", "occurrence_id", "group_id", "created_on", "created_by_id", "updated_on", "updated_by_id")
    nights = stage(add_national_grid(dealt_evenly(nights)), "placed_nights")
    imports = C.check_pass_definitions(nights).select(F.col("import_guid").alias("_guid"), "scorable")
    scored = with_species(score_all_imports(nights, taxa).filter("not autogenerated"), taxa, how="left")
    names = ["low", "low_medium", "medium", "medium_high", "high"]
    report = scored.groupBy("import_guid", "location_name", "species").agg(
        F.count("*").alias("nights"),
        *[F.count_if(F.col("band") == band).alias(name) for band, name in zip(TABLE_BANDS, names)],
        F.median("percentile").alias("percentile_median"), F.max("percentile").alias("percentile_max"))
    out = imports.join(report, imports.scorable & (imports._guid == report.import_guid), "left")
    status = F.when(~F.col("scorable"), "mixed").when(F.col("nights").isNull(), "empty").otherwise("scored")
    return out.select(F.col("_guid").alias("import_guid"), status.alias("status"), "location_name", "species", "nights",
                      *names, "percentile_median", "percentile_max")
