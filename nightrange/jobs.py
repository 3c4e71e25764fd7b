"""Runnable jobs: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler or notebook calls. Report parameters
(centre, radius, dates, keys) default to the standard settings documented on
each job and can be overridden by keyword. Targets such as "the import to
score" are picked from the data when not given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrange.operators import cohort as C
from nightrange.operators import filters as FL
from nightrange.operators import ingest as I
from nightrange.operators import integrity, labels, listings, publish, ranking, rollup, spatial, taxonomy
from nightrange.operators.labels import decode_labels as _decode_labels
from nightrange.plans import context, trends
from nightrange.plans import passes as PP
from nightrange.plans import scoring as S
from nightrange.plans import uploads as U
from nightrange.plans.store import PreparedStore
from nightrange.schema import IMPORT_KEY, ROLLUP_KEY, SAMPLE_KEY, SIZE_KEY
from nightrange.session import fresh_path
from nightrange.sources.tables import Tables, append_new, export_report, read_report, save_table, stage

# Standard settings of the point-based reports: a centre in National Grid metres and a radius.
CENTRE = (451230, 487770)
RADIUS_KM = 100
# The taxon key used by the single-taxon reports, and a second one for multi-taxon filters.
TAXON_KEY = "BTXK000007310296"
SECOND_TAXON_KEY = "BTXK000007310111"
PASS_DEFINITION = 1101
# The clock of the preparation run and the quiet period an import needs before rollup.
AS_OF = dt.datetime(2025, 12, 1, 0, 0, 0)
# The detector station whose first import the within-night extract lists.
STATION = "STN-NORTHMOOR-01"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# ------------------------------------------------------------------ listings

def list_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded listing of every stored night with the uploader's name."""
    t = _t(spark, data_dir)
    return labels.list_nights(t.nights, t.taxa, t.terms, t.users, t.people)


def _first_import(passes: DataFrame, station: str) -> DataFrame:
    """One row: the import of the smallest-id pass of a detector."""
    return passes.filter(F.col("detector_identity") == station).select(
        F.min(F.struct("id", "import_guid")).alias("m")).select(F.col("m.import_guid").alias("target_guid"))


def list_import_passes(spark: SparkSession, data_dir: str, station: str = STATION) -> DataFrame:
    """The within-night extract: passes of the first import recorded by ``station``."""
    t = _t(spark, data_dir)
    return listings.list_import_passes(t.passes, t.taxa, _first_import(t.passes, station))


def list_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Night imports per uploader."""
    t = _t(spark, data_dir)
    return listings.list_imports(t.nights, t.users, t.people)


def list_square_imports(spark: SparkSession, data_dir: str, square_id: int | None = None) -> DataFrame:
    """Night imports with records in each 10 km map square, or in one of them."""
    t = _t(spark, data_dir)
    located, _ = spatial.assign_map_squares(spatial.dealt_evenly(t.nights.select(
        "entered_sref", "entered_sref_system", "geom", "import_guid", "external_key", "autogenerated", "created_on",
        "location_name", "created_by_id")), t.map_squares)
    placed = stage(located.select(F.col("_sq_x").alias("x"), F.col("_sq_y").alias("y"), F.col("map_sq_10km_id").alias("square_id"),
                                  "import_guid", "external_key", "autogenerated", "created_on", "location_name", "created_by_id"), "placed_nights")
    wanted = F.col("x").isNotNull() if square_id is None else F.col("square_id") == square_id
    return listings.list_imports(placed.filter(wanted), t.users, t.people, within=["x", "y", "square_id"])


def list_pass_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass imports per uploader."""
    t = _t(spark, data_dir)
    return listings.list_pass_imports(t.passes, t.users, t.people)


def list_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples with their number of distinct uploaded nights."""
    return C.samples_listing(_t(spark, data_dir).nights)


def export_night_listing(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the night listing as a CSV file set with a header, and read it back."""
    out = path or fresh_path(spark, "exports/night_listing")
    export_report(list_nights(spark, data_dir), out, sort_by=["id"])
    back = read_report(spark, out)
    return back.select(
        F.col("id").cast("long").alias("id"), "latin_name", F.col("date").cast("date").alias("date"),
        F.col("passes").cast("long").alias("passes"),
    )


def save_prepared_nights(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the nights table partitioned by pass definition and sorted for cohort filters."""
    out = path or fresh_path(spark, "snapshots/nights")
    back = save_table(_t(spark, data_dir).nights, out)
    return back.select("id", "pass_definition_id", "day_of_year", "taxa_taxon_list_id", "passes")


def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated ids and dangling references in the fact tables."""
    t = _t(spark, data_dir)
    return integrity.check_integrity(t.nights, t.passes, t.taxa, t.terms, t.users)


# ------------------------------------------------------------------ ingest

def _validated_nights(spark, data_dir):
    t = _t(spark, data_dir)
    return I.validate_night_uploads(t.night_uploads, t.taxa, t.terms)


def _validated_passes(spark, data_dir):
    t = _t(spark, data_dir)
    return I.validate_pass_uploads(t.pass_uploads, t.taxa, t.terms)


def validate_night_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every nightly-total upload line with its failure reasons."""
    return _validated_nights(spark, data_dir).select("import_guid", "line_no", "valid", "errors")


def validate_pass_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pass upload line with its failure reasons."""
    return _validated_passes(spark, data_dir).select("import_guid", "line_no", "valid", "errors")


def import_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected lines per night import and reason."""
    return I.reject_summary(_validated_nights(spark, data_dir))


def ingest_night_uploads(spark: SparkSession, data_dir: str, table: str | None = None,
                         rejected: str | None = None) -> DataFrame:
    """Accepted nightly-total lines, appended to ``table`` in the layout of the stored nights.

    Without ``table`` they go to a new one, to be read beside the stored nights. Rejected
    lines are written to the new folder ``rejected``, as typed and with every reason.
    """
    t = _t(spark, data_dir)
    return U.add_lines(_validated_nights(spark, data_dir), I.NIGHT_UPLOAD_COLUMNS, t.nights,
                       table or fresh_path(spark, "ingest/nights"), rejected or fresh_path(spark, "ingest/rejected")).drop("id")


def ingest_pass_uploads(spark: SparkSession, data_dir: str, table: str | None = None,
                        rejected: str | None = None) -> DataFrame:
    """Accepted pass lines, appended to ``table`` in the layout of the stored passes, as ``ingest_night_uploads`` does."""
    t = _t(spark, data_dir)
    return U.add_lines(_validated_passes(spark, data_dir), I.PASS_UPLOAD_COLUMNS, t.passes,
                       table or fresh_path(spark, "ingest/passes"), rejected or fresh_path(spark, "ingest/rejected")).drop("id")


def import_night_files(spark: SparkSession, data_dir: str, files: str, column_map: dict[str, str | list[str]],
                       table: str | None = None, rejected: str | None = None) -> DataFrame:
    """Nights added from the delimited survey files under ``files``, whose headers ``column_map`` gives by field.

    Each file is read by its own header. ``table`` and ``rejected`` are as in ``ingest_night_uploads``.
    """
    t = _t(spark, data_dir)
    added = U.import_night_files(spark, files, column_map, t.nights, t.taxa, t.terms, table or fresh_path(spark, "ingest/nights"),
                                 rejected or fresh_path(spark, "ingest/rejected"))
    return added.select("id", "import_guid", "line_no", "taxa_taxon_list_id", "entered_sref", "entered_sref_system", "sensitivity",
                        "date_start", "day_of_year", "passes", "pass_definition_id", "detector_make_id", "detector_model",
                        "temperature_c", "notes", "created_by_id", "created_on")


def import_pass_files(spark: SparkSession, data_dir: str, files: str, column_map: dict[str, str | list[str]],
                      table: str | None = None, rejected: str | None = None) -> DataFrame:
    """Passes added from the delimited survey files under ``files``, as ``import_night_files`` adds nights."""
    t = _t(spark, data_dir)
    added = U.import_pass_files(spark, files, column_map, t.passes, t.taxa, t.terms, table or fresh_path(spark, "ingest/passes"),
                                rejected or fresh_path(spark, "ingest/rejected"))
    return added.select("id", "import_guid", "line_no", "taxa_taxon_list_id", "external_key", "lat", "lon", "number_of_bats",
                        "date_start", "pass_time", "detector_identity", "sensitivity", "pass_definition_id", "detector_make_id",
                        "detector_model", "temperature_c", "wind_speed_mph", "method_of_classification",
                        "analysis_software_used", "site_name", "created_by_id", "created_on")


def normalise_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sensitivity words of upload lines as codes."""
    return I.normalised_sensitivity(_t(spark, data_dir).night_uploads)


def parse_upload_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed upload dates read day first or ISO, with the day of year."""
    return I.parsed_dates(_t(spark, data_dir).night_uploads)


def resolve_species_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed species names resolved to checklist entries."""
    t = _t(spark, data_dir)
    return I.species_names(t.night_uploads, t.taxa)


def resolve_condition_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed condition words resolved to term ids within their vocabulary."""
    t = _t(spark, data_dir)
    return I.condition_terms(t.night_uploads, t.terms)


# ------------------------------------------------------------------ taxonomy

def taxon_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preferred entry, parent and grandparent of every checklist entry."""
    return taxonomy.taxon_ancestors(_t(spark, data_dir).taxa)


def fill_taxon_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon keys of stored passes, missing ones filled from the checklist."""
    t = _t(spark, data_dir)
    return taxonomy.fill_taxon_key(t.passes.select("id", "taxa_taxon_list_id", "external_key"), t.taxa).select(
        "id", "external_key")


def sum_taxon_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each night's passes plus those of child and grandchild taxa in its family."""
    t = _t(spark, data_dir)
    return taxonomy.sum_taxon_passes(t.nights, t.taxa).select("id", "passes_summed")


def generate_parent_nights(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Zero-count parent and grandparent rows for uploaded nights.

    Those that are not stored yet are appended to ``table`` in the layout of the stored nights;
    without it they go to a new one, to be read beside the stored nights.
    """
    t = _t(spark, data_dir)
    rows = stage(taxonomy.generate_parent_nights(t.nights, t.taxa), "generated_nights")
    append_new(taxonomy.complete_generated(rows, t.nights), table or fresh_path(spark, "generated_nights"))
    return rows


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights with taxon and condition names in place of ids."""
    t = _t(spark, data_dir)
    return _decode_labels(t.nights, t.taxa, t.terms)


# ------------------------------------------------------------------ passes to nights

def assign_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """The night each pass belongs to."""
    return rollup.assign_night(_t(spark, data_dir).passes).select("id", "night", "day_of_year")


def settled_passes(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Passes ready for rollup as of ``as_of``."""
    return rollup.settled_passes(_t(spark, data_dir).passes, as_of).select("id", "import_guid")


def link_passes(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Settled passes with the night they roll into, marked processed."""
    return rollup.link_passes(rollup.settled_passes(_t(spark, data_dir).passes, as_of))


ROLLUP_COLUMNS = ROLLUP_KEY + ["passes", "day_of_year", "entered_sref", "location_name"]


def rollup_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly totals of unprocessed, validly placed passes."""
    return rollup.rollup_nights(rollup.unprocessed_placed(_t(spark, data_dir).passes)).select(*ROLLUP_COLUMNS)


# ------------------------------------------------------------------ spatial

def latlon_sref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pass position as short latitude/longitude text."""
    return spatial.add_latlon_sref(_t(spark, data_dir).passes.select("id", "lat", "lon")).select(
        "id", "sref", "sref_system")


def web_mercator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pass position in spherical Mercator metres."""
    return spatial.add_geom(_t(spark, data_dir).passes.select("id", "lat", "lon")).select("id", "x", "y")


def locate_night_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A map point for every stored night from its entered reference."""
    cols = ["id", "entered_sref", "entered_sref_system", "geom"]
    return spatial.locate_records(spatial.dealt_evenly(_t(spark, data_dir).nights.select(*cols))).select("id", "status", "x", "y")


def national_grid_coords(spark: SparkSession, data_dir: str) -> DataFrame:
    """National Grid easting and northing of stored nights, filled from references."""
    cols = ["id", "entered_sref", "entered_sref_system", "easting", "northing"]
    return spatial.add_national_grid(spatial.dealt_evenly(_t(spark, data_dir).nights.select(*cols))).select("id", "easting", "northing")


def grid_ref_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact grid reference identifying each night's sample."""
    return C.with_grid_ref(_t(spark, data_dir).nights).select("id", "grid_ref")


def assign_map_squares(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each located night's 10 km map square.

    Writes ``nights`` and ``map_squares``, the square table with each missing square added once, under ``path``.
    """
    t = _t(spark, data_dir)
    cols = ["id", "entered_sref", "entered_sref_system", "geom"]
    out = path or fresh_path(spark, "squares")
    located, _ = spatial.assign_map_squares(spatial.dealt_evenly(t.nights.select(*cols)), t.map_squares)
    located.select(
        "id", F.col("_sq_x").alias("x"), F.col("_sq_y").alias("y"), F.col("_sq_stored").alias("stored_id"),
        F.col("map_sq_10km_id").alias("square_id")).write.mode("errorifexists").parquet(f"{out}/nights")
    nights = spark.read.parquet(f"{out}/nights").filter("x is not null")
    new = nights.filter("stored_id is null").select(
        F.col("square_id").alias("id"), "x", "y", F.lit(spatial.SQUARE_10KM).alias("size")).distinct()
    t.map_squares.unionByName(new).write.mode("errorifexists").parquet(f"{out}/map_squares")
    return nights


# ------------------------------------------------------------------ filters

def filter_radius(spark: SparkSession, data_dir: str, centre=CENTRE, radius_km: float = RADIUS_KM) -> DataFrame:
    """Nights within ``radius_km`` of ``centre``."""
    return _t(spark, data_dir).nights.filter(FL.within_radius(centre[0], centre[1], radius_km)).select("id")


def filter_season_span(spark: SparkSession, data_dir: str, doy_from: int = 10, doy_to: int = 20,
                       margin: int = 30) -> DataFrame:
    """Nights within ``margin`` days of a day-of-year span, not wrapping."""
    return _t(spark, data_dir).nights.filter(FL.season_span(doy_from, doy_to, margin)).select("id", "day_of_year")


def filter_season_circular(spark: SparkSession, data_dir: str, date: dt.date = dt.date(2024, 1, 10),
                           margin: int = 30) -> DataFrame:
    """Nights within ``margin`` days of a date's day of year, wrapping at New Year."""
    return _t(spark, data_dir).nights.filter(FL.season_circular(date, margin)).select("id", "day_of_year")


def filter_weather(spark: SparkSession, data_dir: str, temperature=(10, 14), wind=(0, 5),
                   margin: float = 2) -> DataFrame:
    """Nights with temperature and wind close to a span."""
    return _t(spark, data_dir).nights.filter(FL.weather_close(temperature, wind, margin)).select(
        "id", "temperature_c", "wind_speed_mph")


def filter_method(spark: SparkSession, data_dir: str, make: int = 1201,
                  pass_definitions=(1101, 1102)) -> DataFrame:
    """Nights of one detector make and one of the pass definitions."""
    return _t(spark, data_dir).nights.filter(FL.method_matches(make, list(pass_definitions))).select(
        "id", "detector_make_id", "pass_definition_id")


def filter_taxa(spark: SparkSession, data_dir: str, keys=(TAXON_KEY, SECOND_TAXON_KEY)) -> DataFrame:
    """Nights of the given taxon keys."""
    return _t(spark, data_dir).nights.filter(FL.taxa_in(keys)).select("id", "external_key")


def select_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the import of the smallest-id night with an import."""
    nights = _t(spark, data_dir).nights
    return C.select_target(nights, C.first_import_guid(nights)).select("id", "import_guid")


# ------------------------------------------------------------------ cohorts and profiles

def profile_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per night import: the values that set its reference range."""
    return C.profile_imports(_t(spark, data_dir).nights)


def profile_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample: the values that set its reference range."""
    return C.profile_samples(_t(spark, data_dir).nights)


def profile_pass_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pass import: the values that set its reference range."""
    t = _t(spark, data_dir)
    return PP.profile_pass_imports(t.passes, t.taxa)


def check_pass_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports that mix pass definitions cannot be scored."""
    return C.check_pass_definitions(_t(spark, data_dir).nights)


def dedupe_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per night of an import, repeated uploads merged by the largest summed count."""
    t = _t(spark, data_dir)
    return C.dedupe_nights(taxonomy.sum_taxon_passes(t.nights, t.taxa), IMPORT_KEY)


def reference_range_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reference nights per taxon key (import-level merging)."""
    return C.range_size(_t(spark, data_dir).nights, SIZE_KEY)


def reference_range_size_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reference nights per taxon key with imports and metadata merged."""
    return C.range_size(_t(spark, data_dir).nights, SAMPLE_KEY)


def approx_reference_range_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the range size per taxon key."""
    return C.approx_range_size(_t(spark, data_dir).nights, SIZE_KEY)


def reference_count(spark: SparkSession, data_dir: str, taxon_key: str = TAXON_KEY, centre=CENTRE,
                    radius_km: float = RADIUS_KM, date: dt.date = dt.date(2024, 7, 15),
                    pass_definition_id: int = PASS_DEFINITION) -> DataFrame:
    """Reference nights of one taxon around a point and date."""
    return S.reference_count(_t(spark, data_dir).nights, taxon_key, centre[0], centre[1], radius_km, date,
                             pass_definition_id)


def reference_counts_by_taxon(spark: SparkSession, data_dir: str, centre=CENTRE, radius_km: float = RADIUS_KM,
                              doy_from: int = 180, doy_to: int = 200,
                              pass_definitions=(PASS_DEFINITION,)) -> DataFrame:
    """Reference nights per main-list taxon key under span filters."""
    t = _t(spark, data_dir)
    keys = t.taxa.filter(F.col("preferred") & (F.col("taxon_list_id") == 1)).select("external_key")
    return S.reference_counts_by_taxon(t.nights, keys, centre[0], centre[1], radius_km, doy_from, doy_to,
                                       list(pass_definitions))


# ------------------------------------------------------------------ ranking

def rank_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of every night's summed passes, all taxa pooled."""
    t = _t(spark, data_dir)
    return S.rank_all(t.nights, t.taxa).select("id", "fraction", "percentile")


def rank_activity_by_taxon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of every night's summed passes within its taxon key."""
    t = _t(spark, data_dir)
    return S.rank_all(t.nights, t.taxa, by_taxon=True).select("id", "taxon_key", "fraction", "percentile")


def classify_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity band of every night from its pooled percent rank."""
    t = _t(spark, data_dir)
    return S.rank_all(t.nights, t.taxa).select("id", "band")


def approx_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based pooled percent rank for very large tables."""
    t = _t(spark, data_dir)
    summed = taxonomy.sum_taxon_passes(t.nights, t.taxa)
    return ranking.approx_percent_rank(summed, "passes_summed").select("id", "fraction", "percentile")


def activity_band_thresholds(spark: SparkSession, data_dir: str, accuracy: int = 20000) -> DataFrame:
    """Approximate band boundaries (20/40/60/80th percentiles) per taxon key and month."""
    t = _t(spark, data_dir)
    summed = taxonomy.with_taxon_key(taxonomy.sum_taxon_passes(t.nights, t.taxa), t.taxa)
    q = F.percentile_approx("passes_summed", [0.2, 0.4, 0.6, 0.8], accuracy)
    out = summed.groupBy("taxon_key", F.month("date_start").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("taxon_key", "month", "n", *[F.col("_q")[i].cast("long").alias(f"q{p}")
                                                   for i, p in enumerate((20, 40, 60, 80))])


def rank_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hypothetical count ranked within its taxon and pass definition."""
    t = _t(spark, data_dir)
    return S.rank_probes(t.probes, t.nights, t.taxa)


def assess_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort size, percentile, band, ordinal and status of each hypothetical count."""
    t = _t(spark, data_dir)
    return S.assess_probes(t.probes, t.nights, t.taxa)


def score_nights_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded night's rank among nights of similar place, season and weather."""
    t = _t(spark, data_dir)
    return context.score_nights_in_context(t.nights, t.taxa)


def map_reference_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where comparisons rest on too few records: reference range sizes by square, taxon and month."""
    t = _t(spark, data_dir)
    return context.map_reference_coverage(t.nights, t.taxa)


def estimate_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each taxon's activity changed since its first year, among like nights."""
    t = _t(spark, data_dir)
    return trends.estimate_year_trends(t.nights, t.taxa)


def score_night_ids(spark: SparkSession, data_dir: str, every: int = 100, centre=CENTRE, radius_km: float | None = None,
                    date: dt.date | None = None, temperature=None, wind=None) -> DataFrame:
    """Chosen nights (ids that are multiples of ``every``) ranked among all nights.

    Each value given narrows the nights: within ``radius_km`` of ``centre``, 30 days of the
    season of ``date``, and 2 of the ``temperature`` and ``wind``.
    """
    t = _t(spark, data_dir)
    ids = t.nights.select("id").filter(F.pmod(F.col("id"), F.lit(every)) == 0)
    within = FL.weather_close(temperature, wind)
    if radius_km is not None:
        within = within & FL.within_radius(*centre, radius_km)
    if date is not None:
        within = within & FL.season_circular(date)
    return S.score_night_ids(t.nights, t.taxa, ids, within)


# ------------------------------------------------------------------ scoring reports

def score_import_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the first import's nights in a 100 km / 30 day / same-method range."""
    t = _t(spark, data_dir)
    return S.score_import_basic(t.nights, t.taxa)


def score_import(spark: SparkSession, data_dir: str, import_guid: str | None = None,
                 radius_km: float | None = RADIUS_KM, season: bool = True,
                 detector_make_id: int | None = None, by_taxon: bool = False) -> DataFrame:
    """The import report with decoded conditions and range sizes (pooled or per-taxon ranks)."""
    t = _t(spark, data_dir)
    filters = FL.RangeFilters(radius_km=radius_km, season=season, detector_make_id=detector_make_id)
    return S.score_import(t.nights, t.taxa, t.terms, import_guid, filters, by_taxon)


def score_sample_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the first sample's merged nights."""
    t = _t(spark, data_dir)
    return S.score_sample_basic(t.nights, t.taxa)


def score_sample(spark: SparkSession, data_dir: str, radius_km: float | None = RADIUS_KM,
                 season: bool = True) -> DataFrame:
    """The sample report with decoded conditions and range sizes."""
    t = _t(spark, data_dir)
    return S.score_sample(t.nights, t.taxa, t.terms, None, FL.RangeFilters(radius_km=radius_km, season=season))


def score_pass_import(spark: SparkSession, data_dir: str, station: str = STATION) -> DataFrame:
    """Percentile and band of the nights of one pass import's passes: the first import recorded by ``station``."""
    t = _t(spark, data_dir)
    target = _first_import(t.passes, station).first()
    return PP.score_pass_import(t.passes, t.nights, t.taxa, t.terms, target[0])


def within_night_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each species' activity runs through the night at each detector of a pass import."""
    t = _t(spark, data_dir)
    return PP.within_night_activity(t.passes, t.taxa)


def import_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every import's nights by site, species and activity band; mixed imports are refused."""
    t = _t(spark, data_dir)
    return S.import_activity_report(t.nights, t.taxa)


def describe_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hypothetical count explained in a sentence."""
    t = _t(spark, data_dir)
    return S.describe_probes(t.probes, t.nights, t.taxa, t.terms)


# ------------------------------------------------------------------ publication

def select_publishable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nights that may be published."""
    return publish.select_publishable(_t(spark, data_dir).nights).select("id", "sensitivity")


def publish_daily_batch(spark: SparkSession, data_dir: str, limit: int = publish.DAILY_BATCH) -> DataFrame:
    """One day's publication batch: the lowest-id publishable nights."""
    return publish.daily_batch(_t(spark, data_dir).nights, limit).select("id")


def publish_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Public sample records, blurred nights reduced to their 10 km square."""
    out = publish.publish_samples(publish.select_publishable(_t(spark, data_dir).nights))
    return out.select("sref", "sref_system", "date_start", "group_id", "location_name", "sensitivity",
                      "privacy_precision", "date_type", "record_status", "nights")


def publish_night_attributes(spark: SparkSession, data_dir: str, path: str | None = None,
                             publication: publish.Publication = publish.Publication()) -> DataFrame:
    """The configured attributes of each publishable night as readable text.

    Writes ``attributes``, marked with the website and survey, and ``held_back``, the nights
    with values that have no term, under ``path``.
    """
    t = _t(spark, data_dir)
    out = path or fresh_path(spark, "publication/attributes")
    publish.night_attributes(t.nights, t.terms, publication).withColumns(
        {"website": F.lit(publication.website), "survey": F.lit(publication.survey)}
    ).write.mode("errorifexists").parquet(f"{out}/attributes")
    rows = spark.read.parquet(f"{out}/attributes")
    rows.filter("value is null").select("id", F.concat(F.lit("no term for "), "attribute").alias("reason")).write.mode(
        "errorifexists").parquet(f"{out}/held_back")
    return rows.drop("website", "survey")


def map_species_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public distribution map by 10 km square, taxon and year."""
    t = _t(spark, data_dir)
    return publish.species_squares(t.nights, t.taxa)


def publish_occurrences(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Public occurrences of all publishable nights, with term words as attributes.

    Writes ``occurrences`` and ``nights``, the stored nights with their occurrence ids, under ``path``.
    """
    t = _t(spark, data_dir)
    out = path or fresh_path(spark, "publication/occurrences")
    occurrences, _ = publish.publish_occurrences(publish.select_publishable(t.nights), t.terms)
    occurrences.write.mode("errorifexists").parquet(f"{out}/occurrences")
    published = spark.read.parquet(f"{out}/occurrences")
    ids = published.select(F.col("night_id").alias("id"), "occurrence_id").distinct()
    publish.apply_write_back(t.nights, ids).write.mode("errorifexists").parquet(f"{out}/nights")
    return published


__all__ = ["COND", "META", "latlon_text", "mercator_columns", "valid_latlon", "ROLLUP_COLUMNS"]


# ------------------------------------------------------------------ incremental, batch and streaming

def score_all_imports(spark: SparkSession, data_dir: str, radius_km: float = RADIUS_KM) -> DataFrame:
    """Every import's nights scored against its own range in one run."""
    t = _t(spark, data_dir)
    return S.score_all_imports(t.nights, t.taxa, radius_km)


def publish_nights(spark: SparkSession, data_dir: str, path: str | None = None,
                   limit: int | None = None) -> DataFrame:
    """Publication of all waiting nights: samples, occurrences and a nights snapshot with occurrence ids.

    Writes ``samples``, ``occurrences``, ``nights`` and ``rejects`` (nights that cannot be
    published, with the reason) under ``path`` and returns the occurrences read back.
    """
    t = _t(spark, data_dir)
    out = path or fresh_path(spark, "publication")
    res = publish.publish_nights(t.nights, t.terms, limit)
    for name, df in res.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/occurrences")


def _prepare(spark: SparkSession, data_dir: str, as_of: dt.datetime, path: str | None) -> tuple[PreparedStore, dict[str, int]]:
    t = _t(spark, data_dir)
    store = PreparedStore(spark, path or fresh_path(spark, "prepared"))
    return store, store.prepare(t.taxa, t.map_squares, as_of, t.passes, t.nights)


def refresh_prepared_nights(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                            path: str | None = None) -> DataFrame:
    """The preparation run: brings the prepared tables under ``path`` up to date and returns the nights.

    Only imports with new uploads, or that have become quiet since the last run, are prepared again.
    """
    store, _ = _prepare(spark, data_dir, as_of, path)
    return store.read("nights")


def refresh_prepared_nights_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                                    path: str | None = None) -> DataFrame:
    """One row that accounts for a preparation run: what it linked and added. A repeated run gives zeros."""
    _, figures = _prepare(spark, data_dir, as_of, path)
    return spark.createDataFrame([tuple(figures.values())], ", ".join(f"{name} long" for name in figures))


def replay_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The preparation day by day: the nights that each day's run rebuilds, checked against a direct rebuild.

    Writes ``nights`` and the running totals of each day (``days``) under ``path`` and returns the nights.
    """
    from nightrange.plans import incremental

    t = _t(spark, data_dir)
    out = path or fresh_path(spark, "replay")
    incremental.daily_totals(t.passes, t.nights).write.mode("errorifexists").parquet(f"{out}/days")
    incremental.replay_history(t.passes, t.nights, t.taxa, t.map_squares).write.mode("errorifexists").parquet(f"{out}/nights")
    return spark.read.parquet(f"{out}/nights")


STREAM_KEY_COLUMNS = ROLLUP_KEY + ["passes", "day_of_year"]
#: Files that wait when a stream starts are taken in batches of this size.
FILES_PER_BATCH = 64


def stream_nightly_totals(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Nightly totals kept current by a stream over the pass files."""
    from nightrange.streaming.streams import stream_nightly_totals as run

    out = path or fresh_path(spark, "streams/nightly_totals")
    return run(spark, data_dir, out, pattern="bat_passes*.parquet", files_per_batch=FILES_PER_BATCH).select(*STREAM_KEY_COLUMNS)


def stream_import_settlement(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF,
                             path: str | None = None) -> DataFrame:
    """Imports rolled into nightly totals once quiet, by a stream over the pass files."""
    from nightrange.streaming.streams import stream_import_settlement as run

    out = path or fresh_path(spark, "streams/settlement")
    return run(spark, data_dir, out, as_of, pattern="bat_passes*.parquet", files_per_batch=FILES_PER_BATCH).select(*STREAM_KEY_COLUMNS)


def stream_pass_ingest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Pass upload lines validated by a stream; accepted lines appended once."""
    from nightrange.streaming.streams import stream_pass_ingest as run

    t = _t(spark, data_dir)
    out = path or fresh_path(spark, "streams/pass_ingest")
    df = run(spark, data_dir, out, t.taxa, t.terms, pattern="pass_uploads*.parquet", files_per_batch=FILES_PER_BATCH)
    return df.select("import_guid", "line_no", "taxa_taxon_list_id", "lat", "lon", "number_of_bats", "date_start",
                     "pass_time")


def stream_taxon_sums(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Summed passes kept current by a stream over the night files."""
    from nightrange.streaming.streams import stream_taxon_sums as run

    t = _t(spark, data_dir)
    out = path or fresh_path(spark, "streams/taxon_sums")
    return run(spark, data_dir, out, t.taxa, pattern="bat_nights*.parquet", files_per_batch=FILES_PER_BATCH)


def score_import_by_taxon(spark: SparkSession, data_dir: str, import_guid: str | None = None,
                          radius_km: float | None = RADIUS_KM) -> DataFrame:
    """The import report with each night ranked among range nights of its own taxon key."""
    return score_import(spark, data_dir, import_guid, radius_km=radius_km, by_taxon=True)
