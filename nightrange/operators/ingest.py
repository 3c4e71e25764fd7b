"""Validating raw upload lines into typed nights and passes.

Every rule is a native expression; each line gets the sorted list of every
reason it fails, so rejects can be quarantined and summarised for uploaders.
Lookups (species names, condition terms) are small broadcast tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrange.functions.parse import (
    clean,
    int_or_null,
    parse_boolean,
    parse_date,
    parse_time,
    sensitivity_code,
)
from nightrange.operators.common import broadcast_if_small

# Upload fields holding condition words, with the vocabulary and the id column they fill.
TERM_FIELDS = [
    ("definition_of_pass", "pass_definition", "pass_definition_id"),
    ("detector_make", "detector_make", "detector_make_id"),
    ("linear_feature_adjacent", "linear_feature", "linear_feature_adjacent_id"),
    ("linear_feature_25m", "linear_feature", "linear_feature_25m_id"),
    ("anthropogenic_feature_adjacent", "anthropogenic_feature", "anthropogenic_feature_adjacent_id"),
    ("anthropogenic_feature_25m", "anthropogenic_feature", "anthropogenic_feature_25m_id"),
    ("rainfall", "rainfall", "rainfall_id"),
]

MAIN_LIST = 1
MAX_TEMPERATURE = 45

# Reference systems accepted for nightly totals.
SYSTEMS = ["OSGB", "4326"]


def species_lookup(taxa: DataFrame, taxon_list_id: int = MAIN_LIST) -> DataFrame:
    """(name, taxa_taxon_list_id): scientific and common names of one list, lower-cased;
    a name shared by several entries resolves to a preferred one, then the lowest id."""
    entries = taxa.filter(F.col("taxon_list_id") == taxon_list_id)
    names = entries.select(F.lower(F.col("taxon")).alias("name"), "id", "preferred").unionByName(
        entries.filter(F.col("default_common_name").isNotNull()).select(
            F.lower(F.col("default_common_name")).alias("name"), "id", "preferred")
    )
    names = names.filter(F.trim(F.col("name")) != "")
    best = names.groupBy("name").agg(
        F.min(F.struct((~F.col("preferred")).cast("int").alias("rank"), F.col("id"))).alias("b")
    )
    return best.select("name", F.col("b.id").alias("taxa_taxon_list_id"))


def term_lookup(terms: DataFrame) -> DataFrame:
    """(vocabulary, word, term_id) with lower-cased words."""
    return terms.select("vocabulary", F.lower(F.col("term")).alias("word"), F.col("id").alias("term_id"))


def resolve_species(df: DataFrame, taxa: DataFrame, field: str = "species") -> DataFrame:
    """Add ``taxa_taxon_list_id`` from a typed name (trimmed, case-insensitive)."""
    look = broadcast_if_small(species_lookup(taxa).withColumnRenamed("name", "_sp_name"))
    return df.join(look, F.lower(F.trim(F.col(field))) == look._sp_name, "left").drop("_sp_name")


def resolve_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each condition's term id, looked up in that field's own vocabulary."""
    look = broadcast_if_small(term_lookup(terms))
    out = df
    for field, vocab, target in TERM_FIELDS:
        side = look.filter(F.col("vocabulary") == vocab).select(
            F.col("word").alias(f"_w_{target}"), F.col("term_id").alias(target)
        )
        out = out.join(side, F.lower(F.trim(F.col(field))) == side[f"_w_{target}"], "left").drop(f"_w_{target}")
    return out


def _reason(name: str, failed: Column) -> Column:
    return F.when(F.coalesce(failed, F.lit(True)), F.lit(name))


def _errors(*reasons: Column) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))


def _common_fields(df: DataFrame) -> DataFrame:
    """Typed condition fields shared by both upload kinds."""
    roost, roost_ok = parse_boolean(clean(F.col("within_25m_of_roost")))
    elevated, elevated_ok = parse_boolean(clean(F.col("activity_elevated_by_roost")))
    temp_txt = clean(F.col("sunset_temp_c"))
    temp_num = temp_txt.try_cast("decimal(12,4)")
    wind_txt = clean(F.col("sunset_wind_mph"))
    sens_txt = clean(F.col("sensitivity"))
    df = df.withColumns({
        "sensitivity": F.when(sens_txt.isNull(), F.lit(1)).otherwise(sensitivity_code(sens_txt)),
        "date_start": parse_date(F.col("date")),
        "detector_model": clean(F.col("detector_model")),
        "detector_height_m": clean(F.col("detector_height")).try_cast("decimal(4,2)"),
        "roost_within_25m": roost,
        "_roost_ok": roost_ok & elevated_ok,
        "activity_elevated_by_roost": elevated,
        "roost_species": clean(F.col("roost_species")),
        "temperature_c": F.when(temp_num <= MAX_TEMPERATURE, temp_num.try_cast("decimal(4,2)")),
        "wind_speed_mph": int_or_null(wind_txt, "int"),
        "created_by_id": F.col("uploaded_by").cast("long"),
        "created_on": F.col("uploaded_at").cast("timestamp_ntz"),
    })
    return df.withColumns({
        "_temp_bad": temp_txt.isNotNull() & F.col("temperature_c").isNull(),
        "_wind_bad": wind_txt.isNotNull() & F.col("wind_speed_mph").isNull(),
        "day_of_year": F.dayofyear("date_start"),
    })


def _term_reason() -> Column:
    bad = F.col("pass_definition_id").isNull() | F.col("detector_make_id").isNull() | F.col("detector_model").isNull()
    for field, _, target in TERM_FIELDS[2:]:
        bad = bad | (clean(F.col(field)).isNotNull() & F.col(target).isNull())
    return bad


def validate_night_uploads(raw: DataFrame, taxa: DataFrame, terms: DataFrame) -> DataFrame:
    """Every distinct nightly-total line with converted fields, its ``errors`` and the text as ``typed``."""
    lines = raw.dropDuplicates(["import_guid", "line_no"]).withColumn("typed", F.struct(*raw.columns))
    df = resolve_terms(resolve_species(lines, taxa), terms)
    df = _common_fields(df)
    passes_txt = clean(F.col("passes_per_night"))
    system = F.upper(clean(F.col("spatial_reference_system")))
    df = (
        df.withColumn("entered_sref", clean(F.col("location")))
        .withColumn("entered_sref_system", system)
        .withColumn("passes", int_or_null(passes_txt, "long"))
        .withColumn("notes", clean(F.col("notes")))
    )
    errors = _errors(
        _reason("species", F.col("taxa_taxon_list_id").isNull()),
        _reason("location", F.col("entered_sref").isNull()),
        _reason("system", ~F.coalesce(F.col("entered_sref_system").isin(SYSTEMS), F.lit(False))),
        _reason("sensitivity", ~F.coalesce(F.col("sensitivity").between(1, 3), F.lit(False))),
        _reason("date", F.col("date_start").isNull()),
        _reason("passes", F.col("passes").isNull()),
        _reason("term", _term_reason()),
        _reason("temperature", F.col("_temp_bad")),
        _reason("wind", F.col("_wind_bad")),
        _reason("boolean", ~F.col("_roost_ok")),
    )
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


NIGHT_UPLOAD_COLUMNS = [
    "import_guid", "line_no", "taxa_taxon_list_id", "entered_sref", "entered_sref_system", "sensitivity",
    "date_start", "day_of_year", "passes", "pass_definition_id", "detector_make_id", "detector_model",
    "detector_height_m", "roost_within_25m", "activity_elevated_by_roost", "roost_species",
    "linear_feature_adjacent_id", "linear_feature_25m_id", "anthropogenic_feature_adjacent_id",
    "anthropogenic_feature_25m_id", "temperature_c", "rainfall_id", "wind_speed_mph", "notes",
    "created_by_id", "created_on",
]


def validate_pass_uploads(raw: DataFrame, taxa: DataFrame, terms: DataFrame) -> DataFrame:
    """Every distinct pass line with converted fields, its ``errors`` and the text as ``typed``."""
    lines = raw.dropDuplicates(["import_guid", "line_no"]).withColumn("typed", F.struct(*raw.columns))
    df = resolve_terms(resolve_species(lines, taxa), terms)
    df = _common_fields(df)
    bats_txt = clean(F.col("number_of_bats"))
    df = (
        df.withColumn("lat", clean(F.col("lat")).try_cast("double"))
        .withColumn("lon", clean(F.col("lon")).try_cast("double"))
        .withColumn("number_of_bats", F.when(bats_txt.isNull(), F.lit(1)).otherwise(int_or_null(bats_txt, "int")))
        .withColumn("pass_time", parse_time(F.col("time")))
        .withColumn("detector_identity", clean(F.col("detector_identity")))
        .withColumn("method_of_classification", clean(F.col("method_of_classification")))
        .withColumn("analysis_software_used", clean(F.col("analysis_software_used")))
        .withColumn("site_name", clean(F.col("site_name")))
        .withColumn("processed", F.lit(False))
    )
    errors = _errors(
        _reason("species", F.col("taxa_taxon_list_id").isNull()),
        _reason("lat", ~F.col("lat").between(-90.0, 90.0)),
        _reason("lon", ~F.col("lon").between(-180.0, 180.0)),
        _reason("date", F.col("date_start").isNull()),
        _reason("time", F.col("pass_time").isNull()),
        _reason("detector", F.col("detector_identity").isNull()),
        _reason("sensitivity", ~F.coalesce(F.col("sensitivity").between(1, 3), F.lit(False))),
        _reason("number_of_bats", F.col("number_of_bats").isNull()),
        _reason("term", _term_reason()),
        _reason("temperature", F.col("_temp_bad")),
        _reason("wind", F.col("_wind_bad")),
        _reason("boolean", ~F.col("_roost_ok")),
    )
    return df.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


PASS_UPLOAD_COLUMNS = [
    "import_guid", "line_no", "taxa_taxon_list_id", "lat", "lon", "number_of_bats", "date_start", "pass_time",
    "detector_identity", "sensitivity", "pass_definition_id", "detector_make_id", "detector_model",
    "detector_height_m", "roost_within_25m", "activity_elevated_by_roost", "roost_species",
    "linear_feature_adjacent_id", "linear_feature_25m_id", "anthropogenic_feature_adjacent_id",
    "anthropogenic_feature_25m_id", "temperature_c", "rainfall_id", "wind_speed_mph",
    "method_of_classification", "analysis_software_used", "site_name", "processed", "created_by_id", "created_on",
]


def reject_summary(validated: DataFrame) -> DataFrame:
    """Lines per (import, reason); accepted lines under ``accepted``."""
    reasons = F.when(F.size("errors") == 0, F.array(F.lit("accepted"))).otherwise(F.col("errors"))
    return (
        validated.select("import_guid", "line_no", F.explode(reasons).alias("reason"))
        .groupBy("import_guid", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def normalised_sensitivity(raw: DataFrame) -> DataFrame:
    lines = raw.dropDuplicates(["import_guid", "line_no"])
    return lines.select("import_guid", "line_no", sensitivity_code(F.col("sensitivity")).alias("sensitivity"))


def parsed_dates(raw: DataFrame) -> DataFrame:
    lines = raw.dropDuplicates(["import_guid", "line_no"])
    d = parse_date(F.col("date"))
    return lines.select("import_guid", "line_no", d.alias("date_start"), F.dayofyear(d).alias("day_of_year"))


def species_names(raw: DataFrame, taxa: DataFrame) -> DataFrame:
    """Distinct species texts as typed and the entry each resolves to."""
    names = raw.filter(F.col("species").isNotNull()).select("species").distinct()
    return resolve_species(names, taxa).select("species", "taxa_taxon_list_id")


def condition_terms(raw: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct (vocabulary, typed word) over the condition fields and the term id each resolves to."""
    pairs = F.array(*[F.struct(F.lit(v).alias("vocabulary"), F.col(f).alias("text")) for f, v, _ in TERM_FIELDS])
    words = raw.select(F.explode(pairs).alias("p")).select("p.vocabulary", "p.text").filter(
        F.col("text").isNotNull()).distinct()
    look = broadcast_if_small(term_lookup(terms))
    out = words.join(look, (words.vocabulary == look.vocabulary) & (F.lower(F.trim(words.text)) == look.word), "left")
    return out.select(words.vocabulary, words.text, look.term_id)
