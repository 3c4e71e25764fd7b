"""Publication of public and blurred nights as shared samples and occurrences."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightrange.functions.bands import plain_number
from nightrange.functions.geo import grid_ref_10km
from nightrange.functions.keys import key_hash
from nightrange.operators.common import broadcast_if_small
from nightrange.operators.labels import yes_no
from nightrange.operators.spatial import add_national_grid, dealt_evenly
from nightrange.operators.taxonomy import with_taxon_key
from nightrange.sources.tables import stage
from nightrange.schema import BLURRED, PUBLIC, TERM_COLUMNS

# Daily publication batch size.
DAILY_BATCH = 2000
BLUR_PRECISION = 10000

# The sample key after blurring; NULL text equals ''.
PUBLISH_SAMPLE_KEY = ["sref", "sref_system", "date_start", "group_id", "location_name", "sensitivity"]


def select_publishable(nights: DataFrame) -> DataFrame:
    """Unpublished uploaded nights that are public or blurred and have a count."""
    return nights.filter(
        F.col("occurrence_id").isNull()
        & ~F.col("autogenerated")
        & F.col("sensitivity").isin(PUBLIC, BLURRED)
        & F.col("passes").isNotNull()
    )


def has_public_place() -> Column:
    """Whether a night can be placed: a blurred one needs coordinates for its 10 km square."""
    return (F.col("sensitivity") != BLURRED) | (F.col("easting").isNotNull() & F.col("northing").isNotNull())


def daily_batch(nights: DataFrame, limit: int = DAILY_BATCH) -> DataFrame:
    """The day's batch: the ``limit`` publishable nights with the lowest ids (a top-k, not a sort)."""
    return select_publishable(nights).orderBy("id").limit(limit)


def blurred(nights: DataFrame) -> DataFrame:
    """Public rows keep their reference; blurred rows show only their 10 km square."""
    blur = F.col("sensitivity") == BLURRED
    rows = nights.filter(has_public_place())
    return rows.select(
        "*",
        F.when(blur, grid_ref_10km(F.col("easting"), F.col("northing"))).otherwise(F.col("entered_sref")).alias("sref"),
        F.when(blur, F.lit("OSGB")).otherwise(F.col("entered_sref_system")).alias("sref_system"),
        F.when(blur, F.lit(None).cast("string")).otherwise(F.col("location_name")).alias("_pub_location"),
        F.when(blur, F.lit(BLUR_PRECISION)).alias("privacy_precision"),
    )


def _sample_id() -> F.Column:
    return key_hash(["_k_sref", "_k_sref_system", "date_start", "group_id", "_k_location_name", "sensitivity"])


def _keyed(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("_k_sref", F.coalesce(F.col("sref"), F.lit("")))
        .withColumn("_k_sref_system", F.coalesce(F.col("sref_system"), F.lit("")))
        .withColumn("_k_location_name", F.coalesce(F.col("_pub_location"), F.lit("")))
        .withColumn("sample_id", _sample_id())
    )


def publish_samples(publishable: DataFrame) -> DataFrame:
    """One public sample per place, date, group, location and sensitivity."""
    rows = _keyed(blurred(publishable))
    return rows.groupBy("sample_id", "_k_sref", "_k_sref_system", "date_start", "group_id", "_k_location_name",
                        "sensitivity").agg(
        F.max("privacy_precision").alias("privacy_precision"),
        F.count(F.lit(1)).alias("nights"),
    ).select(
        "sample_id",
        F.nullif(F.col("_k_sref"), F.lit("")).alias("sref"),
        F.nullif(F.col("_k_sref_system"), F.lit("")).alias("sref_system"),
        "date_start", "group_id",
        F.nullif(F.col("_k_location_name"), F.lit("")).alias("location_name"),
        "sensitivity", "privacy_precision",
        F.lit("D").alias("date_type"), F.lit("C").alias("record_status"),
        F.date_format("date_start", "yyyy-MM-dd").alias("date_end"),
        "nights",
    )


def with_term_words(nights: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the word of each condition (``_w_*``), and ``_unknown``: whether one has an id without a term."""
    words = broadcast_if_small(terms.select(F.col("id").alias("_tid"), F.col("term").alias("_tword")))
    unknown = F.lit(False)
    for col in TERM_COLUMNS:
        side = words.select(F.col("_tid").alias(f"_i_{col}"), F.col("_tword").alias(f"_w_{col}"))
        nights = nights.join(side, F.col(col) == F.col(f"_i_{col}"), "left").drop(f"_i_{col}")
        unknown = unknown | (F.col(col).isNotNull() & F.col(f"_w_{col}").isNull())
    return nights.withColumn("_unknown", unknown)


def publish_occurrences(publishable: DataFrame, terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(occurrences, write-back): one public occurrence per night, attributes as text.

    Term ids are translated to their words; counts and other values are not. A night with an
    id that has no term stays unpublished. The write-back gives each published night its new
    ``occurrence_id``.
    """
    out = with_term_words(_keyed(blurred(publishable)), terms).filter("not _unknown")
    attrs = F.map_from_entries(F.array_compact(F.array(
        *[F.when(F.col(f"_w_{c}").isNotNull(), F.struct(F.lit(c[:-3]).alias("k"), F.col(f"_w_{c}").alias("v")))
          for c in TERM_COLUMNS],
        F.struct(F.lit("passes").alias("k"), F.col("passes").cast("string").alias("v")),
        F.when(F.col("detector_model").isNotNull(),
               F.struct(F.lit("detector_model").alias("k"), F.col("detector_model").alias("v"))),
    )))
    occ = out.select(
        key_hash(["id"]).alias("occurrence_id"),
        F.col("id").alias("night_id"),
        "sample_id",
        "taxa_taxon_list_id",
        F.lit("C").alias("record_status"),
        F.when(F.col("sensitivity") == BLURRED, F.lit(BLUR_PRECISION)).alias("sensitivity_precision"),
        attrs.alias("attributes"),
    )
    write_back = occ.select(F.col("night_id").alias("id"), "occurrence_id").distinct()
    return occ, write_back


def apply_write_back(nights: DataFrame, write_back: DataFrame) -> DataFrame:
    """Nights with the new occurrence ids; unpublished rows keep theirs (NULL)."""
    wb = write_back.select(F.col("id").alias("_wb_id"), F.col("occurrence_id").alias("_wb_occ"))
    return nights.join(wb, nights.id == wb._wb_id, "left").withColumn(
        "occurrence_id", F.coalesce(F.col("occurrence_id"), F.col("_wb_occ"))
    ).drop("_wb_id", "_wb_occ")


def publish_nights(nights: DataFrame, terms: DataFrame, limit: int | None = None) -> dict[str, DataFrame]:
    """The publication: shared samples, occurrences, the nights with ids written back, and rejects.

    Every publishable night is taken, or the ``limit`` ones with the lowest ids. Nights that
    cannot be placed or translated are returned as ``rejects`` with a reason and take no part
    in the limit.
    """
    reason = F.when(~has_public_place(), "no coordinates to blur").when(F.col("_unknown"), "a condition without a term")
    waiting = with_term_words(select_publishable(nights), terms).withColumn("reason", reason)
    rejects = waiting.filter("reason is not null").select("id", "reason")
    batch = waiting.filter("reason is null").select(*nights.columns)
    if limit is not None:
        batch = batch.orderBy("id").limit(limit)
    samples = publish_samples(batch)
    occurrences, write_back = publish_occurrences(batch, terms)
    return {"samples": samples, "occurrences": occurrences, "nights": apply_write_back(nights, write_back),
            "rejects": rejects}


@dataclass(frozen=True)
class Publication:
    """What is published, and where: columns of the nights by the record that carries them."""

    website: str = "bat activity"
    survey: str = "nightly activity"
    sample: tuple[str, ...] = (
        "detector_make_id", "detector_model", "detector_height_m", "roost_within_25m", "activity_elevated_by_roost",
        "linear_feature_adjacent_id", "linear_feature_25m_id", "anthropogenic_feature_adjacent_id",
        "anthropogenic_feature_25m_id", "temperature_c", "rainfall_id", "wind_speed_mph")
    occurrence: tuple[str, ...] = ("passes", "pass_definition_id")


def night_attributes(nights: DataFrame, terms: DataFrame, publication: Publication = Publication()) -> DataFrame:
    """Each configured attribute of each publishable night as readable text: id, level, attribute, value, published.

    Columns that end in _id are term ids. A night with an id that has no term is held back:
    ``published`` is false in all its rows, and the untranslated values are NULL.
    """
    levels = {c: level for level in ("sample", "occurrence") for c in getattr(publication, level)}
    if unknown := set(levels) - set(nights.columns):
        raise ValueError(f"The publication names columns that nights don't have: {sorted(unknown)}")
    rows = select_publishable(nights).select("id", *levels)
    words = broadcast_if_small(terms.select("id", "term"))
    texts = {}
    for column, kind in rows.drop("id").dtypes:
        texts[column] = yes_no(column) if kind == "boolean" else F.col(column) if kind == "string" else plain_number(F.col(column))
        if column.endswith("_id"):
            word = words.select(F.col("id").alias(f"_id_{column}"), F.col("term").alias(f"_term_{column}"))
            rows = rows.join(word, F.col(column) == F.col(f"_id_{column}"), "left")
            texts[column] = F.col(f"_term_{column}")
    given = F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), F.struct(F.lit(level).alias("level"), F.lit(c).alias("attribute"), texts[c].alias("value")))
        for c, level in levels.items()]))
    return rows.select("id", given.alias("given")).select(
        "id", F.forall("given", lambda a: a["value"].isNotNull()).alias("published"), F.explode("given").alias("a")
    ).select("id", "a.level", "a.attribute", "a.value", "published")


def species_squares(nights: DataFrame, taxa: DataFrame) -> DataFrame:
    """The public distribution map: dates with records and the highest count per 10 km square, taxon key and year.

    Private nights, generated rows and nights without a count or a place on the grid take no part.
    """
    public = nights.filter(~F.col("autogenerated") & F.col("sensitivity").isin(PUBLIC, BLURRED) & F.col("passes").isNotNull())
    # Staged, so that the later filter doesn't repeat the reading of references.
    placed = stage(add_national_grid(with_taxon_key(dealt_evenly(public.select(
        "taxa_taxon_list_id", "external_key", "entered_sref", "entered_sref_system", "easting", "northing", "date_start",
        "passes")), taxa)), "placed_nights")
    return placed.withColumn("square", grid_ref_10km(F.col("easting"), F.col("northing"))).filter(
        "square is not null").groupBy("square", "taxon_key", F.year("date_start").alias("year")).agg(
        F.count_distinct("date_start").alias("dates"), F.max("passes").alias("peak_passes"))
