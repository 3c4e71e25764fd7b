"""Upload listings for uploaders and reviewers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.functions.geo import latlon_text
from nightrange.operators.labels import uploader_name, with_species, with_uploader


def _joined_names(col):
    names = F.array_sort(F.collect_set(col))
    return F.when(F.size(names) > 0, F.array_join(names, "; "))


def list_imports(nights: DataFrame, users: DataFrame, people: DataFrame, user: int | None = None,
                 within: Sequence[str] = ()) -> DataFrame:
    """Night imports per uploader: first upload, location names, records (optionally one uploader's).

    With columns ``within``, such as a map square, an import has a row for each of their values.
    """
    if user is not None:
        nights = nights.filter(F.col("created_by_id") == user)
    rows = nights.filter(
        F.col("import_guid").isNotNull() & F.col("external_key").isNotNull() & ~F.col("autogenerated")
    ).select(*within, "import_guid", "created_on", "location_name", "created_by_id")
    rows = with_uploader(rows, users, people).withColumn("imported_by", uploader_name())
    return rows.groupBy(*within, "import_guid", "imported_by").agg(
        F.min("created_on").alias("date_time"),
        _joined_names(F.col("location_name")).alias("location_names"),
        F.count(F.lit(1)).alias("records"),
    )


def list_pass_imports(passes: DataFrame, users: DataFrame, people: DataFrame, user: int | None = None
                      ) -> DataFrame:
    """Pass imports per uploader: first upload, detector positions, pass count (optionally one uploader's)."""
    if user is not None:
        passes = passes.filter(F.col("created_by_id") == user)
    rows = passes.filter(F.col("import_guid").isNotNull() & F.col("external_key").isNotNull()).select(
        "import_guid", "created_on", "lat", "lon", "created_by_id"
    )
    rows = with_uploader(rows, users, people).withColumn("imported_by", uploader_name())
    rows = rows.withColumn("_pos", latlon_text(F.col("lat"), F.col("lon")))
    return rows.groupBy("import_guid", "imported_by").agg(
        F.min("created_on").alias("date_time"),
        _joined_names(F.col("_pos")).alias("positions"),
        F.count(F.lit(1)).alias("records"),
    )


def list_import_passes(passes: DataFrame, taxa: DataFrame, import_guid) -> DataFrame:
    """The passes of one import with species name, detector, date, time and position."""
    if isinstance(import_guid, DataFrame):
        # A global aggregate's result: exactly one row, so broadcasting it is bounded.
        rows = passes.join(F.broadcast(import_guid), passes.import_guid == import_guid.target_guid, "left_semi")
    else:
        rows = passes.filter(F.col("import_guid") == F.lit(import_guid))
    rows = with_species(rows, taxa)
    return rows.select(
        "id", "species", "number_of_bats", "detector_identity", F.col("date_start").alias("date"),
        F.col("pass_time").alias("time"), "lat", "lon",
    )
