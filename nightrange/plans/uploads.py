"""From checked upload lines to rows of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrange.functions.keys import key_hash
from nightrange.operators import ingest, spatial, taxonomy
from nightrange.sources.tables import append_new, stage
from nightrange.sources.uploads import NIGHT_FIELDS, PASS_FIELDS, read_stamped_files


def stored_rows(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Accepted lines with the columns and types of ``stored``; what an upload doesn't give is NULL.

    The id follows from the import and the line number, so a line that is read again keeps its id.
    """
    given = {"id": key_hash(["import_guid", "line_no"]), "updated_on": F.col("created_on"),
             "updated_by_id": F.col("created_by_id"), "autogenerated": F.lit(False)}
    given = {c: F.col(c) for c in accepted.columns} | given
    return accepted.select(*[given.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in stored.dtypes])


def add_lines(checked: DataFrame, columns: list[str], stored: DataFrame, table: str, rejected: str) -> DataFrame:
    """Append the accepted lines to ``table`` in the layout of ``stored``, and return them with their ids.

    Rejected lines go to the new folder ``rejected``, as typed and with every reason. Lines
    that the table holds already are not added again.
    """
    lines = stage(checked.select(*columns, "errors", "typed"), "checked_lines")
    lines.filter(F.size("errors") > 0).select("typed.*", "errors").write.mode("errorifexists").parquet(rejected)
    accepted = lines.filter(F.size("errors") == 0).select(*columns)
    append_new(stored_rows(accepted, stored), table)
    return accepted.withColumn("id", key_hash(["import_guid", "line_no"]))


def import_night_files(spark: SparkSession, files: str, column_map: dict[str, str | list[str]], nights: DataFrame,
                       taxa: DataFrame, terms: DataFrame, table: str, rejected: str) -> DataFrame:
    """Read delimited survey files, check every line and append the accepted ones to ``table``.

    Besides the rules for uploaded lines, a location must be a place on the map.
    """
    checked = ingest.validate_night_uploads(read_stamped_files(spark, files, NIGHT_FIELDS, column_map), taxa, terms)
    placed = spatial.locate_records(checked.withColumn("geom", F.lit(None).cast("struct<x:double,y:double>")))
    unplaced = F.when(F.col("status") == "rejected", F.array(F.lit("location"))).otherwise(F.array().cast("array<string>"))
    placed = placed.withColumn("errors", F.array_sort(F.array_union("errors", unplaced)))
    return add_lines(placed, ingest.NIGHT_UPLOAD_COLUMNS, nights, table, rejected)


def import_pass_files(spark: SparkSession, files: str, column_map: dict[str, str | list[str]], passes: DataFrame,
                      taxa: DataFrame, terms: DataFrame, table: str, rejected: str) -> DataFrame:
    """Read delimited files of single passes, check every line and append the accepted ones to ``table``.

    The added passes have their taxon's key and wait for their night: the next preparation run totals them.
    """
    checked = ingest.validate_pass_uploads(read_stamped_files(spark, files, PASS_FIELDS, column_map), taxa, terms)
    keyed = taxonomy.fill_taxon_key(checked.withColumn("external_key", F.lit(None).cast("string")), taxa)
    return add_lines(keyed, [*ingest.PASS_UPLOAD_COLUMNS, "external_key"], passes, table, rejected)
