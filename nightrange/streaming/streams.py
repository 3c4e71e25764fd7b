"""Structured Streaming jobs over arriving upload and pass files.

Every stream reads Parquet files as they land (``readStream``) and handles
each micro-batch in ``foreachBatch``. A batch writes its output under
``batch_id=N`` of the output folder exactly once: a batch replayed after a
failure finds its committed output (``_SUCCESS``) and skips, so a restart
neither loses nor double counts. Results are plain Parquet tables that can be
read while the stream runs; the ``*_view`` functions give the current state.

No event-time watermark is used: uploads can hold nights years old, and a
watermark would drop them. State lives in the output tables, not in the
stream's state store, so it does not grow with the number of nights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightrange.functions.geo import valid_latlon
from nightrange.operators import ingest as I
from nightrange.operators import rollup, taxonomy
from nightrange.operators.common import null_safe_join
from nightrange.schema import ROLLUP_KEY
from nightrange.sources.tables import read_batches, write_once


def file_stream(spark: SparkSession, source_dir: str, pattern: str, schema=None, files_per_batch: int = 1) -> DataFrame:
    """Parquet files as a stream, oldest first: those matching ``pattern`` in ``source_dir``, and all in matching folders."""
    path = f"{source_dir.rstrip('/')}/{pattern}"
    return (
        spark.readStream.schema(schema or spark.read.parquet(path).schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(path)
    )


def run_to_end(stream: DataFrame, handler, checkpoint: str):
    """Process everything available now, then stop (``availableNow`` trigger)."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ------------------------------------------------------------------ nightly totals

def nightly_totals_handler(out: str):
    def handle(batch: DataFrame, batch_id: int):
        rows = batch.filter(valid_latlon(F.col("lat"), F.col("lon")))
        partial = rollup.assign_night(rows).groupBy(*ROLLUP_KEY).agg(
            F.sum("number_of_bats").cast("long").alias("passes"))
        write_once(partial, f"{out}/partials/batch_id={batch_id}")
    return handle


def nightly_totals_view(spark: SparkSession, out: str) -> DataFrame:
    """Current nightly totals: the per-batch partial sums added up."""
    parts = read_batches(spark, f"{out}/partials")
    return parts.groupBy(*ROLLUP_KEY).agg(F.sum("passes").cast("long").alias("passes")).withColumn(
        "day_of_year", F.dayofyear("night"))


def stream_nightly_totals(spark: SparkSession, source_dir: str, out: str, pattern: str = "*.parquet",
                          schema=None, files_per_batch: int = 1) -> DataFrame:
    """Keep nightly totals current as pass files arrive; late passes add to their night."""
    run_to_end(file_stream(spark, source_dir, pattern, schema, files_per_batch), nightly_totals_handler(out), f"{out}/_checkpoint")
    return nightly_totals_view(spark, out)


# ------------------------------------------------------------------ pass upload ingest

def pass_ingest_handler(out: str, taxa: DataFrame, terms: DataFrame):
    def handle(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        validated = I.validate_pass_uploads(batch, taxa, terms)
        earlier = read_batches(spark, f"{out}/accepted")
        accepted = validated.filter(F.col("valid"))
        if earlier is not None:
            seen = earlier.filter(F.col("batch_id") < batch_id).select("import_guid", "line_no")
            accepted = accepted.join(seen, ["import_guid", "line_no"], "left_anti")
        write_once(accepted.select(*I.PASS_UPLOAD_COLUMNS), f"{out}/accepted/batch_id={batch_id}")
        rejects = validated.filter(~F.col("valid")).select("import_guid", "line_no", "errors", *[
            c for c in batch.columns if c not in ("import_guid", "line_no")])
        write_once(rejects, f"{out}/rejects/batch_id={batch_id}")
    return handle


def accepted_passes_view(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/accepted").drop("batch_id")


def stream_pass_ingest(spark: SparkSession, source_dir: str, out: str, taxa: DataFrame, terms: DataFrame,
                       pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Validate pass upload files as they arrive; append accepted lines once, quarantine rejects."""
    run_to_end(file_stream(spark, source_dir, pattern, files_per_batch=files_per_batch), pass_ingest_handler(out, taxa, terms),
               f"{out}/_checkpoint")
    return accepted_passes_view(spark, out)


# ------------------------------------------------------------------ settlement

def settlement_handler(out: str):
    """Each batch adds its own totals, links and the last upload of each import; no earlier batch is read."""
    def handle(batch: DataFrame, batch_id: int):
        passes = rollup.unprocessed_placed(batch)
        totals = rollup.assign_night(passes).groupBy(*ROLLUP_KEY).agg(F.sum("number_of_bats").cast("long").alias("passes"))
        write_once(totals, f"{out}/totals/batch_id={batch_id}")
        write_once(rollup.link_passes(passes, "import_guid"), f"{out}/links/batch_id={batch_id}")
        write_once(batch.groupBy("import_guid").agg(F.max("created_on").alias("last_upload")), f"{out}/uploads/batch_id={batch_id}")
    return handle


def _of_settled(spark: SparkSession, out: str, table: str, as_of: dt.datetime | None, quiet: str = rollup.QUIET) -> DataFrame:
    """Rows of all batches whose import has been quiet by ``as_of`` (now, if not given)."""
    clock = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cutoff = F.lit(clock).cast("timestamp_ntz") - F.expr(f"INTERVAL {quiet}")
    busy = read_batches(spark, f"{out}/uploads").filter(F.col("last_upload") > cutoff).select("import_guid").distinct()
    return null_safe_join(read_batches(spark, f"{out}/{table}").drop("batch_id"), busy, ["import_guid"], "left_anti")


def settled_nights_view(spark: SparkSession, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Nightly totals of every settled import, those included that fell quiet after the last file."""
    totals = _of_settled(spark, out, "totals", as_of)
    return rollup.describe_totals(totals.groupBy(*ROLLUP_KEY).agg(F.sum("passes").cast("long").alias("passes")))


def processed_links_view(spark: SparkSession, out: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Passes of settled imports, marked processed, with the night they were rolled into."""
    return _of_settled(spark, out, "links", as_of).drop("import_guid")


def stream_import_settlement(spark: SparkSession, source_dir: str, out: str, as_of: dt.datetime | None = None,
                             pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Roll each import into nightly totals once it has been quiet for five minutes.

    An import that gets passes after settling is withdrawn while busy and comes back with
    the totals of all its passes. It settles when it falls quiet, whether or not another
    file arrives.
    """
    run_to_end(file_stream(spark, source_dir, pattern, files_per_batch=files_per_batch), settlement_handler(out), f"{out}/_checkpoint")
    return settled_nights_view(spark, out, as_of)


# ------------------------------------------------------------------ taxon sums

def taxon_sums_handler(out: str, taxa: DataFrame):
    def handle(batch: DataFrame, batch_id: int):
        rows = taxonomy.family_rows(batch, taxa).select(
            "id", "passes", "taxon", "_matchable", *taxonomy.FAMILY_NAMES)
        write_once(rows, f"{out}/rows/batch_id={batch_id}")
        write_once(taxonomy.child_contributions(taxonomy.family_rows(batch, taxa)),
                   f"{out}/contributions/batch_id={batch_id}")
    return handle


def taxon_sums_view(spark: SparkSession, out: str) -> DataFrame:
    """Current summed passes: rows joined with all contributions so far."""
    rows = read_batches(spark, f"{out}/rows").drop("batch_id").withColumn("parent", F.lit(None)).withColumn(
        "grandparent", F.lit(None))
    contrib = read_batches(spark, f"{out}/contributions").drop("batch_id")
    contrib = contrib.groupBy(*[c for c in contrib.columns if c != "_child_passes"]).agg(
        F.sum("_child_passes").alias("_child_passes"))
    return taxonomy.add_contributions(rows, contrib).select("id", "passes_summed")


def stream_taxon_sums(spark: SparkSession, source_dir: str, out: str, taxa: DataFrame,
                      pattern: str = "*.parquet", files_per_batch: int = 1) -> DataFrame:
    """Keep summed passes current as night files arrive; later rows update earlier parents."""
    run_to_end(file_stream(spark, source_dir, pattern, files_per_batch=files_per_batch), taxon_sums_handler(out, taxa),
               f"{out}/_checkpoint")
    return taxon_sums_view(spark, out)


__all__ = ["key_hash"]
