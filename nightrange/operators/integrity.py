"""Integrity report: repeated ids and references without a target row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.operators.common import broadcast_if_small
from nightrange.schema import TERM_COLUMNS


def _dups(df: DataFrame, table: str) -> DataFrame:
    return (
        df.groupBy("id").count().filter(F.col("count") > 1)
        .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                F.lit("id").alias("column_name"), F.lit("dup_id").alias("kind"))
    )


def _missing(df: DataFrame, table: str, columns: list[str], target: DataFrame) -> DataFrame:
    """Non-NULL values of ``columns`` that are no id of ``target``.

    Small targets are broadcast, so the rows of ``df`` stay where they are.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("ref")) for c in columns])
    refs = df.select(F.col("id").alias("row_id"), F.explode(entries).alias("e")).select("row_id", "e.*")
    ids = broadcast_if_small(target.select(F.col("id").alias("ref")))
    return refs.filter("ref is not null").join(ids, "ref", "left_anti").select(
        F.lit(table).alias("table_name"), "row_id", "column_name", F.lit("missing_ref").alias("kind"))


def check_integrity(nights: DataFrame, passes: DataFrame, taxa: DataFrame, terms: DataFrame,
                    users: DataFrame) -> DataFrame:
    """One row per violation: ``dup_id`` or ``missing_ref`` with table, row id and column."""
    found = _missing(passes, "bat_passes", ["night_id"], nights)
    for df, table in ((nights, "bat_nights"), (passes, "bat_passes")):
        found = found.unionByName(_dups(df, table))
        for columns, target in ((["taxa_taxon_list_id"], taxa), (TERM_COLUMNS, terms), (["created_by_id", "updated_by_id"], users)):
            found = found.unionByName(_missing(df, table, list(columns), target))
    return found.distinct()
