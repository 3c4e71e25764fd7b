"""How activity changed from year to year, comparing like with like."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.operators.spatial import add_national_grid, dealt_evenly
from nightrange.operators.taxonomy import with_taxon_key
from nightrange.sources.tables import stage


def estimate_year_trends(nights: DataFrame, taxa: DataFrame, region: int = 100_000) -> DataFrame:
    """Activity of each taxon and year relative to the taxon's first year: taxon_key, year, activity_index and nights.

    Only nights of the same region, month and pass definition are compared: the logarithm of a
    night's passes is the sum of an effect of these and one of its year, by least squares. Spark
    sums each taxon's equations between years, and solving them is all that is left for a task.
    A year that shares nothing with the first one, directly or through others, has no index.
    """
    placed = stage(add_national_grid(with_taxon_key(dealt_evenly(nights.filter("not autogenerated and passes > 0").select(
        "taxa_taxon_list_id", "external_key", "entered_sref", "entered_sref_system", "easting", "northing", "date_start",
        "pass_definition_id", "passes")), taxa)), "placed-nights")
    alike = [F.floor(F.col("easting") / region).alias("e"), F.floor(F.col("northing") / region).alias("n"),
             F.month("date_start").alias("month"), "pass_definition_id"]
    by_year = placed.filter("easting is not null and northing is not null").groupBy(
        "taxon_key", *alike, F.year("date_start").alias("year")).agg(F.count("*").alias("nights"), F.sum(F.log("passes")).alias("total"))
    # With the other effect taken out, what is left of a group of like nights are few sums for each pair of years.
    groups = by_year.groupBy("taxon_key", "e", "n", "month", "pass_definition_id").agg(
        F.collect_list(F.struct("year", "nights", "total")).alias("years"), F.sum("nights").alias("all"), F.sum("total").alias("sum"))
    pairs = groups.select("taxon_key", "years", "all", "sum", F.explode("years").alias("a")).select(
        "taxon_key", "all", "sum", "a", F.explode("years").alias("b"))
    same = F.col("a.year") == F.col("b.year")
    equations = pairs.groupBy("taxon_key", F.col("a.year").alias("year"), F.col("b.year").alias("other")).agg(
        F.sum(F.when(same, F.col("a.nights")).otherwise(0) - F.col("a.nights") * F.col("b.nights") / F.col("all")).alias("weight"),
        F.sum(F.when(same, F.col("a.total") - F.col("a.nights") * F.col("sum") / F.col("all")).otherwise(0.0)).alias("value"),
        F.sum(F.when(same, F.col("a.nights")).otherwise(0)).alias("nights"))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        years = np.sort(rows["year"].unique())
        at, other = np.searchsorted(years, rows["year"]), np.searchsorted(years, rows["other"])
        weights, shared = np.zeros((len(years), len(years))), np.eye(len(years), dtype=bool)
        weights[at, other], shared[at, other] = rows["weight"], True
        own = rows[rows["year"] == rows["other"]].sort_values("year")
        linked = shared[0]
        for _ in years:
            linked = linked | shared[linked].any(axis=0)
        effects = np.where(linked, 0.0, np.nan)
        free = np.flatnonzero(linked)[1:]
        if len(free):
            effects[free] = np.linalg.solve(weights[np.ix_(free, free)], own["value"].to_numpy()[free])
        return pd.DataFrame({"taxon_key": rows["taxon_key"].iloc[0], "year": years, "activity_index": np.exp(effects), "nights": own["nights"].to_numpy()})

    solved = equations.groupBy("taxon_key").applyInPandas(solve, "taxon_key string, year int, activity_index double, nights long")
    return solved.withColumn("activity_index", F.nanvl("activity_index", F.lit(None).cast("double")))
