"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words. A document is expected to appear
``target / source words`` times in the mix. The expected copies are summed along
the documents of a source, in order of size, from one random offset; a document is
taken once for each whole number that its stretch of the sum crosses. Neighbours in
that order are alike in size, so the words taken stay close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightrange.llm.common import WORD, full_text, same_document, text_key, whole_rows
from nightrange.sources.tables import stage


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """Target words of each source (``source``, ``source_size``).

    Sources take the weights in turn, by code point, null last. A target stops at
    ``max_repeat`` times the source's words and the excess goes to the others by weight.
    One row per source is all that meets in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("weight", weight[(F.row_number().over(by_name) - 1) % len(weights)])
    # With the sources in order of cap / weight, the common level per weight is highest
    # just after the last source that reaches its cap.
    ranked = ranked.withColumn("cap", max_repeat * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    budget = share * F.sum("source_size").over(everything)
    return (
        ranked.withColumn("budget", budget)
        .withColumn("level", (F.col("budget") - capped) / rest)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_repeat: int = 3,
             seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    One row per row of ``docs``: doc_id, text_key, size (words), source_size, target
    and copies. Null and empty texts have size 0. A null source is a source of its own.
    Ties are ordered by doc_id; rows equal in source, size and doc_id are interchangeable,
    so every run gives the same result. An empty table gives an empty plan.
    """
    spark = docs.sparkSession
    sizes = stage(docs.select("doc_id", text_key(), "source",
                              F.regexp_count(full_text(), F.lit(WORD)).cast("long").alias("size")), "mix-sizes")
    order = ["source", "size", "doc_id", "text_key"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Each stretch of the sorted order is one part; positions add up from the parts' counts.
    sorted_docs = stage(sizes.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "mix-order")
    counts = sorted_docs.groupBy("source", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_repeat)
    per_part = starts.alias("s").join(
        targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))
    ).select("s.source", "part", "before", "source_size", "target")

    position = F.col("before") + F.row_number().over(Window.partitionBy("d.source", "d.part").orderBy(*[f"d.{c}" for c in order[1:]]))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / float(1 << 20)
    crossed = F.floor(offset + F.col("position") * rate) - F.floor(offset + (F.col("position") - 1) * rate)
    return (
        sorted_docs.alias("d")
        .join(per_part.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.part") == F.col("p.part")))
        .select("d.doc_id", "text_key", "d.source", "size", "source_size", "target", position.alias("position"))
        .select("doc_id", "text_key", "size", "source_size", "target",
                F.least(crossed, F.lit(max_repeat)).cast("long").alias("copies"))
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``plan_mix`` takes it.

    Rows that repeat both doc_id and text count as one document whose copies add up.
    """
    plan = plan_mix(docs, **settings).groupBy("doc_id", "text_key").agg(F.sum("copies").cast("int").alias("copies"))
    rows = whole_rows(docs).dropDuplicates(["doc_id", "text_key"])
    taken = rows.alias("d").join(plan.filter("copies > 0").alias("p"), same_document("d", "p"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
