"""Batch scoring of every import agrees with scoring one import at a time."""

from pyspark.sql import functions as F

from nightrange import jobs
from nightrange.plans import scoring
from nightrange.schema import IMPORT_KEY


def test_all_imports_agree_with_single_import(spark, medium_dir):
    t = jobs.Tables(spark, medium_dir)
    batch = jobs.score_all_imports(spark, medium_dir)
    guids = [r[0] for r in batch.select("import_guid").distinct().orderBy("import_guid").limit(3).collect()]
    guids.append(scoring.target_import(t.nights))
    for guid in guids:
        single = scoring.score_import_basic(t.nights, t.taxa, guid)
        cols = IMPORT_KEY + ["passes_summed", "percentile", "band"]
        mine = batch.filter(F.col("import_guid") == guid).select(*cols)
        assert mine.exceptAll(single.select(*cols)).count() == 0
        assert single.select(*cols).exceptAll(mine).count() == 0


def test_per_taxon_ranking_ranks_within_each_taxon(spark, medium_dir):
    from pyspark.sql import Window

    t = jobs.Tables(spark, medium_dir)
    guid = scoring.target_import(t.nights)
    per_taxon = scoring.score_import_basic(t.nights, t.taxa, guid, by_taxon=True)
    profile = scoring.import_profile(t.nights, guid)
    from nightrange.operators import cohort as C
    from nightrange.operators.filters import RangeFilters

    deduped = C.dedupe_nights(scoring.cohort_for(t.nights, t.taxa, profile, RangeFilters()), IMPORT_KEY)
    keyed = deduped.join(t.taxa.select(F.col("id").alias("_tid"), F.col("external_key").alias("k")),
                         F.col("taxa_taxon_list_id") == F.col("_tid"), "left")
    w = Window.partitionBy("k").orderBy(F.col("passes_summed").asc_nulls_last())
    expected = keyed.withColumn("p", F.bround(F.percent_rank().over(w) * 100, 0).cast("int")).filter(
        F.col("import_guid") == guid)
    got = {tuple(r[c] for c in IMPORT_KEY): r["percentile"] for r in per_taxon.collect()}
    want = {tuple(r[c] for c in IMPORT_KEY): r["p"] for r in expected.collect()}
    assert got.keys() == want.keys() and len(got) > 0
    assert all(abs(got[k] - want[k]) <= 1 for k in got)
