"""The sketch-based jobs stay within their stated error of brute-force answers on the stored tables."""

from pyspark.sql import functions as F

from nightrange import jobs


def test_approx_percentiles_within_one_percent(spark, medium_dir):
    exact = jobs.rank_activity(spark, medium_dir).select("id", F.col("fraction").alias("exact"))
    approx = jobs.approx_activity_percentiles(spark, medium_dir)
    worst = approx.join(exact, "id").agg(F.max(F.abs(F.col("fraction") - F.col("exact")))).first()[0]
    assert worst <= 0.01
    values = jobs.sum_taxon_passes(spark, medium_dir)
    per_value = approx.join(values, "id").groupBy("passes_summed").agg(F.countDistinct("fraction").alias("k"))
    assert per_value.filter(F.col("k") > 1).count() == 0
    ordered = per_value.join(approx.join(values, "id").groupBy("passes_summed").agg(F.max("fraction").alias("f")),
                             "passes_summed").orderBy("passes_summed").collect()
    assert all(a["f"] <= b["f"] for a, b in zip(ordered, ordered[1:]))


def test_approx_range_size_within_three_percent(spark, medium_dir):
    exact = jobs.reference_range_size(spark, medium_dir)
    approx = jobs.approx_reference_range_size(spark, medium_dir)
    rows = approx.join(exact, "external_key", "full").collect()
    assert rows and all(r["size"] is not None and r["size_estimate"] is not None for r in rows)
    assert all(abs(r["size_estimate"] - r["size"]) <= 0.03 * r["size"] for r in rows)


def test_band_thresholds_meet_rank_condition(spark, medium_dir):
    from nightrange.operators import taxonomy

    t = jobs.Tables(spark, medium_dir)
    values = taxonomy.with_taxon_key(taxonomy.sum_taxon_passes(t.nights, t.taxa), t.taxa).select(
        "taxon_key", F.month("date_start").alias("month"), F.col("passes_summed").alias("v"))
    th = jobs.activity_band_thresholds(spark, medium_dir)
    grouped = {}
    for r in values.collect():
        grouped.setdefault((r["taxon_key"], r["month"]), []).append(r["v"])
    for r in th.collect():
        vs = grouped[(r["taxon_key"], r["month"])]
        n = len(vs)
        assert r["n"] == n
        qs = [r["q20"], r["q40"], r["q60"], r["q80"]]
        assert qs == sorted(qs)
        for q, v in zip((0.2, 0.4, 0.6, 0.8), qs):
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n
