"""Publication privacy, streaming restarts, plan shapes and odd data."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import helpers
from nightrange import jobs
from nightrange.operators import publish
from nightrange.streaming import streams


def test_private_and_blurred_nights(spark):
    nights = helpers.nights(spark, [
        dict(sensitivity=1, location_name="Gate"), dict(sensitivity=2, location_name="Secret barn"),
        dict(sensitivity=3), dict(sensitivity=1, autogenerated=True), dict(sensitivity=2, easting=None),
        dict(sensitivity=1, occurrence_id=99), dict(sensitivity=2, location_name="Other barn", import_guid="imp-b"),
    ])
    pub = publish.select_publishable(nights)
    assert sorted(r["id"] for r in pub.collect()) == [1, 2, 5, 7]
    samples = publish.publish_samples(pub).collect()
    blurred = [r for r in samples if r["sensitivity"] == 2]
    assert len(blurred) == 1 and blurred[0]["nights"] == 2
    assert blurred[0]["sref"] == "SU15" and blurred[0]["location_name"] is None
    assert blurred[0]["privacy_precision"] == 10000
    exact = [r for r in samples if r["sensitivity"] == 1]
    assert exact[0]["sref"] == "SU1234" and exact[0]["location_name"] == "Gate"
    occ, back = publish.publish_occurrences(pub, helpers.terms(spark))
    # The blurred night without a position cannot be blurred, so it is withheld.
    assert sorted(r["night_id"] for r in occ.collect()) == [1, 2, 7]
    assert "Secret" not in str(occ.collect())
    written = publish.apply_write_back(nights, back)
    assert written.filter(F.col("occurrence_id").isNotNull()).count() == 4


def test_nights_with_unknown_terms_stay_unpublished(spark):
    nights = helpers.nights(spark, [dict(rainfall_id=501), dict(rainfall_id=999), dict(detector_make_id=None)])
    result = publish.publish_nights(nights, helpers.terms(spark))
    assert sorted(r["night_id"] for r in result["occurrences"].collect()) == [1, 3]
    assert [tuple(r) for r in result["rejects"].collect()] == [(2, "a condition without a term")]
    assert {r["id"]: r["occurrence_id"] is None for r in result["nights"].collect()} == {1: False, 2: True, 3: False}
    occurrences, _ = publish.publish_occurrences(nights, helpers.terms(spark))
    attributes = publish.night_attributes(nights, helpers.terms(spark)).filter("published").select("id").distinct()
    assert {r[0] for r in attributes.collect()} == {r["night_id"] for r in occurrences.collect()}


def test_imports_by_map_square(spark, small_dir):
    rows, whole = jobs.list_square_imports(spark, small_dir), jobs.list_imports(spark, small_dir)
    squares = [r[0] for r in rows.select("square_id").distinct().orderBy("square_id").limit(2).collect()]
    for square in squares:
        one = jobs.list_square_imports(spark, small_dir, square)
        assert one.count() > 0 and one.exceptAll(rows.filter(F.col("square_id") == square)).count() == 0
    placed = {r["id"] for r in jobs.assign_map_squares(spark, small_dir).collect()}
    nights = [r for r in jobs.Tables(spark, small_dir).nights.collect() if r["id"] in placed and not r["autogenerated"]]
    known = {r["import_guid"] for r in whole.collect()}
    assert rows.agg(F.sum("records")).first()[0] == sum(n["external_key"] is not None and n["import_guid"] in known for n in nights)


def test_daily_batch_is_lowest_ids(spark):
    nights = helpers.nights(spark, [dict(sensitivity=1 + i % 3) for i in range(30)])
    ids = [r["id"] for r in publish.daily_batch(nights, 5).collect()]
    assert sorted(ids) == [1, 2, 4, 5, 7]


def _split_passes(spark, src_dir, out_dir, parts=3):
    """Copy the passes as several files, in id order, to arrive one per micro-batch."""
    df = spark.read.parquet(f"{src_dir}/bat_passes.parquet")
    df.repartitionByRange(parts, "id").write.parquet(os.path.join(out_dir, "files"))
    for name in sorted(os.listdir(os.path.join(out_dir, "files"))):
        if name.endswith(".parquet"):
            os.link(os.path.join(out_dir, "files", name), os.path.join(out_dir, f"bat_passes_{name}"))
    return df


def test_nightly_totals_stream_survives_restart(spark, small_dir):
    src = tempfile.mkdtemp(prefix="passes-src-")
    out = tempfile.mkdtemp(prefix="totals-") + "/t"
    whole = _split_passes(spark, small_dir, src)
    schema = spark.read.parquet(src).schema
    first = streams.stream_nightly_totals(spark, src, out, pattern="bat_passes_*.parquet", schema=schema)
    before = sorted(map(tuple, first.collect()), key=str)
    again = streams.stream_nightly_totals(spark, src, out, pattern="bat_passes_*.parquet", schema=schema)
    assert sorted(map(tuple, again.collect()), key=str) == before
    from nightrange.functions.geo import valid_latlon
    total = whole.filter(valid_latlon(F.col("lat"), F.col("lon"))).agg(F.sum("number_of_bats")).first()[0]
    assert again.agg(F.sum("passes")).first()[0] == total


def test_rank_plan_has_no_single_partition_exchange_of_rows(spark, small_dir):
    df = jobs.rank_activity(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # The only unpartitioned window runs over the bucket totals, never over night rows.
    assert "SinglePartition" not in plan or plan.count("SinglePartition") <= 1


def test_cohort_filters_reach_the_scan(spark, small_dir):
    from nightrange.plans import scoring
    from nightrange.operators.filters import RangeFilters

    nights = spark.read.parquet(f"{small_dir}/bat_nights.parquet")
    taxa = spark.read.parquet(f"{small_dir}/taxa.parquet")
    guid = scoring.target_import(nights)
    profile = scoring.import_profile(nights, guid)
    cohort = scoring.cohort_for(nights, taxa, profile, RangeFilters())
    spark.conf.set("spark.sql.maxMetadataStringLength", 100000)
    plan = cohort._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "bat_nights" in line]
    assert scans and all("GreaterThan(easting" in s and "LessThan(northing" in s for s in scans)
    assert all("In(pass_definition_id" in s or "EqualTo(pass_definition_id" in s for s in scans)
    assert any("GreaterThanOrEqual(day_of_year" in s for s in scans)


@pytest.mark.parametrize("name", [
    "list_nights", "list_imports", "list_samples", "check_integrity", "profile_imports", "rank_activity",
    "score_import", "score_sample", "score_all_imports", "assess_probes", "rank_probes", "sum_taxon_passes",
    "generate_parent_nights", "validate_night_rows", "validate_pass_rows", "rollup_nights", "locate_night_refs",
    "national_grid_coords", "publish_samples", "replay_history", "activity_band_thresholds",
])
def test_jobs_run_on_odd_tables(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert df.count() >= 0
