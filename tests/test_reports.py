"""Reports over hand-worked rows (all made up for the tests)."""

import datetime as dt

import pytest

import helpers
from nightrange import jobs
from nightrange.operators import publish
from nightrange.plans import passes, scoring


def test_mixed_pass_definitions_are_refused(spark):
    rows = [{"import_guid": "mixed", "passes": 4}, {"import_guid": "mixed", "pass_definition_id": 102},
            {"import_guid": "plain", "passes": 1}, {"import_guid": "plain", "passes": 9, "taxa_taxon_list_id": 9, "notes": "x"},
            {"import_guid": "generated", "autogenerated": True}, {"import_guid": None}]
    nights, taxa, terms = helpers.nights(spark, rows), helpers.taxa(spark), helpers.terms(spark)
    with pytest.raises(ValueError, match="mixes pass definitions"):
        scoring.score_import(nights, taxa, terms, "mixed")
    assert {r["date"] for r in scoring.score_import(nights, taxa, terms).collect()} == {dt.date(2024, 6, 1)}
    report = {r["import_guid"]: r for r in scoring.import_activity_report(nights, taxa).collect()}
    assert {g: r["status"] for g, r in report.items()} == {"mixed": "mixed", "plain": "scored", "generated": "empty"}
    # Ranked with 1, 4 and three 1s: 9 is the highest, 1 the lowest; the synonym counts as the same species.
    plain = report["plain"]
    assert (plain["species"], plain["nights"], plain["low"], plain["high"]) == ("Nyctalus noctula", 2, 1, 1)
    assert (plain["percentile_median"], plain["percentile_max"]) == (50.0, 100)


def test_sample_report_keeps_taxa_without_a_range_size(spark):
    nights = helpers.nights(spark, [{"external_key": None}, {"external_key": "K4", "taxa_taxon_list_id": 4}])
    report = scoring.score_sample(nights, helpers.taxa(spark), helpers.terms(spark))
    assert {r["species_tvk"]: r["reference_range_size"] for r in report.collect()} == {"K3": 0, "K4": 1}


def test_attributes_are_readable_and_unknown_terms_hold_a_night_back(spark):
    nights = helpers.nights(spark, [{"passes": 101}, {"rainfall_id": 999}, {"sensitivity": 3}])
    rows = publish.night_attributes(nights, helpers.terms(spark)).collect()
    got = {(r["id"], r["attribute"]): r["value"] for r in rows}
    assert got[1, "passes"] == "101" and got[1, "pass_definition_id"] == "Registration 15s"
    assert got[1, "detector_height_m"] == "1.5" and got[1, "temperature_c"] == "12" and got[1, "roost_within_25m"] == "No"
    assert got[2, "rainfall_id"] is None and (1, "rainfall_id") not in got
    assert {(r["id"], r["published"]) for r in rows} == {(1, True), (2, False)}
    with pytest.raises(ValueError, match="colour"):
        publish.night_attributes(nights, helpers.terms(spark), publish.Publication(sample=("colour",)))


def test_species_squares_leave_out_private_nights(spark):
    nights = helpers.nights(spark, [
        {"passes": 5}, {"passes": 7}, {"passes": 99, "sensitivity": 3}, {"passes": 99, "autogenerated": True},
        {"easting": None, "northing": None, "entered_sref": "junk"}, {"passes": 2, "sensitivity": 2, "date_start": dt.date(2024, 6, 2)}])
    assert [tuple(r) for r in publish.species_squares(nights, helpers.taxa(spark)).collect()] == [("SU15", "K3", 2024, 2, 7)]


def test_described_probes_name_their_filters(spark, medium_dir):
    told = {r["probe_id"]: r for r in jobs.describe_probes(spark, medium_dir).collect()}
    probes = {r["probe_id"]: r for r in jobs.Tables(spark, medium_dir).probes.collect()}
    assessed = {r["probe_id"]: r for r in jobs.assess_probes(spark, medium_dir).collect()}
    assert told.keys() == probes.keys()
    for key, row in told.items():
        probe, result = probes[key], assessed[key]
        assert (row["filters"] is None) == (row["status"] == "invalid")
        assert (row["summary"] is None) == (row["status"] in ("invalid", "empty"))
        if row["summary"]:
            assert row["summary"].startswith(f"{probe['passes']} ") and f"{result['ordinal']} percentile" in row["summary"]
            assert f"compared with {result['cohort_size']} records" in row["summary"]
            assert ("within 30 days" in row["summary"]) == probe["use_season"]


def test_new_squares_are_stored_once(spark, medium_dir, tmp_path):
    nights = jobs.assign_map_squares(spark, medium_dir, str(tmp_path / "out"))
    squares = spark.read.parquet(str(tmp_path / "out" / "map_squares"))
    stored = jobs.Tables(spark, medium_dir).map_squares
    missing = nights.filter("stored_id is null").select("x", "y").distinct().count()
    assert missing > 0 and squares.count() == stored.count() + missing
    assert squares.select("id").distinct().count() == squares.count()


def test_passes_of_an_import_take_the_highest_score_of_equal_rows(spark, medium_dir):
    t = jobs.Tables(spark, medium_dir)
    rows = passes.score_pass_import(t.passes, t.nights, t.taxa, t.terms, jobs._first_import(t.passes, jobs.STATION).first()[0])
    assert rows.count() == rows.select(*rows.columns[:rows.columns.index("in_range")]).distinct().count() > 0
    assert rows.filter("in_range = (percentile is null)").count() == 0
