"""Uploaded lines end as stored rows (the files and lines are made up for the test)."""

import helpers
from pyspark.sql import functions as F

from nightrange import jobs
from nightrange.plans import scoring, uploads
from nightrange.sources.tables import Tables

FILE = (
    "Line,Import,Species,Grid ref,System,When,Count,Method,Make,Model,By,At,Notes\n"
    '1,u-1,Noctule,SU1234,osgb,03/04/2024,7,Registration 15s,Batbox,M1,2,2024-05-01 10:00:00.000001,"quiet, ""warm""\nand é"\n'
    "2,u-1,Noctule,SU1234,osgb,31/02/2024,many,Registration 15s,Batbox,M1,2,2024-05-01 10:00:00,\n"
    "3,u-1,Noctule,nowhere,osgb,03/04/2024,7,Registration 15s,Batbox,M1,2,2024-05-01 10:00:00,\n"
)
NAMES = {"line_no": "Line", "import_guid": "Import", "species": "Species", "location": "Grid ref",
         "spatial_reference_system": "System", "date": "When", "passes_per_night": "Count", "definition_of_pass": "Method",
         "detector_make": "Make", "detector_model": "Model", "uploaded_by": "By", "uploaded_at": "At", "notes": "Notes"}


def test_files_reach_the_stored_nights(spark, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(FILE)
    stored, table = helpers.nights(spark, [{}]), str(tmp_path / "nights")
    stored.write.parquet(table)
    for run in range(2):  # the second run adds nothing
        added = uploads.import_night_files(spark, str(tmp_path / "files"), NAMES, stored, helpers.taxa(spark),
                                           helpers.terms(spark), table, str(tmp_path / f"rejected-{run}"))
        assert [r["line_no"] for r in added.collect()] == [1]
        rows = spark.read.parquet(table)
        assert rows.dtypes == stored.dtypes and rows.count() == 2
    new = rows.filter("import_guid = 'u-1'").first()
    assert (new["notes"], new["passes"], new["autogenerated"], new["occurrence_id"]) == ('quiet, "warm"\nand é', 7, False, None)
    rejected = {r["line_no"]: r for r in spark.read.parquet(str(tmp_path / "rejected-0")).collect()}
    assert {k: r["errors"] for k, r in rejected.items()} == {2: ["date", "passes"], 3: ["location"]}
    assert rejected[2]["date"] == "31/02/2024" and rejected[2]["passes_per_night"] == "many"


def test_pass_lines_reach_the_stored_passes(spark, small_dir, tmp_path):
    table = str(tmp_path / "passes")
    accepted = jobs.ingest_pass_uploads(spark, small_dir, table, str(tmp_path / "rejected"))
    rows = spark.read.parquet(table)
    assert rows.dtypes == Tables(spark, small_dir).passes.dtypes
    assert rows.count() == rows.select("id").distinct().count() == accepted.count() > 0


def test_occurrence_ids_are_stored(spark, small_dir, tmp_path):
    published = jobs.publish_occurrences(spark, small_dir, str(tmp_path))
    nights = spark.read.parquet(str(tmp_path / "nights"))
    assert nights.count() == Tables(spark, small_dir).nights.count()
    assert published.join(nights.withColumnRenamed("id", "night_id"), ["night_id", "occurrence_id"]).count() == published.count() > 0


def test_chosen_nights_are_ranked_within_a_condition(spark):
    rows = [dict(passes=p, temperature_c=None, wind_speed_mph=w, import_guid=str(p)) for p, w in ((1, 3), (2, 3), (3, 3), (4, 20), (5, 20))]
    nights = helpers.nights(spark, rows)
    result = scoring.score_night_ids(nights, helpers.taxa(spark), nights.select("id"), F.col("wind_speed_mph") < 10)
    assert {r["id"]: r["percentile"] for r in result.collect()} == {1: 0, 2: 50, 3: 100}
