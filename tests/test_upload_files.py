"""Reading survey files by their own headers (all files are made up for the tests)."""

import datetime as dt

import helpers
from nightrange.operators import ingest
from nightrange.plans import uploads
from nightrange.sources.uploads import NIGHT_FIELDS, import_nights, read_files

CSV = (
    "Species,Grid ref,When,Count,Method,Make,Model,Temp,Notes\n"
    "Noctule,SU1234,03/04/2024,7,Registration 15s,Batbox,M1,12.5,\"quiet, warm\"\n"
    "Unknown bat,SU1234,04/04/2024,x,Registration 15s,Batbox,M1,,\n"
    "Noctule,SU1235,2024-04-05,3,Registration 15s,Batbox,M1,46,\"two\nlines\"\n"
)


def test_column_map_fixed_values_and_line_numbers(spark, tmp_path):
    path = tmp_path / "upload.csv"
    path.write_text(CSV)
    raw = import_nights(
        spark, str(path),
        column_map={"species": "Species", "location": "Grid ref", "date": "When", "passes_per_night": "Count",
                    "definition_of_pass": "Method", "detector_make": "Make", "detector_model": "Model",
                    "sunset_temp_c": "Temp", "notes": "Notes"},
        fixed={"spatial_reference_system": "OSGB", "sensitivity": "Open"},
        import_guid="u-1", uploaded_by=2, uploaded_at=dt.datetime(2024, 5, 1),
    )
    rows = {r["line_no"]: r for r in raw.collect()}
    assert sorted(rows) == [2, 3, 4]
    assert rows[2]["notes"] == "quiet, warm" and rows[4]["notes"] == "two\nlines"
    assert rows[2]["spatial_reference_system"] == "OSGB" and rows[3]["roost_species"] is None
    checked = {r["line_no"]: r["errors"] for r in ingest.validate_night_uploads(
        raw, helpers.taxa(spark), helpers.terms(spark)).collect()}
    assert checked == {2: [], 3: ["passes", "species"], 4: ["temperature"]}


def test_each_file_has_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('species,location,notes\nBat A,SU1234," kept as typed ""so"" "\n\nBat B,,""\n')
    (tmp_path / "b.csv").write_bytes("\ufeffPLACE ,Office use,Bat,location\r\nSU5678,x,Bat é,SU9999\r\nSU1111\r\n".encode())
    (tmp_path / "more").mkdir()
    (tmp_path / "more" / "c.csv").write_text("")
    rows = read_files(spark, str(tmp_path), NIGHT_FIELDS, {"species": ["species", "bat"], "location": ["location", "place"]}).collect()
    assert sorted((r["file"][-5:], r["record"], r["species"], r["location"], r["notes"]) for r in rows) == [
        ("a.csv", 2, "Bat A", "SU1234", ' kept as typed "so" '), ("a.csv", 3, "Bat B", None, ""),
        ("b.csv", 2, "Bat é", "SU5678", None), ("b.csv", 3, None, "SU1111", None)]


PASSES = (
    "Time,Latitude,lon,When,Species,Detector,Method,Make,Model\n"
    "22:15:00,51.5,-1.2,03/04/2024,Noctule,D1,Registration 15s,Batbox,M1\n"
    "25:15:00,151.5,-1.2,03/04/2024,Noctule,D1,Registration 15s,Batbox,M1\n"
)


def test_pass_files_reach_the_stored_passes(spark, small_dir, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(PASSES)
    (tmp_path / "files" / "b.csv").write_text("\n".join(",".join(reversed(line.split(","))) for line in PASSES.splitlines()))
    stored, table = spark.read.parquet(f"{small_dir}/bat_passes.parquet").limit(1), str(tmp_path / "passes")
    stored.write.parquet(table)
    names = {"lat": "latitude", "date": "when", "detector_identity": "detector", "definition_of_pass": "method",
             "detector_make": "make", "detector_model": "model"}
    for run in range(2):  # the second run adds nothing
        added = uploads.import_pass_files(spark, str(tmp_path / "files"), names, stored, helpers.taxa(spark), helpers.terms(spark),
                                          table, str(tmp_path / f"rejected-{run}"))
        assert added.count() == 2
        assert spark.read.parquet(table).dtypes == stored.dtypes and spark.read.parquet(table).count() == 3
    new = spark.read.parquet(table).filter("detector_identity = 'D1'").collect()
    assert len({r["id"] for r in new}) == len({r["import_guid"] for r in new}) == 2
    assert {(r["external_key"], r["lat"], r["pass_time"], r["processed"], r["night_id"]) for r in new} == {("K3", 51.5, "22:15:00", False, None)}
    rejected = spark.read.parquet(str(tmp_path / "rejected-0")).collect()
    assert [(r["errors"], r["time"]) for r in rejected] == [(["lat", "time"], "25:15:00")] * 2


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    for number in range(200):  # made-up survey lines, each in a folder of its own
        (tmp_path / str(number)).mkdir()
        (tmp_path / str(number) / "night.csv").write_text(f"species,notes\nNoctule,{number}\n")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    lines = read_files(spark, str(tmp_path), ["species", "notes"])
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    assert {r["notes"] for r in lines.collect()} == {str(number) for number in range(200)}
    assert spark.conf.get(setting) == before
