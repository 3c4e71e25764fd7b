"""Validation rules of upload lines (all lines made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

import helpers
from nightrange.functions.parse import parse_date, parse_time, sensitivity_code
from nightrange.operators import ingest

NIGHT_FIELDS = ["import_guid", "line_no", "species", "location", "spatial_reference_system", "sensitivity", "date",
                "passes_per_night", "definition_of_pass", "detector_make", "detector_model", "detector_height",
                "within_25m_of_roost", "activity_elevated_by_roost", "roost_species", "linear_feature_adjacent",
                "linear_feature_25m", "anthropogenic_feature_adjacent", "anthropogenic_feature_25m", "sunset_temp_c",
                "rainfall", "sunset_wind_mph", "notes"]

GOOD = dict(import_guid="u1", species=" noctule ", location="SU1234", spatial_reference_system="osgb",
            sensitivity="Open", date="03/04/2024", passes_per_night=" 7 ", definition_of_pass="registration 15s",
            detector_make="BATBOX", detector_model="M1", detector_height="", within_25m_of_roost="Yes",
            activity_elevated_by_roost="", roost_species=None, linear_feature_adjacent="hedgerow",
            linear_feature_25m="", anthropogenic_feature_adjacent=None, anthropogenic_feature_25m=None,
            sunset_temp_c="45", rainfall="Dry", sunset_wind_mph="3", notes=" ")


def _uploads(spark, lines):
    rows = []
    for i, change in enumerate(lines, start=1):
        d = dict(GOOD, line_no=i)
        d.update(change)
        rows.append(tuple(d[f] for f in NIGHT_FIELDS) + (2, dt.datetime(2024, 5, 1)))
    schema = ", ".join(f"{f} {'int' if f == 'line_no' else 'string'}" for f in NIGHT_FIELDS)
    return spark.createDataFrame(rows, schema + ", uploaded_by long, uploaded_at timestamp_ntz")


def test_night_line_rules(spark):
    lines = [{}, {"sunset_temp_c": "45.01"}, {"passes_per_night": "1.5"}, {"sensitivity": "100"},
             {"species": "Nyctalus  noctula"}, {"date": "31/02/2024"}, {"within_25m_of_roost": "perhaps"},
             {"spatial_reference_system": "EPSG"}, {"detector_model": ""}, {"linear_feature_25m": "Streetlight"},
             {"sunset_wind_mph": "n/a", "location": ""}, {"sensitivity": " 10km Buffer "}]
    v = ingest.validate_night_uploads(_uploads(spark, lines), helpers.taxa(spark), helpers.terms(spark))
    got = {r["line_no"]: r["errors"] for r in v.collect()}
    assert got[1] == [] and got[12] == []
    assert got[2] == ["temperature"] and got[3] == ["passes"] and got[4] == ["sensitivity"]
    assert got[5] == ["species"] and got[6] == ["date"] and got[7] == ["boolean"] and got[8] == ["system"]
    assert got[9] == ["term"] and got[10] == ["term"] and got[11] == ["location", "wind"]
    first = v.filter(F.col("line_no") == 1).first()
    assert first["taxa_taxon_list_id"] == 3 and first["sensitivity"] == 1 and first["passes"] == 7
    assert first["date_start"] == dt.date(2024, 4, 3) and first["roost_within_25m"] is True
    assert first["activity_elevated_by_roost"] is False and first["notes"] is None
    assert first["linear_feature_adjacent_id"] == 302 and first["pass_definition_id"] == 101


def test_repeated_lines_count_once(spark):
    raw = _uploads(spark, [{}, {"passes_per_night": "x"}])
    raw = raw.unionByName(raw)
    summary = {(r["import_guid"], r["reason"]): r["lines"]
               for r in ingest.reject_summary(ingest.validate_night_uploads(raw, helpers.taxa(spark),
                                                                            helpers.terms(spark))).collect()}
    assert summary == {("u1", "accepted"): 1, ("u1", "passes"): 1}


def test_sensitivity_words(spark):
    df = spark.createDataFrame([(w,) for w in ["Open", "Shared", "10km Buffer", "Sensitive", "2", "100", " OPEN ",
                                                "", None, "secret"]], "s string")
    assert [r[0] for r in df.select(sensitivity_code(F.col("s"))).collect()] == [1, 1, 2, 3, 2, 100, 1, None, None, None]


def test_dates_and_times(spark):
    df = spark.createDataFrame([("03/04/2024", "7:05"), ("3/4/24", "23:59:59"), ("2024-02-29", "24:00"),
                                ("31/02/2024", "12:60"), ("2023-02-29", "1:2"), (" 2024-12-31 ", "09:30:00")],
                               "d string, t string")
    out = df.select(parse_date(F.col("d")).alias("d"), parse_time(F.col("t")).alias("t")).collect()
    assert [r["d"] for r in out] == [dt.date(2024, 4, 3), dt.date(2024, 4, 3), dt.date(2024, 2, 29), None, None,
                                     dt.date(2024, 12, 31)]
    assert [r["t"] for r in out] == ["07:05:00", "23:59:59", None, None, None, "09:30:00"]
