"""Projection vectors, reference parsing and range filters."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import helpers
from nightrange.functions.geo import grid_ref_10km, grid_ref_1m, latlon_text, mercator_columns
from nightrange.operators import cohort, filters, spatial
from nightrange.plans import scoring
from nightrange.sources.tables import stage

VECTORS = [
    (52.0, -2.0, "52N 2W", -222638.98, 6800125.45, 400097, 233506, "SP0009733506"),
    (51.5, -0.125, "51.5N 0.125W", -13914.94, 6710219.08, 530244, 179562, "TQ3024479562"),
    (55.95, -3.2, "55.95N 3.2W", -356222.37, 7548468.50, 325160, 673647, "NT2516073647"),
]


def test_projection_vectors(spark):
    df = spark.createDataFrame([(v[0], v[1]) for v in VECTORS], "lat double, lon double")
    x, y = mercator_columns(F.col("lat"), F.col("lon"))
    df = df.select("lat", "lon", latlon_text(F.col("lat"), F.col("lon")).alias("t"), x.alias("x"), y.alias("y"),
                   F.col("lat").cast("string").alias("entered_sref"), F.lit("4326").alias("entered_sref_system"))
    df = df.withColumn("entered_sref", F.col("t")).withColumn("easting", F.lit(None).cast("int")).withColumn(
        "northing", F.lit(None).cast("int"))
    out = spatial.add_national_grid(df).withColumn("g", grid_ref_1m(F.col("easting"), F.col("northing")))
    got = {r["lat"]: r for r in out.collect()}
    for lat, lon, text, x, y, e, n, g in VECTORS:
        r = got[lat]
        assert r["t"] == text
        assert r["x"] == pytest.approx(x, abs=0.01) and r["y"] == pytest.approx(y, abs=0.01)
        assert abs(r["easting"] - e) <= 1 and abs(r["northing"] - n) <= 1
        assert r["g"] == g


def test_latlon_text_formats(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0005, -0.00000001), (-12.123456789, 100.0)], "lat double, lon double")
    assert [r[0] for r in df.select(latlon_text(F.col("lat"), F.col("lon"))).collect()] == [
        "0N 0E", "0.0005N 0.00000001W", "12.12345679S 100E"]


def test_grid_reference_centres_and_rejects(spark):
    refs = [("SU 1234 5678", "OSGB"), ("su12345678", "OSGB"), ("SZ 999", "OSGB"), ("XX1234", "OSGB"),
            ("NT2516073647", "OSGB"), ("51.5N 0.125W", "4326"), ("51.5 0.125", "4326"), (None, "OSGB")]
    df = spark.createDataFrame([(i, r, s, None, None, None) for i, (r, s) in enumerate(refs)],
                               "id long, entered_sref string, entered_sref_system string, easting int, northing int, "
                               "geom struct<x:double,y:double>")
    grid = {r["id"]: (r["easting"], r["northing"]) for r in spatial.add_national_grid(df).collect()}
    assert grid[0] == (412345, 156785) and grid[1] == (412345, 156785)
    assert grid[2] == (None, None) and grid[3] == (None, None) and grid[7] == (None, None)
    assert grid[4] == (325160, 673648)  # 1 m square centre 325160.5 / 673647.5, halves to even
    assert abs(grid[5][0] - 530244) <= 1
    located = {r["id"]: r for r in spatial.locate_records(df).collect()}
    assert located[2]["status"] == "rejected" and located[6]["status"] == "rejected"
    assert located[5]["x"] == pytest.approx(-13914.94, abs=0.01)
    assert located[4]["x"] == pytest.approx(-356222.37, abs=10) and located[4]["status"] == "located"


def test_ten_km_square(spark):
    df = spark.createDataFrame([(412345, 156785)], "e int, n int")
    assert df.select(grid_ref_10km(F.col("e"), F.col("n"))).first()[0] == "SU15"


def test_radius_is_strict(spark):
    df = spark.createDataFrame([(1, 60000, 80000), (2, 60000, 79999), (3, None, 0)], "id long, easting int, northing int")
    kept = [r["id"] for r in df.filter(filters.within_radius(0, 0, 100)).collect()]
    assert kept == [2]


def test_season_windows(spark):
    df = spark.createDataFrame([(d,) for d in [1, 40, 41, 50, 320, 345, 344, 366, 15, 16, None]], "day_of_year int")
    span10 = {r[0] for r in df.filter(filters.season_span(10, 10)).collect()}
    circ10 = {r[0] for r in df.filter(filters.season_circular(10)).collect()}
    circ350 = {r[0] for r in df.filter(filters.season_circular(350)).collect()}
    assert span10 == {1, 40, 15, 16}
    assert circ10 == {1, 40, 345, 366, 15, 16}
    assert circ350 == {320, 345, 344, 366, 1, 15}
    assert {r[0] for r in df.filter(filters.season_circular(dt.date(2024, 1, 10))).collect()} == circ10


def test_weather_and_method(spark):
    df = spark.createDataFrame([(1, 8.0, -2, 1201, 1101), (2, 16.01, 0, 1201, 1102), (3, None, 1, 1201, 1101),
                                (4, 10.0, 8, 1202, 1101)],
                               "id long, temperature_c double, wind_speed_mph int, detector_make_id long, "
                               "pass_definition_id long")
    assert [r[0] for r in df.filter(filters.weather_close((10, 14), (0, 5))).collect()] == [1]
    assert sorted(r[0] for r in df.filter(filters.method_matches(1201, [1101, 1102])).collect()) == [1, 2, 3]


def test_grid_ref_and_sample_listing(spark):
    nights = helpers.nights(spark, [
        dict(entered_sref="SU 12 34", external_key="K3"),
        dict(entered_sref="SU 12 34", external_key="K3", import_guid="imp-b"),
        dict(entered_sref="51N 1W", entered_sref_system="4326", easting=400097, northing=233506, external_key="K3"),
        dict(entered_sref="SU 12 34", external_key=None),
        dict(entered_sref="SU 12 34", external_key="K1", autogenerated=True),
    ])
    rows = {r["grid_ref"]: r["records"] for r in cohort.samples_listing(nights).collect()}
    assert rows == {"SU1234": 1, "SP0009733506": 1}


def test_a_table_in_one_file_is_placed_by_several_tasks(spark, small_dir, monkeypatch, tmp_path):
    spark.read.parquet(f"{small_dir}/bat_nights.parquet").coalesce(1).write.parquet(str(tmp_path / "nights"))
    nights, taxa = spark.read.parquet(str(tmp_path / "nights")), spark.read.parquet(f"{small_dir}/taxa.parquet")
    tasks = {}

    def staged(df, name):
        tasks[name] = df.select(F.spark_partition_id()).distinct().count()
        return stage(df, name)

    monkeypatch.setattr(scoring, "stage", staged)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        scoring.import_activity_report(nights, taxa)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert nights.rdd.getNumPartitions() == 1 and tasks["placed_nights"] > 1
