"""Jobs that write or change stored records neither lose nor repeat any."""

import datetime as dt

import pytest
from helpers import nights, terms
from pyspark.sql import functions as F

from nightrange import jobs
from nightrange.functions.parse import parse_date
from nightrange.operators import cohort, publish
from nightrange.operators.listings import list_imports
from nightrange.sources.tables import Tables, export_report, read_batches, read_report, save_table, write_once


def test_replayed_batch_counts_once(spark, tmp_path):
    rows = spark.range(10)
    # A stopped attempt leaves files but no commit.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/batch_id=0/attempt=old")
    assert read_batches(spark, str(tmp_path)) is None
    assert write_once(rows, f"{tmp_path}/batch_id=0") and not write_once(rows, f"{tmp_path}/batch_id=0")
    assert write_once(rows, f"{tmp_path}/batch_id=1")
    assert read_batches(spark, str(tmp_path)).groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 10), (1, 10)]


def test_unplaceable_nights_take_no_slot(spark):
    rows = [dict(sensitivity=2, easting=None, northing=None)] * 3 + [dict(sensitivity=1)] * 4
    result = publish.publish_nights(nights(spark, rows), terms(spark), limit=2)
    assert sorted(r["night_id"] for r in result["occurrences"].collect()) == [4, 5]
    assert sorted(r["id"] for r in result["rejects"].collect()) == [1, 2, 3]
    assert result["nights"].filter("occurrence_id is not null").count() == 2
    assert publish.publish_nights(nights(spark, rows), terms(spark))["occurrences"].count() == 4


def test_written_text_and_types_come_back(spark, tmp_path):
    text = spark.createDataFrame([(" 51.48N 1.2W ", " x"), (None, "a\nb")], "sref string, note string")
    export_report(text, f"{tmp_path}/report")
    assert sorted(map(str, read_report(spark, f"{tmp_path}/report").collect())) == sorted(map(str, text.collect()))
    table = nights(spark, [{}, dict(pass_definition_id=None)])
    back = save_table(table, f"{tmp_path}/nights")
    assert back.dtypes == table.dtypes and sorted(map(str, back.collect())) == sorted(map(str, table.collect()))


@pytest.mark.parametrize("text, date", [("2024-03-04", dt.date(2024, 3, 4)), ("2024-3-4", None), ("3/4/24", dt.date(2024, 4, 3))])
def test_upload_dates(spark, text, date):
    assert spark.range(1).select(parse_date(F.lit(text))).first()[0] == date


def test_empty_names_and_equal_nights(spark):
    users, people = spark.createDataFrame([(1, 1)], "id long, person_id long"), spark.createDataFrame([(1, "Ash", None)], "id long, surname string, first_name string")
    table = nights(spark, [dict(external_key="k", location_name="", detector_model=None), dict(external_key="k", location_name=None, detector_model="")])
    assert list_imports(table, users, people).first()["location_names"] == ""
    assert cohort.range_size(table).first()["size"] == 1 == cohort.approx_range_size(table).first()["size_estimate"]


def test_publish_job_covers_all_waiting_nights(spark, small_dir):
    waiting = publish.select_publishable(Tables(spark, small_dir).nights).filter(publish.has_public_place()).count()
    assert jobs.publish_nights(spark, small_dir).count() == waiting
