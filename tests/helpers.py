"""Small hand-built tables for unit tests (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

from pyspark.sql import types as T



def data_root() -> Path:
    """The folder that holds the stored tables in several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


NIGHT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("taxa_taxon_list_id", T.LongType()),
    T.StructField("external_key", T.StringType()), T.StructField("entered_sref", T.StringType()),
    T.StructField("entered_sref_system", T.StringType()), T.StructField("easting", T.IntegerType()),
    T.StructField("northing", T.IntegerType()),
    T.StructField("geom", T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])),
    T.StructField("sensitivity", T.IntegerType()), T.StructField("date_start", T.DateType()),
    T.StructField("day_of_year", T.IntegerType()), T.StructField("passes", T.LongType()),
    T.StructField("pass_definition_id", T.LongType()), T.StructField("detector_make_id", T.LongType()),
    T.StructField("detector_model", T.StringType()), T.StructField("detector_height_m", T.DecimalType(4, 2)),
    T.StructField("roost_within_25m", T.BooleanType()), T.StructField("activity_elevated_by_roost", T.BooleanType()),
    T.StructField("roost_species", T.StringType()), T.StructField("linear_feature_adjacent_id", T.LongType()),
    T.StructField("linear_feature_25m_id", T.LongType()), T.StructField("anthropogenic_feature_adjacent_id", T.LongType()),
    T.StructField("anthropogenic_feature_25m_id", T.LongType()), T.StructField("temperature_c", T.DecimalType(4, 2)),
    T.StructField("rainfall_id", T.LongType()), T.StructField("wind_speed_mph", T.IntegerType()),
    T.StructField("notes", T.StringType()), T.StructField("occurrence_id", T.LongType()),
    T.StructField("group_id", T.LongType()), T.StructField("created_on", T.TimestampNTZType()),
    T.StructField("created_by_id", T.LongType()), T.StructField("updated_on", T.TimestampNTZType()),
    T.StructField("updated_by_id", T.LongType()), T.StructField("import_guid", T.StringType()),
    T.StructField("autogenerated", T.BooleanType()), T.StructField("location_name", T.StringType()),
    T.StructField("method_of_classification", T.StringType()), T.StructField("analysis_software_used", T.StringType()),
    T.StructField("site_name", T.StringType()),
])

DEFAULT_NIGHT = dict(
    taxa_taxon_list_id=3, external_key=None, entered_sref="SU1234", entered_sref_system="OSGB", easting=412345,
    northing=156785, geom=None, sensitivity=1, date_start=dt.date(2024, 6, 1), day_of_year=153, passes=1,
    pass_definition_id=101, detector_make_id=201, detector_model="M1", detector_height_m=Decimal("1.50"),
    roost_within_25m=False, activity_elevated_by_roost=False, roost_species=None, linear_feature_adjacent_id=None,
    linear_feature_25m_id=None, anthropogenic_feature_adjacent_id=None, anthropogenic_feature_25m_id=None,
    temperature_c=Decimal("12.00"), rainfall_id=None, wind_speed_mph=3, notes=None, occurrence_id=None,
    group_id=None, created_on=dt.datetime(2024, 6, 2), created_by_id=1, updated_on=dt.datetime(2024, 6, 2),
    updated_by_id=1, import_guid="imp-a", autogenerated=False, location_name="D1",
    method_of_classification=None, analysis_software_used=None, site_name=None,
)


def nights(spark, rows):
    """Nights from dicts; unspecified columns take DEFAULT_NIGHT, ids count from 1."""
    full = []
    for i, r in enumerate(rows, start=1):
        d = dict(DEFAULT_NIGHT, id=i)
        d.update(r)
        full.append(tuple(d[f.name] for f in NIGHT_SCHEMA.fields))
    return spark.createDataFrame(full, NIGHT_SCHEMA)


def taxa(spark):
    """A two-level checklist: group 1 > genus 2 > species 3 and 4; 9 and 10 are synonyms of 3 and 2."""
    rows = [
        (1, 1, 1, None, True, "K1", "Nyctaloid", "Nyctaloid", None),
        (2, 1, 2, 1, True, "K2", "Nyctalus", "Nyctalus", None),
        (3, 1, 3, 2, True, "K3", "Nyctalus noctula", "Nyctalus noctula", "Noctule"),
        (4, 1, 4, 2, True, "K4", "Nyctalus leisleri", "Nyctalus leisleri", "Leisler's bat"),
        (5, 1, 5, None, True, "K5", "Pipistrellus", "Pipistrellus", None),
        (6, 1, 6, 5, True, "K6", "Pipistrellus pipistrellus", "Pipistrellus pipistrellus", "Common pipistrelle"),
        (9, 1, 3, None, False, "K3", "Noctule", "Nyctalus noctula", None),
        (10, 1, 2, None, False, "K2", "Nyctalus sp.", "Nyctalus", None),
    ]
    schema = ("id long, taxon_list_id long, taxon_meaning_id long, parent_id long, preferred boolean, "
              "external_key string, taxon string, preferred_taxon string, default_common_name string")
    return spark.createDataFrame(rows, schema)


def terms(spark):
    rows = [(101, "Registration 15s", "pass_definition", 1), (102, "Pass 1s gap", "pass_definition", 2),
            (201, "Batbox", "detector_make", 1), (202, "Ciel", "detector_make", 2),
            (301, "None", "linear_feature", 1), (302, "Hedgerow", "linear_feature", 2),
            (401, "None", "anthropogenic_feature", 1), (402, "Streetlight", "anthropogenic_feature", 2),
            (501, "Dry", "rainfall", 1), (502, "Drizzle", "rainfall", 2)]
    return spark.createDataFrame(rows, "id long, term string, vocabulary string, sort_order int")
