"""Nights from passes, settling, and sums up the taxonomy on hand-worked rows."""

import datetime as dt

from pyspark.sql import functions as F

import helpers
from nightrange.operators import taxonomy


def _passes(spark, rows):
    schema = ("id long, date_start date, pass_time string, number_of_bats int, lat double, lon double, "
              "processed boolean, import_guid string, created_on timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _family(spark, genus_id=2):
    return helpers.nights(spark, [
        dict(taxa_taxon_list_id=3, external_key="K3", passes=10),
        dict(taxa_taxon_list_id=4, external_key="K4", passes=5),
        dict(taxa_taxon_list_id=genus_id, external_key="K2", passes=2),
        dict(taxa_taxon_list_id=3, external_key="K3", passes=7, import_guid="imp-b"),
        dict(taxa_taxon_list_id=4, external_key="K4", passes=1, easting=None, import_guid="imp-c"),
    ])


def test_parents_and_sums(spark):
    taxa = helpers.taxa(spark)
    nights = _family(spark)
    new = taxonomy.generate_parent_nights(nights, taxa)
    made = sorted((r["import_guid"], r["taxa_taxon_list_id"]) for r in new.collect())
    # imp-a has the genus already, so only the group; imp-b gets both; imp-c cannot match, so both.
    assert made == [("imp-a", 1), ("imp-b", 1), ("imp-b", 2), ("imp-c", 1), ("imp-c", 2)]
    full = nights.unionByName(taxonomy.complete_generated(new, nights, dt.datetime(2025, 1, 1)))
    sums = {(r["import_guid"], r["taxa_taxon_list_id"]): r["passes_summed"]
            for r in taxonomy.sum_taxon_passes(full, taxa).collect()}
    assert sums[("imp-a", 3)] == 10 and sums[("imp-a", 4)] == 5
    assert sums[("imp-a", 2)] == 17 and sums[("imp-a", 1)] == 17
    assert sums[("imp-b", 2)] == 7 and sums[("imp-b", 1)] == 7
    assert sums[("imp-c", 2)] == 0 and sums[("imp-c", 4)] == 1


def test_genus_entered_as_synonym_sums_the_same(spark):
    taxa = helpers.taxa(spark)
    sums = {r["taxa_taxon_list_id"]: r["passes_summed"]
            for r in taxonomy.sum_taxon_passes(_family(spark, genus_id=10), taxa).filter(
                F.col("import_guid") == "imp-a").collect()}
    assert sums[10] == 17


def test_second_append_adds_nothing(spark):
    taxa = helpers.taxa(spark)
    nights = _family(spark)
    first = taxonomy.complete_generated(taxonomy.generate_parent_nights(nights, taxa), nights)
    after = nights.unionByName(first)
    again = taxonomy.complete_generated(taxonomy.generate_parent_nights(after, taxa), after)
    assert first.count() == 5 and again.count() == 0


def test_family_key_is_short_and_tells_families_apart(spark):
    from nightrange.functions.keys import family_columns

    differing = [{}, dict(notes="n" * 500), dict(wind_speed_mph=4), dict(easting=156785, northing=412345), dict(import_guid="imp-b"),
                 dict(roost_species="M1", detector_model=None), dict(roost_species=None, detector_model=None)]
    keys = helpers.nights(spark, [*differing, dict(notes="")]).select("id", *family_columns())
    assert {kind for _, kind in keys.dtypes} == {"bigint"} and len(keys.columns) <= 3  # every shuffle of nights carries it
    found = [tuple(r)[1:] for r in keys.orderBy("id").collect()]
    assert len(set(found)) == len(differing) and found[0] == found[-1]
