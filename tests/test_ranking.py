"""Percent ranks, bands and probe ranks on hand-worked values."""

from pyspark.sql import functions as F

from nightrange.functions.bands import PROBE_BANDS, band_from_percent, ordinal


def test_probe_bands_and_ordinals(spark):
    df = spark.createDataFrame([(0,), (60,), (100,), (11,), (21,), (22,), (13,), (None,)], "p int")
    out = df.select(band_from_percent(F.col("p"), PROBE_BANDS).alias("b"), ordinal(F.col("p")).alias("o")).collect()
    assert [r["b"] for r in out[:3]] == ["low", "moderate/high", "high"]
    assert [r["o"] for r in out] == ["0th", "60th", "100th", "11th", "21st", "22nd", "13th", None]
