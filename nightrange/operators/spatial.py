"""Placing records: position text, map points, National Grid and map squares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightrange.functions.geo import (
    latlon_text,
    mercator_columns,
    parse_latlon_text,
    with_bng_from_wgs84,
    with_osgb_parts,
    with_wgs84_from_bng,
)
from nightrange.operators.common import broadcast_if_small

# Map square sizes in metres; squares are cells of the stored (Mercator) projection.
SQUARE_10KM = 10000


def add_latlon_sref(df: DataFrame) -> DataFrame:
    """``sref`` text such as ``51.5N 0.125W`` and ``sref_system`` 4326."""
    return df.withColumn("sref", latlon_text(F.col("lat"), F.col("lon"))).withColumn("sref_system", F.lit("4326"))


def add_geom(df: DataFrame) -> DataFrame:
    """Spherical Mercator ``x``, ``y`` from ``lat``/``lon`` (NULL when out of range)."""
    x, y = mercator_columns(F.col("lat"), F.col("lon"))
    return df.withColumn("x", x).withColumn("y", y)


def _reference_parts(df: DataFrame) -> DataFrame:
    """Add ``_ref_kind`` (osgb/latlon/NULL), the grid square centre and the lat/lon of the text."""
    df = df.withColumns({"_ref_sys": F.upper(F.trim(F.col("entered_sref_system")))})
    df = with_osgb_parts(df, "entered_sref", "_os")
    ll = parse_latlon_text(F.col("entered_sref"))
    df = df.withColumns({"_ll_valid": ll["valid"], "_ll_lat0": ll["lat"], "_ll_lon0": ll["lon"]})
    is_osgb = F.coalesce(F.col("_ref_sys") == "OSGB", F.lit(False))
    is_ll = F.coalesce(F.col("_ref_sys") == "4326", F.lit(False))
    df = df.withColumns(
        {"_ref_kind": F.when(is_osgb & F.col("_os_valid"), "osgb").when(is_ll & F.col("_ll_valid"), "latlon")})
    kind = F.col("_ref_kind")
    df = df.withColumns({
        "_sq_e": F.when(kind == "osgb", F.col("_os_e0") + F.col("_os_size") / 2.0),
        "_sq_n": F.when(kind == "osgb", F.col("_os_n0") + F.col("_os_size") / 2.0),
        "_ll_lat": F.when(kind == "latlon", F.col("_ll_lat0")),
        "_ll_lon": F.when(kind == "latlon", F.col("_ll_lon0")),
    })
    return df.drop("_ref_sys", "_os_valid", "_os_e0", "_os_n0", "_os_size", "_ll_valid", "_ll_lat0", "_ll_lon0")


def locate_records(nights: DataFrame) -> DataFrame:
    """Add ``status`` (located/rejected) and Mercator ``x``, ``y``.

    A stored ``geom`` wins. Otherwise a grid reference gives its square's
    centre and lat/lon text its position, both converted to Mercator via WGS84.
    """
    df = _reference_parts(nights)
    df = with_wgs84_from_bng(df, "_sq_e", "_sq_n", "_g_lat", "_g_lon")
    lat = F.when(F.col("_ref_kind") == "osgb", F.col("_g_lat")).when(F.col("_ref_kind") == "latlon", F.col("_ll_lat"))
    lon = F.when(F.col("_ref_kind") == "osgb", F.col("_g_lon")).when(F.col("_ref_kind") == "latlon", F.col("_ll_lon"))
    mx, my = mercator_columns(lat, lon)
    has_geom = F.col("geom").isNotNull() & F.col("geom.x").isNotNull() & F.col("geom.y").isNotNull()
    df = df.withColumns({"x": F.when(has_geom, F.col("geom.x")).otherwise(mx),
                         "y": F.when(has_geom, F.col("geom.y")).otherwise(my)})
    df = df.withColumns({"status": F.when(has_geom | F.col("x").isNotNull(), "located").otherwise("rejected")})
    return df.drop("_ref_kind", "_sq_e", "_sq_n", "_ll_lat", "_ll_lon", "_g_lat", "_g_lon")


def dealt_evenly(stored: DataFrame) -> DataFrame:
    """Rows of a stored table in even parts, to be placed by many tasks.

    Spark reads each row group of a file in one task. Reading references takes far longer than
    reading rows, so a table in a few large files would otherwise be placed by a few long tasks.
    """
    return stored.hint("rebalance")


def add_national_grid(nights: DataFrame) -> DataFrame:
    """Fill ``easting``/``northing`` unless both are stored.

    Grid references give their square's centre (halves to even); lat/lon text
    is projected to the National Grid and rounded to whole metres.
    """
    df = _reference_parts(nights)
    df = with_bng_from_wgs84(df, "_ll_lat", "_ll_lon", "_p_e", "_p_n")
    keep = F.col("easting").isNotNull() & F.col("northing").isNotNull()
    e = F.when(F.col("_ref_kind") == "osgb", F.bround(F.col("_sq_e"), 0)).when(
        F.col("_ref_kind") == "latlon", F.bround(F.col("_p_e"), 0))
    n = F.when(F.col("_ref_kind") == "osgb", F.bround(F.col("_sq_n"), 0)).when(
        F.col("_ref_kind") == "latlon", F.bround(F.col("_p_n"), 0))
    df = df.withColumns({"easting": F.when(keep, F.col("easting")).otherwise(e.cast("int")),
                         "northing": F.when(keep, F.col("northing")).otherwise(n.cast("int"))})
    return df.drop("_ref_kind", "_sq_e", "_sq_n", "_ll_lat", "_ll_lon", "_p_e", "_p_n")


def pass_positions_bng(passes: DataFrame) -> DataFrame:
    """Distinct pass positions with their National Grid coordinates.

    Detectors report from few places, so projecting distinct positions only
    keeps the trigonometry off the per-pass path.
    """
    pos = passes.select("lat", "lon").distinct()
    return with_bng_from_wgs84(pos, "lat", "lon", "bng_e", "bng_n")


def square_cell(x, y, size: int = SQUARE_10KM):
    """Rounded centre of the ``size`` cell holding a Mercator point."""
    cx = (F.floor(x / size) * size + size // 2).cast("long")
    cy = (F.floor(y / size) * size + size // 2).cast("long")
    return cx, cy


def _cell_number(size: int):
    """A number from 0 to 2^42 for each cell: its row and column, with the origin in the middle."""
    row, column = (F.floor(F.col(c) / size) + (1 << 20) for c in ("_sq_y", "_sq_x"))
    return row * (1 << 21) + column


def assign_map_squares(nights: DataFrame, squares: DataFrame, size: int = SQUARE_10KM):
    """Give each located night its map square id; return (nights, new squares).

    Known squares match on size and cell centre (a cell stored twice resolves
    to its lowest id) through a size-checked broadcast; a cell not yet known
    gets an id above all stored ones, counted from the cell's place, so both
    outputs come from one pass over the nights and no two cells share an id.
    """
    last = squares.agg(F.max("id")).first()[0] or 0
    located = locate_records(nights)
    cx, cy = square_cell(F.col("x"), F.col("y"), size)
    located = located.withColumns({"_sq_x": F.when(F.col("status") == "located", cx),
                                   "_sq_y": F.when(F.col("status") == "located", cy)})
    known = broadcast_if_small(squares.filter(F.col("size") == size).groupBy(
        F.col("x").alias("_kx"), F.col("y").alias("_ky")).agg(F.min("id").alias("_sq_id")))
    out = located.join(known, (located._sq_x == known._kx) & (located._sq_y == known._ky), "left")
    out = out.withColumn("_sq_new", F.col("_sq_id").isNull() & F.col("_sq_x").isNotNull()).withColumn(
        "map_sq_10km_id", F.coalesce(F.col("_sq_id"), _cell_number(size) + last + 1)
    ).drop("_kx", "_ky").withColumnRenamed("_sq_id", "_sq_stored")
    new_squares = out.filter(F.col("_sq_new")).select(
        F.col("map_sq_10km_id").alias("id"), F.col("_sq_x").alias("x"), F.col("_sq_y").alias("y"),
        F.lit(size).alias("size")).distinct()
    return out, new_squares
