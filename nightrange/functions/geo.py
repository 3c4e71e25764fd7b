"""Coordinate conversions as native Spark column expressions.

Covers the positions the records use: WGS84 degrees, spherical (web) Mercator
metres, and the British National Grid (OSGB36 datum, transverse Mercator) with
its lettered grid references. The formulas follow Ordnance Survey's published
guide to coordinate systems in Great Britain; the datum change is the standard
seven-parameter Helmert transformation, good to a few metres.

Each formula is written once against a small math namespace. Closed-form
conversions (Mercator, grid letters) are native Spark expressions; the
iterative datum and projection conversions run as Arrow-batched numpy kernels.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spherical Mercator radius (metres).
MERCATOR_RADIUS = 6378137.0

# Ellipsoids (semi-major, semi-minor axis in metres).
WGS84_AXES = (6378137.000, 6356752.314245)
AIRY1830_AXES = (6377563.396, 6356256.909)

# National Grid projection: scale on central meridian, true origin (49N, 2W), false origin.
NG_SCALE = 0.9996012717
NG_LAT0, NG_LON0 = 49.0, -2.0
NG_E0, NG_N0 = 400000.0, -100000.0

# Helmert transformation WGS84 -> OSGB36: translations (m), scale (ppm), rotations (arc-seconds).
HELMERT_WGS84_TO_OSGB36 = dict(tx=-446.448, ty=125.157, tz=-542.060, s_ppm=20.4894,
                               rx_sec=-0.1502, ry_sec=-0.2470, rz_sec=-0.8421)

# Letters of the 500 km and 100 km grid squares (I is not used).
GRID_LETTERS = "ABCDEFGHJKLMNOPQRSTUVWXYZ"

# Extent of the National Grid in 100 km squares.
GRID_SQUARES_E, GRID_SQUARES_N = 7, 13


def _spark_math():
    def pmod(a, b):
        return F.pmod(a, F.lit(b))
    return SimpleNamespace(sin=F.sin, cos=F.cos, tan=F.tan, sqrt=F.sqrt, atan2=F.atan2,
                           atan=F.atan, log=F.log, exp=F.exp, radians=F.radians,
                           degrees=F.degrees, pmod=pmod)


def numpy_math():
    """The same namespace over numpy, for checking the formulas outside Spark."""
    import numpy as np
    return SimpleNamespace(sin=np.sin, cos=np.cos, tan=np.tan, sqrt=np.sqrt, atan2=np.arctan2,
                           atan=np.arctan, log=np.log, exp=np.exp, radians=np.radians,
                           degrees=np.degrees, pmod=np.mod)


class _Stager:
    """Materialises intermediate values as columns so later steps refer to them."""

    def __init__(self, df: DataFrame | None, prefix: str):
        self.df = df
        self.prefix = prefix
        self.names: list[str] = []

    def put(self, **values):
        if self.df is None:
            return [values[k] for k in values]
        out = []
        for key, value in values.items():
            name = f"{self.prefix}{len(self.names)}_{key}"
            self.df = self.df.withColumn(name, value)
            self.names.append(name)
            out.append(F.col(name))
        return out

    def finish(self) -> DataFrame:
        return self.df.drop(*self.names)


def _to_cartesian(m, phi, lam, axes):
    a, b = axes
    e2 = 1.0 - (b * b) / (a * a)
    sphi = m.sin(phi)
    nu = a / m.sqrt(1.0 - e2 * sphi * sphi)
    return nu * m.cos(phi) * m.cos(lam), nu * m.cos(phi) * m.sin(lam), (1.0 - e2) * nu * sphi


def _helmert(x, y, z, sign: float):
    p = HELMERT_WGS84_TO_OSGB36
    sec = math.pi / (180.0 * 3600.0)
    tx, ty, tz = sign * p["tx"], sign * p["ty"], sign * p["tz"]
    s = sign * p["s_ppm"] * 1e-6
    rx, ry, rz = sign * p["rx_sec"] * sec, sign * p["ry_sec"] * sec, sign * p["rz_sec"] * sec
    return (tx + (1.0 + s) * x - rz * y + ry * z,
            ty + rz * x + (1.0 + s) * y - rx * z,
            tz - ry * x + rx * y + (1.0 + s) * z)


def _from_cartesian(m, st: _Stager, x, y, z, axes, iterations: int = 4):
    a, b = axes
    e2 = 1.0 - (b * b) / (a * a)
    p, = st.put(p=m.sqrt(x * x + y * y))
    phi, = st.put(phi=m.atan2(z, p * (1.0 - e2)))
    for _ in range(iterations):
        sphi = m.sin(phi)
        nu = a / m.sqrt(1.0 - e2 * sphi * sphi)
        phi, = st.put(phi=m.atan2(z + e2 * nu * sphi, p))
    return phi, m.atan2(y, x)


def _meridian_arc(m, phi):
    a, b = AIRY1830_AXES
    n = (a - b) / (a + b)
    phi0 = math.radians(NG_LAT0)
    d, s = phi - phi0, phi + phi0
    return b * NG_SCALE * (
        (1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * d
        - (3 * n + 3 * n ** 2 + 21.0 / 8 * n ** 3) * m.sin(d) * m.cos(s)
        + (15.0 / 8 * n ** 2 + 15.0 / 8 * n ** 3) * m.sin(2 * d) * m.cos(2 * s)
        - 35.0 / 24 * n ** 3 * m.sin(3 * d) * m.cos(3 * s)
    )


def _radii(m, phi):
    a, b = AIRY1830_AXES
    e2 = 1.0 - (b * b) / (a * a)
    sphi = m.sin(phi)
    w = 1.0 - e2 * sphi * sphi
    nu = a * NG_SCALE / m.sqrt(w)
    rho = a * NG_SCALE * (1.0 - e2) / (w * m.sqrt(w))
    return nu, rho


def _tm_forward(m, st: _Stager, phi, lam):
    nu, rho = st.put(nu=_radii(m, phi)[0], rho=_radii(m, phi)[1])
    big_m, = st.put(m=_meridian_arc(m, phi))
    eta2 = nu / rho - 1.0
    s, c, t = m.sin(phi), m.cos(phi), m.tan(phi)
    t2 = t * t
    one = big_m + NG_N0
    two = nu / 2.0 * s * c
    three = nu / 24.0 * s * c ** 3 * (5.0 - t2 + 9.0 * eta2)
    three_a = nu / 720.0 * s * c ** 5 * (61.0 - 58.0 * t2 + t2 * t2)
    four = nu * c
    five = nu / 6.0 * c ** 3 * (nu / rho - t2)
    six = nu / 120.0 * c ** 5 * (5.0 - 18.0 * t2 + t2 * t2 + 14.0 * eta2 - 58.0 * t2 * eta2)
    dl = lam - math.radians(NG_LON0)
    north = one + two * dl ** 2 + three * dl ** 4 + three_a * dl ** 6
    east = NG_E0 + four * dl + five * dl ** 3 + six * dl ** 5
    return st.put(e=east, n=north)


def _tm_inverse(m, st: _Stager, east, north, iterations: int = 6):
    a, _ = AIRY1830_AXES
    phi0 = math.radians(NG_LAT0)
    phi, = st.put(phi=(north - NG_N0) / (a * NG_SCALE) + phi0)
    for _ in range(iterations):
        phi, = st.put(phi=phi + (north - NG_N0 - _meridian_arc(m, phi)) / (a * NG_SCALE))
    nu, rho = st.put(nu=_radii(m, phi)[0], rho=_radii(m, phi)[1])
    eta2 = nu / rho - 1.0
    t = m.tan(phi)
    t2 = t * t
    sec = 1.0 / m.cos(phi)
    seven = t / (2.0 * rho * nu)
    eight = t / (24.0 * rho * nu ** 3) * (5.0 + 3.0 * t2 + eta2 - 9.0 * t2 * eta2)
    nine = t / (720.0 * rho * nu ** 5) * (61.0 + 90.0 * t2 + 45.0 * t2 * t2)
    ten = sec / nu
    eleven = sec / (6.0 * nu ** 3) * (nu / rho + 2.0 * t2)
    twelve = sec / (120.0 * nu ** 5) * (5.0 + 28.0 * t2 + 24.0 * t2 * t2)
    twelve_a = sec / (5040.0 * nu ** 7) * (61.0 + 662.0 * t2 + 1320.0 * t2 * t2 + 720.0 * t2 ** 3)
    de = east - NG_E0
    lat = phi - seven * de ** 2 + eight * de ** 4 - nine * de ** 6
    lon = math.radians(NG_LON0) + ten * de - eleven * de ** 3 + twelve * de ** 5 - twelve_a * de ** 7
    return st.put(lat=lat, lon=lon)


def wgs84_to_bng(m, st: _Stager, lat_deg, lon_deg):
    """WGS84 degrees -> (easting, northing) metres, unrounded."""
    x, y, z = st.put(**dict(zip("xyz", _to_cartesian(m, m.radians(lat_deg), m.radians(lon_deg), WGS84_AXES))))
    x, y, z = st.put(**dict(zip("xyz", _helmert(x, y, z, 1.0))))
    phi, lam = _from_cartesian(m, st, x, y, z, AIRY1830_AXES)
    phi, lam = st.put(phi=phi, lam=lam)
    return _tm_forward(m, st, phi, lam)


def bng_to_wgs84(m, st: _Stager, east, north):
    """(easting, northing) metres -> WGS84 (lat, lon) degrees."""
    phi, lam = _tm_inverse(m, st, east, north)
    x, y, z = st.put(**dict(zip("xyz", _to_cartesian(m, phi, lam, AIRY1830_AXES))))
    x, y, z = st.put(**dict(zip("xyz", _helmert(x, y, z, -1.0))))
    phi, lam = _from_cartesian(m, st, x, y, z, WGS84_AXES)
    return st.put(lat=m.degrees(phi), lon=m.degrees(lam))


def mercator_xy(m, lat_deg, lon_deg):
    """WGS84 degrees -> spherical Mercator metres."""
    x = MERCATOR_RADIUS * m.radians(lon_deg)
    y = MERCATOR_RADIUS * m.log(m.tan(math.pi / 4.0 + m.radians(lat_deg) / 2.0))
    return x, y


# ---------------------------------------------------------------- DataFrame helpers

def _bng_kernel(lat, lon):
    import numpy as np
    import pandas as pd

    la = lat.to_numpy(dtype="float64", na_value=np.nan)
    lo = lon.to_numpy(dtype="float64", na_value=np.nan)
    with np.errstate(all="ignore"):
        e, n = wgs84_to_bng(numpy_math(), _Stager(None, ""), la, lo)
    return pd.DataFrame({"e": e, "n": n})


def _wgs_kernel(east, north):
    import numpy as np
    import pandas as pd

    ea = east.to_numpy(dtype="float64", na_value=np.nan)
    no = north.to_numpy(dtype="float64", na_value=np.nan)
    with np.errstate(all="ignore"):
        la, lo = bng_to_wgs84(numpy_math(), _Stager(None, ""), ea, no)
    return pd.DataFrame({"lat": la, "lon": lo})


_UDFS: dict = {}


def _udf(name: str):
    """Arrow-batched vectorised kernels for the iterative projections.

    The formulas iterate (latitude from Cartesian coordinates, latitude from
    the meridian arc); as Spark expressions every iteration repeats the
    previous one several times, and the optimizer inlines them into
    predicates and join keys. Evaluated with numpy on Arrow batches they stay
    linear, and their outputs are plain columns to the optimizer.
    """
    if name not in _UDFS:
        import sys

        from pyspark import cloudpickle
        from pyspark.sql.functions import pandas_udf

        # Ship the kernels with the task so executors need not have this package installed.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])

        if name == "bng":
            _UDFS[name] = pandas_udf(_bng_kernel, "e double, n double")
        else:
            _UDFS[name] = pandas_udf(_wgs_kernel, "lat double, lon double")
    return _UDFS[name]


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def with_bng_from_wgs84(df: DataFrame, lat: str, lon: str, east_out: str, north_out: str) -> DataFrame:
    """Add unrounded National Grid easting/northing (double) from WGS84 columns."""
    tmp = "_bng_out"
    out = df.withColumns({tmp: _udf("bng")(F.col(lat).cast("double"), F.col(lon).cast("double"))})
    return out.withColumns({east_out: _finite(F.col(f"{tmp}.e")), north_out: _finite(F.col(f"{tmp}.n"))}).drop(tmp)


def with_wgs84_from_bng(df: DataFrame, east: str, north: str, lat_out: str, lon_out: str) -> DataFrame:
    """Add WGS84 latitude/longitude (degrees) from National Grid columns."""
    tmp = "_wgs_out"
    out = df.withColumns({tmp: _udf("wgs")(F.col(east).cast("double"), F.col(north).cast("double"))})
    return out.withColumns({lat_out: _finite(F.col(f"{tmp}.lat")), lon_out: _finite(F.col(f"{tmp}.lon"))}).drop(tmp)


def mercator_columns(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Spherical Mercator (x, y); NULL outside lat (-90, 90) or lon [-180, 180]."""
    ok = (lat > -90.0) & (lat < 90.0) & lon.between(-180.0, 180.0)
    x, y = mercator_xy(_spark_math(), lat.cast("double"), lon.cast("double"))
    return F.when(ok, x), F.when(ok, y)


def valid_latlon(lat: Column, lon: Column) -> Column:
    """Latitude in [-90, 90] and longitude in [-180, 180]; NULL counts as invalid."""
    return F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False))


def _strip_decimal(value: Column) -> Column:
    text = F.abs(value).cast("decimal(24,8)").cast("string")
    return F.regexp_replace(text, r"\.?0+$", "")


def latlon_text(lat: Column, lon: Column) -> Column:
    """Short position text such as ``51.5N 0.125W`` (at most 8 decimals, zero is N/E)."""
    return F.concat(
        _strip_decimal(lat), F.when(lat >= 0, F.lit("N")).otherwise(F.lit("S")), F.lit(" "),
        _strip_decimal(lon), F.when(lon >= 0, F.lit("E")).otherwise(F.lit("W")),
    )


def grid_letters(east: Column, north: Column) -> Column:
    """The two letters of the 100 km National Grid square holding a point (NULL off grid)."""
    e100 = F.floor(east / 100000).cast("int")
    n100 = F.floor(north / 100000).cast("int")
    first = (F.lit(19) - n100) - F.pmod(F.lit(19) - n100, F.lit(5)) + F.floor((e100 + 10) / 5).cast("int")
    second = F.pmod((F.lit(19) - n100) * 5, F.lit(25)) + F.pmod(e100, F.lit(5))
    letters = F.lit(GRID_LETTERS)
    on_grid = on_national_grid(east, north)
    return F.when(on_grid, F.concat(letters.substr(first + 1, F.lit(1)), letters.substr(second + 1, F.lit(1))))


def on_national_grid(east: Column, north: Column) -> Column:
    return (east >= 0) & (east < GRID_SQUARES_E * 100000) & (north >= 0) & (north < GRID_SQUARES_N * 100000)


def grid_ref_1m(east: Column, north: Column) -> Column:
    """Letters plus 5+5 digits (1 m precision), e.g. ``SP0009733506``."""
    e = F.floor(east).cast("long")
    n = F.floor(north).cast("long")
    return F.concat(
        grid_letters(e, n),
        F.lpad(F.pmod(e, F.lit(100000)).cast("string"), 5, "0"),
        F.lpad(F.pmod(n, F.lit(100000)).cast("string"), 5, "0"),
    )


def grid_ref_10km(east: Column, north: Column) -> Column:
    """The 10 km square name, e.g. ``SU15``."""
    e = F.floor(east).cast("long")
    n = F.floor(north).cast("long")
    return F.concat(
        grid_letters(e, n),
        F.floor(F.pmod(e, F.lit(100000)) / 10000).cast("string"),
        F.floor(F.pmod(n, F.lit(100000)) / 10000).cast("string"),
    )


OSGB_PATTERN = r"^([A-HJ-Z])([A-HJ-Z])((?:[0-9]{2}){1,5})$"
LATLON_PATTERN = r"^([0-9]+(?:\.[0-9]+)?)([NS]) ([0-9]+(?:\.[0-9]+)?)([EW])$"


def with_osgb_parts(df: DataFrame, ref: str, prefix: str = "_os") -> DataFrame:
    """Parse a lettered grid reference into ``{prefix}_valid``, the square's
    south-west corner ``{prefix}_e0``/``{prefix}_n0`` and ``{prefix}_size`` (metres).

    Spaces are removed and case ignored. Each step is its own projection, so
    the optimizer does not copy the text extraction into every later use.
    """
    p = prefix
    c = lambda name: F.col(f"{p}_{name}")
    df = df.withColumns({f"{p}_text": F.upper(F.regexp_replace(F.col(ref), r"\s+", ""))})
    t = c("text")
    df = df.withColumns({
        f"{p}_shaped": F.coalesce(t.rlike(OSGB_PATTERN), F.lit(False)),
        f"{p}_l1": F.regexp_extract(t, OSGB_PATTERN, 1),
        f"{p}_l2": F.regexp_extract(t, OSGB_PATTERN, 2),
        f"{p}_digits": F.regexp_extract(t, OSGB_PATTERN, 3),
    })
    letters = F.lit(GRID_LETTERS)
    df = df.withColumns({
        f"{p}_i1": F.instr(letters, c("l1")) - 1,
        f"{p}_i2": F.instr(letters, c("l2")) - 1,
        f"{p}_k": (F.length(c("digits")) / 2).cast("int"),
    })
    i1, i2, k = c("i1"), c("i2"), c("k")
    df = df.withColumns({
        f"{p}_e100": F.pmod(i1 - 2, F.lit(5)) * 5 + F.pmod(i2, F.lit(5)),
        f"{p}_n100": (F.lit(19) - F.floor(i1 / 5).cast("int") * 5) - F.floor(i2 / 5).cast("int"),
    })
    e100, n100 = c("e100"), c("n100")
    in_grid = (e100 >= 0) & (e100 < GRID_SQUARES_E) & (n100 >= 0) & (n100 < GRID_SQUARES_N)
    df = df.withColumns({
        f"{p}_valid": c("shaped") & F.coalesce(in_grid, F.lit(False)),
        f"{p}_unit": F.pow(F.lit(10), F.lit(5) - k).cast("long"),
    })
    valid, unit, digits = c("valid"), c("unit"), c("digits")
    df = df.withColumns({
        f"{p}_size": F.when(valid, unit),
        f"{p}_e0": F.when(valid, e100.cast("long") * 100000 + digits.substr(F.lit(1), k).cast("long") * unit),
        f"{p}_n0": F.when(valid, n100.cast("long") * 100000 + digits.substr(k + 1, k).cast("long") * unit),
    })
    return df.drop(*[f"{p}_{x}" for x in ("text", "shaped", "l1", "l2", "digits", "i1", "i2", "k", "e100",
                                          "n100", "unit")])


def parse_latlon_text(ref: Column) -> dict[str, Column]:
    """Parse text such as ``51.48N 1.2W`` into signed degrees."""
    text = F.upper(F.trim(ref))
    valid = F.coalesce(text.rlike(LATLON_PATTERN), F.lit(False))
    lat = F.regexp_extract(text, LATLON_PATTERN, 1).cast("double")
    lon = F.regexp_extract(text, LATLON_PATTERN, 3).cast("double")
    lat = F.when(F.regexp_extract(text, LATLON_PATTERN, 2) == "S", -lat).otherwise(lat)
    lon = F.when(F.regexp_extract(text, LATLON_PATTERN, 4) == "W", -lon).otherwise(lon)
    return {"valid": valid, "lat": F.when(valid, lat), "lon": F.when(valid, lon)}
