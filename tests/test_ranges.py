"""Counts in ranges of their own equal comparing every target with every night (all numbers are made up)."""

import datetime
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from nightrange import jobs
from nightrange.functions.bands import TABLE_BANDS
from nightrange.operators.ranges import circular_days, range_counts
from nightrange.operators.spatial import add_national_grid
from nightrange.operators.taxonomy import sum_taxon_passes, with_taxon_key
from nightrange.sources.tables import Tables, stage

NIGHT = "key string, x int, y int, day int, temperature long, wind int, make long, value long"
TARGET = ("id long, key string, x int, y int, radius int, day_from int, day_to int, temperature_from long, temperature_to long, "
          "wind_from int, wind_to int, make long, value long")


def within(v, low, high):
    return low is None or (v is not None and (low <= v <= high if low <= high else v >= low or v <= high))


def counted(nights, t):
    found = [n for n in nights if n["key"] == t["key"] is not None
             and (t["radius"] is None or None not in (n["x"], n["y"]) and (n["x"] - t["x"]) ** 2 + (n["y"] - t["y"]) ** 2 < t["radius"] ** 2)
             and all(within(n[c], t[f"{c}_from"], t[f"{c}_to"]) for c in ("day", "temperature", "wind")) and within(n["make"], t["make"], t["make"])]
    lower = sum(n["value"] is not None and (t["value"] is None or n["value"] < t["value"]) for n in found)
    return len(found), lower


@pytest.mark.parametrize("group_rows", [40, 1_000_000])
def test_counts_equal_comparing_all(spark, group_rows):
    random.seed(6)

    def some(*choices):
        return random.choice([None, *choices])

    def spot():
        return random.choice([None, *range(0, 900, 7)])

    nights = [dict(key=some("a", "a", "b"), x=spot(), y=spot(), day=random.randint(1, 366), temperature=some(*range(9)), wind=some(*range(9)),
                   make=some(1, 2), value=some(*range(20))) for _ in range(700)]
    targets = []
    for i in range(300):
        x, y = random.randint(0, 900), random.randint(0, 900)
        day = random.choice([None, random.randint(1, 366)])
        low, wind = some(*range(7)), some(*range(7))
        targets.append(dict(id=i, key=some("a", "b"), x=x, y=y, radius=some(100, 60), day_from=day, day_to=day and (day + 40) % 366 + 1,
                            temperature_from=low, temperature_to=low and low + 2, wind_from=wind, wind_to=wind and wind + 2,
                            make=some(1), value=some(*range(20))))
    targets = [t | {"temperature_to": 2 if t["temperature_from"] == 0 else t["temperature_to"],
                    "wind_to": 2 if t["wind_from"] == 0 else t["wind_to"]} for t in targets]

    def table(rows, schema):
        return spark.createDataFrame([tuple(r.values()) for r in rows], schema)

    rows = range_counts(table(nights, NIGHT), table(targets, TARGET), 100, group_rows).collect()
    got = {r["id"]: (r["size"], r["lower"]) for r in rows}
    assert {t["id"]: got.get(t["id"], (0, 0)) for t in targets} == {t["id"]: counted(nights, t) for t in targets}


def test_days_around_new_year(spark):
    rows = spark.range(1, 367).select("id", *circular_days(F.col("id")))
    limits = {r[0]: (r[1], r[2]) for r in rows.collect()}
    assert limits[10] == (345, 40) and limits[350] == (320, 15) and limits[30] == (0, 60) and limits[335] == (305, 365)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_nights_in_context(spark, folder, request):
    folder = request.getfixturevalue(folder)
    t = Tables(spark, folder)
    nights = [r.asDict() for r in sum_taxon_passes(stage(add_national_grid(t.nights), "placed"), t.taxa).collect()]

    def near(a, b):
        d = a["day_of_year"]
        day = b["day_of_year"]
        season = day <= d + 30 or day >= d + 335 if d < 30 else day >= d - 30 or day <= d - 335 if d > 335 else abs(d - day) <= 30
        place = None in (a["easting"], a["northing"]) or None not in (b["easting"], b["northing"]) and (
            (a["easting"] - b["easting"]) ** 2 + (a["northing"] - b["northing"]) ** 2 < 100_000 ** 2)
        weather = all(a[c] is None or b[c] is not None and abs(a[c] - b[c]) <= 2 for c in ("temperature_c", "wind_speed_mph"))
        return season and place and weather

    expected = {}
    uploaded = [n for n in nights if not n["autogenerated"]]
    for a in uploaded[::1 + len(uploaded) // 400]:  # comparing all with all takes long
        cohort = [b["passes_summed"] for b in nights if near(a, b)]
        lower = sum(v < a["passes_summed"] for v in cohort)
        share = Fraction(lower, max(len(cohort) - 1, 1))
        expected[a["id"]] = (len(cohort), float(share), round(100 * share), TABLE_BANDS[min(int(5 * share), 4)])
    rows = jobs.score_nights_in_context(spark, folder).collect()
    assert len(rows) == len(uploaded)
    got = {r["id"]: (r["cohort_size"], r["fraction"], r["percentile"], r["band"]) for r in rows}
    assert {i: got[i] for i in expected} == expected


def test_reference_coverage(spark, small_dir):
    t = Tables(spark, small_dir)
    nights = [r.asDict() for r in stage(with_taxon_key(add_national_grid(t.nights), t.taxa), "placed").collect()]
    rows = jobs.map_reference_coverage(spark, small_dir).collect()
    squares = {(n["easting"] // 10_000 * 10_000 + 5000, n["northing"] // 10_000 * 10_000 + 5000, n["taxon_key"], n["pass_definition_id"])
               for n in nights if not n["autogenerated"] and None not in (n["easting"], n["northing"], n["taxon_key"])}
    assert len(rows) == 12 * len(squares) and {(r["x"], r["y"], r["taxon_key"], r["pass_definition_id"]) for r in rows} == squares
    for r in rows[::20]:
        d = datetime.date(2023, r["month"], 15).timetuple().tm_yday
        low, high = ((d + 335) if d < 30 else d - 30), ((d - 335) if d > 335 else d + 30)
        count = sum(n["taxon_key"] == r["taxon_key"] and n["pass_definition_id"] == r["pass_definition_id"] and n["easting"] is not None
                    and (n["easting"] - r["x"]) ** 2 + (n["northing"] - r["y"]) ** 2 < 100_000 ** 2 and within(n["day_of_year"], low, high)
                    for n in nights)
        assert (r["records"], r["status"]) == (count, "empty" if not count else "small" if count < 1000 else "ok")


def test_counting_takes_little_memory():
    import tracemalloc

    import numpy as np
    import pyarrow as pa

    from nightrange.operators.ranges import _counter

    def batch(target, size, width):
        rows = np.random.default_rng(3).integers(0, 1000, (size, width))
        numbers = pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * width, pa.array(rows.ravel()))
        return pa.RecordBatch.from_arrays([pa.array([0] * size), pa.array([target] * size), pa.array(range(size)), numbers],
                                          ["group", "target", "id", "numbers"])

    batches = [batch(False, 20_000, 7), batch(True, 2000, 11)]  # no two nights or targets share a place
    tracemalloc.start()
    assert sum(len(found) for found in _counter()(iter(batches))) == 2000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000


def test_only_nights_in_like_weather_are_compared(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from nightrange.operators.ranges import LIMITS, MISSING, NIGHT, OFF, _counter

    compared, pack = [], np.packbits
    monkeypatch.setattr(np, "packbits", lambda bits, **how: compared.append(bits.size) or pack(bits, **how))
    rng = np.random.default_rng(4)
    size = 8000
    night = {c: rng.integers(0, high, size) for c, high in (("x", 1000), ("y", 1000), ("day", 60), ("temperature", 30), ("wind", 30), ("value", 9))}
    night["make"] = np.full(size, MISSING)
    target = night | {"radius": np.full(size, 100), "make": np.full(size, OFF)}
    target |= {f"{c}_{end}": night[c] + by for c in ("day", "temperature", "wind") for end, by in (("from", -2), ("to", 2))}

    def batch(is_target, table, columns):
        rows = np.stack([table[c] for c in columns], axis=1)
        rows = rows[np.lexsort(rows.T[::-1])]
        numbers = pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * len(columns), pa.array(rows.ravel()))
        return pa.RecordBatch.from_arrays([pa.array([0] * size), pa.array([is_target] * size), pa.array(range(size)), numbers],
                                          ["group", "target", "id", "numbers"])

    found = list(_counter()(iter([batch(False, night, NIGHT), batch(True, target, [*LIMITS, "value"])])))
    assert sum(len(f) for f in found) == size and min(found[0].column("size").to_pylist()) > 0  # each is in its own range
    assert sum(compared) < size * size / 3

    # All ask for one range, so each night is compared once.
    compared.clear()
    target |= {c: np.full(size, OFF) for c in LIMITS} | {"x": np.full(size, 500), "y": np.full(size, 500), "radius": np.full(size, 5000)}
    found = list(_counter()(iter([batch(False, night, NIGHT), batch(True, target, [*LIMITS, "value"])])))
    assert set(found[0].column("size").to_pylist()) == {size} and sum(compared) == size


def test_few_nights_are_compared_one_by_one(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from nightrange.operators.ranges import LIMITS, MISSING, NIGHT, OFF, _counter

    compared, pack = [], np.packbits
    monkeypatch.setattr(np, "packbits", lambda bits, **how: compared.append(bits.size) or pack(bits, **how))
    rng = np.random.default_rng(5)

    def batch(is_target, table, columns, size):
        rows = np.stack([np.broadcast_to(table[c], size) for c in columns], axis=1)
        rows = rows[np.lexsort(rows.T[::-1])]
        numbers = pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * len(columns), pa.array(rows.ravel()))
        return rows, pa.RecordBatch.from_arrays([pa.array([0] * size), pa.array([is_target] * size), pa.array(range(size)), numbers],
                                                ["group", "target", "id", "numbers"])

    size, asked = 100_000, 500  # made-up nights all over a square, and circles that hold a third of it
    night = {c: rng.integers(0, 1000, size) for c in ("x", "y", "value")} | {"day": 1, "temperature": MISSING, "wind": MISSING, "make": MISSING}
    target = dict.fromkeys(LIMITS, OFF) | {c: rng.integers(0, 1000, asked) for c in ("x", "y", "value")} | {"radius": 330}
    nights, held = batch(False, night, NIGHT, size)
    targets, asks = batch(True, target, [*LIMITS, "value"], asked)
    found = next(_counter()(iter([held, asks])))
    for i in range(0, asked, 50):
        inside = (nights[:, 2] - targets[i, 2]) ** 2 + (nights[:, 3] - targets[i, 3]) ** 2 < 330 ** 2
        assert found.column("size")[i].as_py() == inside.sum()
        assert found.column("lower")[i].as_py() == (inside & (nights[:, 6] < targets[i, 10])).sum()
    assert sum(compared) < size * asked / 5
