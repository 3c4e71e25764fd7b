"""Counting, for each of many targets, the nights in a range of its own.

No target is paired with its nights. Nights are dealt into blocks of one region and part of the
year, and each target is sent to the few blocks that its range reaches. There, nights are halved
again and again by place, day or weather. A part that lies wholly inside a range is counted at once,
and one outside is passed over; only small parts on the edge of a range are compared night by night.
For that, each column has one bitmap for every place in its order, of the nights up to that place;
two of them give the nights between any two limits, and the bits that a range's bitmaps share are
its nights. These lie in the order of their values, so the bits before a place are the nights with a
smaller value: targets that ask for the same range are counted together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEASON_DAYS = 61
#: Nights of one region and season beyond this number are dealt to several tasks.
GROUP_ROWS = 1_000_000

OFF, MISSING = -(1 << 62), 1 << 62

#: What a night is compared by, and the limits of a target (a lower one above the upper one wraps around). Rows are
#: sorted in this order, so targets that follow each other ask for like weather.
NIGHT = ["wind", "temperature", "x", "y", "day", "make", "value"]
LIMITS = ["wind_from", "temperature_from", "x", "y", "radius", "day_from", "day_to", "temperature_to", "wind_to", "make"]
#: Columns of a night that have limits, with the places of the lower and upper one.
SPANS = [(NIGHT.index(night), LIMITS.index(low), LIMITS.index(high)) for night, low, high in (
    ("wind", "wind_from", "wind_to"), ("temperature", "temperature_from", "temperature_to"), ("day", "day_from", "day_to"), ("make", "make", "make"))]


def circular_days(day: Column, days: int = 30) -> tuple[Column, Column]:
    """First and last day of the year within ``days`` of ``day``; around New Year the first lies above the last."""
    late, early = day > 365 - days, day < days
    return F.when(early, day + 365 - days).otherwise(day - days), F.when(late, day - 365 + days).otherwise(day + days)


def _numbers(columns: list[str], missing: int) -> list[Column]:
    return [F.coalesce(F.col(c).cast("long"), F.lit(missing)) for c in columns]


def _counter(leaf: int = 1 << 10, pairs: int = 1 << 18, together: int = 1 << 18, rows: int = 1 << 5):
    """The function that counts in one partition: nights of a group come first, then its targets."""
    def first_ones(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers in order, and bitmaps of the nights with the first 0, 1, 2 ... of them."""
        order = np.argsort(numbers)
        bits = np.zeros((len(order) + 1, len(order) // 64 + 1), np.uint64)
        bits[np.arange(1, len(order) + 1), order >> 6] = np.uint64(1) << (order & 63).astype(np.uint64)
        return numbers[order], np.bitwise_or.accumulate(bits, axis=0, out=bits)

    def near(nights: np.ndarray, asks: np.ndarray) -> np.ndarray:
        """Bitmaps of the nights within each radius: where the squared distance less the squared radius, as a product of matrices, is below 0."""
        placed, round_ = (nights[2:4] != MISSING).all(0), asks[4] != OFF
        origin = asks[2:4, 0] * round_[0]
        x, y = np.where(placed, nights[2:4] - origin[:, None], 0).astype(float)
        places = np.stack([x, y, np.ones(len(x)), np.where(placed, x * x + y * y, 1e300)])
        x, y, radius = np.where(round_, asks[2:5] - np.r_[origin, 0][:, None], 0).astype(float)
        circles = np.stack([-2 * x, -2 * y, np.where(round_, x * x + y * y - radius * radius, -1), round_], axis=1)
        bits = np.zeros((len(circles), (len(placed) // 64 + 1) * 8), np.uint8)
        for at in range(0, len(circles), rows):
            bits[at:at + rows, :-(-len(placed) // 8)] = np.packbits(circles[at:at + rows] @ places < 0, axis=1, bitorder="little")
        return bits.view(np.uint64)

    def count(nights: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nights in each target's range, and those of them with a smaller value. Nights come in the order of their values."""
        starts = np.flatnonzero(np.r_[True, (targets[1:, :10] != targets[:-1, :10]).any(1), True])  # targets that differ in value alone share a range
        ranges, values = targets[starts[:-1], :10].T.copy(), targets[:, 10].copy()
        size, lower = np.zeros(len(starts) - 1, np.int64), np.zeros(len(targets), np.int64)
        squared = np.where(ranges[4] == OFF, np.inf, ranges[4].astype(float) ** 2)
        spans = [(night, ranges[low], np.where(ranges[low] == OFF, MISSING, ranges[high])) for night, low, high in SPANS if (ranges[low] != OFF).any()]
        # How wide ranges are in each column, and how many have limits there: nights are halved where that parts most ranges.
        weights = np.zeros(7)
        for night, first, last in [*spans, *((at, -ranges[4], ranges[4]) for at in (2, 3))]:
            on = first != (-OFF if night in (2, 3) else OFF)
            if on.any():
                weights[night] = on.mean() / (np.median(np.abs(last[on] - first[on])) + 1)

        def of(asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The targets with these ranges, and the place of each one's range among ``asks``."""
            each = starts[asks + 1] - starts[asks]
            ask = np.repeat(np.arange(len(asks)), each)
            return np.arange(len(ask)) + (starts[asks] - np.cumsum(each) + each)[ask], ask

        def compare(nights: np.ndarray, asks: np.ndarray, crossed: np.ndarray) -> None:
            """Count night by night; only circles that are ``crossed`` leave out any of these nights."""
            columns = {night: first_ones(nights[night]) for night, _, _ in spans}
            everyone = np.full(nights.shape[1] // 64 + 1, ~np.uint64(0))
            everyone[-1] = (1 << (nights.shape[1] & 63)) - 1
            for at in range(0, len(asks), leaf):
                some, edge = asks[at:at + leaf], crossed[at:at + leaf]
                shared = np.repeat(everyone[None], len(some), axis=0)
                if edge.any():
                    shared[edge] = near(nights, ranges[:, some[edge]])
                for night, first, last in spans:
                    (numbers, bits), low, high = columns[night], first[some], last[some]
                    if low.max() <= numbers[0] and numbers[-1] <= high.min():
                        continue
                    known = np.searchsorted(numbers, MISSING)
                    below, upto = np.searchsorted(numbers, low), np.searchsorted(numbers, high, "right")
                    # Nights between two limits are in one of the two bitmaps; around the end of the scale, in one or all three.
                    between = bits[below] ^ bits[upto]
                    if (around := low > high).any():
                        between ^= bits[np.where(around, known, 0)]
                    shared &= between
                upto = np.cumsum(np.bitwise_count(shared), axis=1, dtype=np.int64)
                size[some] += upto[:, -1]
                found, ask = of(some)
                place = np.searchsorted(nights[6], values[found])
                word, bit = place >> 6, (place & 63).astype(np.uint64)
                after = np.bitwise_count(shared[ask, word] >> bit)
                lower[found] += upto[ask, word] - after

        def divide(nights: np.ndarray, asks: np.ndarray, crossed: np.ndarray) -> None:
            """Halve the nights until few are left to compare, and count a part at once for all ranges that hold the whole of it."""
            low, high = nights.min(1), nights.max(1)
            spread = (high - low) * weights
            column = spread.argmax()
            if nights.shape[1] <= leaf or len(asks) * nights.shape[1] <= pairs or not spread[column]:
                for at in range(0, nights.shape[1], leaf):
                    compare(nights[:, at:at + leaf], asks, crossed)
                return
            numbers = nights[column]
            if high[column] == MISSING:
                half = numbers != MISSING
            else:
                middle = np.partition(numbers, len(numbers) // 2)[len(numbers) // 2]
                half = numbers < max(middle, low[column] + 1)
            for side in (half, ~half):
                reach(nights[:, side], asks, crossed)

        def reach(nights: np.ndarray, asks: np.ndarray, crossed: np.ndarray) -> None:
            """Count these nights for ranges that hold all of them, and divide them for those that hold some."""
            low, high = nights.min(1), nights.max(1)
            some, whole = np.ones(len(asks), bool), np.ones(len(asks), bool)
            for night, first, last in spans:
                first, last = first[asks], last[asks]
                over, under = low[night] >= first, high[night] <= last
                around = first > last
                some &= np.where(around, (high[night] >= first) | (low[night] <= last), (high[night] >= first) & (low[night] <= last))
                whole &= np.where(around, over & (high[night] < MISSING) | under, over & under)
            x, y = ranges[2:4, asks].astype(float)
            (left, bottom), (right, top) = low[2:4].astype(float), high[2:4].astype(float)
            nearest = np.maximum(np.maximum(left - x, x - right), 0) ** 2 + np.maximum(np.maximum(bottom - y, y - top), 0) ** 2
            farthest = np.maximum(x - left, right - x) ** 2 + np.maximum(y - bottom, top - y) ** 2
            # What rounding could decide is left to the comparison night by night.
            some &= nearest <= squared[asks] * (1 + 1e-9)
            crossed = crossed & (farthest >= squared[asks] * (1 - 1e-9))
            whole &= some & ~crossed
            if whole.any():
                size[asks[whole]] += nights.shape[1]
                found, _ = of(asks[whole])
                lower[found] += np.searchsorted(nights[6], values[found])
            if (some := some & ~whole).any():
                divide(nights, asks[some], crossed[some])

        if nights.shape[1]:
            divide(nights, np.arange(len(size)), np.ones(len(size), bool))
        return np.repeat(size, np.diff(starts)), lower

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts, nights, targets, ids = None, [], None, [], []

        def counted() -> pa.RecordBatch:
            found = count(nights, np.concatenate(targets))
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *map(pa.array, found)], ["id", "size", "lower"])

        for batch in batches:
            groups, asking = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "target"))
            new = np.flatnonzero((groups[1:] != groups[:-1]) | (asking[1:] != asking[:-1])) + 1
            for start, end in zip([0, *new], [*new, len(groups)]):
                numbers = batch.column("numbers").slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
                if targets and (groups[start] != group or sum(map(len, targets)) >= together):
                    yield counted()
                    targets, ids = [], []
                if groups[start] != group:
                    group, parts, nights = groups[start], [], None
                if not asking[start]:
                    parts.append(numbers[:, :7].T.copy())
                    continue
                if nights is None:
                    nights = np.concatenate(parts, axis=1) if parts else np.empty((7, 0), np.int64)
                    nights, parts = nights[:, np.argsort(nights[6])], []
                targets.append(numbers)
                ids.append(batch.column("id").slice(start, end - start))
        if targets:
            yield counted()

    return run


def range_counts(nights: DataFrame, targets: DataFrame, largest_radius: float, group_rows: int = GROUP_ROWS) -> DataFrame:
    """id, ``size`` (nights in the target's range) and ``lower`` (those of them with a smaller value) of each target.

    Both tables have ``key``, which must be equal (NULL matches nothing), and whole numbers:
    nights x, y, day, temperature, wind, make and value; targets id (unique), value, x, y,
    radius (the distance lies strictly below it), and make or the limits of day, temperature
    and wind, inclusive. NULL limits are off; otherwise a night without that column is out of
    range. A NULL value is above all others. Targets without nights in range may be missing.
    """
    tile = 2 * max(int(largest_radius), 1)
    region = F.struct(F.floor(F.col("x") / tile).alias("tx"), F.floor(F.col("y") / tile).alias("ty"))
    last = 365 // SEASON_DAYS

    def season(day: str) -> Column:
        return F.least(F.greatest(F.floor((F.col(day) - 1) / SEASON_DAYS), F.lit(0)), F.lit(last)).cast("int")

    dealt = nights.withColumns({"region": F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), region), "season": F.coalesce(season("day"), F.lit(0))})
    groups = dealt.filter("key is not null").groupBy("key", "region", "season").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("lots"))

    def group(lot: Column) -> Column:
        return F.xxhash64("key", F.col("region").isNull(), "region", "season", lot).alias("group")

    sizes = groups.select(F.col("key").alias("k"), F.col("region").alias("r"), F.col("season").alias("s"), "lots")
    lot = F.pmod(F.xxhash64("x", "y", "day", "value", "temperature"), F.col("lots")).cast("int")
    held = dealt.join(sizes, (F.col("key") == F.col("k")) & F.col("region").eqNullSafe(F.col("r")) & (F.col("season") == F.col("s")))
    held = held.select(group(lot), F.lit(False).alias("target"), F.lit(None).cast(targets.schema["id"].dataType).alias("id"), F.array(*_numbers(NIGHT, MISSING)).alias("numbers"))

    # The regions that a circle reaches; without a radius, all.
    corners = F.array(*[F.struct(F.floor((F.col("x") + i * F.col("radius")) / tile).alias("tx"), F.floor((F.col("y") + j * F.col("radius")) / tile).alias("ty"))
                        for i in (-1, 1) for j in (-1, 1)])
    wraps = F.col("day_from") > F.col("day_to")
    seasons = F.when(F.col("day_from").isNull(), F.sequence(F.lit(0), F.lit(last))).when(
        wraps, F.array_union(F.sequence(season("day_from"), F.lit(last)), F.sequence(F.lit(0), season("day_to")))
    ).otherwise(F.sequence(season("day_from"), season("day_to")))
    everywhere = F.struct(F.lit(MISSING).alias("tx"), F.lit(MISSING).alias("ty"))
    asks = targets.withColumn("reached", F.explode(F.when(F.col("radius").isNull(), F.array(everywhere)).otherwise(F.array_distinct(corners))))
    asks = asks.withColumn("during", F.explode(seasons))
    routes = groups.withColumn("reached", F.explode(F.array(F.col("region"), everywhere))).filter("reached is not null").withColumn(
        "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))
    routes = routes.select(group(F.col("lot")), F.col("key").alias("k"), F.col("reached").alias("r"), F.col("season").alias("s"))
    sent = asks.join(routes, (F.col("key") == F.col("k")) & (F.col("reached") == F.col("r")) & (F.col("during") == F.col("s")))
    sent = sent.select("group", F.lit(True).alias("target"), "id", F.array(*_numbers(LIMITS, OFF), *_numbers(["value"], MISSING)).alias("numbers"))

    id_type = targets.schema["id"].dataType.simpleString()
    together = held.unionByName(sent).repartition("group").sortWithinPartitions("group", "target", "numbers")
    counts = together.mapInArrow(_counter(), f"id {id_type}, size long, lower long")
    return counts.groupBy("id").agg(F.sum("size").alias("size"), F.sum("lower").alias("lower"))
