"""Level shifts: stretches of a series that lie higher or lower than what came before.

A vote on single points misses them, as the rolling median soon follows a new level. Here a series is
cut into the stretches that its values lie closest to the medians of, where each further stretch has
a price, so that single outliers do not earn one. All cuts are searched, by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.partitioning import spread
from tidemark.operators.rolling import OrderStatistics, rolling_medians

LEAST_POINTS = 3
# In units of the mean step between neighbours: the price of a stretch, and the least shift reported.
PRICE, LEAST_SHIFT = 5.0, 4.0
# Series of at least this many values are freed of their weekly pattern, found by a median this wide.
WEEKLY_FROM, WEEK = 15, 7
# Totals that differ by less than this part are equal.
EQUAL = 1e-9
# Ends of stretches whose distances are computed at a time.
ENDS = 64


def without_weekdays(values: np.ndarray, days: np.ndarray) -> np.ndarray:
    """Values less the median distance of their weekday from the rolling median."""
    if len(values) < WEEKLY_FROM:
        return values
    away, weekday = values - rolling_medians(values, WEEK), days % WEEK
    usual = {d: np.median(away[weekday == d]) for d in np.unique(weekday)}
    return values - np.array([usual[d] for d in weekday])


def cheapest_cuts(x: np.ndarray, price: float) -> list[int]:
    """Where stretches begin (after the first) if distances from their medians, plus ``price`` each, are least.

    Of equal totals the one with fewer stretches wins, then the one with the earlier cut. A stretch is
    never closer to its median than its two parts are to theirs, so most starts are seen to be too
    dear for a block of ends from two sums, and only the others have their distances computed.
    """
    n = len(x)
    held, sums = OrderStatistics(x), np.append(0.0, np.cumsum(x))

    def away(start: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
        """Summed distances of stretches, none of them empty, from their medians."""
        start, end = np.broadcast_arrays(start, end)
        middle, below = held.smallest((end - start) // 2, start, end)
        return sums[end] - sums[start] - 2 * below - np.where((end - start) % 2, middle, 0)

    best, pieces, cuts = np.full(n + 1, np.inf), np.zeros(n + 1, int), [()] * (n + 1)
    best[0] = 0.0
    for low in range(LEAST_POINTS, n + 1, ENDS):
        ends = np.arange(low, min(low + ENDS, n + 1))
        possible = np.arange(ends[-1] - LEAST_POINTS + 1) <= ends[:, None] - LEAST_POINTS
        # Starts before the seam lie before all these ends, and their own totals are known.
        seam, early = low - 1, np.arange(low - LEAST_POINTS + 1)
        to_seam = best[early] + away(early, seam)
        likely = early[np.argmin(to_seam)]
        enough = best[likely] + away(likely, ends)
        enough += 10 * EQUAL * (1 + price + enough)
        possible[:, early] = to_seam + away(seam, ends)[:, None] <= enough[:, None]
        row, start = np.nonzero(possible)
        distances = away(start, ends[row])
        bounds = np.searchsorted(row, np.arange(len(ends) + 1))
        for j, a, b in zip(ends, bounds, bounds[1:]):
            total = best[start[a:b]] + distances[a:b] + price
            least = total.min()
            if not np.isfinite(least):
                continue
            equal = a + (total <= least + EQUAL * max(1.0, least)).nonzero()[0]
            at = min(equal, key=lambda p: (pieces[start[p]], (*cuts[start[p]], start[p]))) if len(equal) > 1 else equal[0]
            i = start[at]
            best[j], pieces[j], cuts[j] = total[at - a], pieces[i] + 1, (*cuts[i], int(i)) if i else ()
    return list(cuts[n])


def find_shifts(values: np.ndarray, days: np.ndarray) -> list[tuple[int, int, float]]:
    """First and last position of every stretch that lies apart from the one before, and by how much."""
    if len(values) < 2 * LEAST_POINTS:
        return []
    x = without_weekdays(values, days)
    step = np.abs(np.diff(x)).mean()
    if not step > 0:
        return []
    starts = [0, *cheapest_cuts((x - np.median(x)) / step, PRICE), len(x)]
    levels = [np.median(x[a:b]) for a, b in zip(starts, starts[1:])]
    shifts = zip(starts[1:], starts[2:], np.diff(levels))
    return [(a, b - 1, float(shift)) for a, b, shift in shifts if abs(shift) > LEAST_SHIFT * step]


def level_shifts(long: DataFrame, series: Sequence[str]) -> DataFrame:
    """Rows ``*series, start_date, end_date, points, shift`` for every shifted stretch.

    ``long`` has ``*series, date, value``; null values are left out. A shift is the difference of a
    stretch's median from that of the stretch before. One series is held in memory at a time, as a
    row of a number for each day.
    """
    series = list(series)
    placed = F.array_sort(F.collect_list(F.struct(F.unix_date("date").alias("day"), "value")))
    rows = spread(long.where(F.col("value").isNotNull()), series).groupBy(*series).agg(placed.alias("_points"))
    keys = [f for f in rows.schema.fields if f.name in series]
    found = [("start_date", T.DateType()), ("end_date", T.DateType()), ("points", T.IntegerType()), ("shift", T.DoubleType())]
    schema = T.StructType([*keys, *[T.StructField(name, kind) for name, kind in found]])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, shifts = [], []
            for i, points in enumerate(batch["_points"]):
                days, values = (points.values.field(c).to_numpy() for c in ("day", "value"))
                for first, last, shift in find_shifts(values, days):
                    at.append(i)
                    shifts.append((int(days[first]), int(days[last]), last - first + 1, shift))
            columns = list(zip(*shifts)) or [()] * len(found)
            types = [pa.int32(), pa.int32(), pa.int32(), pa.float64()]
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            made[:2] = [c.cast(pa.date32()) for c in made[:2]]
            yield pa.RecordBatch.from_arrays([*[batch[k.name].take(pa.array(at, pa.int64())) for k in keys], *made], schema.names)

    return rows.mapInArrow(find, schema)
