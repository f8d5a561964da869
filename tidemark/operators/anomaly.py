"""The anomaly ensemble: rolling z-score, Tukey fences and isolation forest, two votes of three.

``detect_anomalies`` adds to every series row its residual from the rolling-median baseline, the
rolling z-score and the vote count. One aggregate makes a row of each series, whose values go through
all three detectors in one Arrow function; dates and other columns never leave the JVM. The whole
detector costs a single shuffle of the series rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.labels import iso_date
from tidemark.functions.numeric import anomaly_direction, rint_round, round_half_even
from tidemark.operators import rolling
from tidemark.operators.fences import outside_fences
from tidemark.operators.isoforest import isolation_flags_many
from tidemark.operators.partitioning import spread
from tidemark.operators.windows import check_window

N_TREES = 200
FOREST_SEED = 42


def check_contamination(contamination: float) -> None:
    if not 0 < contamination <= 0.5:
        raise ValueError(f"contamination must lie in (0, 0.5], got {contamination}")


def forest_votes(
    series: Sequence[tuple[np.ndarray, np.ndarray]],
    contamination: float = 0.03,
    n_trees: int = N_TREES,
    seed: int = FOREST_SEED,
) -> list[np.ndarray]:
    """Flags of each series' points by one isolation forest per series on ``(value, residual)``.

    Points without a value or residual are neither used nor flagged.
    """
    check_contamination(contamination)
    known = [np.flatnonzero(np.isfinite(value) & np.isfinite(residual)) for value, residual in series]
    votes = [np.zeros(len(value), dtype=bool) for value, _ in series]
    enough = [i for i, rows in enumerate(known) if len(rows) >= 2]
    inputs = [np.column_stack([column[known[i]] for column in series[i]]) for i in enough]
    for i, found in zip(enough, isolation_flags_many(inputs, contamination, n_trees, seed=seed)):
        votes[i][known[i]] = found
    return votes


def _scores(window: int, contamination: float) -> Callable:
    """An Arrow function from the values of each series, in order, to a score for each value."""

    @F.arrow_udf("array<struct<residual: double, z: double, flag_iqr: boolean, flag_iso: boolean>>")
    def score(values: pa.Array) -> pa.Array:
        flat = values.flatten().to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(values.value_lengths().to_numpy(zero_copy_only=False)))
        each = [flat[a:b] for a, b in zip(ends, ends[1:])]
        scored = [rolling.score(value, window) for value in each]
        votes = forest_votes([(value, residual) for value, (residual, _) in zip(each, scored)], contamination)
        whole = lambda parts, kind: np.concatenate([*parts, np.zeros(0, kind)])
        fields = {
            "residual": whole((residual for residual, _ in scored), float),
            "z": whole((z for _, z in scored), float),
            "flag_iqr": whole((outside_fences(residual) for residual, _ in scored), bool),
            "flag_iso": whole(votes, bool),
        }
        points = pa.StructArray.from_arrays([pa.array(c, from_pandas=True) for c in fields.values()], list(fields))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), points)

    return score


def detect_anomalies(
    long: DataFrame,
    series: Sequence[str],
    window: int = 14,
    z_thresh: float | Column = 3.0,
    contamination: float = 0.03,
    keep: Sequence[str] = (),
    partitioned: bool = False,
) -> DataFrame:
    """Score every series row: ``value, residual, z_score, votes, is_anomaly`` (plus raw flags).

    ``long`` has ``*series, date, value, t`` (``t`` the 0-based position). ``residual`` and
    ``z_score`` are rounded as ``rint(x * 100) / 100``; flags are decided on unrounded numbers.
    The raw columns ``residual_raw``, ``z``, ``flag_z``, ``flag_iqr`` and ``flag_iso`` are kept for
    callers that need them. Unless ``partitioned`` says the rows are already hash-partitioned on
    (a prefix of) the series key, they are spread on it first (see ``partitioning``).
    """
    check_window(window)
    check_contamination(contamination)
    series = list(series)
    if not partitioned:
        long = spread(long, series)
    # A threshold that is a column may differ from row to row, so it is kept with the row.
    limit = z_thresh if isinstance(z_thresh, Column) else F.lit(float(z_thresh))
    row = F.struct("t", "date", "value", limit.cast("double").alias("_limit"), *keep)
    rows = long.groupBy(*series).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    scored = rows.withColumn("_scores", _scores(window, contamination)(F.col("_rows.value")))
    points = scored.select(*series, F.explode(F.arrays_zip("_rows", "_scores")).alias("_p"))
    voted = points.select(*series, "_p._rows.*", "_p._scores.*").withColumn(
        "flag_z", F.coalesce(F.abs("z") > F.col("_limit"), F.lit(False))
    )
    votes = (
        F.col("flag_z").cast("int") + F.col("flag_iqr").cast("int") + F.col("flag_iso").cast("int")
    )
    return voted.select(
        *series,
        "date",
        "t",
        "value",
        rint_round("residual").alias("residual"),
        rint_round("z").alias("z_score"),
        votes.alias("votes"),
        (votes >= 2).alias("is_anomaly"),
        F.col("residual").alias("residual_raw"),
        "z",
        "flag_z",
        "flag_iqr",
        "flag_iso",
        *keep,
    )


SCORED_COLUMNS = ["value", "residual", "z_score", "votes", "is_anomaly"]


def flagged_anomalies(scored: DataFrame, series: Sequence[str]) -> DataFrame:
    """The anomalous points: date text, value (2 decimals), residual, z-score, votes, direction."""
    return scored.where(F.col("is_anomaly")).select(
        *series,
        iso_date(F.col("date")).alias("date"),
        round_half_even("value").alias("value"),
        "residual",
        "z_score",
        F.col("votes").alias("votes_out_of_3"),
        anomaly_direction(F.col("z_score")).alias("direction"),
    )


def anomaly_counts(scored: DataFrame, keys: Sequence[str], metric: str = "metric") -> DataFrame:
    """Points checked and anomalies found per series, per entity and overall (zeros included).

    One rollup over ``(*keys, metric)``; ``level`` names the grouping.
    """
    keys = list(keys)
    agg = scored.rollup(*keys, metric).agg(
        F.count(F.lit(1)).alias("points_checked"),
        F.count_if(F.col("is_anomaly")).alias("anomalies_found"),
        F.grouping_id().alias("_g"),
    )
    n_keys = len(keys)
    level = (
        F.when(F.col("_g") == 0, F.lit("series"))
        .when(F.col("_g") == 1, F.lit("unit"))
        .otherwise(F.lit("all"))
    )
    keep = agg.where((F.col("_g") == 0) | (F.col("_g") == 1) | (F.col("_g") == (2 ** (n_keys + 1) - 1)))
    return keep.select(
        level.alias("level"), *keys, metric, "points_checked", "anomalies_found"
    )


def anomalies_document(
    scored: DataFrame, series: Sequence[str], metric: str = "metric", with_residual: bool = True
) -> DataFrame:
    """Per series, the finding as one JSON document: counts and the flagged points in date order."""
    series = list(series)
    fields = [
        iso_date(F.col("date")).alias("date"),
        round_half_even("value").alias("value"),
    ]
    if with_residual:
        fields.append(F.col("residual").alias("residual"))
    fields += [F.col("z_score"), F.col("votes").alias("votes_out_of_3")]
    point = F.when(F.col("is_anomaly"), F.struct(F.col("date").alias("_d"), *fields))
    agg = scored.groupBy(*series).agg(
        F.count(F.lit(1)).alias("total_points_checked"),
        F.count_if(F.col("is_anomaly")).alias("anomalies_found"),
        F.array_sort(F.collect_list(point)).alias("_points"),
    )
    points = F.transform(F.col("_points"), lambda p: p.dropFields("_d"))
    doc = F.struct(
        F.col(metric).alias("column"),
        F.col("total_points_checked"),
        F.col("anomalies_found"),
        points.alias("anomalies"),
    )
    return agg.select(*series, F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
