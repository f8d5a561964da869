"""What to look at after new loads: anomalies that came or went, and evidence for their causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import anomaly_direction
from tidemark.operators import anomaly as anom
from tidemark.operators import series
from tidemark.operators.partitioning import spread
from tidemark.plans.units import SERIES, unit_metrics, unit_scores
from tidemark.sources.kpis import KPI_KEYS, KPI_VERSION, read_unit_kpis
from tidemark.sources.sinks import write_outputs

# When the previous run took place, unless told.
PREVIOUS_RUN = "2025-12-01 00:00:00"


def changed_snapshots(kpis: DataFrame, previous: str, new: str | None = None) -> DataFrame:
    """The figures of changed units as known at two times: ``unit_id, snapshot, date`` and the metrics.

    Snapshot 1 holds what was loaded by ``previous``, snapshot 2 what was loaded by ``new`` (all, by
    default). Units without loads in between are left out. Both come from one merge of the feed.
    """
    instant = lambda text: F.lit(text).cast(kpis.schema[KPI_VERSION].dataType)
    loaded = F.col(KPI_VERSION)
    rows = spread(kpis if new is None else kpis.where(loaded <= instant(new)), ["unit_id"])
    figures = F.struct(*unit_metrics(kpis))
    earlier = F.when(loaded <= instant(previous), loaded)
    days = rows.groupBy(*KPI_KEYS).agg(
        F.max_by(figures, earlier).alias("_1"), F.max_by(figures, loaded).alias("_2"), F.max(loaded).alias("_loaded")
    )
    last = F.max("_loaded").over(Window.partitionBy("unit_id"))
    known = lambda n: F.struct(F.lit(n).alias("snapshot"), F.col(f"_{n}").alias("figures"))
    both = days.withColumn("_last", last).where(F.col("_last") > instant(previous)).select(
        *KPI_KEYS, F.explode(F.array(known(1), known(2))).alias("_s")
    )
    return both.where("_s.figures is not null").select("unit_id", "_s.snapshot", "date", "_s.figures.*")


def anomaly_alerts(
    spark: SparkSession, base: str, previous: str = PREVIOUS_RUN, new: str | None = None
) -> DataFrame:
    """Points that are anomalous now but were not at the previous run (new), or the reverse (withdrawn).

    ``previous`` and ``new`` are the times of the two runs; figures loaded later do not count.
    """
    figures = changed_snapshots(read_unit_kpis(spark, base), previous, new)
    keys = ["unit_id", "snapshot", "metric"]
    long = series.with_position(series.to_series(figures, keys[:2]), keys)
    scored = anom.detect_anomalies(long, keys, partitioned=True)
    at = lambda snapshot, c: F.max(F.when(F.col("snapshot") == snapshot, F.col(c)))
    compared = scored.groupBy(*SERIES, "date").agg(
        F.coalesce(at(1, "is_anomaly"), F.lit(False)).alias("_was"), F.coalesce(at(2, "is_anomaly"), F.lit(False)).alias("_is"),
        at(1, "value").alias("previous_value"), at(2, "value").alias("value"),
    )
    status = F.when(F.col("_is"), "new").otherwise("withdrawn").alias("status")
    return compared.where("_was != _is").select(*SERIES, "date", status, "previous_value", "value")


def anomaly_context(spark: SparkSession, base: str) -> DataFrame:
    """For every anomaly, the unit's other metrics flagged that day, and how many units saw the same.

    Scores are written once. Anomalies of a day meet by unit, and units are counted by metric and
    day before they are joined, so no two sets of points are joined with each other.
    """
    direction = F.when(F.col("is_anomaly"), anomaly_direction(F.col("z_score"))).alias("direction")
    points = unit_scores(spark, base).select(*SERIES, "date", F.col("value").isNotNull().alias("reported"), direction)
    points = write_outputs(spark, "anomaly_context", {"points": points})["points"]
    seen = points.groupBy("metric", "date").agg(
        F.count_if("reported").alias("units_reporting"),
        *[F.count_if(F.col("direction") == d).alias(d) for d in ("spike", "drop")],
    )
    flagged = points.where("direction is not null").groupBy("unit_id", "date").agg(
        F.array_sort(F.collect_list(F.struct("metric", "direction"))).alias("_all")
    )
    each = flagged.select("unit_id", "date", "_all", F.explode("_all").alias("_own")).select("*", "_own.*")
    return each.join(seen, ["metric", "date"]).select(
        *SERIES, "date", "direction",
        F.filter("_all", lambda other: other["metric"] != F.col("metric")).alias("other_metrics"),
        F.when(F.col("direction") == "spike", F.col("spike")).otherwise(F.col("drop")).alias("units_alike"),
        "units_reporting",
    )
