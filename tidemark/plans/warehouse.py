"""Jobs over order, line-item and event fact tables: daily rollups fed to the series operators.

Facts are aggregated per key and day first (partial aggregation before the shuffle), then
unpivoted; series length is therefore bounded by the number of days, not by fact volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_half_even
from tidemark.operators import anomaly as anom
from tidemark.operators import forecast, profile, series, trend
from tidemark.operators.partitioning import spread
from tidemark.sources.tables import read_table

# Money is summed as decimals so that daily totals are exact to the cent.
MONEY = "decimal(20,2)"


def _money_sum(c: str):
    """Exact sum of the non-null amounts (0.0 when every amount is missing)."""
    return F.coalesce(F.sum(F.col(c).cast(MONEY)), F.lit(0).cast(MONEY)).cast("double")


def priority_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    orders = read_table(spark, base, "orders").where(F.col("o_orderdate").isNotNull())
    return (
        orders.withColumn("date", F.to_date("o_orderdate"))
        .groupBy("o_orderpriority", "date")
        .agg(_money_sum("o_totalprice").alias("value"))
    )


def priority_revenue_forecast(
    spark: SparkSession, base: str, horizon: int = 14, season: int = 7
) -> DataFrame:
    """Per order priority (null is its own group): the fitted line over the next days, with band,
    recent and forecast means, percent change and trend label, rounded to cents."""
    keys = ["o_orderpriority"]
    trend.check_horizon(horizon)
    pts = trend.present_points(priority_daily_revenue(spark, base), keys)
    fit = trend.linear_fit(pts, keys, extra=[trend.recent_mean(season).alias("recent_avg")])
    fc = trend.forecast_change(trend.linear_forecast_arrays(fit, horizon))
    steps = trend.explode_steps(
        fc.withColumnRenamed("lower", "lower_95").withColumnRenamed("upper", "upper_95"),
        [*keys, "recent_avg", "forecast_avg", "pct_change", "trend_direction"],
        ["forecast", "lower_95", "upper_95"],
    )
    rounded = ["forecast", "lower_95", "upper_95", "recent_avg", "forecast_avg", "pct_change"]
    return steps.select(
        *keys,
        "step",
        "date",
        *[round_half_even(c).alias(c) for c in rounded],
        "trend_direction",
    )


def supplier_daily_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Anomalous days of each supplier's daily shipped revenue (three-way vote)."""
    items = read_table(spark, base, "lineitem").where(
        F.col("l_shipdate").isNotNull() & F.col("l_suppkey").isNotNull()
    )
    daily = (
        items.withColumn("date", F.to_date("l_shipdate"))
        .groupBy("l_suppkey", "date")
        .agg(_money_sum("l_extendedprice").alias("value"))
    )
    keys = ["l_suppkey"]
    long = series.with_position(spread(daily, keys), keys)
    scored = anom.detect_anomalies(long, keys, partitioned=True)
    return anom.flagged_anomalies(scored, keys)


def event_type_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of daily event counts, value totals and distinct users per event type."""
    events = read_table(spark, base, "events").where(F.col("ts").isNotNull())
    daily = (
        events.withColumn("date", F.to_date("ts"))
        .groupBy("event_type", "date")
        .agg(
            F.count(F.lit(1)).cast("double").alias("events"),
            F.sum("value").alias("value_sum"),
            F.count_distinct("user_id").cast("double").alias("users"),
        )
    )
    keys = ["event_type"]
    long = series.to_series(daily, keys, "date", ["events", "value_sum", "users"])
    long = series.with_position(long, [*keys, "metric"])
    return profile.metric_summary(long, [*keys, "metric"])


def user_activity_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Per user, forecast of daily event counts (many short series)."""
    events = read_table(spark, base, "events").where(
        F.col("ts").isNotNull() & F.col("user_id").isNotNull()
    )
    daily = (
        events.withColumn("date", F.to_date("ts"))
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).cast("double").alias("value"))
    )
    return forecast.seasonal_forecast(daily, ["user_id"]).drop("last_date")


# Reference SQL (DuckDB, tables registered as views under their names) ------------------------

PRIORITY_REVENUE_FORECAST_SQL = """
WITH daily AS (
  SELECT o_orderpriority, CAST(o_orderdate AS DATE) AS date,
         CAST(coalesce(sum(CAST(o_totalprice AS DECIMAL(20, 2))), 0) AS DOUBLE) AS value
  FROM orders WHERE o_orderdate IS NOT NULL GROUP BY 1, 2
),
pts AS (
  SELECT *, max(date) OVER (PARTITION BY o_orderpriority) AS last_date FROM daily
),
present AS (
  SELECT *, row_number() OVER (PARTITION BY o_orderpriority ORDER BY date) - 1 AS p,
         count(*) OVER (PARTITION BY o_orderpriority) AS np
  FROM pts WHERE value IS NOT NULL
),
fit AS (
  SELECT o_orderpriority, count(*) AS n, coalesce(regr_slope(value, p), 0.0) AS slope,
         coalesce(regr_intercept(value, p), avg(value)) AS intercept, max(last_date) AS last_date,
         avg(CASE WHEN p >= np - 7 THEN value END) AS recent_avg
  FROM present GROUP BY 1
),
sig AS (
  SELECT f.*, sqrt(avg(power(x.value - (f.intercept + f.slope * x.p), 2))
                   - power(avg(x.value - (f.intercept + f.slope * x.p)), 2)) AS sigma
  FROM fit f JOIN present x ON f.o_orderpriority IS NOT DISTINCT FROM x.o_orderpriority
  GROUP BY ALL
),
steps AS (
  SELECT o_orderpriority, CAST(k AS INTEGER) AS step, CAST(last_date + CAST(k AS INTEGER) AS DATE) AS date,
         intercept + slope * (n - 1 + k) AS forecast, sigma, recent_avg,
         intercept + slope * (n - 1 + 7.5) AS forecast_avg
  FROM sig, range(1, 15) AS r(k)
),
chg AS (
  SELECT *, CASE WHEN recent_avg = 0 THEN 0.0
                 ELSE (forecast_avg - recent_avg) / recent_avg * 100 END AS pct_change
  FROM steps
)
SELECT o_orderpriority, step, date,
       printf('%.2f', forecast)::DOUBLE + 0.0 AS forecast,
       printf('%.2f', forecast - 1.96 * sigma)::DOUBLE + 0.0 AS lower_95,
       printf('%.2f', forecast + 1.96 * sigma)::DOUBLE + 0.0 AS upper_95,
       printf('%.2f', recent_avg)::DOUBLE + 0.0 AS recent_avg,
       printf('%.2f', forecast_avg)::DOUBLE + 0.0 AS forecast_avg,
       printf('%.2f', pct_change)::DOUBLE + 0.0 AS pct_change,
       CASE WHEN pct_change > 1 THEN 'up' WHEN pct_change < -1 THEN 'down' ELSE 'flat' END
         AS trend_direction
FROM chg"""

EVENT_TYPE_PROFILE_SQL = """
WITH daily AS (
  SELECT event_type, CAST(ts AS DATE) AS date, CAST(count(*) AS DOUBLE) AS events,
         sum(value) AS value_sum, CAST(count(DISTINCT user_id) AS DOUBLE) AS users
  FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
),
long AS (
  SELECT event_type, date, 'events' AS metric, events AS value FROM daily
  UNION ALL SELECT event_type, date, 'value_sum', CASE WHEN isnan(value_sum) THEN NULL ELSE value_sum END FROM daily
  UNION ALL SELECT event_type, date, 'users', users FROM daily
),
pos AS (
  SELECT *, row_number() OVER (PARTITION BY event_type, metric ORDER BY date) - 1 AS t,
         count(*) OVER (PARTITION BY event_type, metric) AS n
  FROM long
),
agg AS (
  SELECT event_type, metric, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
         max(value) AS max,
         max(CASE WHEN t = (CASE WHEN n >= 8 THEN n - 8 ELSE 0 END) THEN value END) AS base,
         max(CASE WHEN t = n - 1 THEN value END) AS last
  FROM pos GROUP BY 1, 2
),
fig AS (
  SELECT *, CASE WHEN base IS NULL OR last IS NULL THEN NULL WHEN base = 0 THEN 0.0
                 ELSE (last - base) / base * 100 END AS pct
  FROM agg
)
SELECT event_type, metric, printf('%.2f', mean)::DOUBLE + 0.0 AS mean,
       printf('%.2f', std)::DOUBLE + 0.0 AS std, printf('%.2f', min)::DOUBLE + 0.0 AS min,
       printf('%.2f', max)::DOUBLE + 0.0 AS max, printf('%.2f', last)::DOUBLE + 0.0 AS last_value,
       printf('%.2f', pct)::DOUBLE + 0.0 AS pct_change_7d
FROM fig"""
