"""tidemark: forecasting and anomaly detection for business-metric time series on Spark.

A metrics table is a DataFrame with a date column, optional entity key columns and numeric
metric columns. tidemark turns it into long series rows ``(*keys, metric, date, value)`` and
computes, for every series in parallel:

* a profile (mean, deviation, range, last value, seven-row change),
* a forecast (additive Holt-Winters, or a least-squares line for short series) with a band,
  recent and forecast means and a trend label,
* anomalies chosen by a 2-of-3 vote of a rolling z-score, Tukey fences and an isolation forest.

All operators take and return DataFrames; only the models and detectors of whole series (such as
Holt-Winters fitting and anomaly scoring) run in Python, on Arrow batches with a row for each series.
"""

__version__ = "0.1.0"
