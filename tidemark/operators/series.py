"""From a wide metrics table to long series rows.

A wide table has entity keys, a date column and metric columns. A *series* is one
``(*keys, metric)`` group; its rows are ordered by date (and optional tie-break columns) and
numbered from 0 by position ``t``. Models see positions, never calendar days: a missing day does
not advance ``t``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.numeric import nan_to_null

METRIC = "metric"
VALUE = "value"
POS = "t"


def metric_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Numeric and boolean columns, in table order, other than ``exclude``.

    Strings, dates and timestamps are never metrics.
    """
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if f.name not in skip and isinstance(f.dataType, (T.NumericType, T.BooleanType))
    ]


def as_double(c: Column) -> Column:
    """A metric value as double: booleans 1.0/0.0, decimals and integers widened, NaN as null."""
    return nan_to_null(c.cast("double"))


def to_series(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str = "date",
    metrics: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Unpivot a wide table to ``(*keys, date, metric, value, *carry)``: one row per row and metric.

    Rows are kept when the value is null. ``metrics`` defaults to :func:`metric_columns`.
    """
    keys = list(keys)
    if metrics is None:
        metrics = metric_columns(df, [*keys, date_col, *carry])
    metrics = list(metrics)
    if not metrics:
        raise ValueError(f"no metric columns among {df.columns}")
    ids = [*keys, date_col, *carry]
    # explode (unlike unpivot's Expand) keeps the input's hash partitioning, so per-entity
    # partitioning done before the unpivot serves the per-series windows after it.
    pairs = F.array(
        *[F.struct(F.lit(m).alias(METRIC), as_double(F.col(m)).alias(VALUE)) for m in metrics]
    )
    long = df.select(*ids, F.explode(pairs).alias("_mv"))
    return long.select(
        *keys, F.col(date_col).alias("date"), F.col(f"_mv.{METRIC}"), F.col(f"_mv.{VALUE}"), *carry
    )


def select_metric(
    df: DataFrame, name: str, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """One named metric as ``(*keys, date, value)``; an unknown name raises with the columns.

    The name must equal a metric column exactly (case and spaces matter).
    """
    keys = list(keys)
    available = metric_columns(df, [*keys, date_col])
    if name not in available:
        raise ValueError(
            f"column {name!r} is not a metric column; the table has columns {df.columns}"
        )
    return df.select(*keys, F.col(date_col).alias("date"), as_double(F.col(name)).alias(VALUE))


def with_position(
    df: DataFrame, series: Sequence[str], order: Sequence[str] = ("date",), name: str = POS
) -> DataFrame:
    """Number each series' rows from 0 in ``order``: 0..n-1 without holes."""
    w = Window.partitionBy(*series).orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("int"))


def series_index(
    df: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Positions of an entity's dates: ``t`` counts its earlier dates (gaps do not count)."""
    keys = list(keys)
    return with_position(df.select(*keys, F.col(date_col).alias("date")), keys)
