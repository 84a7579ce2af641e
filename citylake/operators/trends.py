"""Window steps over per-key time series: running totals, change from the previous row
and trailing means.

All of them run after aggregation to one row per key and day, so a window partition
holds at most a few thousand rows even when one key dominates the raw data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, partition_by: list[str], order_by: str, value: str, out: str
) -> DataFrame:
    """Cumulative sum of ``value`` per partition in ``order_by`` order. The frame is a
    RANGE frame, so rows sharing an ``order_by`` value share one total."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.col(order_by))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(out, F.sum(value).over(w))


def change_from_previous(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column | str],
    value: str,
    prev_col: str,
    diff_col: str,
    rate_col: str,
) -> DataFrame:
    """Previous row's ``value`` (NULL on the first row), the difference to it (0 when
    either side is NULL) and the difference as a percentage of the previous value
    (0 when the previous value is NULL or 0)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    prev = F.lag(F.col(value)).over(w)
    diff = F.col(value) - F.col(prev_col)
    return (
        df.withColumn(prev_col, prev)
        .withColumn(diff_col, F.coalesce(diff, F.lit(0.0)))
        .withColumn(
            rate_col,
            F.coalesce(F.try_divide(F.col(diff_col), F.col(prev_col)) * F.lit(100.0), F.lit(0.0)),
        )
    )


def trailing_mean(
    df: DataFrame, partition_by: list[str], date_col: str, value: str, days: int, mean_col: str,
    count_col: str,
) -> DataFrame:
    """Mean and count of ``value`` over the ``days`` calendar days ending on each row's
    date (missing days are skipped, not counted as zero)."""
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(F.unix_date(F.col(date_col)))
        .rangeBetween(-(days - 1), 0)
    )
    return df.withColumn(mean_col, F.avg(value).over(w)).withColumn(
        count_col, F.count(value).over(w).cast("int")
    )
