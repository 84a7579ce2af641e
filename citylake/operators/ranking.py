"""Top-k per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_by: list[str], order_by: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered 1..k without
    gaps or shared ranks. ``order_by`` should end with a unique tie-breaker.

    A ``row_number() <= k`` filter lets Spark keep only the top rows of each group inside
    every map task before the shuffle, so even a huge group ships at most ``k`` rows per
    task.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order_by: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (add a tie-breaker for a stable answer).
    Planned as a per-task top-k followed by a final merge, never a full sort."""
    return df.orderBy(*order_by).limit(k)
