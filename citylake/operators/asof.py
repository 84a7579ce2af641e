"""As-of join: each row meets the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(left: DataFrame, right: DataFrame, keys: list[str], left_date: str, right_date: str, max_days: int) -> DataFrame:
    """``left`` with the columns of the latest row of ``right`` that has equal ``keys`` and a
    ``right_date`` on or before ``left_date``, at most ``max_days`` days back; null if there is none.

    ``right`` has one row per keys and date. Rows of ``left`` with a null key stay unmatched, and repeated
    ones all stay. Both sides go through one window in the order of their dates, so the
    cost is a sort, whatever the distance in days.
    """
    found = [c for c in right.columns if c not in keys]
    rows = left.select(*keys, F.col(left_date).alias("_at"), F.struct(*left.columns).alias("_left"), F.lit(None).cast(right.select(F.struct(*found)).schema[0].dataType).alias("_right"))
    known = right.dropna(subset=[*keys, right_date]).select(
        *keys, F.col(right_date).alias("_at"), F.lit(None).cast(rows.schema["_left"].dataType).alias("_left"), F.struct(*found).alias("_right")
    )
    # On the same day the rows of the right side come first.
    so_far = Window.partitionBy(*keys).orderBy("_at", F.col("_left").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.unionByName(known).withColumn("_right", F.last("_right", ignorenulls=True).over(so_far)).where("_left is not null")
    near = F.datediff("_at", F.col(f"_right.{right_date}")) <= max_days
    return joined.select("_left.*", *(F.when(near, F.col("_right")[c]).alias(c) for c in found))
