"""Incremental upkeep of the Immigration table when new travel batch files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions import sas_days_to_date
from citylake.plans.lake import read_lake_table, table_path
from citylake.plans.schemas import WRITE_SPREAD
from citylake.plans.tables import build_immigration
from citylake.sources.lake import write_table
from citylake.sources.raw import CodeLists


def touched_months(travel: DataFrame, new_files: list[str]) -> DataFrame:
    """Distinct arrival (year, month) of the rows in ``new_files``; NULL when a row has
    no arrival date. At most one row per calendar month."""
    arr = sas_days_to_date("arrdate")
    return (
        travel.where(F.col("src_file").isin(*new_files))
        .select(F.year(arr).alias("t_year"), F.month(arr).alias("t_month"))
        .distinct()
    )


def refresh_immigration_months(
    spark: SparkSession,
    travel: DataFrame,
    codes: CodeLists,
    new_files: list[str],
    lake_root: str,
) -> DataFrame:
    """Rebuild only the Immigration partitions that ``new_files`` touch.

    Every touched year/month partition is recomputed from all travel rows (of every
    file) that arrive in it, with the rules of the full build, and replaced with a
    dynamic partition overwrite; all other partitions stay as they are. Running it again
    with the same files writes the same partitions. Returns the whole table.
    """
    arr = sas_days_to_date("arrdate")
    months = touched_months(travel, new_files)
    rows = travel.withColumns({"__y": F.year(arr), "__m": F.month(arr)}).join(
        months,
        F.col("__y").eqNullSafe(F.col("t_year")) & F.col("__m").eqNullSafe(F.col("t_month")),
        "left_semi",
    )
    rebuilt = build_immigration(rows.drop("__y", "__m"), codes)
    write_table(
        rebuilt,
        table_path(lake_root, "Immigration"),
        ("year", "month"),
        mode="overwrite",
        overwrite_scope="dynamic",
        spread=WRITE_SPREAD["Immigration"],
    )
    return read_lake_table(spark, lake_root, "Immigration")
