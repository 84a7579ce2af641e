"""SQL access: name DataFrames as temporary views, run SQL over them, and make the date
validator callable from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citylake.functions.dates import DATE_TEXT_PATTERN


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame under its name (session-scoped temporary views) and run
    ``query`` over them. The plan is the same as the DataFrame API would build."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def register_date_validator(spark: SparkSession, name: str = "isdate") -> None:
    """Create the SQL function ``name(text) -> boolean``: true when the text is a real
    calendar date written yyyy-m-d. It is a SQL-bodied function, so it runs as a native
    expression (no Python worker) and can be used in SELECT and WHERE."""
    pattern = DATE_TEXT_PATTERN.replace("\\", "\\\\")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(date_text STRING)
        RETURNS BOOLEAN
        RETURN coalesce(
            CASE WHEN date_text RLIKE '{pattern}' THEN try_cast(date_text AS DATE) END IS NOT NULL,
            false)
        """
    )
