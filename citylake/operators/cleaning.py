"""Row filters and value clean-up used by the table builders and profiling queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def replace_sentinel(df: DataFrame, token: str, cols: list[str] | None = None) -> DataFrame:
    """Turn every string cell whose whole text equals ``token`` (such as ``\\N``) into NULL."""
    targets = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.select(
        *[
            F.when(F.col(c) == F.lit(token), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            if c in targets
            else F.col(c)
            for c in df.columns
        ]
    )


def any_present(cols: list[str]) -> Column:
    """At least one of ``cols`` is non-null."""
    return reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in cols])


def any_missing(cols: list[str]) -> Column:
    """At least one of ``cols`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_or_token(col: str, tokens: list[str]) -> Column:
    """The value is NULL or exactly one of ``tokens`` (for example '' or '-')."""
    return F.col(col).isNull() | F.col(col).isin(*tokens)


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, in any of ``cols`` (default all).

    Written as one negated disjunction rather than ``dropna``'s conjunction of per-column
    tests: with dozens of columns, per-column constraints multiply through the aliases of
    later projections and can exhaust the optimizer's memory when the plan is joined.
    """
    names = cols or df.columns
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    bad = [
        (F.col(c).isNull() | F.isnan(c)) if c in floating else F.col(c).isNull() for c in names
    ]
    return df.where(~reduce(lambda a, b: a | b, bad))


def count_kinds(df: DataFrame, col: str, tokens: list[str], out_col: str) -> DataFrame:
    """Count rows whose ``col`` is NULL or one of ``tokens``, one row per kind present."""
    return (
        df.where(null_or_token(col, tokens))
        .groupBy(F.col(col).alias(out_col))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
