"""Drift between monthly travel batches, from small stored profiles.

A profile counts how often each compared column has each of its values in a batch. Its size depends
on the number of different codes, ages and stays, not on the number of records, so a new batch
is compared with all earlier ones without reading their records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.dates import sas_days_to_date

CODES = ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa", "gender", "airline")
BATCH = ("i94yr", "i94mon")


def batch_profile(travel: DataFrame) -> DataFrame:
    """``i94yr, i94mon, column_name, code, number, records``: how many records of each batch have a value.
    Codes are kept as text, ages and days of stay as numbers; NaN counts as null."""
    kinds = dict(travel.dtypes)
    known = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double")) if kinds[c] == "double" else F.col(c)
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    value = lambda name, code, number: F.struct(F.lit(name).alias("column_name"), code.cast("string").alias("code"), number.cast("double").alias("number"))
    stay = F.datediff(sas_days_to_date("depdate"), sas_days_to_date("arrdate"))
    values = [value(c, known(c), no_number) for c in CODES]
    values += [value("i94bir", no_text, known("i94bir")), value("stay", no_text, stay)]
    return travel.select(*BATCH, F.explode(F.array(*values)).alias("v")).groupBy(*BATCH, "v.column_name", "v.code", "v.number").agg(F.count(F.lit(1)).alias("records"))


def batch_drift(profiles: DataFrame) -> DataFrame:
    """Compare each batch but the first with all earlier ones, column by column.

    ``shift`` is half the summed difference of the codes' shares, and for numbers the largest
    difference between the cumulative shares.
    """
    order = profiles.select(*BATCH).distinct().withColumn("batch", F.row_number().over(Window.orderBy(*BATCH)))
    order = order.withColumn("last", F.max("batch").over(Window.partitionBy()))
    rows = profiles.join(F.broadcast(order), list(BATCH))
    # A value counts for its own batch, and as an earlier one for each that follows.
    later = F.explode(F.sequence("batch", "last"))
    by = ["at", "column_name"]
    counts = rows.select("batch", later.alias("at"), "column_name", "code", "number", "records").groupBy(*by, "code", "number").agg(
        F.sum(F.when(F.col("at") == F.col("batch"), F.col("records")).otherwise(0)).alias("now"),
        F.sum(F.when(F.col("at") > F.col("batch"), F.col("records")).otherwise(0)).alias("before"),
    )
    is_number = F.col("column_name").isin("i94bir", "stay")
    missing = F.col("code").isNull() & F.col("number").isNull()
    up_to = Window.partitionBy(*by).orderBy(F.asc_nulls_first("number")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    present = lambda c: F.when(~missing, F.col(c)).otherwise(0)
    share = lambda c: F.sum(present(c)).over(up_to) / F.nullif(F.sum(present(c)).over(whole), F.lit(0))
    counts = counts.withColumn("gap", F.when(is_number & ~missing, F.abs(share("now") - share("before"))))
    counts = counts.withColumn("moved", F.abs(F.col("now") / F.sum("now").over(whole) - F.col("before") / F.sum("before").over(whole)))
    part = lambda c: F.sum(F.when(missing, F.col(c)).otherwise(0)) / F.sum(c)
    drift = counts.where("at > 1").groupBy(*by).agg(
        F.sum("now").alias("records"), part("now").alias("null_share"), part("before").alias("null_share_before"),
        F.when(F.first(is_number), F.max("gap")).otherwise(F.sum("moved") / 2).alias("shift"),
    )
    return drift.join(F.broadcast(order.withColumnRenamed("batch", "at")), "at").select(*BATCH, "column_name", "records", "null_share", "null_share_before", "shift")
