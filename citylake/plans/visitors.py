"""The table of current travel records, and how many visitors each city holds per day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.functions import sas_days_to_date
from citylake.operators.panel import effects_within
from citylake.plans.air import AQI_COLUMNS
from citylake.plans.tables import port_dimension
from citylake.session import broadcast_if_bounded
from citylake.sources.files import finished_folders

# Changes of the table of current records that readers merge before it is written anew.
MOST_CHANGES = 8
# What finding each record's latest batch and stay needs of the travel records.
STAY_COLUMNS = ["cicid", "i94yr", "i94mon", "i94port", "arrdate", "depdate", "src_file"]


def _latest(rows: DataFrame) -> DataFrame:
    """One row per ``cicid``: the whole row of the latest batch, and the ``files`` of all.

    Most ids occur once, so rows are compared after a single shuffle, without a pass before it."""
    same = Window.partitionBy("cicid").orderBy(*(F.desc(c) for c in ("i94yr", "i94mon", "src_file")))
    files = F.array_sort(F.array_distinct(F.flatten(F.collect_set("files").over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))))
    return rows.withColumns({"files": files, "place": F.row_number().over(same)}).where("place = 1").drop("place")


def merge_batches(stored: DataFrame | None, batches: DataFrame) -> DataFrame:
    """Merge the travel records of one or more ``batches`` into the ``stored`` table.

    The result has one row per ``cicid``: the whole row of the latest batch that holds it (by
    batch year, month and file name), and ``files``, the names of all batches that do. So
    batches can come in any order, and merging one again changes nothing."""
    rows = batches.withColumn("files", F.array("src_file"))
    return _latest(rows if stored is None else stored.unionByName(rows))


def _write_part(spark: SparkSession, rows: DataFrame, root: str, kind: str) -> None:
    rows.write.parquet(f"{root}/{len(finished_folders(spark, root)):08d}-{kind}-{uuid.uuid4().hex[:8]}")


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """The table at ``root``: its last whole version, merged with the changes written after it."""
    parts = finished_folders(spark, root)
    whole = max((i for i, part in enumerate(parts) if "-whole-" in part), default=0)
    rows = spark.read.parquet(*parts[whole:])
    return rows if len(parts) == whole + 1 else _latest(rows)


def store_merged(spark: SparkSession, batches: DataFrame, root: str, most_changes: int = MOST_CHANGES) -> DataFrame:
    """Merge ``batches`` into the table at ``root`` and return it.

    Only the batches' own records are written, as a change that readers merge with what was there. After
    ``most_changes`` changes the table is written as a whole once, which keeps reading cheap. Nothing is
    replaced, so readers keep what they have opened."""
    _write_part(spark, merge_batches(None, batches), root, "change")
    parts = finished_folders(spark, root)
    since = next((i for i, part in enumerate(reversed(parts)) if "-whole-" in part), len(parts))
    if since > most_changes:
        _write_part(spark, read_merged(spark, root), root, "whole")
    return read_merged(spark, root)


def current_records(merged: DataFrame) -> DataFrame:
    """The merged table with ``batches``, the number of batches that hold the record."""
    return merged.withColumn("batches", F.size("files").cast("bigint")).drop("files")


def city_visitor_stock(records: DataFrame, ports: DataFrame) -> DataFrame:
    """Visitors present per entry city on every day between the first and last arrival.

    A record counts as a visitor from its arrival until the day before its departure, and as
    ``undeparted`` from its arrival on if its departure is missing or before the arrival. It
    counts once in each city that its port code names, under a null city if there is none.
    Arrivals and departures become daily changes first; the running sums only see those."""
    cities = port_dimension(ports).select(F.col("value").alias("code"), "i94port_city").distinct()
    arrival, departure = sas_days_to_date("arrdate"), sas_days_to_date("depdate")
    stays = records.select("i94port", arrival.alias("arr"), departure.alias("dep")).where("arr is not null")
    stays = stays.groupBy("i94port", "arr", "dep").agg(F.count(F.lit(1)).alias("n"))
    stays = stays.join(cities, F.col("i94port") == F.col("code"), "left")
    open_end = F.col("dep").isNull() | (F.col("dep") < F.col("arr"))
    change = lambda day, visitors, undeparted: F.struct(day.alias("date_ref"), visitors.alias("v"), undeparted.alias("u"))
    none, n = F.lit(0).cast("bigint"), F.col("n")
    changes = F.when(open_end, F.array(change(F.col("arr"), none, n))).otherwise(
        F.array(change(F.col("arr"), n, none), change(F.col("dep"), -n, none))
    )
    daily = stays.select("i94port_city", F.explode(changes).alias("c")).select("i94port_city", "c.*")
    span = stays.agg(F.min("arr").alias("first"), F.max("arr").alias("last")).where("first is not null")
    days = (
        stays.select("i94port_city").distinct().join(span)
        .select("i94port_city", F.explode(F.sequence("first", "last")).alias("date_ref"), none.alias("v"), none.alias("u"), F.lit(True).alias("shown"))
    )
    running = Window.partitionBy("i94port_city").orderBy("date_ref").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.withColumn("shown", F.lit(False))
        .unionByName(days)
        .groupBy("i94port_city", "date_ref")
        .agg(F.sum("v").alias("v"), F.sum("u").alias("u"), F.max("shown").alias("shown"))
        .select(
            "i94port_city", "date_ref", F.sum("v").over(running).alias("visitors"), F.sum("u").over(running).alias("undeparted"), "shown"
        )
        .where("shown")
        .drop("shown")
    )


def traveler_air_exposure(records: DataFrame, ports: DataFrame, air: DataFrame) -> DataFrame:
    """Air quality that each traveler met in the entry city from the day of arrival to that of departure.

    ``air`` has a row per ``city`` and ``date_local``. Many travelers share a city and both dates, so the days are
    only read once for each such stay. Travelers without both dates, or who leave before they arrive, are
    left out; a stay without readings has null indices."""
    cities = port_dimension(ports).select(F.col("value").alias("i94port"), "i94port_city").where("i94port_city is not null").distinct()
    stays = records.select("cicid", "i94port", sas_days_to_date("arrdate").alias("arrdate_todate"), sas_days_to_date("depdate").alias("depdate_todate"))
    stays = stays.where("depdate_todate >= arrdate_todate").join(broadcast_if_bounded(cities), "i94port")
    key = ["i94port_city", "arrdate_todate", "depdate_todate"]
    air = air.where("city is not null and date_local is not null").select(F.col("city").alias("i94port_city"), F.col("date_local").alias("day"), *AQI_COLUMNS)
    read = air.groupBy("i94port_city").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    # Only days between a city's first and last reading can have values.
    days = stays.select(*key).distinct().join(broadcast_if_bounded(read), "i94port_city").where("arrdate_todate <= last and depdate_todate >= first")
    days = days.select(*key, F.explode(F.sequence(F.greatest("arrdate_todate", "first"), F.least("depdate_todate", "last"))).alias("day"))
    met = days.join(air, ["i94port_city", "day"]).groupBy(*key).agg(
        F.count(F.lit(1)).alias("days_read"), *(F.avg(c).alias(c) for c in AQI_COLUMNS), F.max("no2_aqi").alias("peak_no2_aqi")
    )
    return stays.join(met, key, "left").select(
        "cicid", *key, (F.datediff("depdate_todate", "arrdate_todate") + 1).alias("days"), F.coalesce("days_read", F.lit(0)).cast("int").alias("days_read"),
        *AQI_COLUMNS, "peak_no2_aqi",
    )


def visitors_and_air(stock: DataFrame, air: DataFrame) -> DataFrame:
    """``city, date_local, visitors`` and the air-quality indices of the days that have both."""
    present = stock.select(F.col("i94port_city").alias("city"), F.col("date_ref").alias("date_local"), "visitors")
    return present.join(air, ["city", "date_local"]).select("city", "date_local", "visitors", *AQI_COLUMNS)


def visitor_air_effect(panel: DataFrame) -> DataFrame:
    """How much each air-quality index changes per visitor present, from :func:`visitors_and_air`.

    Lasting differences between cities and days that are unusual everywhere don't count. One row per
    ``gas``; ``effect`` and ``standard_error`` are null if nothing else moves the number of visitors."""
    return effects_within(panel, "city", "date_local", "visitors", AQI_COLUMNS).select(
        F.regexp_replace("outcome", "_aqi$", "").alias("gas"), "effect", "standard_error", F.col("rows").alias("city_days"), F.col("units").alias("cities")
    )
