"""Streaming ingest of travel batches.

A batch lands as a folder of any number of part files. When all of them are there,
:func:`announce_batch` adds a small marker that names the folder; the streams read markers, so
they see a batch whole and can remove its repeats with the rules of the batch build.

* :func:`start_travel_ingest` appends the decoded rows of each batch to the Immigration table.
  They are first written to a hidden staging folder. Once that write has finished, its files are
  moved into their year/month folders one by one. A batch that is replayed after a stop moves
  only the files that are left, and one that is announced twice adds nothing.
* :func:`start_port_flow_counts` keeps partial counts of arrivals and departures per day and
  port, each batch in its own folder (overwritten on replay); :func:`port_flows_from_counts`
  adds them up, so a late batch updates earlier days.
* :func:`start_closed_port_days` publishes each day's arrivals per port once, when no more records
  are expected for that day. It only keeps the days that are still open.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citylake.functions.dates import sas_days_to_date
from citylake.plans.flows import PORT_COLUMNS, flow_side_counts
from citylake.plans.schemas import IMMIGRATION
from citylake.plans.tables import build_immigration
from citylake.sources.files import data_files, exists, move_if_absent
from citylake.sources.lake import read_table
from citylake.sources.raw import CodeLists


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def announce_batch(spark: SparkSession, landing_dir: str, folder: str) -> None:
    """Tell the streams over ``landing_dir`` that all files of the batch in ``folder`` are there."""
    spark.createDataFrame([(folder,)], "value string").coalesce(1).write.mode("append").text(f"{landing_dir}/ready")


def _each_landed_batch(spark: SparkSession, landing_dir: str, schema: StructType, handle: Callable[[DataFrame, str], None]):
    """A stream writer that calls ``handle(rows, batch name)`` for every announced batch."""

    def each_trigger(markers: DataFrame, _: int) -> None:
        for marker in markers.distinct().orderBy("value").collect():
            folder = marker["value"].rstrip("/")
            handle(spark.read.schema(schema).parquet(folder), folder.rsplit("/", 1)[-1])

    markers = spark.readStream.option("maxFilesPerTrigger", 4).text(f"{landing_dir}/ready")
    return markers.writeStream.foreachBatch(each_trigger)


def publish_batch(spark: SparkSession, rows: DataFrame, table_root: str, batch: str) -> None:
    """Stage the ``rows`` of a batch and move the staged files into the table.

    Rows are gathered by year and month; a month that holds most of the batch is split over
    several tasks and files. Files only move once staging has finished, and a finished staging
    folder is never written again, so a replay goes on where a stop left off."""
    staging = f"{table_root}/_staging/{batch}"
    if not exists(spark, f"{staging}/_SUCCESS"):
        rows.hint("rebalance", "year", "month").write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).partitionBy("year", "month").parquet(staging)
    for src in data_files(spark, staging):
        folder, name = src.split(f"/_staging/{batch}/", 1)[1].rsplit("/", 1)
        move_if_absent(spark, src, f"{table_root}/{folder}/{batch}-{name}")


def start_travel_ingest(
    spark: SparkSession,
    landing_dir: str,
    travel_schema: StructType,
    codes: CodeLists,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start appending announced travel batches to the Immigration table at ``table_root``."""

    def publish(rows: DataFrame, batch: str) -> None:
        publish_batch(spark, build_immigration(rows, codes), table_root, batch)

    writer = _each_landed_batch(spark, landing_dir, travel_schema, publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    """The Immigration table written by the ingest stream."""
    return read_table(spark, table_root, IMMIGRATION)


def start_port_flow_counts(
    spark: SparkSession,
    landing_dir: str,
    travel_schema: StructType,
    codes: CodeLists,
    counts_root: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start counting arrivals and departures per day and port for each announced batch."""

    def count(rows: DataFrame, batch: str) -> None:
        flow_side_counts(build_immigration(rows, codes), []).write.mode("overwrite").parquet(f"{counts_root}/batch={batch}")

    writer = _each_landed_batch(spark, landing_dir, travel_schema, count).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def port_flows_from_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """Daily port flows from all per-batch partial counts so far."""
    parts = spark.read.parquet(counts_root).drop("batch")
    return (
        parts.groupBy("flow_date", *PORT_COLUMNS, "unpaired")
        .agg(F.sum("cntarr").alias("cntarr"), F.sum("cntdep").alias("cntdep"))
        .select(
            "flow_date",
            *PORT_COLUMNS,
            F.col("cntarr").cast("bigint"),
            F.col("cntdep").cast("bigint"),
        )
    )


def start_closed_port_days(
    spark: SparkSession,
    landing_dir: str,
    travel_schema: StructType,
    result_path: str,
    checkpoint: str,
    max_late_days: int = 45,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start publishing ``arrival_date, i94port, arrivals`` of closed days from travel files that land in
    ``landing_dir``.

    A day closes when a record arrives that is ``max_late_days`` younger. Records of closed days are cut
    off; :func:`port_flows_from_counts` has them. Repeats of a record count once. Records without
    an arrival date, or with one after the month of their batch, are left out: a wrong date in
    the future would close all days before it."""
    travel = spark.readStream.schema(travel_schema).parquet(landing_dir)
    arrival = sas_days_to_date("arrdate")
    batch_end = F.last_day(F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1)))
    records = travel.where(arrival <= batch_end).select("src_file", "cicid", "i94port", arrival.cast("timestamp").alias("arrived"))
    closed = (
        records.withWatermark("arrived", f"{max_late_days} days")
        .dropDuplicatesWithinWatermark(["src_file", "cicid"])
        .groupBy("arrived", "i94port")
        .agg(F.count(F.lit(1)).alias("arrivals"))
        .select(F.to_date("arrived").alias("arrival_date"), "i94port", "arrivals")
    )
    writer = closed.writeStream.outputMode("append").format("parquet").option("path", result_path).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()
