"""Streaming daily air quality per city.

Readings arrive in any order, including days long past. The cleaning rules of the
Pollution table are applied to each row as it arrives (the source row number is unique,
so no two rows are repeats of each other), and a stateful streaming aggregation keeps
the sum and count of each index per city and day in the checkpointed state store. Each
trigger writes the small result table in full to a folder of its own: readers keep what
they have opened, and a replayed trigger is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citylake.plans.air import AQI_COLUMNS
from citylake.plans.tables import pollution_rows
from citylake.sources.files import finished_folders


def start_city_air_quality(
    spark: SparkSession,
    landing_dir: str,
    air_schema: StructType,
    result_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    files_per_batch: int = 4,
) -> StreamingQuery:
    """Start keeping per-city daily mean indices of landed air-quality files current."""
    rows = pollution_rows(
        spark.readStream.schema(air_schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir),
        remove_repeats=False,
    )
    daily = rows.groupBy("city", "date_local").agg(
        *[F.avg(c).alias(c) for c in AQI_COLUMNS], F.count(F.lit(1)).alias("readings")
    )

    def each_batch(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(f"{result_path}/trigger-{batch_id:012d}")

    writer = (
        daily.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_city_air_quality(spark: SparkSession, result_path: str) -> DataFrame:
    """The result of the latest finished trigger."""
    return spark.read.parquet(finished_folders(spark, result_path)[-1])
