"""Raw inputs of the lake.

Each raw source is one table. In the extracts this library is usually fed, every table
is a Parquet file or folder named ``<name>.parquet`` under one source folder; the
original text and SAS files are brought into the same shapes by
:mod:`citylake.sources.deliveries`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAVEL = "travel_records"
PORT_CODES = "port_codes"
STATE_CODES = "state_codes"
COUNTRY_CODES = "country_codes"
MODE_CODES = "mode_codes"
VISA_CODES = "visa_codes"
TEMPERATURE = "city_temperature"
DEMOGRAPHICS = "city_demographics"
AIR_QUALITY = "air_quality"
AIRLINES = "airline_registry"
# The original files of all sources, one row per file.
SOURCE_FILES = "source_files"

RAW_TABLES = (
    TRAVEL,
    PORT_CODES,
    STATE_CODES,
    COUNTRY_CODES,
    MODE_CODES,
    VISA_CODES,
    TEMPERATURE,
    DEMOGRAPHICS,
    AIR_QUALITY,
    AIRLINES,
)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_tagged_files(
    spark: SparkSession, paths: list[str], file_column: str = "src_file", fmt: str = "parquet"
) -> DataFrame:
    """Read several batches as one table in a single scan, tagging every row with the last
    part of its batch's path. A batch is a file, or a folder of part files. Columns missing
    from some files come back NULL (schemas are merged by name)."""
    df = spark.read.format(fmt).option("mergeSchema", "true").load(paths)
    names = [p.rstrip("/").rsplit("/", 1)[-1] for p in paths]
    file = F.col("_metadata.file_path")
    inside = [F.when(file.contains(f"/{n}/") | file.endswith(f"/{n}"), F.lit(n)) for n in names]
    return df.withColumn(file_column, F.coalesce(*inside, F.col("_metadata.file_name")))


@dataclass(frozen=True)
class CodeLists:
    """The five code lists that decode travel records: each has a ``value`` code column
    and one label column."""

    ports: DataFrame  # value, i94prtl
    states: DataFrame  # value, i94addrl
    countries: DataFrame  # value, i94cntyl
    modes: DataFrame  # value, i94model
    visas: DataFrame  # value, I94VISA

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "CodeLists":
        return cls(
            ports=read_raw(spark, source_dir, PORT_CODES),
            states=read_raw(spark, source_dir, STATE_CODES),
            countries=read_raw(spark, source_dir, COUNTRY_CODES),
            modes=read_raw(spark, source_dir, MODE_CODES),
            visas=read_raw(spark, source_dir, VISA_CODES),
        )

    def named(self) -> dict[str, tuple[DataFrame, str]]:
        """List name -> (table, label column)."""
        return {
            "port": (self.ports, "i94prtl"),
            "state": (self.states, "i94addrl"),
            "country": (self.countries, "i94cntyl"),
            "mode": (self.modes, "i94model"),
            "visa": (self.visas, "I94VISA"),
        }


@dataclass(frozen=True)
class RawSources:
    """All raw inputs of one lake build."""

    travel: DataFrame
    codes: CodeLists
    temperature: DataFrame
    demographics: DataFrame
    air_quality: DataFrame
    airlines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "RawSources":
        return cls(
            travel=read_raw(spark, source_dir, TRAVEL),
            codes=CodeLists.read(spark, source_dir),
            temperature=read_raw(spark, source_dir, TEMPERATURE),
            demographics=read_raw(spark, source_dir, DEMOGRAPHICS),
            air_quality=read_raw(spark, source_dir, AIR_QUALITY),
            airlines=read_raw(spark, source_dir, AIRLINES),
        )
