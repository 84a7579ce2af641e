"""Readers of the original delimited text sources.

Every column is read as text (no schema inference), exactly as the header names it;
the normalizers rename headers to the lake's lower-case, underscore names where the
raw tables use them (demographics and air quality).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_delimited(spark: SparkSession, path: str, sep: str = ",", breaks_in_quotes: bool = False) -> DataFrame:
    """Headed delimited text, all columns as strings, whatever the file extension.
    An unnamed first column is called ``_c0``. Large files are read by several tasks, unless
    ``breaks_in_quotes`` says that cells may hold line breaks."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", breaks_in_quotes)
        .csv(path)
    )


def normalized_name(header: str) -> str:
    """'Median Age' -> median_age, 'Foreign-born' -> foreign_born, 'NO2 1st Max Value' ->
    no2_1st_max_value; the unnamed index column ``_c0`` becomes ``source_row``."""
    if header == "_c0":
        return "source_row"
    return re.sub(r"[\s\-]+", "_", header.strip()).lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(normalized_name(c)) for c in df.columns])


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """A code list CSV (``value`` plus one label column)."""
    return read_delimited(spark, path)


def read_temperature(spark: SparkSession, path: str) -> DataFrame:
    """City temperature CSV (headers kept: dt, AverageTemperature, ..., City, Country)."""
    return read_delimited(spark, path)


def read_demographics(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated city demographics with normalized headers."""
    return normalize_headers(read_delimited(spark, path, sep=";"))


def read_air_quality(spark: SparkSession, path: str) -> DataFrame:
    """Air-quality CSV with normalized headers (the index column becomes ``source_row``)."""
    return normalize_headers(read_delimited(spark, path))


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    """Airline registry (``.dat`` text with a header). The ``\\N`` marker is kept as text;
    the Airline builder turns it into NULL."""
    return read_delimited(spark, path)
