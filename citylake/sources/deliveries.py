"""Raw tables from the original source files, as they are delivered.

A delivery is a DataFrame with a row per file: ``file_name``, ``source`` (the raw table that the
file belongs to) and ``content``, the whole file. Travel batches are SAS7BDAT files, all other
sources headed text, one record per line.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from citylake.sources import raw
from citylake.sources.lake import write_table
from citylake.sources.sas import read_sas

TRAVEL_NUMBERS = {"cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate", "i94bir", "i94visa", "count", "biryear", "admnum"}
TRAVEL_COLUMNS = (
    "cicid i94yr i94mon i94cit i94res i94port arrdate i94mode i94addr depdate i94bir i94visa count dtadfile visapost "
    "occup entdepa entdepd entdepu matflag biryear dtaddto gender insnum airline admnum fltno visatype src_file"
).split()
TRAVEL_SCHEMA = StructType([StructField(c, DoubleType() if c in TRAVEL_NUMBERS else StringType()) for c in TRAVEL_COLUMNS])

# Columns of the text sources, in the order of their files.
TEXT_COLUMNS = {
    raw.PORT_CODES: ["value", "i94prtl"],
    raw.STATE_CODES: ["value", "i94addrl"],
    raw.COUNTRY_CODES: ["value", "i94cntyl"],
    raw.MODE_CODES: ["value", "i94model"],
    raw.VISA_CODES: ["value", "I94VISA"],
    raw.TEMPERATURE: ["dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country", "Latitude", "Longitude"],
    raw.DEMOGRAPHICS: (
        "city state median_age male_population female_population total_population number_of_veterans foreign_born "
        "average_household_size state_code race count"
    ).split(),
    raw.AIR_QUALITY: "source_row state_code county_code site_num address state county city date_local".split()
    + [f"{gas}_{m}" for gas in ("no2", "o3", "so2", "co") for m in ("units", "mean", "1st_max_value", "1st_max_hour", "aqi")],
    raw.AIRLINES: ["AirlineID", "Name", "Alias", "IATA", "ICAO", "Callsign", "Country", "Active"],
}
SEPARATORS = {raw.DEMOGRAPHICS: ";"}
# Records of a text file that are held at a time.
BATCH_RECORDS = 10_000


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """The files under ``folder``, which has a subfolder for each source, named as its table."""
    parts = F.split("path", "/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.element_at(parts, -1).alias("file_name"), F.element_at(parts, -2).alias("source"), "content")


def _text_records(n_columns: int, sep: str) -> Callable:
    """Reads headed text files record by record. A record may end with any line end, and has line
    breaks of its own inside quotes. Short records are filled with nulls."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for content in batch["content"]:
                if not content.is_valid:
                    continue
                text = io.TextIOWrapper(io.BytesIO(content.as_py()), "utf-8", "replace", newline="")
                records = filter(None, csv.reader(text, delimiter=sep))
                next(records, None)
                while some := list(islice(records, BATCH_RECORDS)):
                    cells = [[r[i] or None if i < len(r) else None for r in some] for i in range(n_columns)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in cells], [f"c{i}" for i in range(n_columns)])

    return read


def delivered_table(files: DataFrame, name: str) -> DataFrame:
    """Raw table ``name`` from all of its files; empty if there are none.

    Text columns are taken by their order, whatever the header calls them. An empty cell is
    null; other cells stay as they are, outer spaces included."""
    own = files.where(F.col("source") == name)
    if name == raw.TRAVEL:
        return read_sas(own, TRAVEL_SCHEMA)
    columns = TEXT_COLUMNS[name]
    read = _text_records(len(columns), SEPARATORS.get(name, ","))
    return own.select("content").mapInArrow(read, ", ".join(f"c{i} string" for i in range(len(columns)))).toDF(*columns)


def land_delivery(files: DataFrame, folder: str) -> dict[str, int]:
    """Write every raw table of a delivery below ``folder``, where
    :meth:`citylake.sources.raw.RawSources.read` finds them; returns their row counts."""

    def land(name: str) -> int:
        return write_table(delivered_table(files, name), f"{folder}/{name}.parquet")

    with ThreadPoolExecutor(len(raw.RAW_TABLES)) as pool:
        jobs = {n: pool.submit(inheritable_thread_target(files.sparkSession)(lambda n=n: land(n))) for n in raw.RAW_TABLES}
        return {name: job.result() for name, job in jobs.items()}
