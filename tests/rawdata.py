"""Small raw inputs built in memory, in the shapes of the raw tables. All values are
made up for the tests."""

from __future__ import annotations

import datetime as dt

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from citylake.session import shared_dir
from citylake.sources.raw import CodeLists


def stored(df: DataFrame) -> DataFrame:
    """Write a small in-memory table as Parquet under the shared folder and read it back,
    so a test sees the same kind of plan as a real raw table."""
    spark = df.sparkSession
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    os.makedirs(base, exist_ok=True)
    path = tempfile.mkdtemp(prefix="rawdata-", dir=base)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

TRAVEL_COLUMNS = [
    ("cicid", "double"), ("i94yr", "double"), ("i94mon", "double"), ("i94cit", "double"),
    ("i94res", "double"), ("i94port", "string"), ("arrdate", "double"), ("i94mode", "double"),
    ("i94addr", "string"), ("depdate", "double"), ("i94bir", "double"), ("i94visa", "double"),
    ("count", "double"), ("dtadfile", "string"), ("visapost", "string"), ("occup", "string"),
    ("entdepa", "string"), ("entdepd", "string"), ("entdepu", "string"), ("matflag", "string"),
    ("biryear", "double"), ("dtaddto", "string"), ("gender", "string"), ("insnum", "string"),
    ("airline", "string"), ("admnum", "double"), ("fltno", "string"), ("visatype", "string"),
    ("src_file", "string"),
]

EPOCH = dt.date(1960, 1, 1)


def day(d: dt.date | None) -> float | None:
    return None if d is None else float((d - EPOCH).days)


def travel(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Travel records; unspecified columns get plain defaults."""
    defaults = {
        "i94yr": 2016.0, "i94mon": 1.0, "i94cit": 101.0, "i94res": 101.0, "i94port": "AAA",
        "i94mode": 1.0, "i94addr": "AA", "i94bir": 30.0, "i94visa": 2.0, "count": 1.0,
        "biryear": 1986.0, "gender": "F", "airline": "XX", "fltno": "00001",
        "src_file": "i94_jan16_sub.sas7bdat",
    }
    data = []
    for i, r in enumerate(rows):
        full = {**defaults, "cicid": float(i + 1), **r}
        data.append(tuple(full.get(c) for c, _ in TRAVEL_COLUMNS))
    schema = ", ".join(f"`{c}` {t}" for c, t in TRAVEL_COLUMNS)
    return stored(spark.createDataFrame(data, schema))


def codes(
    spark: SparkSession,
    ports: list[tuple[str, str]] | None = None,
    states: list[tuple[str, str]] | None = None,
) -> CodeLists:
    return CodeLists(
        ports=stored(spark.createDataFrame(ports or [("AAA", " ALPHA, AA ")], "value string, i94prtl string")),
        states=stored(spark.createDataFrame(states or [("AA", "STATE A")], "value string, i94addrl string")),
        countries=stored(spark.createDataFrame([("101", "ATLANTIS")], "value string, i94cntyl string")),
        modes=stored(spark.createDataFrame([("1", "Air"), ("2", "Sea"), ("3", "Land"), ("9", "Not reported")], "value string, i94model string")),
        visas=stored(spark.createDataFrame([("1", "Business"), ("2", "Pleasure"), ("3", "Student")], "value string, I94VISA string")),
    )


DEMOGRAPHIC_COLUMNS = [
    "city", "state", "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "state_code", "race", "count",
]


def demographics(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {"median_age": "35.0", "state_code": "AA", "race": "Asian", "count": "100"}
    data = [tuple({**defaults, **r}.get(c) for c in DEMOGRAPHIC_COLUMNS) for r in rows]
    return stored(spark.createDataFrame(data, ", ".join(f"{c} string" for c in DEMOGRAPHIC_COLUMNS)))


AIR_COLUMNS = ["source_row", "state_code", "county_code", "site_num", "address", "state", "county", "city", "date_local"] + [
    f"{g}_{m}" for g in ("no2", "o3", "so2", "co") for m in ("units", "mean", "1st_max_value", "1st_max_hour", "aqi")
]


def air_quality(spark: SparkSession, rows: list[dict]) -> DataFrame:
    defaults = {c: "1" for c in AIR_COLUMNS}
    defaults.update({"state": "State A", "county": "County", "address": "1 Main St", "no2_units": "ppb", "o3_units": "ppm", "so2_units": "ppb", "co_units": "ppm"})
    data = []
    for i, r in enumerate(rows):
        full = {**defaults, "source_row": str(i), **r}
        data.append(tuple(full.get(c) for c in AIR_COLUMNS))
    return stored(spark.createDataFrame(data, ", ".join(f"{c} string" for c in AIR_COLUMNS)))
