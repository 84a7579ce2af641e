"""Schemas of the six curated lake tables, in stored column order."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
}


def _schema(columns: str) -> StructType:
    """``"name type, name type, ..."`` -> a StructType of nullable fields (buildable
    without a running session)."""
    fields = []
    for item in columns.split(","):
        name, typ = item.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)


IMMIGRATION = _schema(
    "cicid bigint, i94yr int, i94mon int, i94cit string, i94res string, i94port string, "
    "i94port_city string, i94port_statecode string, arrdate_todate date, i94mode string, "
    "i94addr string, depdate_todate date, i94bir int, i94visa string, biryear int, "
    "gender string, airline string, fltno string, year int, month int"
)

WORLDTEMP = _schema(
    "record_date date, averagetemperature double, averagetemperatureuncertainty double, "
    "city string, country string, year int, month int"
)

DEMOGRAPHIC = _schema(
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, numberofveterans int, foreign_born int, "
    "average_household_size double, state_code string, race string, count int"
)

_GASES = ("no2", "o3", "so2", "co")
POLLUTION = _schema(
    "no string, state_code string, county_code string, site_num string, address string, "
    "state string, county string, city string, date_local date, "
    + ", ".join(
        f"{g}_units string, {g}_mean double, {g}_1st_max_value double, "
        f"{g}_1st_max_hour double, {g}_aqi double"
        for g in _GASES
    )
    + ", year int, month int"
)

AIRLINE = _schema(
    "airline_id string, name string, alias string, iata string, icao string, "
    "callsign string, country string, active string"
)

TIME = _schema("date_ref date, day int, week int, month int, year int, weekday int")

TABLE_SCHEMAS = {
    "Immigration": IMMIGRATION,
    "WorldTemp": WORLDTEMP,
    "Demographic": DEMOGRAPHIC,
    "Pollution": POLLUTION,
    "Airline": AIRLINE,
    "Time": TIME,
}

# Stored layout: tables of dated rows are split into year/month folders.
PARTITION_COLUMNS = {
    "Immigration": ("year", "month"),
    "WorldTemp": ("year", "month"),
    "Demographic": (),
    "Pollution": ("year", "month"),
    "Airline": (),
    "Time": ("year", "month"),
}

# How rows are spread over writing tasks (see citylake.sources.lake.write_table): the builders
# of the travel, reading and temperature tables leave their rows together by date already;
# Time is small with a folder for every month since 1743.
WRITE_SPREAD = {
    "Immigration": "keep",
    "WorldTemp": "keep",
    "Demographic": "rebalance",
    "Pollution": "keep",
    "Airline": "rebalance",
    "Time": "hash",
}

GASES = _GASES
