"""Builders of the six curated tables.

Each builder is a pure DataFrame -> DataFrame function: it writes nothing (writing is done
by :mod:`citylake.plans.lake`). Every builder removes repeated
rows *after* its projection and clean-up, because values that differ in the source can
become equal once decoded or upper-cased, and removing repeats is what fixes each
table's grain.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions import (
    calendar_parts,
    label_part,
    parse_date_text,
    sas_days_to_date,
    text_to_double,
    text_to_int,
    to_whole,
    trim_spaces,
)
from citylake.operators.cleaning import any_present, drop_incomplete, replace_sentinel
from citylake.operators.lookups import Lookup, decode
from citylake.plans.schemas import GASES, TABLE_SCHEMAS
from citylake.sources.raw import CodeLists

IMMIGRATION_COLUMNS = [f.name for f in TABLE_SCHEMAS["Immigration"].fields]
DECODED_COLUMNS = IMMIGRATION_COLUMNS[:-2]  # the 18 columns before year and month


def port_dimension(ports: DataFrame) -> DataFrame:
    """One row per port code and label: the label trimmed of outer spaces, and its first
    and second comma-separated parts (city and state), trimmed; NULL when absent."""
    return ports.select(
        F.col("value"),
        trim_spaces("i94prtl").alias("i94port"),
        label_part("i94prtl", 0).alias("i94port_city"),
        label_part("i94prtl", 1).alias("i94port_statecode"),
    )


def convert_travel_dates(travel: DataFrame) -> DataFrame:
    """Raw travel rows with their day offsets turned into arrival and departure dates."""
    return travel.select(
        to_whole("cicid").alias("cicid"),
        F.col("src_file"),
        sas_days_to_date("arrdate").alias("arrdate_todate"),
        sas_days_to_date("depdate").alias("depdate_todate"),
    )


def decode_travel(travel: DataFrame, codes: CodeLists) -> DataFrame:
    """Raw travel rows -> the 18 decoded Immigration columns plus ``src_file``.

    Countries, modes and visas match by equal number; ports and states by exact text.
    The port label is trimmed and split into city and state code.
    """
    ports = port_dimension(codes.ports)
    dated = travel.select(
        to_whole("cicid").alias("cicid"),
        to_whole("i94yr", "int").alias("i94yr"),
        to_whole("i94mon", "int").alias("i94mon"),
        F.col("i94cit"),
        F.col("i94res"),
        F.col("i94port"),
        sas_days_to_date("arrdate").alias("arrdate_todate"),
        F.col("i94mode"),
        F.col("i94addr"),
        sas_days_to_date("depdate").alias("depdate_todate"),
        to_whole("i94bir", "int").alias("i94bir"),
        F.col("i94visa"),
        to_whole("biryear", "int").alias("biryear"),
        F.col("gender"),
        F.col("airline"),
        F.col("fltno"),
        F.col("src_file"),
    )
    port_side = ports.select(
        F.col("value").alias("__port_key"),
        F.col("i94port").alias("__port_label"),
        "i94port_city",
        "i94port_statecode",
    )
    decoded, (port_side,) = decode(
        dated,
        [
            Lookup("i94cit", codes.countries, "value", "i94cntyl", "i94cit", numeric=True),
            Lookup("i94res", codes.countries, "value", "i94cntyl", "i94res", numeric=True),
            Lookup("i94mode", codes.modes, "value", "i94model", "i94mode", numeric=True),
            Lookup("i94visa", codes.visas, "value", "I94VISA", "i94visa", numeric=True),
            Lookup("i94addr", codes.states, "value", "i94addrl", "i94addr"),
        ],
        extra_sides=[port_side],
    )
    # The port lookup yields three columns (label, city, state code).
    joined = decoded.join(port_side, F.col("i94port") == F.col("__port_key"), "left")
    return joined.select(
        *[
            F.col("__port_label").alias("i94port") if c == "i94port" else F.col(c)
            for c in DECODED_COLUMNS
        ],
        F.col("src_file"),
    )


def distinct_in_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` without repeated rows, each partition holding one range of ``columns``.

    Equal rows meet in one partition, so repeats are removed after this single shuffle. Removing them
    before it as well would hold nearly every row in memory for nothing, since few are repeated."""
    return df.repartitionByRange(*columns).distinct()


RAW_TRAVEL_COLUMNS = (
    "cicid i94yr i94mon i94cit i94res i94port arrdate i94mode i94addr depdate i94bir i94visa "
    "biryear gender airline fltno src_file"
).split()


def decode_distinct_travel(travel: DataFrame, codes: CodeLists) -> DataFrame:
    """:func:`decode_travel` without the repeats within each batch file.

    Repeats are removed before decoding, while a row still holds short codes instead of
    labels. A record occurs once per file apart from its copies, so decoding can make no new
    repeats as long as a port code's labels differ once trimmed. The result lies in ranges of
    arrival dates, so it can be written by month without moving the labels."""
    ports = codes.ports.withColumn("i94prtl", trim_spaces("i94prtl")).distinct()
    rows = distinct_in_ranges(travel.select(*RAW_TRAVEL_COLUMNS), "arrdate", "cicid")
    return decode_travel(rows, replace(codes, ports=ports))


def with_year_month(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumns({"year": F.year(date_col), "month": F.month(date_col)})


def build_immigration(travel: DataFrame, codes: CodeLists) -> DataFrame:
    """Decoded, de-duplicated travel records.

    Repeats are removed within each batch file only (copies of a record in two files
    both stay), then the arrival year and month are added as partition columns.
    """
    per_file = decode_distinct_travel(travel, codes)
    return with_year_month(per_file.drop("src_file"), "arrdate_todate")


def build_worldtemp(temperature: DataFrame) -> DataFrame:
    """Monthly city temperatures: rows with at least one measure, names upper-cased,
    repeats (same texts) merged, then dates and measures typed."""
    readings = (
        temperature.where(any_present(["AverageTemperature", "AverageTemperatureUncertainty"]))
        .select(
            F.col("dt"),
            F.col("AverageTemperature"),
            F.col("AverageTemperatureUncertainty"),
            F.upper("City").alias("city"),
            F.upper("Country").alias("country"),
        )
    )
    # A fixed number of partitions, since each month has a folder of its own and small tables would
    # otherwise be written by one task.
    session = temperature.sparkSession
    tasks = max(session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    typed = readings.repartition(tasks, "dt").distinct().select(
        parse_date_text("dt").alias("record_date"),
        text_to_double("AverageTemperature").alias("averagetemperature"),
        text_to_double("AverageTemperatureUncertainty").alias("averagetemperatureuncertainty"),
        "city",
        "country",
    )
    return with_year_month(typed, "record_date")


_DEMOGRAPHIC_TEXT = [
    "city",
    "state",
    "median_age",
    "male_population",
    "female_population",
    "total_population",
    "number_of_veterans",
    "foreign_born",
    "average_household_size",
    "state_code",
    "race",
    "count",
]


def build_demographic(demographics: DataFrame) -> DataFrame:
    """One row per distinct city, state and race row; city and state upper-cased.
    Repeats are removed on the texts, before numbers are typed."""
    texts = demographics.select(
        *[F.upper(c).alias(c) if c in ("city", "state") else F.col(c) for c in _DEMOGRAPHIC_TEXT]
    ).distinct()
    return texts.select(
        "city",
        "state",
        text_to_double("median_age").alias("median_age"),
        text_to_int("male_population").alias("male_population"),
        text_to_int("female_population").alias("female_population"),
        text_to_int("total_population").alias("total_population"),
        text_to_int("number_of_veterans").alias("numberofveterans"),
        text_to_int("foreign_born").alias("foreign_born"),
        text_to_double("average_household_size").alias("average_household_size"),
        "state_code",
        "race",
        text_to_int("count").alias("count"),
    )


_MEASURES = ("mean", "1st_max_value", "1st_max_hour", "aqi")


def build_pollution(air_quality: DataFrame) -> DataFrame:
    """Site-day air-quality readings: place names upper-cased, the sixteen measures as
    doubles, repeats removed, then every row with a NULL or NaN anywhere dropped.

    The date is typed last, so a malformed date does not drop its row; it is stored as
    NULL.
    """
    return pollution_rows(air_quality, remove_repeats=True)


def pollution_rows(air_quality: DataFrame, remove_repeats: bool) -> DataFrame:
    """The Pollution rules, optionally without removing repeated rows (for a stream whose
    rows are known to be distinct)."""
    cols = [
        F.col("source_row").alias("no"),
        F.col("state_code"),
        F.col("county_code"),
        F.col("site_num"),
        F.col("address"),
        F.upper("state").alias("state"),
        F.upper("county").alias("county"),
        F.upper("city").alias("city"),
        F.col("date_local"),
    ]
    for g in GASES:
        cols.append(F.col(f"{g}_units"))
        cols += [text_to_double(f"{g}_{m}").alias(f"{g}_{m}") for m in _MEASURES]
    renamed = air_quality.select(*cols)
    complete = drop_incomplete(renamed)
    if remove_repeats:
        complete = distinct_in_ranges(complete, "date_local", "no")
    typed = complete.withColumn("date_local", parse_date_text("date_local"))
    return with_year_month(typed, "date_local")


_AIRLINE_COLUMNS = {
    "AirlineID": "airline_id",
    "Name": "name",
    "Alias": "alias",
    "IATA": "iata",
    "ICAO": "icao",
    "Callsign": "callsign",
    "Country": "country",
    "Active": "active",
}


def build_airline(airlines: DataFrame) -> DataFrame:
    """Airlines that carry a code: ``\\N`` cells become NULL, rows without IATA go,
    country is upper-cased, repeats are removed. A '-' or empty code stays."""
    clean = replace_sentinel(airlines.select(*_AIRLINE_COLUMNS), "\\N")
    return (
        clean.where(F.col("IATA").isNotNull())
        .select(
            *[
                (F.upper(src) if src == "Country" else F.col(src)).alias(dst)
                for src, dst in _AIRLINE_COLUMNS.items()
            ]
        )
        .distinct()
    )


def observed_dates(immigration: DataFrame, worldtemp: DataFrame, pollution: DataFrame) -> DataFrame:
    """Every non-null date of the three dated tables (with repeats), as ``date_ref``."""
    parts = [
        immigration.select(F.col("arrdate_todate").alias("date_ref")),
        immigration.select(F.col("depdate_todate").alias("date_ref")),
        worldtemp.select(F.col("record_date").alias("date_ref")),
        pollution.select(F.col("date_local").alias("date_ref")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("date_ref").isNotNull())


def build_time(immigration: DataFrame, worldtemp: DataFrame, pollution: DataFrame) -> DataFrame:
    """Calendar of every observed date: day, ISO week, month, calendar year and weekday
    (Sunday = 1)."""
    dates = observed_dates(immigration, worldtemp, pollution).distinct()
    parts = calendar_parts("date_ref")
    return dates.select("date_ref", *[parts[c].alias(c) for c in ("day", "week", "month", "year", "weekday")])
