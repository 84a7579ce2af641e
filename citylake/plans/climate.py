"""Climate queries over the WorldTemp table (monthly city temperatures since 1743)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.functions.dates import parse_date_text
from citylake.functions.numbers import text_to_double

EARTH_KM = 6371.0


def _rows():
    return F.count(F.lit(1))


def _with_temperature(worldtemp: DataFrame) -> DataFrame:
    return worldtemp.where(F.col("averagetemperature").isNotNull())


def city_monthly_temperature(worldtemp: DataFrame) -> DataFrame:
    """Per city, country and calendar month: long-run mean temperature, readings, and
    the first and last year with a reading."""
    return (
        _with_temperature(worldtemp)
        .groupBy("city", "country", "month")
        .agg(
            F.avg("averagetemperature").alias("mean_temperature"),
            _rows().alias("readings"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def country_yearly_temperature(worldtemp: DataFrame) -> DataFrame:
    """Per country and year with a reading: mean temperature and uncertainty, readings
    and distinct cities with a reading."""
    return (
        worldtemp.groupBy("country", "year")
        .agg(
            F.avg("averagetemperature").alias("mean_temperature"),
            F.avg("averagetemperatureuncertainty").alias("mean_uncertainty"),
            F.count("averagetemperature").alias("readings"),
            F.countDistinct(
                F.when(F.col("averagetemperature").isNotNull(), F.col("city"))
            ).alias("cities"),
        )
        .where(F.col("readings") > 0)
    )


def temperature_anomaly(worldtemp: DataFrame) -> DataFrame:
    """Each reading minus its city's long-run mean for the same calendar month.

    A window reads the table once; a group holds one reading per year at most."""
    same_month = Window.partitionBy("city", "country", "month")
    return (
        _with_temperature(worldtemp)
        .withColumn("baseline", F.avg("averagetemperature").over(same_month))
        .select(
            "city",
            "country",
            "record_date",
            "averagetemperature",
            "baseline",
            (F.col("averagetemperature") - F.col("baseline")).alias("anomaly"),
        )
    )


def temperature_gap_months(worldtemp: DataFrame) -> DataFrame:
    """Per city and country: first and last observed month, the months between them
    (inclusive), the distinct months observed and how many are missing."""
    month_index = F.year("record_date") * 12 + F.month("record_date")
    span = worldtemp.groupBy("city", "country").agg(
        F.min("record_date").alias("first_date"),
        F.max("record_date").alias("last_date"),
        F.countDistinct(month_index).cast("int").alias("observed"),
    )
    months_span = (
        F.year("last_date") * 12 + F.month("last_date") - F.year("first_date") * 12 - F.month("first_date") + 1
    ).cast("int")
    return span.select(
        "city",
        "country",
        "first_date",
        "last_date",
        months_span.alias("months_span"),
        "observed",
        (months_span - F.col("observed")).alias("missing"),
    )


def city_warming_trend(worldtemp: DataFrame) -> DataFrame:
    """Degrees per decade by which each city's yearly anomaly rises: the median slope over all pairs
    of years, which single extreme years can't move. A city has a few hundred years at most."""

    def trend(years: pd.DataFrame) -> pd.DataFrame:
        years = years.sort_values("year")
        year, value = years["year"].to_numpy(float), years["value"].to_numpy(float)
        first, second = np.triu_indices(len(year), 1)
        rise = value[second] - value[first]
        return pd.DataFrame(
            {
                "city": years["city"].iloc[:1],
                "country": years["country"].iloc[:1],
                "years": len(year),
                "first_year": int(year[0]),
                "last_year": int(year[-1]),
                "trend_per_decade": 10 * np.median(rise / (year[second] - year[first])) if len(rise) else None,
                "rising_share": float(np.mean(rise > 1e-6)) if len(rise) else None,
            }
        )

    yearly = temperature_anomaly(worldtemp).groupBy("city", "country", F.year("record_date").alias("year")).agg(F.avg("anomaly").alias("value"))
    schema = "city string, country string, years int, first_year int, last_year int, trend_per_decade double, rising_share double"
    return yearly.groupBy("city", "country").applyInPandas(trend, schema).where("years > 1")


def _radians(text: str, positive: str, negative: str) -> Column:
    """'32.95N' as an angle; null if the text has another form."""
    number = F.regexp_extract(text, rf"^([0-9]+(?:\.[0-9]+)?)[{positive}{negative}]$", 1)
    return F.radians(text_to_double(F.nullif(number, F.lit("")))) * F.when(F.endswith(F.col(text), F.lit(negative)), -1).otherwise(1)


def _neighbor_medians(lat: np.ndarray, lon: np.ndarray, value: np.ndarray, max_km: float) -> tuple[np.ndarray, np.ndarray]:
    """For each position, the number of values at other coordinates within ``max_km``, and their median
    (NaN if there are none)."""
    order = np.lexsort((lon, lat))
    lat, lon, value = lat[order], lon[order], value[order]
    x, y, z = np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(lat) != 0) | (np.diff(lon) != 0))))
    ends = np.append(starts[1:], len(lat))
    angle = max_km / EARTH_KM
    # Square of the straight line through a unit sphere between two places at the largest distance.
    most = (2 * math.sin(min(angle, math.pi) / 2)) ** 2
    low = np.searchsorted(lat, lat[starts] - angle - 1e-9)
    high = np.searchsorted(lat, lat[starts] + angle + 1e-9, side="right")
    count, median = np.zeros(len(lat), np.int32), np.full(len(lat), np.nan)
    for i, j, a, b in zip(starts.tolist(), ends.tolist(), low.tolist(), high.tolist()):
        near = (x[a:b] - x[i]) ** 2 + (y[a:b] - y[i]) ** 2 + (z[a:b] - z[i]) ** 2 <= most
        near[i - a : j - a] = False
        theirs = value[a:b][near]
        if n := len(theirs):
            theirs.sort()
            count[i:j], median[i:j] = n, (theirs[(n - 1) // 2] + theirs[n // 2]) / 2
    back = np.argsort(order)
    return count[back], median[back]


def temperature_neighbor_check(temperature: DataFrame, max_km: float = 1200) -> DataFrame:
    """Each monthly temperature's departure from its place's usual one, beside those of all places
    within ``max_km``.

    All readings of one month are compared in one task, so what is shuffled and stored grows with the
    readings, not with the pairs of neighbours. A month has one reading per place at most.
    """
    place = ["city", "latitude", "longitude"]
    readings = (
        temperature.select(F.upper("City").alias("city"), F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"), parse_date_text("dt").alias("record_date"), text_to_double("AverageTemperature").alias("value"))
        .withColumns({"lat": _radians("latitude", "N", "S"), "lon": _radians("longitude", "E", "W")})
        .dropna()
        # One shuffle serves both the means per date and those per calendar month.
        .repartition(*place)
        .groupBy(*place, "lat", "lon", "record_date")
        .agg(F.avg("value").alias("averagetemperature"))
    )
    usual = F.avg("averagetemperature").over(Window.partitionBy(*place, F.month("record_date")))
    readings = readings.withColumn("departure", F.col("averagetemperature") - usual)

    def compare(month: pa.Table) -> pa.Table:
        lat, lon, departure = (month[c].to_numpy() for c in ("lat", "lon", "departure"))
        count, median = _neighbor_medians(lat, lon, departure, max_km)
        alone = count == 0
        month = month.drop_columns(["lat", "lon"]).append_column("neighbors", pa.array(count))
        month = month.append_column("neighbor_departure", pa.array(median, mask=alone))
        return month.append_column("difference", pa.array(departure - median, mask=alone))

    columns = "city string, latitude string, longitude string, record_date date, averagetemperature double, departure double"
    return readings.select(*place, "record_date", "averagetemperature", "departure", "lat", "lon").groupBy("record_date").applyInArrow(
        compare, f"{columns}, neighbors int, neighbor_departure double, difference double"
    )
