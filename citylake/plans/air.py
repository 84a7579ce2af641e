"""Air-quality queries over the Pollution table (site-day readings with four indices)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.operators.ranking import top_k_per_group
from citylake.operators.trends import trailing_mean

AQI_COLUMNS = ["no2_aqi", "o3_aqi", "so2_aqi", "co_aqi"]
# Fewest days between two breaks, and how much a break must explain, in units of the usual noise.
SEGMENT_DAYS, BREAK_PENALTY = 30, 3


def city_daily_air_quality(pollution: DataFrame) -> DataFrame:
    """Per city and day: the plain mean of each index over the day's rows (every row
    weighs the same, whatever its site) and the number of rows. A NULL date is its own
    group per city."""
    return pollution.groupBy("city", "date_local").agg(
        *[F.avg(c).alias(c) for c in AQI_COLUMNS], F.count(F.lit(1)).alias("readings")
    )


def pollution_monthly_city(pollution: DataFrame) -> DataFrame:
    """Per city, year and month: mean indices, rows, and distinct monitoring sites."""
    return pollution.groupBy("city", "year", "month").agg(
        *[F.avg(c).alias(c) for c in AQI_COLUMNS],
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("state_code", "county_code", "site_num").alias("sites"),
    )


def pollution_state_yearly(pollution: DataFrame) -> DataFrame:
    """Per state and year: mean and peak NO2 and ozone levels, and rows."""
    return pollution.groupBy("state", "year").agg(
        F.avg("no2_mean").alias("mean_no2"),
        F.max("no2_1st_max_value").alias("peak_no2"),
        F.avg("o3_mean").alias("mean_o3"),
        F.max("o3_1st_max_value").alias("peak_o3"),
        F.count(F.lit(1)).alias("readings"),
    )


def city_air_rank(pollution: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the highest mean NO2 index in each year (ties by city name)."""
    means = (
        pollution.where(F.col("year").isNotNull() & F.col("city").isNotNull())
        .groupBy("year", "city")
        .agg(F.avg("no2_aqi").alias("mean_no2_aqi"))
    )
    ranked = top_k_per_group(
        means, ["year"], [F.col("mean_no2_aqi").desc_nulls_last(), F.col("city").asc()], k
    )
    return ranked.select("year", "rank", "city", "mean_no2_aqi")


def daily_no2(pollution: DataFrame) -> DataFrame:
    """Each city's daily mean NO2 index on days with a known date."""
    return (
        city_daily_air_quality(pollution)
        .where(F.col("date_local").isNotNull())
        .select("city", "date_local", "no2_aqi")
    )


def no2_rolling_7day(pollution: DataFrame) -> DataFrame:
    """Seven-day trailing mean of each city's daily NO2 index, with the number of days
    it uses (days without readings are skipped)."""
    return trailing_mean(daily_no2(pollution), ["city"], "date_local", "no2_aqi", 7, "no2_7day", "days")


def approx_city_no2_quantiles(pollution: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: the number of daily NO2 values and their approximate median and 95th
    percentile (each one of the city's values; rank error at most 1/accuracy)."""
    q = F.percentile_approx("no2_aqi", [0.5, 0.95], accuracy)
    return (
        daily_no2(pollution)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
        .select("city", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def pollution_units_inventory(air_quality: DataFrame) -> DataFrame:
    """Per gas and units text (raw readings): how many readings use it."""
    stacked = air_quality.selectExpr(
        "stack(4, 'NO2', no2_units, 'O3', o3_units, 'SO2', so2_units, 'CO', co_units) AS (gas, units)"
    )
    return stacked.groupBy("gas", "units").agg(F.count(F.lit(1)).alias("readings"))


def level_changes(values: np.ndarray, least: int = SEGMENT_DAYS, penalty: float = BREAK_PENALTY) -> list[int]:
    """Positions at which a series is best cut into segments of constant level.

    Each segment has at least ``least`` values. The cuts minimise the squared distances from the
    segments' means plus, for each cut, ``penalty`` times the noise times ``ln(n)``; the noise is half the mean
    squared difference of neighbours. Of equally good results the one with fewer cuts counts, then
    the one with earlier cuts.
    """
    n = len(values)
    if n < 2 * least:
        return []
    values = values - values.mean()
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    total, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))
    best = np.full(n + 1, np.inf)
    best[0] = -price
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    for end in range(least, n + 1):
        starts = np.arange(0, end - least + 1)
        inside = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        cost = best[starts] + price + np.maximum(inside, 0)
        best[end] = cost.min()
        equal = np.flatnonzero(cost <= best[end] + 1e-6)
        paths = [cuts[s] + ((s,) if s else ()) for s in equal.tolist()]
        cuts[end] = min(paths, key=lambda path: (len(path), path))
    return list(cuts[n])


def air_quality_breaks(pollution: DataFrame) -> DataFrame:
    """The periods between lasting changes of each city's daily NO2 index, with their mean levels.

    A task holds one city's series, which is as long as the calendar.
    """

    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date_local")
        values = series["no2_aqi"].to_numpy(float)
        bounds = [0, *level_changes(values), len(values)]
        means = [values[a:b].mean() for a, b in zip(bounds, bounds[1:])]
        return pd.DataFrame(
            {
                "city": series["city"].iloc[0],
                "segment": range(1, len(bounds)),
                "first_date": [series["date_local"].iloc[a] for a in bounds[:-1]],
                "last_date": [series["date_local"].iloc[b - 1] for b in bounds[1:]],
                "days": np.diff(bounds),
                "no2_aqi": means,
                "change": [None, *np.diff(means)],
            }
        )

    daily = daily_no2(pollution).where("no2_aqi is not null")
    return daily.groupBy("city").applyInPandas(
        segments, "city string, segment int, first_date date, last_date date, days int, no2_aqi double, change double"
    )
