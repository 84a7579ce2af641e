"""City demographic queries over the Demographic table (one row per city, state and
race group; city-level figures repeat on every race row)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def city_population(demographic: DataFrame) -> DataFrame:
    """One row per distinct (city, state, total_population): the race rows of a city
    collapse; namesakes in two states stay apart."""
    return demographic.select("city", "state", "total_population").distinct()


def namesake_cities(demographic: DataFrame) -> DataFrame:
    """City names that occur in two or more states, with the number of states."""
    return (
        demographic.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("city")
        .agg(F.countDistinct("state").cast("int").alias("states"))
        .where(F.col("states") >= 2)
    )


def state_demographic_summary(demographic: DataFrame) -> DataFrame:
    """Per state code: cities, and total population, foreign-born and veterans summed
    over distinct city figures, with the foreign-born share."""
    cities = demographic.select(
        "state_code", "city", "total_population", "foreign_born", "numberofveterans"
    ).distinct()
    agg = cities.groupBy("state_code").agg(
        F.countDistinct("city").alias("cities"),
        F.sum("total_population").cast("bigint").alias("population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_born"),
        F.sum("numberofveterans").cast("bigint").alias("veterans"),
    )
    return agg.withColumn(
        "foreign_share", F.try_divide(F.col("foreign_born").cast("double"), F.col("population"))
    )


def demographic_race_shares(demographic: DataFrame) -> DataFrame:
    """Each race group's count as a share of its city's total population."""
    return (
        demographic.select("city", "state", "race", "count", "total_population")
        .distinct()
        .withColumn(
            "share", F.try_divide(F.col("count").cast("double"), F.col("total_population"))
        )
    )
