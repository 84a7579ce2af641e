"""Does population change help explain pollution? Each city's daily NO2 index is predicted once
from the calendar and earlier readings, and once with traveler flows beside them.

Both predictions are ridge regressions over one row per city and day. What a row says about
the air comes from earlier days only; flows may be of the same day.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.plans.air import city_daily_air_quality
from citylake.plans.demographics import city_population
from citylake.plans.flows import daily_port_flows

# Days from this one on are predicted; earlier ones are for learning.
FIRST_PREDICTED = "2016-10-01"
RIDGE = 0.01
AIR_FEATURES = ["level", "last", "recent", "season_sin", "season_cos", "weekend"]
FLOW_FEATURES = [*AIR_FEATURES, "arrivals", "arrivals_scaled", "departures_scaled", "arrivals_per_resident"]


def city_day_features(
    immigration: DataFrame, demographic: DataFrame, pollution: DataFrame, first_predicted: str = FIRST_PREDICTED
) -> DataFrame:
    """One row per city and day with readings: ``no2_aqi``, ``learning`` (before the first
    predicted day), ``flows_known`` (on or after the first arrival of all) and the features.

    ``level`` is a city's mean over the learning days, and ``*_scaled`` a day's flow as a
    multiple of the city's usual one, times its mean index: an index that follows a city's
    flow in proportion is a fixed multiple of it. Cities without learning days get the mean of
    all cities, cities without ports or population get zeros."""
    air = city_daily_air_quality(pollution).where("date_local is not null").select("city", "date_local", "no2_aqi")
    flows = (
        daily_port_flows(immigration)
        .where("flow_date is not null and i94port_city is not null")
        .groupBy(F.col("i94port_city").alias("flow_city"), "flow_date")
        .agg(F.sum("cntarr").alias("arrivals"), F.sum("cntdep").alias("departures"))
    )
    start = immigration.agg(F.min("arrdate_todate").alias("flows_from"))
    people = city_population(demographic).groupBy(F.col("city").alias("home")).agg(F.sum("total_population").alias("residents"))
    learning = F.col("date_local") < F.lit(first_predicted).cast("date")
    overall = air.where(learning).agg(F.avg("no2_aqi").alias("overall"))

    city = Window.partitionBy("city")
    before = city.orderBy("date_local")
    usual = lambda c: F.avg(F.when(F.col("learning") & F.col("flows_known"), F.col(c))).over(city)
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    day = 2 * 3.141592653589793 * F.dayofyear("date_local") / 365.25
    rows = (
        air.join(flows, (F.col("city") == F.col("flow_city")) & (F.col("date_local") == F.col("flow_date")), "left")
        .join(people, F.col("city") == F.col("home"), "left")
        # One row each.
        .join(F.broadcast(start))
        .join(F.broadcast(overall))
        .withColumns(
            {
                "learning": learning,
                "flows_known": F.coalesce(F.col("date_local") >= F.col("flows_from"), F.lit(False)),
                "arrivals": zero(F.col("arrivals").cast("double")),
                "departures": zero(F.col("departures").cast("double")),
                "overall": zero("overall"),
            }
        )
        .withColumn("level", F.coalesce(F.avg(F.when(F.col("learning"), F.col("no2_aqi"))).over(city), "overall"))
    )
    scaled = lambda c: zero(F.try_divide(F.col(c), usual(c)) * usual("no2_aqi"))
    return rows.select(
        "city",
        "date_local",
        "no2_aqi",
        "learning",
        "flows_known",
        "level",
        F.coalesce(F.last("no2_aqi", ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, -1)), "level").alias("last"),
        F.coalesce(F.avg("no2_aqi").over(before.rowsBetween(-7, -1)), "level").alias("recent"),
        F.sin(day).alias("season_sin"),
        F.cos(day).alias("season_cos"),
        (F.weekday("date_local") >= 5).cast("double").alias("weekend"),
        "arrivals",
        scaled("arrivals").alias("arrivals_scaled"),
        scaled("departures").alias("departures_scaled"),
        zero(F.try_divide(F.col("arrivals"), F.col("residents"))).alias("arrivals_per_resident"),
    )


def _with_prediction(rows: DataFrame, examples: DataFrame, features: list[str], name: str, otherwise: str) -> DataFrame:
    """``rows`` with column ``name``, learned from ``examples``; without any, it is ``otherwise``."""
    if examples.isEmpty():
        return rows.withColumn(name, F.col(otherwise))
    assemble = VectorAssembler(inputCols=features, outputCol="features")
    learner = LinearRegression(labelCol="no2_aqi", predictionCol=name, regParam=RIDGE, solver="normal")
    return learner.fit(assemble.transform(examples)).transform(assemble.transform(rows)).drop("features")


def predict_city_no2(features: DataFrame) -> DataFrame:
    """Predict the days of :func:`city_day_features` that are not for learning.

    Returns ``city, date_local, no2_aqi, predicted_air, predicted_flow``. The second prediction
    learns from the days whose flows are known; if there are none, it equals the first. An
    index is never predicted below zero."""
    learning = features.where("learning and no2_aqi is not null")
    rows = features.where("not learning")
    rows = _with_prediction(rows, learning, AIR_FEATURES, "predicted_air", "level")
    rows = _with_prediction(rows, learning.where("flows_known"), FLOW_FEATURES, "predicted_flow", "predicted_air")
    at_least_zero = lambda c: F.greatest(F.col(c), F.lit(0.0)).alias(c)
    return rows.select("city", "date_local", "no2_aqi", at_least_zero("predicted_air"), at_least_zero("predicted_flow"))


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Root mean squared error of both predictions, in one row."""
    error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("no2_aqi"), 2))).alias(c)
    return predictions.agg(error("predicted_air"), error("predicted_flow"))
