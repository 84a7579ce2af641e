"""The range of a correlation covers the known one in made-up series."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from citylake.plans import flows

PANEL = "city string, state string, date_arr date, summ_io int, no2_aqi double"


def _series(city, flow, air):
    first = dt.date(2016, 1, 4)
    return [(city, "S", first + dt.timedelta(i), int(x), float(y)) for i, (x, y) in enumerate(zip(flow, air))]


def test_ranges_cover_the_true_correlation(spark):
    rng = np.random.default_rng(5)
    rows = []
    for c in range(60):
        flow = rng.normal(0, 1, 350)
        rows += _series(f"C{c}", 1000 * flow, 50 + 3 * (0.6 * flow + 0.8 * rng.normal(0, 1, 350)))
    got = flows.flow_air_correlation_range(spark.createDataFrame(rows, PANEL)).collect()
    plain = {r["city"]: r["correlation"] for r in flows.flow_air_correlation(spark.createDataFrame(rows, PANEL)).collect()}
    assert all(r["correlation"] == pytest.approx(plain[r["city"]]) and (r["days"], r["weeks"]) == (350, 50) for r in got)
    assert sum(r["low"] <= 0.6 <= r["high"] for r in got) >= 52
    # The usual width for 350 independent days is about 4 * (1 - 0.6 ** 2) / sqrt(350) = 0.137.
    assert np.mean([r["high"] - r["low"] for r in got]) == pytest.approx(0.134, rel=0.15)


def test_constant_and_short_series_have_no_range(spark):
    rows = _series("flat", range(30), [13.7] * 30) + _series("week", range(5), [1, 5, 2, 4, 3]) + _series("day", [1], [2.0])
    rows += [("none", "S", None, None, None), (None, None, dt.date(2016, 1, 1), 3, 4.0)]
    got = {r["city"]: r for r in flows.flow_air_correlation_range(spark.createDataFrame(rows, PANEL)).collect()}
    assert got["flat"]["correlation"] is None and got["flat"]["low"] is None
    assert got["week"]["correlation"] == pytest.approx(0.3) and got["week"]["high"] is None
    assert got["day"]["correlation"] is None and "none" not in got and got[None]["days"] == 1


def test_weights_are_poisson_numbers(spark):
    w = spark.range(200_000).select(flows._poisson_weight("id").alias("w"))
    mean, variance, zeros = w.agg(F.avg("w"), F.var_pop("w"), F.avg((F.col("w") == 0).cast("int"))).first()
    assert (mean, variance, zeros) == pytest.approx((1, 1, np.exp(-1)), abs=0.02)
