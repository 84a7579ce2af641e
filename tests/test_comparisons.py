"""Breaks, as-of joins and port matching on small made-up tables."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from citylake.operators.asof import latest_before
from citylake.plans.air import level_changes
from citylake.plans.climate import temperature_neighbor_check
from citylake.plans.ports import match_port_cities


def _slow_changes(values, least, penalty):
    """The best cuts of all possible ones."""
    n = len(values)
    if n < 2 * least:
        return []
    price = penalty * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    found = []
    for k in range(n // least):
        for cuts in itertools.combinations(range(least, n - least + 1), k):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= least:
                found.append((sum(((p - p.mean()) ** 2).sum() for p in parts) + k * price, k, cuts))
    low = min(found)[0]
    return list(min(f[1:] for f in found if f[0] <= low + 1e-6)[1])


def test_breaks_equal_all_ways_to_cut():
    rng = np.random.default_rng(0)
    for _ in range(40):
        levels = np.repeat(rng.choice([0, 1, 5, 9], 4), rng.integers(1, 7, 4)) + rng.normal(0, rng.choice([0, 0.5, 2]), 1)
        values = levels + rng.normal(0, rng.choice([0.0, 0.3, 1.0]), len(levels))
        assert level_changes(values, 3, 1.5) == _slow_changes(values, 3, 1.5)


def test_breaks_are_found_and_constant_series_have_none():
    noise = np.random.default_rng(1).normal(0, 1, 300)
    planted = noise + np.repeat([10, 14, 9], 100)
    assert np.allclose(level_changes(planted), [100, 200], atol=3)
    assert level_changes(planted) == level_changes(planted + 1000)
    assert level_changes(np.full(400, 7.1)) == [] == level_changes(noise[:59])


def test_latest_row_within_days(spark):
    day = lambda n: dt.date(2016, 1, n) if n else None
    left = spark.createDataFrame([("a", day(1)), ("a", day(5)), ("a", day(5)), ("a", day(20)), ("b", day(5)), (None, day(5)), ("a", None)], "k string, d date")
    right = spark.createDataFrame([("a", day(2), 1.0), ("a", day(5), None), ("a", day(12), 3.0), (None, day(5), 9.0), ("a", None, 8.0)], "k string, r date, v double")
    got = sorted(map(tuple, latest_before(left, right, ["k"], "d", "r", 7).collect()), key=str)
    expected = [("a", day(1), None, None), ("a", day(5), day(5), None), ("a", day(5), day(5), None), ("a", day(20), None, None), ("b", day(5), None, None), (None, day(5), None, None), ("a", None, None, None)]
    assert got == sorted(expected, key=str)
    assert latest_before(left, right, ["k"], "d", "r", 8).where("v = 3").count() == 1


def test_ports_match_despite_spelling(spark):
    ports = [("A", "SAINT LOUSI, MO"), ("B", "Springfeld, IL"), ("C", "NOWHERE, XX"), ("D", "rome"), ("E", "NEW-YORK CITY, AREA, NY"), ("F", "")]
    cities = [("SAINT LOUIS", "MO"), ("SPRINGFIELD", "IL"), ("SPRINGFIELD", "MO"), ("ROME", "NY"), ("ROME", "GA"), ("NEW YORK CITY", "NY"), (" ", "NY"), (None, "NY")]
    got = match_port_cities(spark.createDataFrame(ports, "value string, i94prtl string"), spark.createDataFrame(cities, "city string, state_code string"))
    assert sorted((r["value"], r["city"], r["state_code"], r["distance"]) for r in got.where("city is not null").collect()) == [
        ("A", "SAINT LOUIS", "MO", 2), ("B", "SPRINGFIELD", "IL", 1), ("D", "ROME", "GA", 0), ("D", "ROME", "NY", 0), ("E", "NEW YORK CITY", "NY", 1),
    ]
    assert sorted(r["value"] for r in got.where("city is null").collect()) == ["C", "F"]


@pytest.mark.parametrize("east, west, near", [("179.50E", "179.50W", 1), ("10.00E", "40.00E", 0)])
def test_neighbours_across_the_date_line(spark, east, west, near):
    rows = [(f"{y}-01-01", str(t), c, "1.00N", lon) for c, lon, t in (("A", east, 1), ("B", west, 5)) for y in (2000, 2001)]
    table = spark.createDataFrame(rows, "dt string, AverageTemperature string, City string, Latitude string, Longitude string")
    assert {r["neighbors"] for r in temperature_neighbor_check(table).collect()} == {near}


def test_neighbours_are_compared_without_storing_pairs(spark):
    rng = np.random.default_rng(3)
    # Three places share each pair of coordinates; made-up temperatures.
    places = [(f"C{i}", f"{10 + i // 3}.00N", f"{20 + i % 5 // 3}.00E", 10 + i // 3, 20 + i % 5 // 3) for i in range(60)]
    rows = [(f"{y}-03-01", str(t), *p[:3]) for p in places for y, t in zip((2000, 2001, 2002), rng.integers(-20, 20, 3)) if rng.random() < 0.8]
    table = spark.createDataFrame(rows, "dt string, AverageTemperature string, City string, Latitude string, Longitude string")
    result = temperature_neighbor_check(table, 500)
    assert "Join" not in result._jdf.queryExecution().executedPlan().toString()
    where = {p[0]: np.radians(p[3:]) for p in places}
    usual = {c: np.mean([float(t) for _, t, d, *_ in rows if d == c]) for c in {r[2] for r in rows}}
    got = result.collect()
    assert len(got) == len(rows)
    for r in got:
        (a, b), theirs = where[r["city"]], []
        for date, t, city, *_ in rows:
            c, d = where[city]
            far = math.acos(min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))) * 6371
            if date == str(r["record_date"]) and (a, b) != (c, d) and far <= 500:
                theirs.append(float(t) - usual[city])
        assert r["neighbors"] == len(theirs) > 0
        assert abs(r["neighbor_departure"] - np.median(theirs)) < 1e-9
        assert abs(r["difference"] - r["departure"] + np.median(theirs)) < 1e-9
