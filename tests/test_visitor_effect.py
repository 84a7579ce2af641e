"""The effect of visitors on the air, against a fit with a free number for every city and date."""

import datetime as dt

import numpy as np
import pytest

from citylake import jobs
from citylake.plans.visitors import visitor_air_effect

PANEL = "city string, date_local date, visitors bigint, no2_aqi double, o3_aqi double, so2_aqi double, co_aqi double"


def _fit_all(rows):
    """Effect and clustered standard error per gas, with a column for each city and date."""
    cities, dates = ([r[k] for r in rows] for k in (0, 1))
    dummies = np.array([[c == x for x in sorted(set(cities))] + [d == x for x in sorted(set(dates))] for c, d in zip(cities, dates)], float)
    values = np.array([r[2:] for r in rows], float)
    rest = values - dummies @ np.linalg.lstsq(dummies, values, rcond=None)[0]
    v, found = rest[:, 0], []
    for y in rest[:, 1:].T:
        effect = v @ y / (v @ v)
        scores = [sum((v * (y - effect * v))[[c == x for c in cities]]) for x in set(cities)]
        found.append((effect, np.sqrt(np.sum(np.square(scores))) / (v @ v)))
    return found


def _rows(rng, present):
    """Made-up readings of the cities and days that ``present`` lets through."""
    day = lambda d: dt.date(2016, 1, 1) + dt.timedelta(d)
    return [
        (f"C{c}", day(d), int(rng.integers(0, 1000) + 100 * c), *(rng.normal(c + d, 3, 4)).tolist())
        for c in range(6) for d in range(20) if present(c, d)
    ]


@pytest.mark.parametrize(
    "present",
    [
        lambda c, d: (c * 7 + d * 3) % 5 != 0,
        lambda c, d: (c < 3) == (d < 10),  # two sets of cities without a common day
        lambda c, d: c <= d <= c + 2,  # each city meets only its neighbours
    ],
)
def test_equals_fit_with_all_cities_and_dates(spark, present):
    rows = _rows(np.random.default_rng(3), present)
    got = visitor_air_effect(spark.createDataFrame(rows, PANEL)).collect()
    assert [r["gas"] for r in got] == ["no2", "o3", "so2", "co"]
    assert {(r["city_days"], r["cities"]) for r in got} == {(len(rows), len({r[0] for r in rows}))}
    assert np.allclose([(r["effect"], r["standard_error"]) for r in got], _fit_all(rows), rtol=1e-7, atol=1e-12)


def test_level_of_a_city_or_date_does_not_count(spark):
    rows = _rows(np.random.default_rng(4), lambda c, d: (c + d) % 4)
    moved = [(*r[:3], *(x + 500 * (r[0] == "C1") - 80 * (r[1].day == 9) for x in r[3:])) for r in rows]
    before, after = ([r[1:3] for r in visitor_air_effect(spark.createDataFrame(t, PANEL)).collect()] for t in (rows, moved))
    assert np.allclose(before, after, rtol=1e-7)


def test_no_effect_where_city_and_date_determine_visitors(spark):
    rows = _rows(np.random.default_rng(5), lambda c, d: (c + d) % 3)
    fixed = [(r[0], r[1], 1_000_003 * int(r[0][1]) + 17 * r[1].day ** 2, *r[3:]) for r in rows]
    for table, size in ((fixed, len(rows)), (rows[:1], 1), ([], 0)):
        got = visitor_air_effect(spark.createDataFrame(table, PANEL)).collect()
        assert len(got) == 4 and {(r["effect"], r["standard_error"], r["city_days"]) for r in got} == {(None, None, size)}


def test_query_uses_days_with_visitors_and_readings(spark, data_root):
    path = f"{data_root}/odd"
    stock = {(r["i94port_city"], r["date_ref"]) for r in jobs.city_visitor_stock(spark, path).collect()}
    air = {(r["city"], r["date_local"]) for r in jobs.city_daily_air_quality(spark, path).collect()}
    both = {k for k in stock & air if None not in k}
    got = jobs.visitor_air_effect(spark, path).collect()
    assert {(r["city_days"], r["cities"]) for r in got} == {(len(both), len({c for c, _ in both}))}
