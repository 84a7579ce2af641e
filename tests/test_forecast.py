"""Daily NO2 index predicted with and without traveler flows."""

from datetime import date, timedelta

import pytest

from citylake.plans.forecast import city_day_features, predict_city_no2, prediction_errors

PEOPLE = "city string, state string, total_population int"
AIR = "city string, date_local date, no2_aqi double, o3_aqi double, so2_aqi double, co_aqi double"
TRAVEL = "i94port string, i94port_city string, i94port_statecode string, arrdate_todate date, depdate_todate date"


def _arrivals(city: int, day: int) -> int:
    return 1 + (day * 7919 + city * 31) % 11


@pytest.fixture(scope="module")
def tables(spark):
    """Invented cities whose index is a fixed multiple of the day's arrivals; ``NEW`` has
    readings after the learning days only and neither travelers nor residents."""
    days = [date(2016, 7, 1) + timedelta(d) for d in range(130)]
    air = [(f"C{c}", day, (c + 1) * 2.0 * _arrivals(c, d), 1.0, 1.0, 1.0) for c in range(3) for d, day in enumerate(days)]
    air += [("NEW", date(2016, 10, 5), 9.0, 1.0, 1.0, 1.0), ("C0", None, 5.0, 1.0, 1.0, 1.0)]
    travel = [(f"P{c}", f"C{c}", "ZO", day, None) for c in range(3) for d, day in enumerate(days) for _ in range(_arrivals(c, d))]
    people = [(f"C{c}", "Zo", 1000) for c in range(3)]
    return (
        spark.createDataFrame(travel, TRAVEL),
        spark.createDataFrame(people, PEOPLE),
        spark.createDataFrame(air, AIR),
    )


def test_flows_explain_an_index_that_follows_them(tables):
    found = predict_city_no2(city_day_features(*tables)).cache()
    rows = found.collect()
    assert len(rows) == 3 * 38 + 1 and min(r["date_local"] for r in rows) == date(2016, 10, 1)
    assert all(r["predicted_air"] is not None and r["predicted_flow"] is not None for r in rows)
    errors = prediction_errors(found.where("city != 'NEW'")).first()
    assert errors["predicted_flow"] < 0.2 * errors["predicted_air"]


def test_no_reading_of_the_day_or_later_is_used(spark, tables):
    travel, people, air = tables
    changed = air.selectExpr("city", "date_local", "if(date_local >= '2016-10-20', 500D, no2_aqi) no2_aqi", "o3_aqi", "so2_aqi", "co_aqi")
    until = "date_local <= '2016-10-20'"
    columns = ["city", "date_local", "predicted_air", "predicted_flow"]
    rows = lambda a: {r[:2]: r[2:] for r in map(tuple, predict_city_no2(city_day_features(travel, people, a)).where(until).select(columns).collect())}
    before, after = rows(air), rows(changed)
    assert before.keys() == after.keys()
    assert all(after[k] == pytest.approx(before[k]) for k in before)


def test_without_learning_days_or_travelers(tables):
    travel, people, air = tables
    late = predict_city_no2(city_day_features(travel.limit(0), people, air.where("date_local >= '2016-10-01'")))
    assert {(r["predicted_air"], r["predicted_flow"]) for r in late.collect()} == {(0.0, 0.0)}
