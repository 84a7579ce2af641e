"""Flows, the city-day panel and the flagship trend on a hand-worked example."""

import datetime as dt

from citylake.plans import flows
from citylake.plans import tables as T
from tests import rawdata as R


def jan(d):
    return dt.date(2016, 1, d)


def _inputs(spark, trips, readings, demo_rows=None, ports=None):
    travel = R.travel(spark, [{"arrdate": R.day(jan(a)) if isinstance(a, int) else R.day(a), "depdate": R.day(jan(d)) if d else None} for a, d in trips])
    imm = T.build_immigration(travel, R.codes(spark, ports=ports))
    demo = T.build_demographic(
        R.demographics(
            spark,
            demo_rows
            or [
                {"city": "Alpha", "state": "State A", "total_population": "1000", "race": "Asian"},
                {"city": "Alpha", "state": "State A", "total_population": "1000", "race": "White"},
            ],
        )
    )
    pol = T.build_pollution(
        R.air_quality(spark, [{"city": "Alpha", "date_local": jan(d).isoformat(), "no2_aqi": str(v)} for d, v in readings])
    )
    return imm, demo, pol


TRIPS = [(1, 2), (1, 3), (1, None), (2, 4), (4, 5), (4, 6), (5, None), (6, 6)]
READINGS = [(1, 10), (1, 30), (2, 0), (3, 50), (4, 10), (6, 15)]


def test_worked_flagship_example(spark):
    imm, demo, pol = _inputs(spark, TRIPS, READINGS)
    rows = flows.population_air_trend(imm, demo, pol).orderBy("date_arr").collect()
    got = [
        (r.date_arr.day, r.cntarr, r.cntdep, r.summ_io, r.cum_io, r.current_population,
         r.no2_aqi, r.prev_no2_aqi, r.diff_no2_aqi, r.roc_no2_aqi)
        for r in rows
    ]
    assert got == [
        (1, 3, 0, 3, 3, 1003, 20.0, None, 0.0, 0.0),
        (2, 1, 1, 0, 3, 1003, 0.0, 20.0, -20.0, -100.0),
        (4, 2, 1, 1, 4, 1004, 10.0, 0.0, 10.0, 0.0),
        (6, 1, 2, -1, 3, 1003, 15.0, 10.0, 5.0, 50.0),
    ]
    assert [r.date_dep for r in rows] == [None, jan(2), jan(4), jan(6)]
    assert {r.city for r in rows} == {"ALPHA"} and {r.i94port for r in rows} == {"ALPHA, AA"}


def test_namesakes_share_a_running_total(spark):
    demo_rows = [
        {"city": "Alpha", "state": "State A", "total_population": "1000"},
        {"city": "Alpha", "state": "State B", "total_population": "2000"},
    ]
    imm, demo, pol = _inputs(spark, [(1, None)] * 5, [(1, 10)], demo_rows)
    rows = flows.population_air_trend(imm, demo, pol).collect()
    assert sorted((r.state, r.summ_io, r.cum_io, r.current_population) for r in rows) == [
        ("STATE A", 5, 10, 1010),
        ("STATE B", 5, 10, 2010),
    ]


def test_months_are_independent(spark):
    # A December arrival leaving in January is not a January departure.
    trips = [(dt.date(2015, 12, 31), 2), (2, 3)]
    imm, demo, pol = _inputs(spark, trips, [(2, 5), (3, 5)])
    rows = flows.population_air_trend_by_month(imm, demo, pol).collect()
    assert [(r.year, r.month, r.date_arr, r.cntarr, r.cntdep, r.cum_io) for r in rows] == [
        (2016, 1, jan(2), 1, 0, 1)
    ]


def test_daily_port_flows_keep_both_sides(spark):
    ports = [("AAA", "ALPHA, AA")]
    trips = [(1, 2), (1, None), (None, 3)]
    travel = R.travel(
        spark,
        [{"arrdate": R.day(jan(a)) if a else None, "depdate": R.day(jan(d)) if d else None} for a, d in trips]
        + [{"arrdate": R.day(jan(1)), "depdate": R.day(jan(2)), "i94port": None}],
    )
    imm = T.build_immigration(travel, R.codes(spark, ports=ports))
    got = sorted(
        (str(r.flow_date), str(r.i94port), r.cntarr, r.cntdep) for r in flows.daily_port_flows(imm).collect()
    )
    assert got == [
        ("2016-01-01", "ALPHA, AA", 2, 0),
        ("2016-01-01", "None", 1, 0),
        ("2016-01-02", "ALPHA, AA", 0, 1),
        ("2016-01-02", "None", 0, 1),
        ("2016-01-03", "ALPHA, AA", 0, 1),
        ("None", "ALPHA, AA", 0, 1),
        ("None", "ALPHA, AA", 1, 0),
    ]


def test_flow_air_correlation_null_for_constant_series(spark):
    panel = spark.createDataFrame(
        [("A", "S", jan(1), 1, 10.0), ("A", "S", jan(2), 2, 20.0), ("A", "S", jan(3), 3, 30.0),
         ("B", "S", jan(1), 1, 10.0), ("B", "S", jan(2), 1, 20.0), ("C", "S", jan(1), 1, 5.0)],
        "city string, state string, date_arr date, summ_io int, no2_aqi double",
    )
    got = {r.city: (r.days, r.correlation) for r in flows.flow_air_correlation(panel).collect()}
    assert got["A"][0] == 3 and abs(got["A"][1] - 1.0) < 1e-12
    assert got["B"] == (2, None) and got["C"] == (1, None)
