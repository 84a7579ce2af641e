"""Table builders on small inputs with the edge cases each rule is about."""

import datetime as dt

from citylake.plans import tables as T
from tests import rawdata as R


def test_unknown_codes_give_null_and_double_labels_double_rows(spark):
    codes = R.codes(spark, ports=[("AAA", "ALPHA, AA"), ("BBB", "BETA, BB"), ("BBB", "BETA2, BB")])
    travel = R.travel(spark, [{"i94port": "AAA", "i94cit": 999.0, "i94addr": "aa"}, {"i94port": "BBB"}, {"i94port": "ZZZ"}])
    rows = T.build_immigration(travel, codes).orderBy("cicid", "i94port").collect()
    assert [(r.cicid, r.i94port, r.i94cit, r.i94addr) for r in rows] == [
        (1, "ALPHA, AA", None, None),
        (2, "BETA, BB", "ATLANTIS", "STATE A"),
        (2, "BETA2, BB", "ATLANTIS", "STATE A"),
        (3, None, "ATLANTIS", "STATE A"),
    ]


def test_numeric_codes_match_by_number(spark):
    travel = R.travel(spark, [{"i94cit": 101.0, "i94mode": 9.0, "i94visa": 3.0}])
    r = T.build_immigration(travel, R.codes(spark)).first()
    assert (r.i94cit, r.i94mode, r.i94visa) == ("ATLANTIS", "Not reported", "Student")


def test_repeats_removed_within_a_file_only(spark):
    same = {"cicid": 7.0, "arrdate": R.day(dt.date(2016, 1, 3))}
    travel = R.travel(
        spark,
        [same, same, {**same, "src_file": "i94_feb16_sub.sas7bdat", "i94mon": 2.0}],
    )
    rows = T.build_immigration(travel, R.codes(spark)).collect()
    assert len(rows) == 2
    assert {(r.year, r.month) for r in rows} == {(2016, 1)}


def test_partition_columns_follow_arrival(spark):
    travel = R.travel(spark, [{"arrdate": R.day(dt.date(2015, 12, 30))}, {"arrdate": None}, {"arrdate": 0.0}])
    rows = T.build_immigration(travel, R.codes(spark)).orderBy("cicid").collect()
    assert [(r.arrdate_todate, r.year, r.month) for r in rows] == [
        (dt.date(2015, 12, 30), 2015, 12),
        (None, None, None),
        (None, None, None),
    ]


def test_worldtemp_keeps_rows_with_one_measure(spark):
    df = spark.createDataFrame(
        [
            ("2000-01-01", "1", "2", "Paris", "France", "1N", "1E"),
            ("2000-02-01", "1", None, "Paris", "France", "1N", "1E"),
            ("2000-03-01", None, "2", "Paris", "France", "1N", "1E"),
            ("2000-04-01", None, None, "Paris", "France", "1N", "1E"),
            ("2000-01-01", "1", "2", "PARIS", "france", "2N", "2E"),
            ("2000-01-01", "1.0", "2", "paris", "France", "1N", "1E"),
        ],
        "dt string, AverageTemperature string, AverageTemperatureUncertainty string, City string, Country string, Latitude string, Longitude string",
    )
    rows = T.build_worldtemp(df).collect()
    # Both-null row dropped; case variants and coordinates merge; '1' and '1.0' stay apart.
    assert len(rows) == 4
    assert {r.city for r in rows} == {"PARIS"}


def test_pollution_drops_incomplete_rows_after_typing(spark):
    df = R.air_quality(
        spark,
        [
            {"date_local": "2016-01-01"},
            {"date_local": "2016-01-01", "co_aqi": "n/a"},
            {"date_local": "2016-01-01", "no2_aqi": "NaN"},
            {"date_local": "2016-01-01", "so2_aqi": None},
            {"date_local": "2016/01/02", "city": ""},
            {"date_local": "2016-01-01"},
        ],
    )
    rows = T.build_pollution(df).orderBy("no").collect()
    assert [r.no for r in rows] == ["0", "4", "5"]
    assert rows[1].date_local is None and rows[1].city == ""
    assert rows[0].date_local == dt.date(2016, 1, 1) and (rows[0].year, rows[0].month) == (2016, 1)


def test_demographic_casts_after_repeats_removed(spark):
    df = R.demographics(
        spark,
        [
            {"city": "Alpha", "state": "Aa", "total_population": "1000.7"},
            {"city": "ALPHA", "state": "AA", "total_population": "1000.7"},
            {"city": "Alpha", "state": "Aa", "total_population": "1000"},
            {"city": None, "state": "Aa", "total_population": "x"},
            {"city": "", "state": "Aa", "total_population": "5"},
        ],
    )
    rows = T.build_demographic(df).collect()
    assert sorted(("~" if r.city is None else r.city, r.total_population or -1) for r in rows) == [
        ("", 5),
        ("ALPHA", 1000),
        ("ALPHA", 1000),
        ("~", -1),
    ]


def test_airline_placeholders(spark):
    df = spark.createDataFrame(
        [
            ("1", "One", "\\N", "AA", "AAA", "ONE", "France", "Y"),
            ("2", "Two", "\\N", "-", "\\N", "TWO", "france", "N"),
            ("3", "Three", "x", "\\N", "C", "T", "Spain", "Y"),
            ("4", "Four", "x", None, "C", "T", "Spain", "Y"),
            ("5", "Five", "x", "", "C", "T", "Spain", "n"),
        ],
        "AirlineID string, Name string, Alias string, IATA string, ICAO string, Callsign string, Country string, Active string",
    )
    rows = T.build_airline(df).orderBy("airline_id").collect()
    assert [r.airline_id for r in rows] == ["1", "2", "5"]
    assert rows[0].alias is None and rows[1].country == "FRANCE"


def test_time_parts(spark):
    imm = spark.createDataFrame([(dt.date(2016, 1, 1), dt.date(2016, 1, 3)), (None, dt.date(2016, 1, 1))], "arrdate_todate date, depdate_todate date")
    wt = spark.createDataFrame([(dt.date(1743, 11, 1),)], "record_date date")
    pol = spark.createDataFrame([(None,)], "date_local date")
    rows = {r.date_ref: tuple(r)[1:] for r in T.build_time(imm, wt, pol).collect()}
    assert rows == {
        dt.date(2016, 1, 1): (1, 53, 1, 2016, 6),
        dt.date(2016, 1, 3): (3, 53, 1, 2016, 1),
        dt.date(1743, 11, 1): (
            1,
            dt.date(1743, 11, 1).isocalendar()[1],
            11,
            1743,
            dt.date(1743, 11, 1).isoweekday() % 7 + 1,
        ),
    }
