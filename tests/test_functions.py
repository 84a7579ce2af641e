"""Column expressions: date conversion, date-text validation, casts and label parts."""

from citylake.functions import text_to_double, text_to_int
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citylake.functions import (
    calendar_parts,
    date_text_is_valid,
    label_part,
    sas_days_to_date,
    text_to_int,
    trim_spaces,
    whole_number_text,
)


def _one_col(spark, values, typ):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def test_sas_dates(spark):
    values = [20454.0, 20545.9, -0.5, 0.0, None, float("nan"), 1e12, -1e12, 0.5]
    got = [r[0] for r in _one_col(spark, values, "double").select(sas_days_to_date("x")).collect()]
    assert got == [
        dt.date(2016, 1, 1),
        dt.date(2016, 4, 1),
        dt.date(1959, 12, 31),
        None,
        None,
        None,
        None,
        None,
        dt.date(1960, 1, 1),
    ]


def test_sas_zero_kept_when_asked(spark):
    got = _one_col(spark, [0.0], "double").select(sas_days_to_date("x", zero_is_null=False)).first()[0]
    assert got == dt.date(1960, 1, 1)


VALID = ["2016-01-05", "2016-1-5", "2016-02-29", "1743-11-01"]
INVALID = [
    "2015-02-29",
    "2016-13-01",
    "2016",
    "2016-01",
    "2016-01-05 10:00:00",
    "0000-01-01",
    "",
    None,
    "2016/03/04",
    "20160304",
    " 2016-01-05",
    "2016-01-05\n",
]


def test_date_text_validation(spark):
    df = _one_col(spark, VALID + INVALID, "string").select("x", date_text_is_valid("x").alias("ok"))
    got = {r.x: r.ok for r in df.collect()}
    assert all(got[v] for v in VALID)
    assert not any(got[v] for v in INVALID)


def _python_valid(text: str) -> bool:
    import re

    if not re.fullmatch(r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return False
    y, m, d = (int(p) for p in text.split("-"))
    try:
        dt.date(y, m, d)
    except ValueError:
        return False
    return True


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\Z"),
            st.dates().map(lambda d: d.isoformat()),
            st.text(alphabet="0123456789-/ :", max_size=12),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_date_text_validation_matches_python(spark, texts):
    df = _one_col(spark, texts, "string").select("x", date_text_is_valid("x").alias("ok"))
    for r in df.collect():
        assert r.ok == _python_valid(r.x), r.x


def test_label_parts(spark):
    labels = ["ALPHA, AA", "ALPHA", "ALPHA, NORTH, AA", "  BETA ,  BB  ", "\tGAMMA, CC", "DELTA,"]
    df = _one_col(spark, labels, "string").select(
        trim_spaces("x").alias("t"), label_part("x", 0).alias("c"), label_part("x", 1).alias("s")
    )
    got = [tuple(r) for r in df.collect()]
    assert got == [
        ("ALPHA, AA", "ALPHA", "AA"),
        ("ALPHA", "ALPHA", None),
        ("ALPHA, NORTH, AA", "ALPHA", "NORTH"),
        ("BETA ,  BB", "BETA", "BB"),
        ("\tGAMMA, CC", "\tGAMMA", "CC"),
        ("DELTA,", "DELTA", ""),
    ]


def test_text_to_int(spark):
    got = [r[0] for r in _one_col(spark, ["12", "12.7", "x", "-3.9", "8100000.0", None, "1e3"], "string").select(text_to_int("x")).collect()]
    assert got == [12, 12, None, -3, 8100000, None, 1000]


def test_whole_number_text(spark):
    got = [r[0] for r in _one_col(spark, [999.0, 101.0, 101.5, None], "double").select(whole_number_text("x")).collect()]
    assert got == ["999", "101", "101.5", None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 1, 3),)], "d date")
    parts = calendar_parts("d")
    got = [tuple(r) for r in df.select(*[parts[k] for k in ("day", "week", "month", "year", "weekday")]).collect()]
    assert got == [(1, 53, 1, 2016, 6), (3, 53, 1, 2016, 1)]


def test_expressions_need_no_python(spark):
    df = _one_col(spark, ["2016-01-05"], "string").select(date_text_is_valid("x"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def _python_sas_date(x):
    import math

    if x is None or math.isnan(x) or x == 0:
        return None
    try:
        return dt.date(1960, 1, 1) + dt.timedelta(days=math.floor(x))
    except OverflowError:
        return None


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.floats(min_value=-800000, max_value=3000000),
            st.just(float("nan")),
            st.integers(min_value=-5, max_value=30000).map(float),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_sas_dates_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.d for r in df.select("i", sas_days_to_date("x").alias("d")).collect()}
    for i, v in enumerate(values):
        assert got[i] == _python_sas_date(v), v


def test_numbers_with_type_suffix_are_no_numbers(spark):
    texts = ["12d", "1f", "3.5D", "12", "1e3", "0.0", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(text_to_double("t"), text_to_int("t")).collect()]
    assert got == [(None, None)] * 3 + [(12.0, 12), (1000.0, 1000), (0.0, 0), (None, None), (None, None)]
