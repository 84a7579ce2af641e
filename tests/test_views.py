"""SQL over named DataFrames, the SQL-callable date validator, and glob reads."""

from pyspark.sql import functions as F

from citylake.functions import date_text_is_valid
from citylake.sources.lake import read_leaf_glob, write_table
from citylake.sources.views import register_date_validator, sql_over_views


def test_sql_validator_matches_expression(spark):
    register_date_validator(spark)
    texts = ["2016-01-05", "2016-1-5", "2015-02-29", "2016-01-05 10:00:00", "0000-01-01", "", None, "2016-01-05\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = sql_over_views(spark, {"texts": df}, "SELECT t, isdate(t) AS ok FROM texts WHERE NOT isdate(t) OR isdate(t)")
    ref = {r.t: r.ok for r in df.select("t", date_text_is_valid("t").alias("ok")).collect()}
    rows = {r.t: r.ok for r in got.collect()}
    assert rows == ref
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_leaf_glob_keeps_partition_columns(spark, scratch):
    df = spark.createDataFrame([(1, 2016, 1), (2, 2016, 2), (3, 2015, 12)], "x int, year int, month int")
    write_table(df, f"{scratch}/t", ("year", "month"))
    got = read_leaf_glob(spark, f"{scratch}/t", "year=2016/month=*/*.parquet")
    assert set(got.columns) == {"x", "year", "month"}
    assert sorted((r.x, r.year, r.month) for r in got.collect()) == [(1, 2016, 1), (2, 2016, 2)]
    assert got.where(F.col("month") == 2).count() == 1
