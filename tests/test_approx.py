"""Approximate queries stay within their stated error against exact answers."""

from pyspark.sql import functions as F

from citylake import jobs
from citylake.plans.lake import open_lake


def test_distinct_travelers_error(spark, data_root):
    src = f"{data_root}/sf0.01"
    lake = open_lake(spark, src)
    exact = lake.immigration.groupBy("year", "month", "i94port").agg(
        F.countDistinct("cicid").alias("exact")
    )
    est = jobs.approx_distinct_travelers_by_port(spark, src)
    cond = [est[c].eqNullSafe(exact[c]) for c in ("year", "month", "i94port")]
    rows = est.join(exact, cond, "full").select("travelers", "exact").collect()
    assert all(r.travelers is not None and r.exact is not None for r in rows)
    small = [r for r in rows if r.exact <= 100]
    assert all(r.travelers == r.exact for r in small)
    errs = [abs(r.travelers - r.exact) / r.exact for r in rows if r.exact > 0]
    assert max(errs) <= 0.10
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def _rank_ok(values, v, q, n):
    below = sum(x < v for x in values)
    at_or_below = sum(x <= v for x in values)
    return below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_stay_quantiles_error(spark, data_root):
    src = f"{data_root}/sf0.01"
    lake = open_lake(spark, src)
    stays = (
        lake.immigration.select("i94visa", F.datediff("depdate_todate", "arrdate_todate").alias("s"))
        .where("s IS NOT NULL AND s >= 0")
        .groupBy("i94visa")
        .agg(F.collect_list("s").alias("v"))
        .collect()
    )
    by_visa = {r.i94visa: r.v for r in stays}
    for r in jobs.approx_stay_quantiles(spark, src).collect():
        values = by_visa[r.i94visa]
        assert r.travelers == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and _rank_ok(values, v, q, len(values))


def test_no2_quantiles_error(spark, data_root):
    src = f"{data_root}/odd"
    daily = jobs.city_daily_air_quality(spark, src).where("date_local IS NOT NULL")
    by_city = {r.city: r.v for r in daily.groupBy("city").agg(F.collect_list("no2_aqi").alias("v")).collect()}
    for r in jobs.approx_city_no2_quantiles(spark, src).collect():
        values = by_city[r.city]
        assert r.days == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in values and _rank_ok(values, v, q, len(values))
