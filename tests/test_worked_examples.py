"""Queries on small inputs whose results are written out by hand."""

import datetime as dt
import os

from citylake import jobs
from citylake.plans import climate, travel, visitors
from citylake.plans.lake import open_lake
from citylake.sources.files import data_files, finished_folders
from tests import rawdata as R

JAN, FEB = "i94_jan16_sub.sas7bdat", "i94_feb16_sub.sas7bdat"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _record(cicid, day, src_file=JAN, **more):
    month = 1.0 if src_file == JAN else 2.0
    return {"cicid": float(cicid), "arrdate": R.day(day), "src_file": src_file, "i94yr": 2016.0, "i94mon": month} | more


def test_duplicates_and_reconciliation(spark):
    day = dt.date(2016, 1, 5)
    rows = [_record(1, day), _record(1, day), _record(2, day), _record(2, day, FEB, gender="X"), _record(3, day)]
    raw = R.travel(spark, rows)
    assert _rows(travel.duplicate_travel_records(raw)) == [(1, 2, 1, True), (2, 2, 2, False)]
    got = _rows(travel.reconcile_travel_counts(raw, R.codes(spark)))
    assert got == [(FEB, 1, 1, 1, 0), (JAN, 4, 3, 3, -1)]
    issues = {r["issue"]: r["records"] for r in travel.travel_record_issues(raw, R.codes(spark)).collect()}
    assert issues["repeated_in_file"] == 1
    assert issues["repeated_across_files"] == 2
    assert issues["late_record"] == 1


def test_merging_batches_keeps_the_latest_row_whole(spark, scratch):
    day = dt.date(2016, 1, 5)
    old = R.travel(spark, [_record(1, day, gender="F"), _record(2, day)])
    new = R.travel(spark, [_record(1, day, FEB, gender=None)])
    for order in ([old, new], [new, old], [old, new, old]):
        merged = None
        for batch in order:
            merged = visitors.merge_batches(merged, batch)
        got = visitors.current_records(merged).select("cicid", "gender", "src_file", "batches")
        assert _rows(got)[0] == (1.0, None, FEB, 2)
        assert got.count() == 2
    root = f"{scratch}/current"
    first = visitors.store_merged(spark, old, root)
    assert visitors.store_merged(spark, new, root).count() == first.count() == 2


def test_changes_leave_the_stored_table_alone(spark, scratch):
    day = dt.date(2016, 1, 5)
    batches = [R.travel(spark, [_record(i, day, src_file=f"b{i}", i94mon=float(i)), _record(0, day, src_file=f"b{i}", i94mon=float(i))]) for i in range(1, 6)]
    root, whole = f"{scratch}/changes", None
    for batch in batches:
        before = set(data_files(spark, root))
        stored = visitors.store_merged(spark, batch, root, most_changes=3)
        assert before <= set(data_files(spark, root))
        whole = visitors.merge_batches(whole, batch)
        assert sorted(map(str, stored.collect())) == sorted(map(str, whole.collect()))
    kinds = [f.rsplit("/", 1)[1].split("-")[1] for f in finished_folders(spark, root)]
    assert kinds == ["change"] * 4 + ["whole", "change"]


def test_visitors_leave_on_their_departure_day(spark):
    start = dt.date(2016, 1, 1)
    day = lambda n: start + dt.timedelta(n)
    port = R.codes(spark).ports.first()["value"]
    rows = [
        _record(1, day(0), i94port=port, depdate=R.day(day(2))),
        _record(2, day(1), i94port=port, depdate=None),
        _record(3, day(3), i94port=port, depdate=R.day(day(3))),
    ]
    got = visitors.city_visitor_stock(R.travel(spark, rows), R.codes(spark).ports.where(f"value = '{port}'").limit(1))
    assert [r[1:] for r in _rows(got)] == [(day(0), 1, 0), (day(1), 1, 1), (day(2), 0, 1), (day(3), 0, 1)]


def test_gap_months_and_anomaly(spark):
    rows = [("A", "X", dt.date(2000, 1, 1), 1.0), ("A", "X", dt.date(2001, 1, 1), 3.0), ("A", "X", dt.date(2001, 2, 1), 9.0)]
    table = spark.createDataFrame(rows, "city string, country string, record_date date, averagetemperature double")
    table = table.selectExpr("*", "year(record_date) year", "month(record_date) month")
    gaps = _rows(climate.temperature_gap_months(table))
    assert gaps == [("A", "X", dt.date(2000, 1, 1), dt.date(2001, 2, 1), 14, 3, 11)]
    assert [r[-2:] for r in _rows(climate.temperature_anomaly(table))] == [(2.0, -1.0), (2.0, 1.0), (9.0, 0.0)]


def test_results_stay_readable_and_only_needed_tables_are_built(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    first = jobs.build_airline_table(spark, src)
    jobs.build_airline_table(spark, src)
    assert first.count() > 0
    copy = f"{scratch}/source"
    os.makedirs(copy)
    for name in os.listdir(src):
        os.symlink(f"{src}/{name}", f"{copy}/{name}")
    jobs.namesake_cities(spark, copy).collect()
    root = open_lake(spark, copy).root.removeprefix("file:")
    assert os.listdir(f"{root}/_ready") == ["Demographic"]


def test_flagship_for_another_month_and_city(spark, data_root):
    src = f"{data_root}/sf0.01"
    july = jobs.population_air_trend(spark, src, 2016, 7)
    found = july.collect()
    assert found and {r["date_arr"].month for r in found} == {7}
    city = found[0]["city"]
    one = jobs.population_air_trend(spark, src, 2016, 7, city)
    assert _rows(one) == sorted((tuple(r) for r in found if r["city"] == city), key=str)
    assert jobs.population_air_trend(spark, src, 1999, 1).count() == 0
