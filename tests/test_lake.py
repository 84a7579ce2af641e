"""The lake: counts observed while writing equal stored counts, and a rebuild over the
same inputs leaves the same tables."""

from citylake.plans.lake import LAKE_TABLES, Lake, build_lake, required_key_violations, stored_row_counts
from citylake.sources.lake import read_partition, write_table
from citylake.sources.raw import RawSources


def test_rebuild_is_stable(spark, data_root, scratch):
    raw = RawSources.read(spark, f"{data_root}/odd")
    first = {r.table_name: r.row_count for r in build_lake(spark, raw, scratch).collect()}
    lake = Lake(spark, scratch)
    snapshot = {n: lake.table(n).exceptAll(lake.table(n).limit(0)).collect() for n in ("Demographic", "Airline")}
    second = {r.table_name: r.row_count for r in build_lake(spark, raw, scratch).collect()}
    assert first == second
    assert set(first) == set(LAKE_TABLES)
    stored = {r.table_name: r.row_count for r in stored_row_counts(lake).collect()}
    assert stored == first
    for n, rows in snapshot.items():
        assert sorted(map(tuple, lake.table(n).collect()), key=str) == sorted(map(tuple, rows), key=str)
    # No staging folders or extra tables are left under the lake root.
    import os

    assert sorted(os.listdir(scratch)) == sorted(LAKE_TABLES)
    rules = {(r.table_name, r.column_name): r.violations for r in required_key_violations(lake).collect()}
    assert len(rules) == 10 and rules[("Immigration", "cicid")] == 0


def test_appended_batch_joins_its_month(spark, scratch):
    schema = "id long, year int, month int"
    first = spark.createDataFrame([(1, 2016, 1), (2, 2016, 2)], schema)
    second = spark.createDataFrame([(3, 2016, 2), (4, 2016, 3)], schema)
    assert write_table(first, scratch, ("year", "month")) == 2
    assert write_table(second, scratch, ("year", "month"), mode="append") == 2
    stored = {m: {r.id for r in read_partition(spark, scratch, first.schema, year=2016, month=m).collect()} for m in (1, 2, 3)}
    assert stored == {1: {1}, 2: {2, 3}, 3: {4}}
