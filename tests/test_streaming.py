"""Streaming ingest: batches of many part files count as a whole, a restart picks up new
batches only, and replaying a batch publishes nothing twice."""

import datetime as dt
import os

from citylake.plans import tables as T
from citylake.sources.raw import read_tagged_files
from citylake.streaming import travel as S
from tests import rawdata as R


def _land(spark, df, scratch, name, parts=6):
    """Land ``df`` as a folder of several part files and announce it."""
    folder = f"{scratch}/landing/batches/{name}"
    df.repartition(parts).write.parquet(folder)
    S.announce_batch(spark, f"{scratch}/landing", folder)
    return folder


def _travel_rows(spark, src_file, n, start):
    return R.travel(
        spark,
        [
            {"cicid": float(start + i), "src_file": src_file, "arrdate": R.day(dt.date(2016, 1, 1 + i % 28))}
            for i in range(n)
        ]
        + [{"cicid": float(start), "src_file": src_file, "arrdate": R.day(dt.date(2016, 1, 1))}],
    )


def test_restart_ingests_each_file_once(spark, scratch):
    codes = R.codes(spark)
    a = _travel_rows(spark, "i94_jan16_sub.sas7bdat", 5, 100)
    b = _travel_rows(spark, "i94_feb16_sub.sas7bdat", 4, 200)
    landing = f"{scratch}/landing"
    _land(spark, a, scratch, "a")
    args = (spark, landing, a.schema, codes, f"{scratch}/Immigration", f"{scratch}/checkpoint")
    S.start_travel_ingest(*args).awaitTermination()
    first = S.read_ingested(spark, f"{scratch}/Immigration").count()
    _land(spark, b, scratch, "b")
    S.start_travel_ingest(*args).awaitTermination()
    S.start_travel_ingest(*args).awaitTermination()
    got = S.read_ingested(spark, f"{scratch}/Immigration")
    expected = T.build_immigration(a.unionByName(b), codes)
    assert first == 5
    assert got.count() == expected.count() == 9
    assert got.exceptAll(expected).count() == 0


def test_replayed_batch_publishes_once(spark, scratch):
    rows = T.build_immigration(_travel_rows(spark, "i94_mar16_sub.sas7bdat", 6, 300), R.codes(spark))
    root = f"{scratch}/Immigration"
    S.publish_batch(spark, rows, root, "march")
    S.publish_batch(spark, rows, root, "march")
    assert S.read_ingested(spark, root).count() == rows.count() == 6


def test_copies_in_different_parts_count_once(spark, scratch):
    one = {"cicid": 1.0, "src_file": "i94_jan16_sub.sas7bdat", "arrdate": R.day(dt.date(2016, 1, 5))}
    batch = R.travel(spark, [one] * 12)
    codes = R.codes(spark)
    folder = _land(spark, batch, scratch, "jan", parts=12)
    assert len([f for f in os.listdir(folder.removeprefix("file:")) if f.startswith("part-")]) > 4
    S.announce_batch(spark, f"{scratch}/landing", folder)
    S.start_travel_ingest(
        spark, f"{scratch}/landing", batch.schema, codes, f"{scratch}/Immigration", f"{scratch}/checkpoint"
    ).awaitTermination()
    assert S.read_ingested(spark, f"{scratch}/Immigration").count() == 1
    tagged = read_tagged_files(spark, [folder], "batch")
    assert {r["batch"] for r in tagged.select("batch").collect()} == {"jan"}


def test_late_records_of_closed_days_are_cut_off(spark, scratch):
    def land(*days, **more):
        rows = [{"cicid": float(100 * d + n), "arrdate": R.day(dt.date(2016, 1, d)), **more} for n, d in enumerate(days)]
        R.travel(spark, rows).write.mode("append").parquet(f"{scratch}/landing")
        schema = R.travel(spark, rows[:1]).schema
        S.start_closed_port_days(spark, f"{scratch}/landing", schema, f"{scratch}/days", f"{scratch}/checkpoint", 5).awaitTermination()
        found = spark.read.schema("arrival_date date, i94port string, arrivals bigint").parquet(f"{scratch}/days").collect()
        return sorted((r["arrival_date"].day, r["arrivals"]) for r in found)

    assert land(1, 2, 2, 10, 12) == [(1, 1), (2, 2)]
    # The 3rd is closed, the 10th is still open; the same record of the 12th comes again.
    assert land(3, 10) == [(1, 1), (2, 2)]
    assert land(12, cicid=1204.0) == [(1, 1), (2, 2)]
    # A date after the batch's month closes nothing.
    assert land(1, arrdate=R.day(dt.date(2030, 1, 1))) == [(1, 1), (2, 2)]
    assert land(28) == [(1, 1), (2, 2), (10, 2), (12, 1)]
