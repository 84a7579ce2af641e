"""Physical plans: lookups broadcast, flows aggregate once, no Python on the hot path."""

import pytest

from citylake.plans import flows, visitors
from citylake.plans import tables as T
from citylake.plans.schemas import WRITE_SPREAD
from citylake.sources.raw import AIR_QUALITY, TEMPERATURE, TRAVEL, CodeLists, read_raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoding_broadcasts_code_lists(spark, data_root):
    src = f"{data_root}/sf0.001"
    plan = _plan(T.build_immigration(read_raw(spark, src, TRAVEL), CodeLists.read(spark, src)))
    assert plan.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_flows_need_one_aggregation_and_no_join(spark, data_root):
    src = f"{data_root}/sf0.001"
    imm = T.build_immigration(read_raw(spark, src, TRAVEL), CodeLists.read(spark, src))
    plan = _plan(flows.daily_port_flows(imm))
    assert "SortMergeJoin" not in plan and "FullOuter" not in plan
    assert "Generate" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    src = f"{data_root}/sf0.001"
    df = read_raw(spark, src, TRAVEL).select("src_file", "arrdate")
    plan = _plan(df)
    assert "ReadSchema: struct<arrdate:double,src_file:string>" in plan


def test_top_k_is_not_a_full_sort(spark):
    from pyspark.sql import functions as F

    from citylake.operators.ranking import top_k

    df = spark.range(1000).withColumn("v", F.col("id") % 7)
    out = top_k(df, [F.col("v").desc(), F.col("id")], 3)
    assert "TakeOrderedAndProject" in _plan(out)
    assert [r.id for r in out.collect()] == [6, 13, 20]


def test_flagship_reads_only_its_month(spark, data_root):
    from citylake import jobs

    trend = jobs.population_air_trend(spark, f"{data_root}/sf0.001")
    files = trend.inputFiles()
    # The flat Demographic table has no month folders.
    monthly = [f for f in files if "/Demographic/" not in f]
    assert {f.split("/")[-4] for f in monthly} == {"Immigration", "Pollution"}
    assert all("/year=2016/month=1/" in f for f in monthly)
    assert "Python" not in _plan(trend)


def _row_shuffles(df) -> int:
    """Shuffles of the plan, without those of the port list."""
    return sum("Exchange " in line and "Broadcast" not in line and "i94prtl" not in line for line in _plan(df).splitlines())


def test_immigration_is_shuffled_once(spark, data_root):
    src = f"{data_root}/sf0.001"
    assert _row_shuffles(T.build_immigration(read_raw(spark, src, TRAVEL), CodeLists.read(spark, src))) == 1
    assert WRITE_SPREAD["Immigration"] == "keep"


@pytest.mark.parametrize(
    ("name", "build", "source"), [("Pollution", T.build_pollution, AIR_QUALITY), ("WorldTemp", T.build_worldtemp, TEMPERATURE)]
)
def test_dated_readings_are_shuffled_once(spark, data_root, name, build, source):
    assert _row_shuffles(build(read_raw(spark, f"{data_root}/sf0.001", source))) == 1
    assert WRITE_SPREAD[name] == "keep"


def test_merging_batches_needs_no_pass_before_the_shuffle(spark, data_root):
    merged = visitors.merge_batches(None, read_raw(spark, f"{data_root}/sf0.001", TRAVEL))
    assert _row_shuffles(merged) == 1
    assert "Aggregate" not in _plan(merged)
