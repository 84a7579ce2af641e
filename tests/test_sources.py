"""Readers and writers: delimited text, the distributed batch-file reader, the lake."""

import os

from pyspark.sql import functions as F

from citylake.plans.schemas import IMMIGRATION
from citylake.sources import text_files
from citylake.sources.lake import read_partition, read_table, table_exists, write_table
from citylake.sources.raw import AIR_QUALITY, DEMOGRAPHICS, TRAVEL, read_raw


def _rows(df):
    return sorted(tuple("\0" if v is None else v for v in r) for r in df.collect())


def test_demographics_csv_round_trip(spark, data_root, scratch):
    raw = read_raw(spark, f"{data_root}/odd", DEMOGRAPHICS)
    headers = {
        "city": "City", "state": "State", "median_age": "Median Age",
        "male_population": "Male Population", "female_population": "Female Population",
        "total_population": "Total Population", "number_of_veterans": "Number of Veterans",
        "foreign_born": "Foreign-born", "average_household_size": "Average Household Size",
        "state_code": "State Code", "race": "Race", "count": "Count",
    }
    path = f"{scratch}/demographics"
    raw.select(*[F.col(c).alias(h) for c, h in headers.items()]).coalesce(1).write.option(
        "header", True
    ).option("sep", ";").option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(path)
    back = text_files.read_demographics(spark, path)
    assert back.columns == raw.columns
    # Empty text is written as an empty quoted field and read back as NULL by CSV
    # semantics; compare with empty text folded into NULL.
    fold = lambda df: df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])
    assert _rows(fold(back)) == _rows(fold(raw))


def test_air_quality_headers_normalized(spark, data_root, scratch):
    raw = read_raw(spark, f"{data_root}/sf0.001", AIR_QUALITY).limit(50)
    path = f"{scratch}/air"
    renamed = raw.withColumnRenamed("source_row", "_c0_tmp")
    pdf = renamed.toPandas()
    pdf.columns = [""] + [c.replace("_", " ").upper() if c.startswith(("no2", "o3", "so2", "co")) else c.replace("_", " ").title() for c in pdf.columns[1:]]
    os.makedirs(path)
    pdf.to_csv(f"{path}/part.csv", index=False)
    back = text_files.read_air_quality(spark, path)
    assert back.columns[0] == "source_row"
    assert set(back.columns) == set(raw.columns)


def test_write_counts_rows_and_month_reads_prune(spark, data_root, scratch):
    from citylake.plans import tables as T
    from citylake.sources.raw import CodeLists

    travel = read_raw(spark, f"{data_root}/sf0.001", TRAVEL)
    imm = T.build_immigration(travel, CodeLists.read(spark, f"{data_root}/sf0.001"))
    path = f"{scratch}/Immigration"
    n = write_table(imm, path, ("year", "month"))
    assert n == imm.count() == read_table(spark, path, IMMIGRATION).count()
    jan = read_partition(spark, path, IMMIGRATION, year=2016, month=1)
    assert jan.inputFiles() and all("/year=2016/month=1/" in f for f in jan.inputFiles())
    assert read_partition(spark, path, IMMIGRATION, year=1999, month=1).count() == 0
    assert jan.count() == imm.where("year = 2016 AND month = 1").count()
    assert table_exists(spark, path) and not table_exists(spark, f"{scratch}/missing")


def test_rewrite_replaces_whole_table(spark, scratch):
    path = f"{scratch}/t"
    a = spark.createDataFrame([(1, 2016, 1), (2, 2016, 2)], "x int, year int, month int")
    b = spark.createDataFrame([(3, 2016, 1)], "x int, year int, month int")
    write_table(a, path, ("year", "month"))
    write_table(b, path, ("year", "month"))
    assert [r.x for r in spark.read.parquet(path).collect()] == [3]
    write_table(a.where("x = 2"), path, ("year", "month"), overwrite_scope="dynamic")
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [2, 3]


def test_tagged_files_single_scan(spark, data_root, scratch):
    from citylake.sources.raw import read_tagged_files

    travel = read_raw(spark, f"{data_root}/sf0.001", TRAVEL)
    files = sorted(r[0] for r in travel.select("src_file").distinct().collect())[:2]
    paths = []
    for i, f in enumerate(files):
        part = travel.where(F.col("src_file") == f).drop("src_file")
        if i == 1:
            part = part.drop("occup")  # a batch file without one column
        p = f"{scratch}/{f}.parquet"
        part.toPandas().to_parquet(p)
        paths.append(p)
    df = read_tagged_files(spark, paths)
    assert df.count() == travel.where(F.col("src_file").isin(*files)).count()
    assert {r[0] for r in df.select("src_file").distinct().collect()} == {f"{f}.parquet" for f in files}
    assert df.where(F.col("src_file") == f"{files[1]}.parquet").where(F.col("occup").isNotNull()).count() == 0
