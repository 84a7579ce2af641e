"""Raw tables read from the original source files."""

import io
import os

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citylake.plans.lake import build_lake_from_files
from citylake.sources import sas
from citylake.sources.deliveries import TRAVEL_SCHEMA, delivered_table, read_delivery
from citylake.sources.raw import AIRLINES, DEMOGRAPHICS, PORT_CODES, SOURCE_FILES, TRAVEL, read_raw
from citylake.sources.sas_source import SasDataSource

FILES = "file_name string, source string, content binary"


@pytest.fixture(scope="module")
def delivery(spark, data_root):
    return read_raw(spark, f"{data_root}/sf0.01", SOURCE_FILES)


def _comparable(rows):
    return sorted(tuple("\0" if v is None or v != v else v for v in r) for r in rows)


def test_sas_records_equal_those_of_pandas(delivery):
    # The June batch has columns beyond the usual ones.
    some = delivery.where(F.col("file_name").rlike("jun|dec") & (F.col("source") == TRAVEL))
    expected = []
    for r in some.collect():
        pdf = pd.read_sas(io.BytesIO(r["content"]), format="sas7bdat", encoding="utf-8").rename(columns=str.lower)
        pdf["src_file"] = r["file_name"]
        pdf = pdf[TRAVEL_SCHEMA.fieldNames()].replace("", None)
        expected += pdf.itertuples(index=False, name=None)
    assert expected
    assert _comparable(delivered_table(some, TRAVEL).collect()) == _comparable(expected)


def test_slices_of_a_file_give_the_same_records(delivery, monkeypatch):
    file = delivery.where(F.col("source") == TRAVEL).orderBy("file_name").first()
    batch = pa.RecordBatch.from_pydict({"file_name": [file["file_name"]], "content": [bytes(file["content"])]})

    def records():
        slices = [b.to_pylist()[0] for b in sas._slices(iter([batch]))]
        parts = [sas.decode_slice(sas.json.loads(s["layout"]), s["pages"], TRAVEL_SCHEMA, "src_file", "f") for s in slices]
        return len(slices), pa.Table.from_batches(parts)

    whole = records()
    monkeypatch.setattr(sas, "SLICE_BYTES", 1)
    paged = records()
    assert whole[0] == 1 < paged[0]
    assert whole[1].to_pydict().__repr__() == paged[1].to_pydict().__repr__()


def test_other_content_gives_no_rows_and_cut_files_raise(spark, delivery):
    # Made up for the test: contents that are no SAS files.
    junk = spark.createDataFrame([("a", TRAVEL, None), ("b", TRAVEL, b""), ("c", TRAVEL, b"cicid\n1\n" * 99)], FILES)
    assert delivered_table(junk, TRAVEL).count() == 0
    content = bytes(delivery.where(F.col("source") == TRAVEL).first()["content"])
    with pytest.raises(ValueError, match="cut off"):
        sas.file_layout(content[: len(content) // 2])


def test_text_cells_pass_unchanged(spark):
    # Made up for the test: quoted separators and quotes, outer spaces, empty cells, no last line end.
    ports = 'Code,Label\nAAA,"TOWN, ZO   "\nBBB, say ""x""\n"C""C",\n,"a\\"'
    files = spark.createDataFrame(
        [("1.csv", PORT_CODES, ports.encode()), ("2.csv", PORT_CODES, b"value,i94prtl\nDDD,\xc3\x89T\xc3\x89\n"), ("3.csv", PORT_CODES, b"value,i94prtl\n")],
        FILES,
    )
    found = {tuple(r) for r in delivered_table(files, PORT_CODES).collect()}
    assert found == {("AAA", "TOWN, ZO   "), ("BBB", ' say ""x""'), ('C"C', None), (None, "a\\"), ("DDD", "ÉTÉ")}
    assert delivered_table(files, AIRLINES).count() == 0


def test_line_ends_and_line_breaks_in_quotes(spark):
    # Made up for the test.
    unix = 'Code,"La\nbel"\nAAA,"TOWN\nON TWO LINES, ZO"\n\nBBB,LAST\nCCC\n'
    windows = unix.replace("\n\n", "\n").replace("\n", "\r\n").replace("TOWN\r\n", "TOWN\n").encode()
    for content in (unix.encode(), windows, b"\xef\xbb\xbf" + windows):
        files = spark.createDataFrame([("1.csv", PORT_CODES, content), ("2.csv", PORT_CODES, None), ("3.csv", PORT_CODES, b"")], FILES)
        found = [tuple(r) for r in delivered_table(files, PORT_CODES).collect()]
        assert found == [("AAA", "TOWN\nON TWO LINES, ZO"), ("BBB", "LAST"), ("CCC", None)]


def test_data_source_splits_files(spark, delivery, scratch):
    some = delivery.where(F.col("file_name").rlike("jun|dec") & (F.col("source") == TRAVEL))
    for r in some.collect():
        with open(f"{scratch}/{r['file_name']}", "wb") as file:
            file.write(r["content"])
    with open(f"{scratch}/notes.txt", "w") as file:
        file.write("no SAS file")
    spark.dataSource.register(SasDataSource)
    read = spark.read.format("sas7bdat").option("sliceBytes", 1)
    table = read.schema(TRAVEL_SCHEMA).load(scratch)
    assert table.rdd.getNumPartitions() > 4
    assert _comparable(table.collect()) == _comparable(delivered_table(some, TRAVEL).collect())
    found = read.load(f"{scratch}/*dec*")
    assert found.columns[-1] == "src_file" and found.count() == table.where("src_file like '%dec%'").count()


def test_lake_from_a_folder_of_files(spark, delivery, scratch):
    for r in delivery.where(~F.col("file_name").rlike("temperature|i94_(feb|mar|apr|may|jun|jul|aug|sep|oct|nov)")).collect():
        os.makedirs(f"{scratch}/in/{r['source']}", exist_ok=True)
        with open(f"{scratch}/in/{r['source']}/{r['file_name']}", "wb") as file:
            file.write(r["content"])
    files = read_delivery(spark, f"{scratch}/in")
    rows = {r["table_name"]: r for r in build_lake_from_files(files, f"{scratch}/raw", f"{scratch}/lake").collect()}
    assert rows["Immigration"]["source_rows"] == 767 + 774
    assert rows["Demographic"]["source_rows"] == delivered_table(delivery, DEMOGRAPHICS).count()
    assert (rows["WorldTemp"]["source_rows"], rows["WorldTemp"]["row_count"]) == (0, 0)
    assert rows["Time"]["source_rows"] is None and rows["Time"]["row_count"] > 0
    assert 0 < rows["Immigration"]["row_count"] <= 767 + 774
