"""SAS7BDAT files as a Spark data source that splits large files.

    spark.dataSource.register(SasDataSource)
    spark.read.format("sas7bdat").load("/mnt/shared/travel/*.sas7bdat")

Only the pages' heads are read to plan a file; its records are read by as many tasks as it has slices.
The files lie in a folder that all machines have mounted. For other stores there is
:func:`citylake.sources.deliveries.read_delivery`.
"""

from __future__ import annotations

import glob
import mmap
import os
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from citylake.sources.sas import SLICE_BYTES, decode_slice, file_layout, layout_slices

FILE_COLUMN = "src_file"


def _files(path: str) -> list[str]:
    path = path.removeprefix("file://").removeprefix("file:")
    found = glob.glob(f"{path}/*" if os.path.isdir(path) else path)
    return sorted(f for f in found if os.path.isfile(f) and os.path.getsize(f) and not os.path.basename(f).startswith((".", "_")))


def _layout(path: str) -> dict | None:
    with open(path, "rb") as file, mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) as content:
        try:
            return file_layout(content)
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error


@dataclass
class SasSlice(InputPartition):
    """Consecutive pages of one file."""

    path: str
    start: int
    length: int
    layout: dict


class SasReader(DataSourceReader):
    def __init__(self, schema: StructType, path: str, slice_bytes: int):
        self.schema, self.path, self.slice_bytes = schema, path, slice_bytes

    def partitions(self) -> list[SasSlice]:
        layouts = ((path, _layout(path)) for path in _files(self.path))
        return [
            SasSlice(path, layout["header"] + first * layout["page"], pages * layout["page"], part)
            for path, layout in layouts
            if layout
            for first, pages, part in layout_slices(layout, self.slice_bytes)
        ]

    def read(self, partition: SasSlice | None) -> Iterator[pa.RecordBatch]:
        # Without any slice Spark asks for one read without a partition.
        if partition is not None:
            with open(partition.path, "rb") as file:
                file.seek(partition.start)
                pages = file.read(partition.length)
            yield decode_slice(partition.layout, pages, self.schema, FILE_COLUMN, os.path.basename(partition.path))


class SasDataSource(DataSource):
    """Options: ``path`` (a file, folder or pattern) and ``sliceBytes``, about the bytes that a task reads.

    Without a schema the columns are those of the first file, and ``src_file``. A given schema finds
    columns by name in any letter case; those that a file lacks are null.
    """

    @classmethod
    def name(cls) -> str:
        return "sas7bdat"

    def schema(self) -> StructType:
        layout = next(filter(None, map(_layout, _files(self.options["path"]))), None)
        if layout is None:
            raise ValueError(f"no SAS7BDAT file in {self.options['path']}")
        kinds = [(name, DoubleType() if is_number else StringType()) for name, _, _, is_number in layout["columns"]]
        return StructType([StructField(*c) for c in [*kinds, (FILE_COLUMN, StringType())]])

    def reader(self, schema: StructType) -> SasReader:
        return SasReader(schema, self.options["path"], int(self.options.get("sliceBytes", SLICE_BYTES)))
