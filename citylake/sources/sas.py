"""Distributed reading of SAS7BDAT files.

A file is a header and pages of equal size; a few pages describe the columns, the others hold
fixed-width records. So a large file needs no single reader: one task finds its layout and
cuts it into slices of pages, and the slices are decoded by all tasks, column by column.
Uncompressed files of either byte order and word size can be read.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from mmap import mmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructType

MAGIC = bytes(12) + bytes.fromhex("c2ea8160b31411cfbd92080009c7318c181f1011")
# Signatures of the page parts that describe a table.
ROW_SIZE, TEXT, NAMES, ATTRIBUTES = 0xF7F7F7F7, 0xFFFFFFFD, 0xFFFFFFFF, 0xFFFFFFFC
PAGE_KIND, DATA_PAGE, MIXED_PAGE = 0x0F00, 0x0100, 0x0200
UTF8_CODE = 20
SLICE_BYTES = 4 << 20

SLICE_SCHEMA = "file_name string, first_page int, layout string, pages binary"


def file_layout(content: bytes | mmap | None) -> dict | None:
    """Where the records of a SAS7BDAT file lie: ``header`` and ``page`` size, ``width`` of a
    record, ``spots`` (page, position in it, records) and ``columns`` (name, position, length,
    is number). None if ``content`` is no such file.

    Raises ValueError if fewer records can be found than the header declares, which is so for
    compressed and for cut-off files."""
    if not content or content[: len(MAGIC)] != MAGIC or len(content) < 288:
        return None
    wide, shift = content[32] == ord("3"), 4 * (content[35] == ord("3"))
    order = "<" if content[37] == 1 else ">"
    word, word_code = (8, "Q") if wide else (4, "I")

    def number(at: int, code: str = "I") -> int:
        return struct.unpack_from(order + code, content, at)[0]

    header, page = number(196 + shift), number(200 + shift)
    front = 32 if wide else 16
    pointer = 3 * word
    texts, names, columns, spots = [], [], [], []
    width = declared = mixed_rows = found = 0
    for index in range((len(content) - header) // page):
        start = header + index * page
        kind, blocks, parts = struct.unpack_from(order + "HHH", content, start + front)
        kind &= PAGE_KIND
        for i in range(parts if kind != DATA_PAGE else 0):
            at = start + front + 8 + i * pointer
            offset, length = number(at, word_code), number(at + word, word_code)
            if not length or content[at + 2 * word] == 1:
                continue
            part = start + offset
            body = part + word
            signature = number(part + (4 if wide and order == ">" else 0))
            if signature == ROW_SIZE:
                width, declared, mixed_rows = (number(part + k * word, word_code) for k in (5, 6, 15))
            elif signature == TEXT:
                texts.append(content[body : body + number(body, "H")])
            elif signature == NAMES:
                names += [struct.unpack_from(order + "HHH", content, body + 8 * (k + 1)) for k in range((length - 2 * word - 12) // 8)]
            elif signature == ATTRIBUTES:
                for k in range((length - 2 * word - 12) // (word + 8)):
                    entry = body + 8 + k * (word + 8)
                    columns.append((number(entry, word_code), number(entry + word), content[entry + word + 6] == 1))
        if kind in (DATA_PAGE, MIXED_PAGE):
            begin = front + 8 + (-(-parts * pointer // 8) * 8 if kind == MIXED_PAGE else 0)
            rows = min(blocks if kind == DATA_PAGE else mixed_rows, declared - found)
            if rows:
                spots.append((index, begin, rows))
                found += rows
    if found != declared:
        raise ValueError(f"{found} of {declared} records found: the file is compressed or cut off")
    encoding = "utf-8" if content[70] == UTF8_CODE else "latin-1"
    named = [(texts[t][o : o + n].decode(encoding), *c) for (t, o, n), c in zip(names, columns)]
    return {"header": header, "page": page, "order": order, "encoding": encoding, "width": width, "spots": spots, "columns": named}


def layout_slices(layout: dict, slice_bytes: int) -> Iterator[tuple[int, int, dict]]:
    """``(first page, pages, layout)`` of slices of about ``slice_bytes``; each one's layout counts
    pages from its own start."""
    step, spots = max(1, slice_bytes // layout["page"]), layout["spots"]
    for at in range(0, len(spots), step):
        some = spots[at : at + step]
        first = some[0][0]
        yield first, some[-1][0] + 1 - first, layout | {"spots": [(i - first, begin, rows) for i, begin, rows in some]}


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            content = content.as_py()
            try:
                layout = file_layout(content)
            except (ValueError, struct.error) as error:
                raise ValueError(f"{name}: {error}") from error
            if layout is None:
                continue
            header, page = layout["header"], layout["page"]
            for base, pages, part in layout_slices(layout, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name], pa.string()),
                        pa.array([base], pa.int32()),
                        pa.array([json.dumps(part)]),
                        pa.array([content[header + base * page : header + (base + pages) * page]], pa.binary()),
                    ],
                    ["file_name", "first_page", "layout", "pages"],
                )


def _numbers(cells: np.ndarray, order: str) -> pa.Array:
    """Doubles from their stored bytes; shortened ones lack their least significant bytes."""
    full = np.zeros((len(cells), 8), np.uint8)
    if order == "<":
        full[:, 8 - cells.shape[1] :] = cells
    else:
        full[:, : cells.shape[1]] = cells
    values = full.view(order + "f8").ravel().astype(np.float64)
    return pa.array(values, mask=np.isnan(values))


def _texts(cells: np.ndarray, encoding: str) -> pa.Array:
    """Texts without the blanks that fill their cells; null if nothing is left."""
    coded = pa.array(np.ascontiguousarray(cells).view(f"S{cells.shape[1]}").ravel().tolist(), pa.binary()).dictionary_encode()
    words = [w.decode(encoding, "replace").rstrip(" ") or None for w in coded.dictionary.to_pylist()]
    return pa.array(words, pa.string()).take(coded.indices)


def decode_slice(layout: dict, pages: bytes, schema: StructType, file_column: str, name: str) -> pa.RecordBatch:
    """The records of one slice in the columns of ``schema``, found by name in any letter case."""
    width = layout["width"]
    rows = np.concatenate(
        [
            np.frombuffer(pages, np.uint8, n * width, i * layout["page"] + begin).reshape(n, width)
            for i, begin, n in layout["spots"]
        ]
    )
    stored = {c[0].lower(): c[1:] for c in reversed(layout["columns"])}
    out = []
    for field in schema.fields:
        text = isinstance(field.dataType, StringType)
        if field.name == file_column:
            out.append(pa.array([name] * len(rows), pa.string()))
        elif field.name.lower() not in stored:
            out.append(pa.nulls(len(rows), pa.string() if text else pa.float64()))
        else:
            at, length, is_number = stored[field.name.lower()]
            if is_number == text:
                raise ValueError(f"{name}: column {field.name} is not a {'text' if text else 'number'}")
            cells = rows[:, at : at + length]
            out.append(_texts(cells, layout["encoding"]) if text else _numbers(cells, layout["order"]))
    return pa.RecordBatch.from_arrays(out, schema.fieldNames())


def read_sas(files: DataFrame, schema: StructType, file_column: str = "src_file") -> DataFrame:
    """All records of the SAS7BDAT files in ``files`` (``file_name, content``).

    ``schema`` names the wanted columns, numbers as double and texts as string, and
    ``file_column``, which gets the file's name. Other columns of a file are left out, those it
    lacks are null. Missing numbers and blank texts are null. Content that is no SAS7BDAT file
    gives no rows; a damaged or compressed file raises an error."""
    assert all(isinstance(f.dataType, (DoubleType, StringType)) for f in schema.fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, layout, pages in zip(batch["file_name"].to_pylist(), batch["layout"].to_pylist(), batch["pages"]):
                yield decode_slice(json.loads(layout), pages.as_py(), schema, file_column, name)

    slices = files.select("file_name", "content").mapInArrow(_slices, SLICE_SCHEMA)
    spread = slices.repartition(files.sparkSession.sparkContext.defaultParallelism, "file_name", "first_page")
    return spread.mapInArrow(decode, schema)
