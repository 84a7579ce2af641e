"""Web archives: WARC files of page captures, and one capture index over all of them.

A payload is stored once. Other captures of it are revisit records that refer to the one with
the largest page id. Reading the archives gives a sorted run of index entries per file. Every range
of URL keys and times is then merged by one task with a loser tree over sorted runs on disk, so the
index is ordered as a whole and no task holds a range in memory.
"""

from __future__ import annotations

import base64
import hashlib
import math
import pickle
import re
import tempfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.storage import fresh_folder, stored
from citylake.session import broadcast_if_bounded

# Most payload bytes of a record, and how many such records one file may hold. Files are read
# whole, so they stay small however long some pages are.
FILE_CLASSES = ((32 << 10, 1000), (1 << 20, 50), (1 << 31, 1))
# Index entries that a task merges, sorts in memory, and reads from a run at a time.
RANGE_ENTRIES, RUN_ENTRIES, BLOCK_ENTRIES = 2_000_000, 100_000, 2000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "url_key string, captured_at string, page_id bigint, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, archive string, record_start bigint"
)


def base32_of_hex(digest: Column) -> Column:
    """A 40-digit hex SHA-1 in upper-case base32: every 5 hex digits are 4 base32 digits."""
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def warc_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """``record`` (the text of a WARC record without its last blank lines) and ``size`` of its
    payload for every row of ``pages`` (``page_id, url, html``).

    The time of capture is the column ``captured_at`` (a timestamp) if there is one, else the
    time of writing.
    """
    captured_at = F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    if "captured_at" in pages.columns:
        captured_at = F.coalesce(F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), captured_at)
    payload = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", "url", captured_at.alias("at"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha"), F.octet_length(payload).alias("size"))
    same = page.where(F.col("size") >= min_revisit_bytes).groupBy("sha").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    page = page.join(broadcast_if_bounded(same.where("n > 1").drop("n")), "sha", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")) & (F.col("size") >= min_revisit_bytes)
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit("\r\n\r\n"))
    block = F.when(revisit, head).otherwise(F.concat(head, "payload"))
    return page.select(
        F.concat(
            F.lit("WARC/1.1\r\nWARC-Type: "),
            F.when(revisit, "revisit").otherwise("response"),
            F.lit("\r\nWARC-Record-ID: "),
            name(F.col("page_id")),
            F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise(""),
            F.lit("\r\nWARC-Date: "),
            F.col("at"),
            F.lit("\r\nWARC-Target-URI: "),
            F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
            F.lit("\r\nWARC-Payload-Digest: sha1:"),
            base32_of_hex(F.col("sha")),
            F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
            F.octet_length(block).cast("string"),
            F.lit("\r\n\r\n"),
            block,
        ).alias("record"),
        "size",
    )


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write every row of ``pages`` as a WARC record to files below ``folder``, a new one."""
    records = warc_records(pages, min_revisit_bytes)
    longest = records.agg(F.max("size")).first()[0]
    above = -1
    for below, per_file in FILE_CLASSES:
        if longest is not None and longest > above:
            some = records.where((F.col("size") > above) & (F.col("size") <= below)).select("record")
            # The line end that the writer adds to each row is the end of a WARC record.
            some.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", per_file).text(f"{folder}/to-{below}")
        above = below


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the top down, then path and query, in lower case.

    Scheme, port, a leading www and the fragment don't count.
    """
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return url.lower()
    labels = host.removeprefix("www.").split(".")
    return ",".join(reversed(labels)) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def parse_archive(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """``(start, header fields in lower case, block)`` of each record of a WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(fields["content-length"])
        yield at, fields, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


_PAGE = re.compile(r"<urn:page:(-?\d+)>")


def _entry(archive: str, start: int, fields: dict[str, str], block: bytes) -> tuple:
    page = lambda name: int(m[1]) if (m := _PAGE.fullmatch(fields.get(name, ""))) else None
    head, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    size = int(re.search(rb"(?i)content-length: *(\d+)", head)[1])
    if fields["warc-type"] == "response":
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record at byte {start} of {archive}")
    uri = fields["warc-target-uri"]
    return (url_key(uri), fields["warc-date"], page("warc-record-id"), size, digest, fields["warc-type"], page("warc-refers-to"), archive, start)


class SpilledRuns:
    """Index entries gathered into sorted runs in a temporary file, which has no name and goes with
    the task. Of each run only one block is read at a time."""

    def __init__(self, order, run_entries: int = RUN_ENTRIES):
        self.order, self.run_entries = order, run_entries
        self.file, self.runs, self.held = tempfile.TemporaryFile(), [], []

    def add(self, entries: Iterable[tuple]) -> None:
        for entry in entries:
            self.held.append(entry)
            if len(self.held) == self.run_entries:
                self._spill()

    def _spill(self) -> None:
        self.held.sort(key=self.order)
        places = []
        for at in range(0, len(self.held), BLOCK_ENTRIES):
            block = pickle.dumps(self.held[at : at + BLOCK_ENTRIES])
            places.append((self.file.tell(), len(block)))
            self.file.write(block)
        self.runs.append(places)
        self.held = []

    def _read(self, places: list[tuple[int, int]]) -> Iterator[tuple]:
        for start, size in places:
            self.file.seek(start)
            yield from pickle.loads(self.file.read(size))

    def merged(self) -> Iterator[tuple]:
        """All entries in order. Nothing can be added afterwards."""
        return merge_runs([*map(self._read, self.runs), sorted(self.held, key=self.order)], self.order)


def merge_runs(runs: list[Iterable], key) -> Iterator:
    """Merge sorted runs with a loser tree: each step replays one path from leaf to root."""
    size = max(1, len(runs))
    streams = [iter(run) for run in runs] or [iter(())]
    # A key starts with whether its run has ended, so that ended runs lose to all others.
    heads: list = [None] * size
    keys: list = [None] * size

    def advance(i: int) -> None:
        heads[i] = next(streams[i], None)
        keys[i] = (True,) if heads[i] is None else (False, key(heads[i]), i)

    for i in range(size):
        advance(i)
    losers = [-1] * size

    def play(i: int) -> int:
        """Winner below node ``i``; the loser stays in the node. Leaves follow the nodes."""
        if i >= size:
            return i - size
        a, b = play(2 * i), play(2 * i + 1)
        if keys[b] < keys[a]:
            a, b = b, a
        losers[i] = b
        return a

    winner = play(1) if size > 1 else 0
    while heads[winner] is not None:
        yield heads[winner]
        advance(winner)
        at = (winner + size) // 2
        while at:
            if keys[losers[at]] < keys[winner]:
                winner, losers[at] = losers[at], winner
            at //= 2


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives below ``folder`` into one index, ordered by URL key, time and page.

    Each entry names the record's type and place and describes the full payload, for revisits
    too. Payloads are checked against their digests; a damaged record is an error.
    """
    fields = [f.split(" ")[0] for f in INDEX.split(", ")]
    order = lambda entry: (entry[0], entry[1], entry[2] is not None, entry[2] or 0, entry[7], entry[8])
    types = [pa.int64() if " bigint" in f else pa.string() for f in INDEX.split(", ")]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * len(types), types)], fields)

    def read(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                name = path.as_py()
                yield table(sorted((_entry(name, *r) for r in parse_archive(content.as_py())), key=order))

    def merge(batches):
        runs = SpilledRuns(order)
        for batch in batches:
            runs.add(zip(*(c.to_pylist() for c in batch.columns)))
        merged = runs.merged()
        while part := list(islice(merged, BLOCK_ENTRIES)):
            yield table(part)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # Stored, because finding the borders of the ranges reads the entries once more.
    runs = stored(files.select("path", "content").mapInArrow(read, INDEX), "capture-runs")
    ranges = max(math.ceil(runs.count() / RANGE_ENTRIES), spark.sparkContext.defaultParallelism)
    return runs.repartitionByRange(ranges, "url_key", "captured_at", "page_id", "archive", "record_start").mapInArrow(merge, INDEX)


def archive_pages(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to WARC files in the shared folder and return their capture index.

    A null html is an empty payload, a null URL an empty one. Of records with equal payloads of
    at least ``min_revisit_bytes`` bytes, the one with the largest page id is a response and
    the others revisit it; rows that repeat that id are responses too, as are all rows without
    an id whose payload is unique. An empty table gives an empty index.
    """
    folder = fresh_folder(pages.sparkSession, "archives")
    write_archives(pages, folder, min_revisit_bytes)
    if not pages.take(1):
        return pages.sparkSession.createDataFrame([], INDEX)
    return capture_index(pages.sparkSession, folder)
