"""The lake: build and write all six curated tables, re-open them, and check them.

``build_lake`` writes Immigration, WorldTemp, Demographic, Pollution and Airline from the
raw sources, then builds Time from the *written* tables, and returns each table's row
count (observed during its write). Every table is written in overwrite mode with a
static scope, so a rerun, including one after a stop part-way, leaves the same six
tables and no staging output.

``open_lake`` gives queries the lake of a source folder, below the session's shared folder
(``spark.checkpoint.dir``). Each table is built when a query first needs it, and reused while
the input files and the rules of the build stay the same.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.plans import tables as T
from citylake.plans.schemas import PARTITION_COLUMNS, TABLE_SCHEMAS, WRITE_SPREAD
from citylake.session import shared_dir
from citylake.sources.deliveries import land_delivery
from citylake.sources.lake import read_partition, read_table, table_exists, write_table
from citylake.sources.raw import AIR_QUALITY, AIRLINES, DEMOGRAPHICS, RAW_TABLES, TEMPERATURE, TRAVEL, RawSources

LAKE_TABLES = ("Immigration", "WorldTemp", "Demographic", "Pollution", "Airline", "Time")
COUNTS_SCHEMA = "table_name string, row_count bigint"

# Tables that come from the raw sources alone.
BUILDERS = {
    "Immigration": lambda raw: T.build_immigration(raw.travel, raw.codes),
    "WorldTemp": lambda raw: T.build_worldtemp(raw.temperature),
    "Demographic": lambda raw: T.build_demographic(raw.demographics),
    "Pollution": lambda raw: T.build_pollution(raw.air_quality),
    "Airline": lambda raw: T.build_airline(raw.airlines),
}


def table_path(lake_root: str, name: str) -> str:
    return f"{lake_root.rstrip('/')}/{name}"


def write_lake_table(df: DataFrame, lake_root: str, name: str) -> int:
    """Replace lake table ``name`` with ``df`` in its layout; returns rows written."""
    return write_table(
        df, table_path(lake_root, name), PARTITION_COLUMNS[name], spread=WRITE_SPREAD[name]
    )


def read_lake_table(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """Read lake table ``name`` from its root with typed partition columns."""
    return read_table(spark, table_path(lake_root, name), TABLE_SCHEMAS[name])


def build_lake(spark: SparkSession, raw: RawSources, lake_root: str) -> DataFrame:
    """Build and write the six curated tables under ``lake_root``: five side by side, then
    Time from the written tables. Returns ``(table_name, row_count)`` per table."""
    with ThreadPoolExecutor(len(BUILDERS)) as pool:
        running = {
            name: pool.submit(inheritable_thread_target(spark)(lambda n=name: write_lake_table(BUILDERS[n](raw), lake_root, n)))
            for name in BUILDERS
        }
        counts = {name: job.result() for name, job in running.items()}
    counts["Time"] = write_lake_table(_calendar(Lake(spark, lake_root)), lake_root, "Time")
    return spark.createDataFrame([(n, counts[n]) for n in LAKE_TABLES], COUNTS_SCHEMA)


# The source whose records each lake table is made of.
MAIN_SOURCES = {"Immigration": TRAVEL, "WorldTemp": TEMPERATURE, "Demographic": DEMOGRAPHICS, "Pollution": AIR_QUALITY, "Airline": AIRLINES}


def build_lake_from_files(files: DataFrame, landing: str, lake_root: str) -> DataFrame:
    """Build the six tables from a delivery of original source files (see
    :mod:`citylake.sources.deliveries`).

    The files are read into raw tables below ``landing`` first. Returns ``(table_name,
    source_rows, row_count)``: the records in the files of the table's source, null for Time,
    and the rows written."""
    spark = files.sparkSession
    landed = land_delivery(files, landing)
    built = build_lake(spark, RawSources.read(spark, landing), lake_root).collect()
    return spark.createDataFrame(
        [(r["table_name"], landed.get(MAIN_SOURCES.get(r["table_name"])), r["row_count"]) for r in built],
        "table_name string, source_rows bigint, row_count bigint",
    )


@dataclass(frozen=True)
class Lake:
    """Readers over a written lake."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def month(self, name: str, year: int, month: int) -> DataFrame:
        """Rows of one year/month partition of a partitioned table (other folders are
        not listed or read)."""
        return read_partition(
            self.spark, self.path(name), TABLE_SCHEMAS[name], year=year, month=month
        )

    @property
    def immigration(self) -> DataFrame:
        return self.table("Immigration")

    @property
    def worldtemp(self) -> DataFrame:
        return self.table("WorldTemp")

    @property
    def demographic(self) -> DataFrame:
        return self.table("Demographic")

    @property
    def pollution(self) -> DataFrame:
        return self.table("Pollution")

    @property
    def airline(self) -> DataFrame:
        return self.table("Airline")

    @property
    def time(self) -> DataFrame:
        return self.table("Time")


@dataclass(frozen=True)
class SourceLake(Lake):
    """A lake of one source folder that builds each table when it is first asked for.

    A build writes into a folder of its own; a small marker, written last, names it. So a
    table that someone reads is never overwritten, and two builds at once are harmless."""

    source_dir: str

    def path(self, name: str) -> str:
        marker = table_path(self.root, f"_ready/{name}")
        if table_exists(self.spark, marker):
            return self.spark.read.schema("path string").parquet(marker).first()["path"]
        folder = f"{self.root}/build-{uuid.uuid4().hex[:12]}"
        rows = _calendar(self) if name == "Time" else BUILDERS[name](RawSources.read(self.spark, self.source_dir))
        write_lake_table(rows, folder, name)
        path = table_path(folder, name)
        self.spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("overwrite").parquet(marker)
        return path


def _calendar(lake: Lake) -> DataFrame:
    return T.build_time(lake.immigration, lake.worldtemp, lake.pollution)


# Modules that decide what the tables hold and how they are stored.
_SHAPING = ("functions", "operators", "sources", "plans/tables.py", "plans/schemas.py", "plans/lake.py")


def _library_version() -> str:
    """Digest of the modules that shape the tables, so a lake built by other rules is not
    reused."""
    h = hashlib.sha256()
    pkg = Path(__file__).resolve().parent.parent
    for p in sorted(q for part in _SHAPING for q in ((pkg / part).rglob("*.py") if (pkg / part).is_dir() else [pkg / part])):
        h.update(p.relative_to(pkg).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:16]


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Digest of the raw input files (paths, sizes, modification times) and the library
    version. Computed on the executors from the file listing; file contents are not read."""
    paths = [f"{source_dir.rstrip('/')}/{t}.parquet" for t in RAW_TABLES]
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "length", "modificationTime")
    )
    row = listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    key = f"{row['h']}:{row['n']}:{_library_version()}"
    return hashlib.sha256(key.encode()).hexdigest()[:20]


def default_lake_base(spark: SparkSession, source_dir: str) -> str:
    return f"{shared_dir(spark)}/citylake/lakes/{source_fingerprint(spark, source_dir)}"


def open_lake(spark: SparkSession, source_dir: str) -> SourceLake:
    """The lake of ``source_dir``. Its tables live under the shared folder, keyed by the input
    files and the rules that built them, and are reused by later queries."""
    return SourceLake(spark, default_lake_base(spark, source_dir), source_dir)


def required_key_violations(lake: Lake) -> DataFrame:
    """Per non-null rule of the lake, the number of rows breaking it (zero included).

    Each table is scanned once, counting all of its rules together."""
    rules = {
        "Immigration": ["cicid"],
        "WorldTemp": ["record_date", "city"],
        "Demographic": ["city"],
        "Pollution": ["no", "city", "date_local"],
        "Airline": ["airline_id", "iata"],
        "Time": ["date_ref"],
    }
    parts = []
    for table, cols in rules.items():
        agg = lake.table(table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            agg.selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(cols)}, {stack}) AS (column_name, violations)",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("violations").cast("bigint"))


def stored_row_counts(lake: Lake) -> DataFrame:
    """Re-read each of the six tables from its root and count its stored rows."""
    parts = [
        lake.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in LAKE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
