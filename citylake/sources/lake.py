"""Reading and writing curated lake tables (Parquet folders, optionally split into
year/month partition folders)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylake.sources.files import exists


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "overwrite",
    overwrite_scope: str = "static",
    spread: str = "rebalance",
) -> int:
    """Write ``df`` as Parquet under ``path`` and return the number of rows written.

    The row count is observed while the write runs, so the data is computed once.
    ``overwrite_scope`` is ``static`` (replace the whole table) or ``dynamic`` (replace
    only the partitions present in ``df``); it is set on the writer, so the result does
    not depend on the session's default.

    ``spread`` decides how rows reach the writing tasks of a partitioned table:

    * ``rebalance`` (for large tables with few, uneven partitions, such as months of
      travel records): rows are hashed by the partition columns and adaptive execution
      splits a partition holding a large share of the rows over several tasks, and
      merges small ones, so files stay few and large.
    * ``hash`` (for small tables spread over many partitions, such as centuries of
      monthly readings or a calendar): rows are hashed by the partition columns over the
      cluster's default parallelism, so thousands of small folders are written by all
      task slots at once instead of being merged into a few tasks.
    * ``keep`` (for rows that are together by date already): every task writes what it has,
      without another shuffle.
    """
    if partition_by and spread == "hash":
        df = df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    elif partition_by and spread != "keep":
        df = df.hint("rebalance", *partition_by)
    # Counted in the writing stage: a map stage that runs again would count its rows twice.
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("partitionOverwriteMode", overwrite_scope)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a table root, recovering partition columns from folder names. With a schema,
    columns come back typed and in the schema's order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_partition(
    spark: SparkSession, path: str, schema: StructType, **values: int
) -> DataFrame:
    """Read the rows of the partitions whose columns equal ``values`` (for example
    ``year=2016, month=1``, in the order of the folders); only those folders are listed and
    scanned. A partition that does not exist has no rows."""
    folder = "/".join([path.rstrip("/"), *(f"{col}={value}" for col, value in values.items())])
    if not exists(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("basePath", path).parquet(folder)
    return df.select(*schema.fieldNames())


def read_leaf_glob(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Read the files matching ``pattern`` (a glob under ``root``, such as
    ``year=2016/month=*/*.parquet``) while keeping the partition columns that the folder
    names above the files carry."""
    return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/{pattern}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True
