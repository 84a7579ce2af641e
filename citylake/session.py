"""Session-level helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be shipped whole to every executor.
# Code lists hold a few hundred rows; the bound leaves room for growth while keeping a
# broadcast well under the executors' memory.
BROADCAST_ROW_LIMIT = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables that cut lineage (the lake, streaming progress, staged batches) live under it,
    so every executor can reach them. On a cluster a session without the setting is a
    configuration error; a single-process session gets a temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        # All tasks run in this process, so a folder of this machine is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citylake-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Reads at most ``max_rows + 1`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_each(dfs: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[bool]:
    """Row-count check of several small tables in one Spark job (each reads at most
    ``max_rows + 1`` rows)."""
    if not dfs:
        return []
    parts = [df.limit(max_rows + 1).select(F.lit(i).alias("i")) for i, df in enumerate(dfs)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionAll(p)
    counts = {r["i"]: r["n"] for r in union.groupBy("i").agg(F.count(F.lit(1)).alias("n")).collect()}
    return [counts.get(i, 0) <= max_rows for i in range(len(dfs))]


def broadcast_each_if_bounded(dfs: list[DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> list[DataFrame]:
    """:func:`broadcast_if_bounded` for several tables, checked together in one job."""
    return [F.broadcast(df) if ok else df for df, ok in zip(dfs, bounded_each(dfs, max_rows))]


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its row count.

    A side above the bound is returned unmarked, so the planner falls back to a shuffled
    join (with adaptive execution splitting skewed partitions).
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df
