"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from citylake.session import shared_dir


def fresh_folder(spark, name: str) -> str:
    """Path of a new folder under ``spark.checkpoint.dir``; nothing is created yet."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own in the shared folder and read it back.

    This cuts the lineage: what follows survives a lost executor without running the
    steps before it again, and a table used several times is computed once.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
