"""Loading the curated lake into a relational warehouse over JDBC.

Each table is written by many tasks in parallel (``numPartitions`` connections, batched
inserts). With ``truncate`` the target tables keep their definitions, indexes and grants
and are emptied before the load, so readers see one table name throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from citylake.plans.lake import LAKE_TABLES, Lake


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    connections: int = 16,
    batch_size: int = 10_000,
) -> None:
    (
        df.repartition(connections)
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("numPartitions", connections)
        .option("batchsize", batch_size)
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )


def export_to_warehouse(
    lake: Lake,
    url: str,
    properties: dict[str, str],
    table_prefix: str = "",
    connections: int = 16,
) -> list[str]:
    """Write the six lake tables to ``url``; returns the target table names."""
    names = []
    for name in LAKE_TABLES:
        target = f"{table_prefix}{name.lower()}"
        export_table(lake.table(name), url, target, properties, connections)
        names.append(target)
    return names
