"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.storage import stored

# Parts into which the links of one node are spread when its smallest neighbour is attached.
SALTS = 8


def _attach_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with ``low``: the smallest of the node and its neighbours.

    The join key carries a salt, so that the links of a node with very many neighbours lie
    in several tasks.
    """
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    low = low.select("node", F.least("node", "low").alias("low"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    return links.withColumn("salt", F.pmod(F.hash("other"), F.lit(SALTS)).cast("int")).join(low, ["node", "salt"])


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph whose edges are the rows ``(a, b)`` of ``edges``.

    Returns ``node, component`` for every node that has an edge to another one; the
    component is its smallest node. Edges with a null end and loops are ignored.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    the smallest one it knows, then does the same with its smaller neighbours. Each pass
    shortens all paths at once, so long chains take a logarithmic number of passes. Links
    never leave the executors; each pass is written to the shared folder.
    """
    edges = edges.where("a is not null and b is not null and a <> b")
    edges = stored(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links"
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        if not now[0]:
            break
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (
            _attach_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).distinct()
        )
        smaller = _attach_smallest(larger)
        edges = stored(
            smaller.select(
                F.explode(
                    F.array(
                        F.struct(F.col("node"), F.col("low").alias("other")),
                        F.struct(F.col("other").alias("node"), F.col("low").alias("other")),
                    )
                ).alias("e")
            )
            .select("e.*")
            .where("node <> other")
            .distinct(),
            "links",
        )
    return edges.select(
        F.explode(F.array(F.struct(F.col("node"), F.col("other").alias("component")), F.struct(F.col("other").alias("node"), F.col("other").alias("component")))).alias("c")
    ).select("c.*").distinct()
