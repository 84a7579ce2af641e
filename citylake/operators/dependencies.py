"""Which columns of a table determine others, found level by level."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_dependencies(df: DataFrame, columns: list[str], max_columns: int = 2) -> DataFrame:
    """``determinant`` (an array of column names) and ``dependent`` (a column name) for every
    dependency among ``columns`` that holds in all rows of ``df``.

    Rows that agree in the determinant also agree in the dependent column; null is a value like any
    other. Only the smallest determinants are reported, of up to ``max_columns`` columns. A
    column with one value only has an empty one, so an empty table reports each column that way.

    Each level reads ``df`` once and compares all its column sets in one shuffle. Values are
    compared by 64-bit hashes, determinants by two of them.
    """
    spark = df.sparkSession
    # The hash of a null would leave no trace in that of several columns.
    known = lambda c: F.xxhash64(F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))
    values = df.select(*[known(c).alias(f"c{i}") for i, c in enumerate(columns)]).distinct()
    names = range(len(columns))
    found: list[tuple[tuple[int, ...], int]] = []
    for size in range(max_columns + 1):
        # A set is worth a look where no part of it determines the column already.
        open_pairs = {
            left: [c for c in names if c not in left and not any(d == c and set(part) <= set(left) for part, d in found)]
            for left in combinations(names, size)
            if not any(d in left and set(part) <= set(left) - {d} for part, d in found)
        }
        sets = [left for left, right in open_pairs.items() if right]
        if not sets:
            continue
        key = lambda left: F.struct(
            F.lit(sets.index(left)).alias("set_no"),
            F.xxhash64(F.lit(0), *[f"c{i}" for i in left]).alias("a"),
            F.xxhash64(F.lit(1), *[f"c{i}" for i in left]).alias("b"),
        )
        groups = values.select("*", F.inline(F.array(*map(key, sets)))).groupBy("set_no", "a", "b")
        agree = groups.agg(*[(F.min(f"c{i}") == F.max(f"c{i}")).alias(f"c{i}") for i in names])
        holds = {r["set_no"]: r for r in agree.groupBy("set_no").agg(*[F.min(f"c{i}").alias(f"c{i}") for i in names]).collect()}
        found += [(left, c) for n, left in enumerate(sets) for c in open_pairs[left] if n not in holds or holds[n][f"c{c}"]]
    rows = [([columns[i] for i in left], columns[c]) for left, c in found]
    return spark.createDataFrame(rows, "determinant array<string>, dependent string")
