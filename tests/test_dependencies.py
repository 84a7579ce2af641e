"""Columns that determine others, against a search that tries every set of columns."""

import random
from itertools import combinations

from citylake.operators.dependencies import column_dependencies


def _determines(rows, left, right):
    seen = {}
    return all(seen.setdefault(tuple(r[i] for i in left), r[right]) == r[right] for r in rows)


def _all_sets(rows, columns, most):
    found = []
    for size in range(most + 1):
        for left in combinations(range(len(columns)), size):
            for right in set(range(len(columns))) - set(left):
                smaller = any(_determines(rows, part, right) for n in range(size) for part in combinations(left, n))
                if not smaller and _determines(rows, left, right):
                    found.append((tuple(columns[i] for i in left), columns[right]))
    return sorted(found)


def test_dependencies_equal_a_search_of_all_sets(spark):
    rng = random.Random(3)
    columns = ["code", "label", "site", "street name", "unit"]
    for n in (1, 12, 80):
        rows = []
        for _ in range(n):
            code, site = rng.choice(["a", "b", "c", None, ""]), rng.choice(["1", "2", None])
            label = {"a": "x", "b": "x", "c": None}.get(code, "y")
            rows.append((code, label, site, f"{code}/{site}", "ppb"))
        table = spark.createDataFrame(rows + rows[:3], ", ".join(f"`{c}` string" for c in columns))
        got = column_dependencies(table, columns).collect()
        assert sorted((tuple(r["determinant"]), r["dependent"]) for r in got) == _all_sets(rows, columns, 2)


def test_one_exception_ends_a_dependency(spark):
    rows = [(i % 50, i % 5) for i in range(500)]
    pairs = lambda rows: [tuple(r) for r in column_dependencies(spark.createDataFrame(rows, "a int, b int"), ["a", "b"]).collect()]
    assert pairs(rows) == [(["a"], "b")]
    assert pairs(rows + [(7, 3)]) == []
    assert pairs(rows + [(None, 3)]) == [(["a"], "b")]


def test_empty_table_has_constant_columns_only(spark):
    got = column_dependencies(spark.createDataFrame([], "a int, b int"), ["a", "b"]).collect()
    assert sorted(map(tuple, got)) == [([], "a"), ([], "b")]
