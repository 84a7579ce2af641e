"""Code-list lookups: replace a raw code in a fact table by its label.

Lookups are left joins, so a code no list maps gives a NULL label and a code with two
labels gives one fact row per label. The code lists are tiny dimension tables; they are
broadcast only after their row count has been checked, so the fact table is never
shuffled for a lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.session import broadcast_each_if_bounded


@dataclass(frozen=True)
class Lookup:
    """Decode ``fact_col`` with ``codes`` (``key_col`` -> ``label_col``) into ``out_col``.

    ``numeric`` matches a numeric fact code against text codes by equal number
    (101.0 matches '101'); otherwise the match is exact, case-sensitive text.
    """

    fact_col: str
    codes: DataFrame
    key_col: str
    label_col: str
    out_col: str
    numeric: bool = False


def _code_side(lk: Lookup, tag: str) -> DataFrame:
    key = f"__key_{tag}"
    k = F.col(lk.key_col)
    return lk.codes.select(
        (k.try_cast("double") if lk.numeric else k).alias(key),
        F.col(lk.label_col).alias(f"__label_{tag}"),
    ).where(F.col(key).isNotNull())


def decode(
    fact: DataFrame, lookups: list[Lookup], extra_sides: list[DataFrame] | None = None
) -> tuple[DataFrame, list[DataFrame]]:
    """Apply every lookup as a left join. Each decoded column keeps the fact column's
    position when ``out_col == fact_col``; otherwise it is appended.

    The size checks of all code sides (and of ``extra_sides``, returned checked for the
    caller's own joins) run together in one small job."""
    sides = [_code_side(lk, str(i)) for i, lk in enumerate(lookups)]
    checked = broadcast_each_if_bounded(sides + list(extra_sides or []))
    out = fact
    for i, lk in enumerate(lookups):
        side, key = checked[i], f"__key_{i}"
        fact_key: Column = F.col(lk.fact_col)
        if lk.numeric:
            fact_key = fact_key.cast("double")
        out = out.join(side, fact_key == F.col(key), "left").drop(key)
    # Replace or append the decoded columns in one projection.
    decoded = {lk.out_col: F.col(f"__label_{i}") for i, lk in enumerate(lookups)}
    keep = [c for c in fact.columns]
    cols = [decoded.pop(c).alias(c) if c in decoded else F.col(c) for c in keep]
    cols += [expr.alias(name) for name, expr in decoded.items()]
    return out.select(*cols), checked[len(lookups):]


def code_keys(codes: DataFrame, key_col: str, numeric: bool) -> DataFrame:
    """The distinct codes of a code list as ``__key``, as numbers if they match by number."""
    key = F.col(key_col).try_cast("double") if numeric else F.col(key_col)
    return codes.select(key.alias("__key")).where("__key is not null").distinct()
