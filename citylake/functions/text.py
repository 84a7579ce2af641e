"""Text expressions for code-list labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(text: Column | str) -> Column:
    """Strip leading and trailing space characters only (tabs stay)."""
    return F.trim(_col(text))


def label_part(label: Column | str, index: int, sep: str = ",") -> Column:
    """Zero-based part of a label split at every ``sep``, trimmed; NULL when absent.

    'CITY, ST' gives CITY (0) and ST (1); 'CITY' gives CITY and NULL;
    'CITY, AREA, ST' gives CITY and AREA.
    """
    return F.trim(F.get(F.split(_col(label), sep), index))
