"""Numeric casts that never raise: malformed input gives NULL whatever the ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_double(text: Column | str) -> Column:
    """Number text -> double. 'NaN' gives NaN; text that is not a number gives NULL, also
    with a type suffix ('12d', '1f') that Spark's own cast would accept."""
    c = _col(text)
    return F.when(~c.rlike(r"(?i)[0-9.][df]\s*$"), c.try_cast("double"))


def text_to_int(text: Column | str) -> Column:
    """Number text -> int, truncating toward zero ('12.7' -> 12, '8100000.0' -> 8100000).

    The text is read as a double first, so decimal and exponent forms are accepted;
    anything that is not a number, or does not fit an int, gives NULL.
    """
    return text_to_double(text).try_cast("int")


def to_whole(x: Column | str, type_name: str = "bigint") -> Column:
    """Double -> whole number (truncating toward zero); NaN and overflow give NULL."""
    return _col(x).try_cast(type_name)


def whole_number_text(x: Column | str) -> Column:
    """A numeric code written as text: whole numbers without a fraction ('999'),
    other values as Spark prints doubles."""
    c = _col(x)
    return F.when(
        ~F.isnan(c) & (c == F.floor(c)) & (F.abs(c) < F.lit(1e18)),
        F.floor(c).cast("string"),
    ).otherwise(c.cast("string"))
