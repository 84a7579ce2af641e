"""Date expressions.

Travel records store dates as a number of days since 1960-01-01 (the SAS epoch);
the climate and air sources store dates as text. Both are turned into ``DateType``
with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of SAS date values.
SAS_EPOCH = "1960-01-01"

# Offsets from SAS_EPOCH to the first and last day Spark can represent
# (0001-01-01 and 9999-12-31).
_MIN_OFFSET = -715509
_MAX_OFFSET = 2936549

# A date text is four digits (not 0000), a hyphen, one or two digits, a hyphen and
# one or two digits, with nothing before or after. \z is the true end of input
# (Java's $ would also accept a trailing newline).
DATE_TEXT_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_days_to_date(days: Column | str, zero_is_null: bool = True) -> Column:
    """Day offset since 1960-01-01 -> date, rounding fractions down.

    NULL, NaN and offsets outside the representable date range give NULL. A zero
    offset also gives NULL unless ``zero_is_null`` is False, because the source
    systems write 0 for "no date".
    """
    x = _col(days)
    ok = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(_MIN_OFFSET)) & (x < F.lit(_MAX_OFFSET + 1))
    if zero_is_null:
        ok = ok & (x != F.lit(0.0))
    return F.when(ok, F.date_add(F.lit(SAS_EPOCH).cast("date"), F.floor(x).cast("int")))


def parse_date_text(text: Column | str) -> Column:
    """yyyy-m-d text -> date; anything else (other layouts, times, impossible days) -> NULL."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("date"))


def date_text_is_valid(text: Column | str) -> Column:
    """True when the text names a real calendar date in yyyy-m-d layout; NULL text is invalid."""
    return F.coalesce(parse_date_text(text).isNotNull(), F.lit(False))


def calendar_parts(d: Column | str) -> dict[str, Column]:
    """Calendar attributes of a date: day of month, ISO week (1-53), month, calendar year
    and weekday with Sunday = 1 ... Saturday = 7."""
    x = _col(d)
    return {
        "day": F.dayofmonth(x),
        "week": F.weekofyear(x),
        "month": F.month(x),
        "year": F.year(x),
        "weekday": F.dayofweek(x),
    }
