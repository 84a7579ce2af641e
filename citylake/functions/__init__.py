"""Column expressions. Everything here builds native Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation and behave the same whether ANSI mode
is on or off."""

from citylake.functions.dates import (
    SAS_EPOCH,
    calendar_parts,
    date_text_is_valid,
    parse_date_text,
    sas_days_to_date,
)
from citylake.functions.numbers import text_to_double, text_to_int, to_whole, whole_number_text
from citylake.functions.text import label_part, trim_spaces

__all__ = [
    "SAS_EPOCH",
    "calendar_parts",
    "date_text_is_valid",
    "parse_date_text",
    "sas_days_to_date",
    "text_to_double",
    "text_to_int",
    "to_whole",
    "whole_number_text",
    "label_part",
    "trim_spaces",
]
