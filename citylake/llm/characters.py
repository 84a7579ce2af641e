"""Character classes for the standard ``re`` module, which has no ``\\p{...}``."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

# Characters that are white space in Unicode; the first line lies in Latin-1.
LATIN_WHITE = "\\t-\\r \\x85\\xa0"
WHITE = LATIN_WHITE + "\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


@cache
def category(first: str, end: int) -> str:
    """The code points below ``end`` whose Unicode category starts with ``first``, as ranges. ``Cn`` are
    those that Python's tables don't know yet."""
    ranges: list[list[int]] = []
    for point in range(end):
        if unicodedata.category(chr(point)).startswith(first):
            if ranges and ranges[-1][1] == point - 1:
                ranges[-1][1] = point
            else:
                ranges.append([point, point])
    return "".join(f"{re.escape(chr(a))}-{re.escape(chr(b))}" for a, b in ranges)


@cache
def _patterns(latin: bool) -> tuple[re.Pattern, re.Pattern]:
    end, white = (0x100, LATIN_WHITE) if latin else (0x110000, WHITE)
    letter, digit = category("L", end), category("N", end)
    suffix, other = "'(?:[stmd]|re|ve|ll)", f"[^{white}{letter}{digit}]+"
    return (
        re.compile(f"{suffix}| ?[{letter}]+| ?[{digit}]+| ?{other}|[{white}]+(?![^{white}])|[{white}]+"),
        re.compile(f"{suffix}|[{letter}]+|[{digit}]|{other}"),
    )


def is_latin(text: str) -> bool:
    """Latin-1 texts need small character classes only, which match several times faster."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def spaced_words(text: str) -> list[str]:
    """Words with the space before them, as byte-level tokenizers split text before merging."""
    return _patterns(is_latin(text))[0].findall(text)


def bare_words(text: str) -> list[str]:
    """Words without white space, as tokenizers that drop it split text; digits stand alone."""
    return _patterns(is_latin(text))[1].findall(text)
