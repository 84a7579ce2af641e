"""Text statistics of documents, and removal of lines that a host repeats everywhere.

A line is boilerplate of its host if it stands in many of the host's documents. Near-duplicates
count as one document, which spares the prose of copied texts: whether copies stay is for
another operator to judge.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.arrow import map_slices
from citylake.llm.simhash import fingerprint, fingerprint_groups
from citylake.llm.storage import stored
from citylake.session import broadcast_if_bounded

SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
# Highest share of a text's words, in percent, that may lie in repeated windows.
MAX_REPEATED_PERCENT = 30

# A line is boilerplate if more documents of its host than these hold it, however large the host.
LINE_DOCUMENTS = 10
# Near-duplicates: words in a shingle, and bits in which linked fingerprints differ at most.
SHINGLE, MAX_BITS = 4, 4
# A document is depleted if less than this share of its words remains.
LEAST_LEFT = 0.25

_DIGITS = re.compile(r"\d+")
# Lines that any document may hold, in lower case: those without letters, and program code.
_ORDINARY = re.compile(
    r"""[\W\d_]*$|.*[;{}\\]$|.*\w\([^()]*\)\W*$|\W*(?:import|from \S+ import|include|define|ifn?def|endif|return|else|elif|end|try|except|finally|"""
    r"""pass|break|continue|using|package|namespace|begin|done|then|fi|do)\b[^.!?]{0,40}$|(?:#\w|//|/\*|\*/|@\w|</?\w)""",
    re.S,
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.uint64, len(words))
    mixed = (ids + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    keys = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        keys = keys * np.uint64(0xBF58476D1CE4E5B9) + mixed[i : i + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    # Windows with equal keys are compared word by word; keys only narrow the search.
    windows = np.lib.stride_tricks.sliding_window_view(ids, WINDOW)
    maybe = order[np.concatenate((same, [False])) | np.concatenate(([False], same))]
    _, group, size = np.unique(windows[maybe], axis=0, return_inverse=True, return_counts=True)
    starts = maybe[size[group.ravel()] > 1]
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + WINDOW, -1)
    return int((np.cumsum(edge[:-1]) > 0).sum())


def _hash(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


def describe_text(text: str | None) -> tuple:
    """Counts over one text, and its lines that hold a word.

    Returns ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and four lists with
    an entry per line that may be boilerplate: its position, a hash of its normalised form (lower
    case, single spaces, digits alike), whether the text has it for the first time, and its number
    of words. Lines without letters and lines of program code are never boilerplate.
    """
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    word_chars = len(text) - sum(map(text.count, SPACE))
    rows = [(i, line) for i, line in enumerate(text.split("\n")) if line.strip(SPACE)]
    dup_lines = len(rows) - len({line for _, line in rows})
    plain = [" ".join(line.lower().split()) for _, line in rows]
    own = [not _ORDINARY.match(line) for line in plain]
    rows, plain = (list(compress(part, own)) for part in (rows, plain))
    hashes = [_hash(_DIGITS.sub("0", line)) for line in plain]
    seen: set[int] = set()
    new = [not (h in seen or seen.add(h)) for h in hashes]
    sizes = [len(line.encode("utf-8", "replace").split()) for _, line in rows]
    return (
        len(words),
        word_chars,
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        repeated_words(words),
        [i for i, _ in rows],
        hashes,
        new,
        sizes,
    )


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Judge every row of ``docs`` (``doc_id, text`` and the ``host`` column).

    Returns ``doc_id, text_key`` (a hash of the text), the counts of :func:`describe_text`,
    ``base_failed`` (fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` of
    them in repeated windows), ``n_words_left`` and ``removed`` (positions of the lines that
    the host repeats) and ``kept``.

    A null text has no words and fails. Rows without a host form one host. Repeated rows are
    judged alike; each counts as a document. An empty table gives no rows.
    """
    rows = map_slices(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col(host).cast("string"), F.lit("")), "text"),
        lambda ids, keys, hosts, texts: (
            ids, keys, hosts, [fingerprint(t, SHINGLE) for t in texts], *map(list, zip(*map(describe_text, texts)))
        ),
        "doc_id bigint, text_key bigint, host string, fp bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, at array<int>, line array<bigint>, new array<boolean>, size array<int>",
    )
    base = stored(rows.withColumn("row", F.monotonically_increasing_id()), "text-statistics")

    lines = base.select("row", "host", "fp", F.explode(F.arrays_zip("at", "line", "new", "size")).alias("l")).select("row", "host", "fp", "l.*")
    first = lines.where("new")
    often = first.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") > LINE_DOCUMENTS)
    common = stored(often.select("host", "line"), "common-lines")
    # Copies are merged before the join, so that a text copied very often does not fill one task.
    places = first.join(broadcast_if_bounded(common), ["host", "line"]).select("host", "line", "fp").distinct()
    groups = places.join(fingerprint_groups(base, MAX_BITS), "fp").select("host", "line", "group").distinct()
    spread = groups.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents"))
    boilerplate = stored(spread.where(F.col("documents") > LINE_DOCUMENTS).select("host", "line"), "boilerplate")
    removed = (
        lines.join(broadcast_if_bounded(boilerplate), ["host", "line"])
        .groupBy("row")
        .agg(F.sum("size").alias("lost"), F.sort_array(F.collect_list("at")).alias("removed"))
    )
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        base.drop("at", "line", "new", "size", "host", "fp")
        .join(removed, "row", "left")
        .select(
            "doc_id",
            "text_key",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            failed.alias("base_failed"),
            left.alias("n_words_left"),
            F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
            (~failed & (left >= LEAST_LEFT * F.col("n_words"))).alias("kept"),
        )
    )


def keep_good_text(docs: DataFrame, host: str = "source") -> DataFrame:
    """``docs`` without rejected documents, and without their hosts' boilerplate lines.

    ``n_chars``, if there is such a column, follows the shortened text; other columns pass
    unchanged.
    """
    good = quality_verdicts(docs, host).where("kept").select(
        F.col("doc_id").alias("good_id"), F.col("text_key").alias("good_text"), "removed"
    ).distinct()
    # The document stays one column until the end, so that its columns can have any names.
    joined = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")).join(
        good, F.col("doc.doc_id").eqNullSafe(F.col("good_id")) & (F.xxhash64("doc.text") == F.col("good_text"))
    )
    shorter = F.array_join(
        F.filter(F.split("doc.text", "\n", -1), lambda line, i: ~F.array_contains(F.col("removed"), i)), "\n"
    )
    text = F.when(F.size("removed") > 0, shorter).otherwise(F.col("doc.text"))
    changed = {"text": text, "n_chars": F.char_length(text)}
    return joined.select(
        *(changed.get(c, F.col("doc")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns)
    )
