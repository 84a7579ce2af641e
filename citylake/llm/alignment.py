"""Alignment of two tokenizers over the same texts.

One tokenizer is byte-level and reports character offsets; the other works on pieces with byte
fallback and reports byte spans. Their spans are the coarse cuts. Where tokens share a character, or
stand for single bytes, decoded bytes tell where each of them ends.

Both tokenizers start afresh at a space after a word. So a text is cut there, and a stretch that
occurs again is looked up instead of being aligned again.
"""

from __future__ import annotations

import gc
import hashlib
import re
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.arrow import map_slices
from citylake.llm.storage import stored
from citylake.session import broadcast_if_bounded

# Stretches remembered per process, in an older and a younger half; longer ones are aligned each time.
CACHE_STRETCHES, CACHE_CHARS = 800_000, 40
# Simple stretches that are given to the tokenizers as one text.
RUN_STRETCHES = 4096
# Where a text with white space beside its spaces is cut; otherwise every space is a cut.
_CUT = re.compile(r"(?<=\S) (?=.)", re.S)
_WIDE = re.compile(r"\s | $|^ ")


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Aligns texts between a byte-level tokenizer file (A) and a piece model file (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_path)
        self.a.no_truncation()
        self.a.no_padding()
        # Strings of special tokens are ordinary text.
        self.a.encode_special_tokens = True
        letters = byte_alphabet()
        self.a_bytes = {
            i: bytes(map(letters.__getitem__, t)) if all(c in letters for c in t) else t.encode() for t, i in self.a.get_vocab().items()
        }
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.b.id_to_piece(i)) for i in range(self.b.vocab_size()))
        ]
        self.a_sizes, self.b_sizes = np.zeros(max(self.a_bytes) + 1, np.int64), np.array([len(p) for p in self.b_bytes])
        self.a_sizes[list(self.a_bytes)] = [len(p) for p in self.a_bytes.values()]
        # Ids as text with the sign that follows: a comma, or the end of a group's side.
        ids = range(max(len(self.a_sizes), len(self.b_sizes)))
        self.inner, self.a_last, self.b_last = (np.array([b"%d%b" % (i, sign) for i in ids], object) for sign in (b",", b"|", b";"))
        self.known: dict[str, tuple | bool] = {}
        self.older: dict[str, tuple | bool] = {}

    def _align(self, stretches: list[str]) -> None:
        """Align stretches, those of printable ASCII without spaces in runs, joined by the spaces at which they
        were cut."""
        simple = [s for s in stretches if s.isascii() and s.isprintable() and s and " " not in s]
        rest = list(set(stretches).difference(simple))
        for at in range(0, len(simple), RUN_STRETCHES):
            run = simple[at : at + RUN_STRETCHES]
            if not self._align_run(run):
                rest += run
        self._align_each(rest)

    def _align_run(self, stretches: list[str]) -> bool:
        """Align stretches as one text. False if tokens don't spell it, or don't end where a stretch does."""
        text = " ".join(stretches)
        coded, pieces = self.a.encode(" " + text, add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        ids = [coded.ids, [p.id for p in pieces]]
        raw = b" " + text.encode()
        if any(b"".join(map(table.__getitem__, side)) != raw for table, side in zip((self.a_bytes, self.b_bytes), ids)):
            return False
        bounds = np.cumsum([len(s) + 1 for s in stretches])
        # Spans end in characters (A), and in bytes without the added space (B).
        ends = [np.array([end for _, end in coded.offsets]), np.array([p.end for p in pieces]) + 1]
        until = [np.searchsorted(e, bounds, "right") for e in ends]
        if any((e[u - 1] != bounds).any() for e, u in zip(ends, until)):
            return False
        self._remember(stretches, bounds, [np.array(side) for side in ids], ends, [np.diff(u, prepend=0) for u in until])
        return True

    def _align_each(self, stretches: list[str]) -> None:
        """Align stretches one by one. They lack their first space, which B adds by itself."""
        spaced = [" " + s for s in stretches]
        raw = [s.encode() for s in spaced]
        coded = self.a.encode_batch(spaced, add_special_tokens=False)
        spelled = [t.pieces for t in self.b.encode(stretches, return_type="proto", num_threads=1)]
        sides = [[c.ids for c in coded], [[p.id for p in pieces] for pieces in spelled]]
        texts = [[b"".join(map(table.__getitem__, ids)) for ids in side] for table, side in zip((self.a_bytes, self.b_bytes), sides)]
        same = [r == a == b for r, a, b in zip(raw, *texts)]
        if not all(same):
            self.known.update((s, False) for s, ok in zip(stretches, same) if not ok)
            return self._align_each([s for s, ok in zip(stretches, same) if ok])
        if not stretches:
            return None
        bounds = np.cumsum([len(r) for r in raw])
        starts = bounds - [len(r) for r in raw]
        plain = np.array([len(r) == len(s) for r, s in zip(raw, spaced)])
        # Spans end in characters (A), and in bytes without the added space (B).
        spans = [[end for c in coded for _, end in c.offsets], [p.end + 1 for pieces in spelled for p in pieces]]

        ids, ends, counts = [], [], []
        for side, span, sizes in zip(sides, spans, (self.a_sizes, self.b_sizes)):
            n = np.array([len(s) for s in side])
            ids.append(np.fromiter(chain.from_iterable(side), np.int64, n.sum()))
            # Spans tell where tokens end unless characters have several bytes; then decoded bytes do.
            ends.append(np.where(np.repeat(plain, n), np.repeat(starts, n) + span, np.cumsum(sizes[ids[-1]])))
            counts.append(n)
        self._remember(stretches, bounds, ids, ends, counts)

    def _remember(self, stretches: list[str], bounds: np.ndarray, ids: list, ends: list, counts: list) -> None:
        """Keep the groups and links of stretches that end at ``bounds``, from both sides' tokens, their ends and
        their number in each stretch."""
        (a, b), (a_ends, b_ends) = ids, ends
        # Each piece between two neighbouring ends lies in one token of either side: a link.
        cuts = np.union1d(a_ends, b_ends)
        links = (a[np.searchsorted(a_ends, cuts)] << 32 | b[np.searchsorted(b_ends, cuts)]).tobytes()
        link_bounds = (8 * np.searchsorted(cuts, bounds, "right")).tolist()

        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_until, b_until = np.searchsorted(a_ends, common, "right"), np.searchsorted(b_ends, common, "right")
        text = np.empty(len(a) + len(b), object)
        text[np.arange(len(a)) + np.concatenate(([0], b_until))[a_group]] = np.where(a_ends == common[a_group], self.a_last[a], self.inner[a])
        text[np.arange(len(b)) + a_until[b_group]] = np.where(b_ends == common[b_group], self.b_last[b], self.inner[b])
        text, text_bounds = text.tolist(), np.cumsum(counts[0] + counts[1]).tolist()

        at = link_at = 0
        for stretch, n_a, end, link_end in zip(stretches, counts[0].tolist(), text_bounds, link_bounds):
            self.known[stretch] = (n_a, b"".join(text[at:end]), links[link_at:link_end])
            at, link_at = end, link_end

    def align(self, texts: list[str | None]) -> list[list[tuple] | None]:
        """For each stretch of each text the number of its A tokens, its groups as text, and its links,
        ``a << 32 | b`` in 8 bytes each. None for a text that is null or empty, or that either
        tokenizer's tokens don't spell."""
        if len(self.known) > CACHE_STRETCHES // 2:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        cut = [(_CUT.split(t) if _WIDE.search(t) else t.split(" ")) if t else [] for t in texts]
        found = [list(map(known.get, parts)) for parts in cut]
        new = {s for parts, got in zip(cut, found) if None in got for s, f in zip(parts, got) if f is None}
        again = {s: older[s] for s in new if s in older}
        known.update(again)
        new = list(new.difference(again))
        self._align(new)
        # Remembered stretches can't form cycles; the collector needn't look through them.
        gc.freeze()
        found = [list(map(known.get, parts)) if None in got else got for parts, got in zip(cut, found)]
        for stretch in new:
            if len(stretch) > CACHE_CHARS:
                del known[stretch]
        return [got if got and False not in got else None for got in found]


aligner = cache(Aligner)


def _describe(stretches: list[tuple] | None) -> tuple:
    if stretches is None:
        return 0, 0, 0, 0, "", [], [], []
    sizes, groups, links = zip(*stretches)
    n_a, text = sum(sizes), b"".join(groups)
    links = np.frombuffer(b"".join(links), np.int64)
    n_groups = text.count(b";")
    pairs, times = np.unique(links, return_counts=True)
    # Every end of a token starts a link; those in common count once.
    n_b = len(links) + n_groups - n_a
    return n_a, n_b, n_groups, len(links), hashlib.sha256(text[:-1]).hexdigest(), pairs >> 32, pairs & 0xFFFFFFFF, times


@dataclass
class _Describer:
    byte_path: str
    piece_path: str

    def start(self):
        align = aligner(self.byte_path, self.piece_path).align
        return lambda rows, ids, texts: (rows, ids, *map(list, zip(*map(_describe, align(texts)))))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every row of ``docs`` (``doc_id, text``) between two tokenizer files.

    Byte offsets at which tokens of both end cut a text into groups; tokens are linked if their
    bytes overlap. Returns per row ``doc_id, n_a, n_b, n_groups, n_links``, ``groups_sha256`` (of the
    groups' ids as text), and how usual its links are: ``n_best`` counts those that are their A
    token's most widespread one, by the number of documents that hold it, and ``count_sum`` adds up
    these numbers.

    Null and empty texts have no tokens, nor has a text that either tokenizer changes: all counts are
    0 and the digest is empty. Repeated rows count as documents of their own. An empty table gives
    no rows; other columns are ignored.
    """
    rows = stored(
        map_slices(
            docs.select(F.monotonically_increasing_id(), "doc_id", "text"),
            _Describer(byte_path, piece_path),
            "row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "a array<int>, b array<int>, times array<int>",
        ),
        "aligned",
    )
    links = rows.select("row", F.explode(F.arrays_zip("a", "b", "times")).alias("l")).select("row", "l.*")
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    counts = counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))
    sums = links.join(broadcast_if_bounded(stored(counts, "link-counts")), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    return rows.drop("a", "b", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("bigint").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("bigint").alias("count_sum"),
        "groups_sha256",
    )
