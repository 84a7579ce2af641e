"""Packing of tokenised documents into sequences of fixed length.

How full a sequence gets depends only on the lengths of its pieces, and there are at most as
many lengths as a sequence has tokens. So the plan is made on the histogram of lengths: it
says how many sequences follow each pattern. Its size does not grow with the corpus. Each
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.arrow import map_slices
from citylake.llm.storage import stored
from citylake.llm.tokens import word_encoder

CAPACITY = 4096
END_OF_TEXT = 1
# Pieces of one length that are ranked together in one task, about.
RANK_ROWS = 500


@dataclass
class _Cutter:
    """Turns texts into the pieces of their token sequences."""

    tokenizer_path: str
    capacity: int
    end_id: int
    with_ids: bool = False

    def start(self):
        encoder, step = word_encoder(self.tokenizer_path), 4 * self.capacity
        end = np.array([self.end_id], "<u4").tobytes()

        def cut(ids, texts):
            rows = [
                (doc, at // step, at // 4, len(part) // 4, zlib.crc32(part), *([np.frombuffer(part, "<i4")] if self.with_ids else []))
                for doc, tokens in zip(ids, encoder.encode_all(texts))
                for whole in (tokens + end,)
                for at in range(0, len(whole), step)
                for part in (whole[at : at + step],)
            ]
            return map(list, zip(*rows))

        return cut


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Tokenise every row of ``docs`` and end it with ``end_id``; cut what is longer than
    ``capacity``. One row per piece: ``doc_id, piece, start, length, ids_crc32``. A null or
    empty text is the end token alone. ``with_ids`` adds the tokens themselves as ``ids``."""
    return map_slices(
        docs.select("doc_id", "text"),
        _Cutter(tokenizer_path, capacity, end_id, with_ids),
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else ""),
    )


class _Gaps:
    """Open sequences by the room they have left, in runs of consecutive sequence numbers."""

    def __init__(self):
        self.sizes: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in self.runs:
                insort(self.sizes, gap)
                self.runs[gap] = []
            self.runs[gap].append((first, n))

    def take(self, gap: int) -> tuple[int, int]:
        """The last run with this gap."""
        run = self.runs[gap].pop()
        if not self.runs[gap]:
            del self.runs[gap]
            self.sizes.remove(gap)
        return run

    def tightest(self, length: int) -> int | None:
        """The smallest gap that holds ``length``."""
        at = bisect_left(self.sizes, length)
        return self.sizes[at] if at < len(self.sizes) else None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into as few sequences as it can.

    Large pieces come first, from one third of the capacity on: each of more than half a
    sequence opens one and is matched with the longest large piece that still fits; those left
    over pair up. No sequence can hold more than two of them beside another large piece.
    Smaller pieces, longest first, go where they leave the least room.

    Returns rows ``(length, rank, sequence, offset, per_sequence)``: from that rank on, pieces
    of the length fill sequences from the given one on, ``per_sequence`` in each, from the
    offset on. Every rank belongs to the last row that starts at or before it.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps = _Gaps()
    opened = 0

    def place(length: int, n: int, sequence: int, offset: int, per: int) -> None:
        plan.append((length, used[length], sequence, offset, per))
        used[length] += n
        left[length] -= n
        if not left[length]:
            del left[length]

    large = sorted(n for n in left if 3 * n > capacity)
    for length in [n for n in reversed(large) if 2 * n > capacity]:
        while length in left:
            partner = next((m for m in reversed(large) if m in left and m <= capacity - length and 2 * m <= capacity), None)
            n = min(left[length], left[partner]) if partner else left[length]
            first, opened = opened, opened + n
            place(length, n, first, 0, 1)
            if partner:
                place(partner, n, first, length, 1)
            gaps.add(capacity - length - (partner or 0), first, n)
    for length in sorted(left, reverse=True):
        while length in left:
            gap = gaps.tightest(length)
            if gap is None:
                per = capacity // length
                n = max(1, left[length] // per)
                gaps.add(capacity, opened, n)
                opened += n
                continue
            first, n = gaps.take(gap)
            per = min(gap // length, left[length])
            filled = min(n, left[length] // per)
            place(length, filled * per, first, capacity - gap, per)
            gaps.add(gap - per * length, first, filled)
            gaps.add(gap, first + filled, n - filled)
    return plan


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_OF_TEXT, with_ids: bool = False) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``capacity`` tokens.

    Returns the rows of :func:`token_pieces` with ``sequence_id`` and ``offset``; the pieces of
    a sequence lie side by side from 0 on. ``with_ids`` adds each piece's tokens as ``ids``; joined by
    ``offset`` they are the sequence. Repeated rows are packed each time; rows with a null
    id as any other. An empty table gives no rows.
    """
    whole = stored(token_pieces(docs, tokenizer_path, capacity, end_id, with_ids).withColumn("row", F.monotonically_increasing_id()), "pieces")
    pieces = whole.drop("ids")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = sorted(plan_sequences(counts, capacity))

    # Ranks within a length: ranks within small parts of it, plus the rows of earlier parts.
    parts = F.lit(1) + F.floor(F.col("n") / RANK_ROWS)
    sizes = pieces.sparkSession.createDataFrame(list(counts.items()) or [(0, 0)], "length bigint, n bigint")
    dealt = pieces.join(F.broadcast(sizes), "length").withColumn("part", F.pmod(F.xxhash64("row"), parts)).drop("n")
    before = dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("rows"))
    before = before.withColumn(
        "before", F.sum("rows").over(Window.partitionBy("length").orderBy("part")) - F.col("rows")
    ).drop("rows")
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1)
    ranked = ranked.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))

    lengths, ranks, sequences, offsets, per = (np.array(c, np.int64) for c in (zip(*plan) if plan else [[]] * 5))
    keys = lengths << 44 | ranks

    def settle(batches):
        for batch in batches:
            length, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            turn = rank - ranks[at]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c] for c in names),
                    pa.array(sequences[at] + turn // per[at]),
                    pa.array(offsets[at] + turn % per[at] * length),
                ],
                [*names, "sequence_id", "offset"],
            )

    columns = ["doc_id bigint", "piece int", "start bigint", "length bigint", "ids_crc32 bigint", *(["row bigint"] if with_ids else [])]
    names = [c.split(" ")[0] for c in columns]
    placed = ranked.select(*names, "rank").mapInArrow(settle, ", ".join([*columns, "sequence_id bigint", "offset bigint"]))
    # The tokens stay out of the ranking and meet their places once, at the end.
    if not with_ids:
        return placed
    tokens = whole.select("row", "ids")
    return placed.join(tokens, "row").drop("row").withColumn("ids", F.col("ids").cast("array<bigint>"))
