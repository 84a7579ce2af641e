"""Prefix trie of conversations: what many conversations have in common at their start.

A node stands for a distinct sequence of first turns. Subtree totals are found by time-forward
processing: nodes are sorted by reverse level order, deepest first, and every node sends its total
to its parent through a priority queue in the same order, so that it arrives when the parent's turn
comes. The queue writes sorted runs to disk when it grows, so memory stays bounded.

Subtrees with few conversations are shards and are worked off side by side. Then the totals of
the shards' roots go through the nodes above them in the same way. Nodes with a single conversation
have nothing to sum up and take no part.
"""

from __future__ import annotations

import hashlib
import heapq
import struct
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.storage import stored
from citylake.session import broadcast_if_bounded

# A node's key is a polynomial in its turns' digests. Unlike a chain of hashes it can be continued
# from the middle, so that parts of a long conversation are read side by side.
PRIME, BASE = (1 << 127) - 1, 0x5DEECE66D9E3779B97F4A7C15F39CC06
ROOT = bytes(16)
PART_TURNS = 20_000
# A shard holds at most so many conversations, or this part of all of them if that is more.
SHARD_CONVERSATIONS, MOST_SHARDS = 200, 10_000
# Messages that a queue holds in memory, and ids that are joined to one text.
HELD, JOINED = 500_000, 1000


def _sorted(table: pa.Table) -> pa.Table:
    keys = [(c, "ascending") for c in ("conv_id", "turn", "digest")]
    return table.take(pc.sort_indices(table, sort_keys=keys, null_placement="at_start"))


def _continue(state: int, digests: Iterator[bytes]) -> Iterator[int]:
    for digest in digests:
        state = (state * BASE + int.from_bytes(digest)) % PRIME
        yield state


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, key, parent, chars`` of every turn: the nodes on its conversation's path.

    A conversation may lie in several parts. Each part's last stretch is summed up in one row; from
    these the next part learns where it starts.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.unhex(F.left(digest, F.lit(32))).alias("digest"), F.char_length(text).cast("bigint").alias("chars")
    )
    parts = 1 + rows.count() // PART_TURNS
    dealt = stored(rows.repartitionByRange(parts, "conv_id", "turn", "digest").withColumn("part", F.spark_partition_id()), "turns")

    def last_stretch(table: pa.Table) -> pa.Table:
        table = _sorted(table)
        first, last = table["conv_id"][0], table["conv_id"][-1]
        digests = table.filter(pc.equal(table["conv_id"], last))["digest"].to_pylist()
        *_, state = _continue(0, digests)
        return pa.table({"part": table["part"][:1], "first": [first], "last": [last], "n": [len(digests)], "state": [state.to_bytes(16)]})

    starts: dict[int, tuple[int, int]] = {}
    conv, depth, state = None, 0, 0
    ends = dealt.groupBy("part").applyInArrow(last_stretch, "part int, first bigint, last bigint, n bigint, state binary")
    for r in ends.orderBy("part").collect():
        own = int.from_bytes(r["state"])
        if r["first"] == conv:
            starts[r["part"]] = (depth, state)
        if r["first"] == r["last"] == conv:
            depth, state = depth + r["n"], (state * pow(BASE, r["n"], PRIME) + own) % PRIME
        else:
            conv, depth, state = r["last"], r["n"], own

    def walk(table: pa.Table) -> pa.Table:
        table = _sorted(table)
        convs, digests = table["conv_id"].to_numpy(), table["digest"].to_pylist()
        cuts = [0, *(np.flatnonzero(np.diff(convs)) + 1).tolist(), len(convs)]
        depths, keys, parents = [], [], []
        for a, b in zip(cuts, cuts[1:]):
            depth, state = starts.get(table["part"][0].as_py(), (0, 0)) if a == 0 else (0, 0)
            path = [s.to_bytes(16) for s in _continue(state, digests[a:b])]
            depths += range(depth + 1, depth + 1 + len(path))
            parents += [state.to_bytes(16), *path[:-1]]
            keys += path
        return pa.table({"conv_id": table["conv_id"], "depth": pa.array(depths, pa.int64()), "key": pa.array(keys, pa.binary()), "parent": pa.array(parents, pa.binary()), "chars": table["chars"]})

    return stored(dealt.groupBy("part").applyInArrow(walk, "conv_id bigint, depth bigint, key binary, parent binary, chars bigint"), "paths")


class MessageQueue:
    """Totals on their way to parents, smallest address first; bounded in memory.

    Full queues are written as sorted runs to temporary files, which have no name and go with the
    task.
    """

    _ENTRY = struct.Struct("24sqq")

    def __init__(self, held: int = HELD):
        self.held, self.heap = held, []
        self.heads: list[tuple] = []

    def send(self, address: bytes, leaves: int, saved: int) -> None:
        heapq.heappush(self.heap, (address, leaves, saved))
        if len(self.heap) >= self.held:
            run = tempfile.TemporaryFile()
            for entry in sorted(self.heap):
                run.write(self._ENTRY.pack(*entry))
            run.seek(0)
            self.heap = []
            self._advance(run)

    def _advance(self, run) -> None:
        if entry := run.read(self._ENTRY.size):
            heapq.heappush(self.heads, (*self._ENTRY.unpack(entry), id(run), run))
        else:
            run.close()

    def receive(self, address: bytes) -> tuple[int, int]:
        """Sum of all totals sent to ``address``, which is no larger than any that waits."""
        leaves = saved = 0
        while self.heap and self.heap[0][0] == address:
            _, a, b = heapq.heappop(self.heap)
            leaves, saved = leaves + a, saved + b
        while self.heads and self.heads[0][0] == address:
            _, a, b, _, run = heapq.heappop(self.heads)
            leaves, saved = leaves + a, saved + b
            self._advance(run)
        return leaves, saved


def _address(depth: int, key: bytes) -> bytes:
    """Sorts by reverse level order."""
    return ((1 << 63) - depth).to_bytes(8) + key


def subtree_totals(nodes: DataFrame, parts: int | None = None) -> DataFrame:
    """Replace each node's own ``leaves`` and ``saved`` by the sums over its subtree.

    ``nodes`` has ``shard, key, parent, depth, leaves, saved, is_top``. A node sends its total to its
    parent unless ``is_top`` says that the parent lies elsewhere.
    """

    def run(batches):
        queue = MessageQueue()
        for batch in batches:
            leaves, saved = [], []
            for key, parent, depth, own_leaves, own_saved, is_top in zip(*(batch[c].to_pylist() for c in ("key", "parent", "depth", "leaves", "saved", "is_top"))):
                more_leaves, more_saved = queue.receive(_address(depth, key))
                leaves.append(own_leaves + more_leaves)
                saved.append(own_saved + more_saved)
                if not is_top:
                    queue.send(_address(depth - 1, parent), leaves[-1], saved[-1])
            yield pa.RecordBatch.from_arrays([batch["key"], batch["parent"], batch["is_top"], pa.array(leaves, pa.int64()), pa.array(saved, pa.int64())], ["key", "parent", "is_top", "leaves", "saved"])

    dealt = nodes.repartition("shard") if parts is None else nodes.repartition(parts)
    return dealt.sortWithinPartitions(F.desc("depth"), "key").mapInArrow(run, "key binary, parent binary, is_top boolean, leaves bigint, saved bigint")


def id_digests(rows: DataFrame) -> DataFrame:
    """``key, ends_sha256``: SHA-256 of each key's ``conv_id`` values in ascending order, in decimals
    and joined by commas. A key with very many ids is joined in pieces by several tasks."""

    def join(batches):
        for batch in batches:
            keys, ids = batch["key"].to_pylist(), batch["conv_id"].to_pylist()
            at, out = 0, []
            while at < len(keys):
                end = at + 1
                while end < min(len(keys), at + JOINED) and keys[end] == keys[at]:
                    end += 1
                out.append((keys[at], ids[at], ",".join(map(str, ids[at:end]))))
                at = end
            key, first, ids = zip(*out) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(key, pa.binary()), pa.array(first, pa.int64()), pa.array(ids, pa.string())], ["key", "first", "ids"])

    def digest(batches):
        now, sha = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist()):
                if key == now:
                    sha.update(b"," + ids.encode())
                else:
                    done += [(now, sha.hexdigest())] if sha else []
                    now, sha = key, hashlib.sha256(ids.encode())
            yield result(done)
        if sha:
            yield result([(now, sha.hexdigest())])

    def result(done):
        return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "ends_sha256"])

    pieces = rows.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(join, "key binary, first bigint, ids string")
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digest, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns are ordered by ``turn``, null
    first, equal ones by a hash of their content. ``conversations`` may list more ``conv_id``
    values: conversations without turns, which end at the root.

    A node is named by its smallest ``conv_id`` and its ``depth``. It has ``parent_conv_id`` (null for
    the root), ``n_convs`` (conversations that start with it), ``n_children``, ``n_leaves`` (nodes of
    its subtree without children), ``saved_tokens`` (over its subtree, the characters of each
    node's last text times its conversations but one: what storing it once saves) and
    ``ends_sha256`` (digest of the ids of the conversations that end with it).

    A null role or text counts as empty. Rows without a ``conv_id`` belong to no conversation and are
    left out. Repeated rows are turns of their own. An empty table gives no rows.
    """
    paths = turn_paths(turns)
    last = paths.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select("conv_id", F.lit(ROOT).alias("key"))
        last = last.unionByName(listed).groupBy("conv_id").agg(F.max("key").alias("key"))
    last = stored(last, "ends")
    found = paths.groupBy("key").agg(*(F.min(c).alias(c) for c in ("parent", "depth", "conv_id", "chars")), F.count(F.lit(1)).alias("n_convs"))
    root = last.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    root = root.select(F.lit(ROOT).alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("bigint").alias("depth"), "conv_id", F.lit(0).cast("bigint").alias("chars"), "n_convs")
    nodes = stored(found.unionByName(root), "nodes")

    below = nodes.groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single"))
    nodes = nodes.join(below.where("key is not null"), "key", "left").na.fill(0, ["n_children", "single"])
    above = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_convs"))
    nodes = stored(nodes.join(broadcast_if_bounded(above), "parent", "left"), "nodes")

    most = max(SHARD_CONVERSATIONS, last.count() // MOST_SHARDS)
    high = (F.col("depth") == 0) | (F.col("n_convs") > most)
    shared = nodes.where("n_convs > 1 or depth = 0").select(
        "key", "parent", "depth", "conv_id", high.alias("high"),
        (F.col("single") + (F.col("n_children") == 0).cast("bigint")).alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        ((F.col("depth") == 1) | (F.col("parent_convs") > most)).alias("is_top"),
    )
    tops = shared.where("is_top and not high").select("key")
    shards = paths.join(broadcast_if_bounded(tops), "key").select("conv_id", F.col("key").alias("shard"))
    low = stored(subtree_totals(shared.where("not high").join(broadcast_if_bounded(shards), "conv_id")), "shard-totals")
    sent = low.where("is_top").groupBy(F.col("parent").alias("key")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    upper = shared.where("high").join(sent, "key", "left").select(
        "key", "parent", "depth", (F.col("depth") == 0).alias("is_top"),
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
    )
    totals = low.unionByName(subtree_totals(upper, parts=1)).select("key", "leaves", "saved")

    return (
        nodes.join(totals, "key", "left")
        .join(id_digests(last), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.coalesce("leaves", F.lit(1)).cast("bigint").alias("n_leaves"),
            F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
