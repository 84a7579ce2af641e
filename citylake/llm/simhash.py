"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with vantage-point trees. A tree node holds a
vantage value and a radius; fingerprints lie inside or outside by their Hamming distance to
it, and the triangle inequality tells which side can hold a partner. The leaves are shards:
every fingerprint lives in one, and also visits those that its search ball overlaps.

Over all 64 bits distances barely differ and little could be pruned. So the bits are cut into
blocks with a tree each: if two fingerprints differ in at most k bits, then in one of B
blocks they differ in at most k // B, a ball small enough for the bounds to prune well. The
pairs inside a shard are compared exactly, on all bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.arrow import map_slices
from citylake.llm.components import SALTS, connected_components
from citylake.llm.storage import stored

BLOCKS = 3
# Expected fingerprints that live in one shard.
SHARD_ROWS = 1024
# Fingerprints from which the trees choose vantage values and radii: at least, at most, and for
# each shard. They shape the shards only; every fingerprint is searched, whatever the sample.
TREE_SAMPLE = (30_000, 1_000_000)
SAMPLE_PER_SHARD = 16
# A shard that outgrows this (many fingerprints alike in one block) is compared in tiles.
TILE_ROWS = 8192
# Cells of the distance matrix computed at a time.
CELLS = 4_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the ASCII-lower-cased text as a signed 64-bit number.

    A bit is set if more than half of the word shingles' XXH64 values (seed 42) have it set.
    A text shorter than a shingle counts as one; null or blank text gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fp`` for every row of ``docs``."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return map_slices(
        rows, lambda ids, texts: (ids, [fingerprint(t, shingle) for t in texts]), "doc_id bigint, fp bigint"
    )


def _block_masks(blocks: int) -> list[int]:
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    return [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]


def build_tree(values: np.ndarray, share: float) -> list[tuple]:
    """Vantage-point tree over a sample of block values.

    Nodes are ``(vantage, radius, inside, outside)``; a leaf is ``(None, leaf number, 0, 0)``.
    A node splits at the median distance, until a leaf holds ``share`` of the sample or its
    values can't be told apart.
    """
    nodes: list[tuple] = []
    leaves = 0

    def grow(part: np.ndarray) -> int:
        nonlocal leaves
        me = len(nodes)
        nodes.append(())
        if len(part) > max(SAMPLE_PER_SHARD, share * len(values)):
            for vantage in part[:: max(1, len(part) // 4)][:4]:
                distance = np.bitwise_count(part ^ vantage)
                radius = int(np.median(distance))
                if radius == distance.max():
                    radius -= 1
                inside = distance <= radius
                if 0.1 < inside.mean() < 0.9:
                    nodes[me] = (int(vantage), radius, grow(part[inside]), grow(part[~inside]))
                    return me
        nodes[me] = (None, leaves, 0, 0)
        leaves += 1
        return me

    grow(values)
    return nodes


def route(nodes: list[tuple], values: np.ndarray, ball: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(leaf, residents, visitors)`` as positions in ``values``.

    Of two values within ``ball`` bits that live in different leaves, one visits the other's.
    """
    stack = [(0, np.arange(len(values)), np.arange(0))]
    while stack:
        at, home, guests = stack.pop()
        if not len(home) + len(guests):
            continue
        vantage, radius, inside, outside = nodes[at]
        if vantage is None:
            yield radius, home, guests
            continue
        far = np.bitwise_count(values[home] ^ np.uint64(vantage)).astype(np.int64)
        near = np.bitwise_count(values[guests] ^ np.uint64(vantage)).astype(np.int64)
        stack.append((inside, home[far <= radius], guests[near - ball <= radius]))
        crossing = home[(far <= radius) & (far + ball > radius)]
        stack.append((outside, home[far > radius], np.concatenate((crossing, guests[near + ball > radius]))))


def _merge_links(fps: np.ndarray, residents: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one it is connected with inside this
    shard, through links between a resident and anyone."""
    label = np.arange(len(fps))
    home = np.flatnonzero(residents)
    step = max(1, CELLS // max(1, len(home)))
    for at in range(0, len(fps), step):
        a, b = np.nonzero(np.bitwise_count(fps[at : at + step, None] ^ fps[home][None, :]) <= max_bits)
        a, b = a + at, home[b]
        while len(a := a[(open_ := label[a] != label[b])]):
            b = b[open_]
            low = np.minimum(label[a], label[b])
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
    return label


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``prints`` (``fp``, distinct, and ``node``).

    Nodes are connected through links exactly if they are through pairs that differ in at
    most ``max_bits`` bits; a cluster gives a few links per member, not all its pairs.
    """
    total = prints.count()
    size = min(max(TREE_SAMPLE[0], SAMPLE_PER_SHARD * total // SHARD_ROWS), TREE_SAMPLE[1])
    share = math.ceil(10**9 * size / max(1, total))
    sample = prints.where(F.pmod(F.xxhash64("fp"), F.lit(10**9)) < share).select("fp").orderBy("fp")
    seen = sample.toArrow()["fp"].to_numpy().astype(np.int64).view(np.uint64)
    np.random.default_rng(0).shuffle(seen)
    masks = [np.uint64(m) for m in _block_masks(BLOCKS)]
    trees = [build_tree(seen & m, SHARD_ROWS / max(1, total)) for m in masks]
    ball = max_bits // BLOCKS

    def spread(batches):
        for batch in batches:
            fp, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for t, (tree, mask) in enumerate(zip(trees, masks)):
                for leaf, home, guests in route(tree, fp.view(np.uint64) & mask, ball):
                    at = np.concatenate((home, guests))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(at), t * 1_000_000 + leaf, np.int32)),
                            pa.array(np.arange(len(at)) < len(home)),
                            pa.array(fp[at]),
                            pa.array(node[at]),
                        ],
                        ["shard", "resident", "fp", "node"],
                    )

    placed = stored(
        prints.select("fp", "node").mapInArrow(spread, "shard int, resident boolean, fp bigint, node bigint"), "shards"
    )
    large = [
        (r["shard"], math.ceil(r["n"] / TILE_ROWS))
        for r in placed.where("resident").groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > TILE_ROWS).collect()
    ]
    if large:
        # Every two tiles of a large shard meet in a task, which holds no more than these.
        tiles = placed.sparkSession.createDataFrame(large, "shard int, tiles int")
        placed = placed.join(F.broadcast(tiles), "shard", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        placed = placed.withColumn("own", F.pmod(F.xxhash64("fp"), "tiles").cast("int"))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        placed = placed.withColumn("tile", F.least("own", "other")).withColumn("next", F.greatest("own", "other"))
    else:
        placed = placed.withColumn("tile", F.lit(0)).withColumn("next", F.lit(0))

    def link(table: pa.Table) -> pa.Table:
        fps = table["fp"].to_numpy().view(np.uint64)
        node = table["node"].to_numpy()
        label = _merge_links(fps, table["resident"].to_numpy(), max_bits)
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": node[joined], "b": node[label[joined]]})

    return placed.groupBy("shard", "tile", "next").applyInArrow(link, "a bigint, b bigint")


def fingerprint_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``fp, group`` for every distinct ``fp`` of ``prints``: the smallest fingerprint that it is
    linked with, directly or through others."""
    distinct = stored(prints.select("fp").distinct().withColumn("node", F.col("fp")), "distinct")
    groups = connected_components(near_links(distinct, max_bits))
    return stored(distinct.join(groups, "node", "left").select("fp", F.coalesce("component", "fp").alias("group")), "groups")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` of its group. Two fingerprints are linked if
    they differ in at most ``max_bits`` bits.

    Null, empty and blank texts have fingerprint zero and are linked like any other, and so are
    rows with a null id. ``component_id`` is null if nobody in the group has an id.
    An empty table gives no rows; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    members = stored(fingerprint_groups(prints, max_bits).join(first, "fp"), "members")
    # The salt spreads the fingerprints of a large group over several tasks.
    smallest = members.groupBy("group").agg(F.min("first").alias("component_id"))
    smallest = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    named = members.withColumn("salt", F.pmod(F.hash("fp"), F.lit(SALTS))).join(smallest, ["group", "salt"]).select("fp", "component_id")
    return prints.join(named, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row stays, all columns unchanged. It is
    one with the smallest ``doc_id``; a row without an id stays only if no other row has one."""
    # Ids may be null or repeat, so rows are told apart by a stored key.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "keyed-rows")
    prints = stored(
        map_slices(
            rows.select("row", "doc.doc_id", "doc.text"),
            lambda keys, ids, texts: (keys, ids, [fingerprint(t, shingle) for t in texts]),
            "row bigint, doc_id bigint, fp bigint",
        ),
        "fingerprints",
    )
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = prints.groupBy("fp").agg(F.min(order).alias("first"))
    chosen = first.join(fingerprint_groups(prints, max_bits), "fp").groupBy("group").agg(F.min("first").alias("first"))
    return rows.join(chosen.select("first.row"), "row", "left_semi").select("doc.*")
