"""Groups of documents that share nearly all their word n-grams (exact Jaccard join).

A document's tokens are hashes of its distinct n-grams, in one order for all documents. If two
sets are similar enough, their first tokens, the prefixes, must have some in common. If both
prefixes are ``m - 1`` tokens longer, they share at least ``m``. Both steps use this:

* Across the corpus every prefix is longer by a share of its document. Since partners share
  several of these tokens, each document leaves out its most frequent ones and is still sure to
  keep one in common with every partner. What remains is rare, so the documents that are reachable
  through common tokens form small clusters.
* Within a cluster every document chooses the length of its prefix by the estimated cost of the
  candidates that it would bring. Only pairs that share as many prefix tokens as the shorter
  extension of the two asks for are verified, on their whole sets.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.arrow import map_slices
from citylake.llm.components import SALTS, connected_components
from citylake.llm.storage import stored
from citylake.session import BROADCAST_ROW_LIMIT, broadcast_if_bounded

# A prefix is longer by one token for each so many tokens of its document.
EXTENSION = 8
# Tokens in a tile. Larger clusters are cut into tiles, and every pair of tiles is compared in a task
# of its own. Each tile is sent once for every other one, so there are WIDE of them at most, more only
# if a tile would outgrow TILE_LIMIT.
TILE_TOKENS, WIDE, TILE_LIMIT = 1 << 18, 8, 1 << 23
# Rows of a table about documents that is broadcast, at most. The driver holds several such tables at
# once, so they stay much smaller than a single lookup may be.
LOOKUP_ROWS = 100_000


def _lookup(df: DataFrame) -> DataFrame:
    return broadcast_if_bounded(df, LOOKUP_ROWS)


def ngram_tokens(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word ``n``-grams of a text, A-Z in lower case.

    A text with fewer words is one n-gram; a null or blank text has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= n:
        return np.array([digest(line)], np.uint64).view(np.int64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[: -n] + 1))
    hashes = np.array([digest(line[a:b]) for a, b in zip(starts.tolist(), ends[n - 1 :].tolist())], np.uint64)
    return np.unique(hashes.view(np.int64))


def _least_overlap(size, percent: int):
    """Tokens that a set of this size shares with any partner at least."""
    return (size * percent + 99) // 100


def _digest(tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest()


def _with_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a number by which the text of a chosen row is found again."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")


def _signatures(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, digest and extended prefix of every document's token set."""

    def describe(rows, keys, ids, texts):
        sets = [ngram_tokens(t, n) for t in texts]
        prefixes = [s[: len(s) - _least_overlap(len(s), percent) + 1 + len(s) // EXTENSION] for s in sets]
        return rows, keys, ids, [len(s) for s in sets], [_digest(s) for s in sets], prefixes

    rows = _with_key(docs).select(F.monotonically_increasing_id(), "key", "doc_id", "text")
    return map_slices(rows, describe, "row bigint, key bigint, doc_id bigint, size bigint, same binary, prefix array<bigint>")


def _clusters(signatures: DataFrame, percent: int) -> DataFrame:
    """``row, cluster`` of every one of ``signatures`` that may have partners; these lie in its cluster."""
    size = F.col("size")
    least = F.floor((size * percent + 99) / 100)
    # A little wider than the largest ratio of partners' sizes, so that rounding does no harm.
    band = F.floor(F.log(size) / (1.000001 * math.log(100 / percent))) if percent < 100 else size
    prefix = signatures.select("row", "size", F.explode("prefix").alias("token"))
    # Windows count and link tokens where they lie, so each is shuffled once for its count and once to its document.
    often = prefix.withColumn("documents", F.count(F.lit(1)).over(Window.partitionBy("token"))).where("documents > 1")
    costly = Window.partitionBy("row").orderBy(F.desc("documents"), "token")
    keys = often.withColumn("place", F.row_number().over(costly))
    # A partner is no smaller than `least`, so its own extension covers the tokens left out here too.
    keys = stored(keys.where(F.col("place") > F.floor(least / EXTENSION)).select("row", "token", band.alias("band")), "keys")
    # Partners are alike in size, so they are in the same band of sizes or in neighbouring ones.
    keys = keys.repartition("token").select("row", "token", F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    links = keys.select(F.col("row").alias("a"), F.min("row").over(Window.partitionBy("token", "band")).alias("b")).where("a <> b").distinct()
    return connected_components(links).select(F.col("node").alias("row"), F.col("component").alias("cluster"))


def _with_tokens(docs: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """The whole token sets of ``members``, from their texts in ``docs``."""

    def describe(*columns):
        *kept, same, texts = columns
        sets = [ngram_tokens(t, n) for t in texts]
        # Another text may have the same key.
        right = [i for i, s in enumerate(sets) if _digest(s) == same[i]]
        return [[c[i] for i in right] for c in (*kept, sets)]

    # Only the keys are broadcast; the few texts that they leave are shuffled to the rest.
    texts = _with_key(docs).join(broadcast_if_bounded(members.select("key"), BROADCAST_ROW_LIMIT // 2), "key", "left_semi")
    found = texts.join(_lookup(members), "key").select("cluster", "tiles", "row", "same", "text")
    return map_slices(found, describe, "cluster bigint, tiles bigint, row bigint, tokens array<bigint>")


def choose_prefixes(sets: list[np.ndarray], frequency: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Extension and length of every set's prefix.

    ``frequency`` says for each token how many of the sets hold it. With extension ``m`` a set meets
    the sum of its prefix tokens' frequencies, and at most an ``m``-th of that many sets share
    ``m`` of them. Each of these costs a verification, about as much as the set has tokens.
    """
    extensions, lengths = [], []
    for tokens, often in zip(sets, frequency):
        size, least = len(tokens), _least_overlap(len(tokens), percent)
        m = np.arange(1, max(1, least) + 1)
        met = np.cumsum(often)[size - least + m - 1]
        best = int(np.argmin(met + size * (met / m)))
        extensions.append(best + 1)
        lengths.append(size - least + best + 1)
    return extensions, lengths


def similar_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between positions in ``sets`` that connect exactly those that similar pairs connect.

    ``side`` is 0 or 1; if both occur, only pairs of different sides are compared. Sets that are
    connected already aren't compared again.
    """
    flat = np.concatenate(sets)
    ends = np.cumsum([len(s) for s in sets])
    sizes = np.diff(np.concatenate(([0], ends)))
    tokens, number, count = np.unique(flat, return_inverse=True, return_counts=True)
    # Rare tokens first: any common order will do, and this one has the cheapest prefixes.
    rank = np.empty(len(tokens), np.int64)
    rank[np.lexsort((tokens, count))] = np.arange(len(tokens))
    count = np.sort(count)
    sets = [np.sort(rank[part]) for part in np.split(number, ends[:-1])]
    extension, length = choose_prefixes(sets, [count[s] for s in sets], percent)
    extension = np.array(extension)

    owner = np.repeat(np.arange(len(sets)), length)
    listed = np.concatenate([s[:n] for s, n in zip(sets, length)])
    order = np.argsort(listed, kind="stable")
    owner, listed = owner[order], listed[order]
    begin, end = (np.searchsorted(listed, np.arange(len(tokens)), s) for s in ("left", "right"))

    group = np.arange(len(sets))
    both = side.min() != side.max()
    present = np.zeros(len(tokens), bool)
    links = []
    for i, mine in enumerate(sets):
        met = np.concatenate([owner[begin[t] : end[t]] for t in mine[: length[i]].tolist()])
        shared = np.bincount(met, minlength=len(sets))[: len(sets)]
        may = (shared >= np.minimum(extension, extension[i])) & (group != group[i])
        may &= (side != side[i]) if both else (np.arange(len(sets)) > i)
        may &= (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes)
        present[mine] = True
        for j in np.flatnonzero(may).tolist():
            if group[j] != group[i]:
                common = int(np.count_nonzero(present[sets[j]]))
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append((i, j))
                    group[group == group[j]] = group[i]
        present[mine] = False
    return links


def _tiles(members: DataFrame) -> DataFrame:
    """``members`` (``cluster, size``) with the number of tiles into which their cluster is cut. Clusters
    of a single set are left out."""
    total = members.groupBy("cluster").agg(F.sum("size").alias("total"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    tiles = F.least(F.ceil(F.col("total") / TILE_TOKENS), F.greatest(F.lit(WIDE), F.ceil(F.col("total") / TILE_LIMIT)))
    return members.join(_lookup(total.select("cluster", tiles.cast("bigint").alias("tiles"))), "cluster")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the rows of each cluster of ``members`` (``cluster, tiles, row, tokens``)."""
    own = F.pmod(F.xxhash64("row"), "tiles")
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    dealt = members.withColumn("own", own).withColumn("other", other)
    dealt = dealt.select("cluster", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "row", "tokens")

    def compare(table: pa.Table) -> pa.Table:
        row = table["row"].to_numpy()
        tokens = table["tokens"].combine_chunks()
        cuts = tokens.offsets.to_numpy()
        flat = tokens.values.to_numpy()
        side = (table["own"].to_numpy() == table["y"].to_numpy()).astype(np.int8)
        found = similar_links([flat[a:b] for a, b in zip(cuts, cuts[1:])], side, percent) if len(row) > 1 else []
        a, b = (np.array([row[link[k]] for link in found], np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("cluster", "x", "y").applyInArrow(compare, "a bigint, b bigint")


def _spread(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(SALTS)).cast("int")


def similar_documents(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of word ``n``-grams overlap in at least ``percent`` percent of
    their union, directly or through others.

    Returns one row per row of ``docs`` (``doc_id, text``): ``doc_id``, ``n_shingles`` (the size of
    its set) and ``component_id``, the smallest ``doc_id`` of its group.

    Null, empty and blank texts have an empty set and are linked with nothing, not even with each
    other. Rows with a null id are grouped like any other; ``component_id`` is null if nobody in the
    group has an id. Repeated rows all stay. An empty table gives no rows; other columns are ignored.
    N-grams are told apart by 64-bit hashes. ``docs`` is read twice: only prefixes are stored, and the texts
    that may have partners are cut into n-grams again.
    """
    sets = stored(_signatures(docs, n, percent), "signatures")
    # Equal sets are one class; only its first row is compared.
    classes = stored(
        sets.where("size > 0")
        .groupBy("same", "size")
        .agg(F.min(F.struct("row", "key")).alias("r"), F.min("doc_id").alias("first"))
        .select("same", "size", "r.*", "first"),
        "classes",
    )
    # Copies take part in the search for clusters: telling them from first rows would shuffle all prefixes.
    members = stored(_tiles(classes.drop("first").join(_lookup(_clusters(sets, percent)), "row")), "members")
    links = _links(_with_tokens(docs, members.select("key", "cluster", "tiles", "row", "same"), n), percent)
    groups = connected_components(links).withColumnRenamed("node", "row")
    named = stored(classes.join(groups, "row", "left").select("same", "first", F.col("component").alias("group")), "groups")
    # Only classes with partners look for the smallest id of their group.
    linked = named.where("group is not null")
    smallest = linked.groupBy("group").agg(F.min("first").alias("component_id"))
    smallest = smallest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    linked = linked.withColumn("salt", _spread("same")).join(smallest, ["group", "salt"]).select("same", "component_id")
    named = named.where("group is null").select("same", F.col("first").alias("component_id")).unionByName(linked)
    # Copies of one text may be very many: their class is joined by broadcast or in salted parts.
    return sets.select("doc_id", "size", "same").join(_lookup(named), "same", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
