"""Linear softmax over averaged subword embeddings, trained in numpy.

A text is the bag of the character n-grams of its distinct words, word ends marked, each hashed to an
embedding. The text's mean embedding goes through one linear layer. Embeddings and layer are
trained together by stochastic gradient descent. A word that training never saw shares
n-grams with words it did see, so misspellings and inflections score alike.

After training the layer is folded into the embeddings: every bucket holds one number per
class, and scoring a text is a mean over its n-grams' rows.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.arrow import map_slices

BUCKET_BITS = 18
GRAMS = (3, 4, 5)
# Mean embeddings are multiplied by this, so that a few telling words in a long text can
# decide while weights stay small.
GAIN = 40.0
# Characters of a text whose n-grams are held at a time.
PIECE_CHARS = 1 << 18


@cache
def _letters() -> np.ndarray:
    """Which code points below 65536 are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(1 << 16)), bool, 1 << 16)


def text_buckets(text: str | None):
    """Yield arrays with the buckets of all n-grams of a text's distinct words, lower-cased.

    Each word between white space counts once, so endless repetition has no more say than a
    single use. Everything but letters separates words; an n-gram may hold a separator at its
    ends only.
    """
    words = " ".join(dict.fromkeys((text or "").lower().split()))
    points = np.frombuffer(f" {words} ".encode("utf-32-le", "replace"), np.uint32)
    letter = np.ones(len(points), bool)
    low = points < 1 << 16
    letter[low] = _letters()[points[low]]
    points = np.where(letter, points, 0).astype(np.uint32)
    longest = max(GRAMS)
    for at in range(0, len(points), PIECE_CHARS):
        # Pieces overlap by one character less than each n-gram's length.
        hashed, inner = points[at : at + PIECE_CHARS + longest - 1], None
        part, word = hashed, letter[at : at + PIECE_CHARS + longest - 1]
        for n in range(2, longest + 1):
            if len(part) < n:
                break
            hashed = hashed[:-1] * np.uint32(0x01000193) + part[n - 1 :]
            if n > 2:
                inner = word[1:-1] if n == 3 else inner[:-1] & word[n - 2 : -1]
            if n in GRAMS:
                found = hashed[:PIECE_CHARS][inner[:PIECE_CHARS]]
                yield (((found ^ (found >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BUCKET_BITS))


def text_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and how often it has each."""
    found = np.concatenate([np.zeros(0, np.uint32), *text_buckets(text)])
    keys, counts = np.unique(found, return_counts=True)
    return keys.astype(np.int32), np.minimum(counts, 65535).astype(np.uint16)


def pack_bag(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A bag in about a quarter of its size. Its sorted buckets are written as gaps, and of all numbers
    first the lowest bytes, then the next ones, which are nearly always 0."""
    gaps = np.diff(keys, prepend=0)
    planes = [gaps, gaps >> 8, gaps >> 16, counts, counts >> 8]
    return zlib.compress(b"".join((p & 255).astype(np.uint8).tobytes() for p in planes), 1)


def unpack_bag(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bag that :func:`pack_bag` was given."""
    low, middle, high, count, more = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(5, -1).astype(np.int32)
    return np.cumsum(low | middle << 8 | high << 16, dtype=np.int32), (count | more << 8).astype(np.uint16)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class SubwordModel:
    """``table`` holds each bucket's contribution to each class, ``bias`` the classes' own."""

    classes: list
    table: np.ndarray
    bias: np.ndarray
    # Divides the logits; fitted on rows that training did not use.
    temperature: float = 1.0

    def probabilities(self, text: str | None) -> np.ndarray:
        """Probability of each class. A text without letters gets the classes' bias alone."""
        total, n = np.zeros(len(self.classes)), 0
        for buckets in text_buckets(text):
            total += self.table.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return softmax((self.bias + GAIN * total / max(1, n)) / self.temperature)


def _share(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) / max(1, int(counts.sum()))


def _train(bags, labels, n_classes: int, dim: int, epochs: int, rate: float, seed: int):
    rng = np.random.default_rng(seed)
    vectors = np.empty((1 << BUCKET_BITS, dim), np.float32)
    for part in np.split(vectors, 64):
        part[:] = rng.standard_normal(part.shape) / dim
    layer = np.zeros((dim, n_classes), np.float32)
    bias = np.zeros(n_classes, np.float32)
    # Per-row step sizes: rare n-grams keep learning after frequent ones have settled.
    seen_v = np.full(1 << BUCKET_BITS, 1e-2, np.float32)
    seen_l = 1e-2
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            keys, counts = unpack_bag(bags[i])
            if not len(keys):
                continue
            share = _share(counts)
            mean = GAIN * (share @ vectors[keys])
            error = softmax(mean @ layer + bias)
            error[labels[i]] -= 1
            if abs(error).max() < 1e-2:
                continue
            back = layer @ error
            grad_layer = np.outer(mean, error)
            seen_l += float((grad_layer**2).mean())
            grad_share = GAIN * share
            seen_v[keys] += grad_share**2 * float((back**2).mean())
            vectors[keys] -= rate * (grad_share / np.sqrt(seen_v[keys]))[:, None] * back
            layer -= rate * grad_layer / np.sqrt(seen_l)
            bias -= 0.1 * rate * error
    return (vectors @ layer).astype(np.float32), bias.astype(np.float64)


def fit(rows: list[tuple], classes: list, dim: int = 8, epochs: int = 5, rate: float = 0.1, seed: int = 7):
    """Train on ``rows`` of ``(packed bag, class)`` and calibrate on every fifth of them. Bags are
    unpacked one at a time.

    Returns the model and, for the calibration rows, ``(probabilities, class positions)``.
    """
    position = {c: i for i, c in enumerate(classes)}
    labels = np.array([position[c] for _, c in rows], np.int64)
    held = np.arange(len(rows)) % 5 == 4 if len(rows) >= 50 else np.zeros(len(rows), bool)
    learn = np.flatnonzero(~held)
    table, bias = _train([rows[i][0] for i in learn], labels[learn], len(classes), dim, epochs, rate, seed)
    model = SubwordModel(classes, table, bias)
    check = np.flatnonzero(held if held.any() else ~held)
    bags = (unpack_bag(rows[i][0]) for i in check)
    logits = np.array([bias + GAIN * (_share(counts) @ table[keys]) for keys, counts in bags]).reshape(-1, len(classes))
    if len(check):
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(check)), labels[check]] + 1e-9).mean() for t in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0)}
        model.temperature = min(loss, key=loss.get)
    return model, softmax(logits / model.temperature), labels[check]


def sample_per_label(rows: DataFrame, bounds: dict | int) -> DataFrame:
    """About as many ``rows`` (``doc_id, label``, ...) of each label as ``bounds`` says, chosen
    by a hash of the id."""
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for label, n in counts.items():
        bound = bounds if isinstance(bounds, int) else bounds[label]
        mine = (F.col("label") == F.lit(label)) & (part < int(1e6 * bound / n) + 1)
        if 1e6 * bound < n:
            # Less than one in a million: a second hash thins them out.
            mine = mine & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < int(1e12 * bound / n) + 1)
        chosen = chosen | mine
    return rows.where(chosen)


def labelled_bags(rows: DataFrame) -> list[tuple]:
    """``(packed bag, label)`` of each of ``rows`` (``doc_id, text, label``), a bounded sample. Bags
    are built and packed in tasks; texts stay there."""

    def bags(ids, texts, labels):
        return ids, labels, [pack_bag(*text_bag(t)) for t in texts]

    kind = rows.schema["label"].dataType.simpleString()
    found = map_slices(rows.select("doc_id", "text", "label"), bags, f"doc_id bigint, label {kind}, bag binary")
    return [
        (bytes(r["bag"]), r["label"])
        for r in sorted(found.collect(), key=lambda r: (r["doc_id"] * 2654435761 % 2**32, str(r["label"])))
    ]
