"""Exact byte-pair encoding without running merges, and decoding through an offset table.

A word's tokens are found from left to right: an Aho-Corasick automaton gives the longest
token at a position, and a token may follow another only if the pair is one that merging
would leave side by side. If nothing fits, the encoder steps back to a shorter token. Every
position is given up at most once, so the time is linear in the word's length.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from citylake.llm.arrow import map_slices
from citylake.llm.characters import spaced_words

# Distinct words remembered per process; longer ones are encoded each time.
CACHE_WORDS = 500_000
CACHE_CHARS = 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 stands for itself, the other bytes follow from code point 256 on."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = byte_letters()
        vocab, merges = data["model"]["vocab"], data["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        as_bytes = lambda token: bytes(letters[c] for c in token)
        # Own numbers: single bytes first, then merged tokens in the order of their merges.
        self.ids: list[int] = [0] * 256
        number: dict[bytes, int] = {}
        for letter, byte in letters.items():
            number[bytes([byte])] = byte
            self.ids[byte] = vocab[letter]
        self.split: list[tuple[int, int]] = [(b, b) for b in range(256)]
        self.pairs: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = (number[as_bytes(left)], number[as_bytes(right)])
            whole = as_bytes(left + right)
            if whole not in number:
                number[whole] = len(self.split)
                self.split.append(pair)
                self.ids.append(vocab[left + right])
            self.pairs.setdefault(pair, number[whole])
        self.tokens = sorted(number, key=number.get)
        self.automaton = ahocorasick.Automaton()
        for token, n in number.items():
            self.automaton.add_word(token.decode("latin-1"), (n, len(token) - 1))
        self.automaton.make_automaton()
        # The longest shorter token that each token starts with; -1 for single bytes.
        self.shorter = [
            next((number[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in number), -1) for t in self.tokens
        ]
        self.lengths = [len(t) for t in self.tokens]
        self.id_bytes = [i.to_bytes(4, "little") for i in self.ids]
        self.compatible: dict[tuple[int, int], bool] = {}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._known: dict[str, bytes] = {}

        # Decoding table: all tokens' bytes end to end, and where each id's begin.
        by_id = dict(zip(self.ids, self.tokens)) | {i: t.encode() for t, i in self.special.items()}
        table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.letters = np.frombuffer(b"".join(table), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) for t in table])))

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` side by side.

        Undoes merges on both sides of the border, latest first. The border would have been
        merged away if a pair across it had its turn before the merges that came after.
        """
        found = self.compatible.get((left, right))
        if found is None:
            a, b, limit, found = left, right, len(self.split), True
            while True:
                if self.pairs.get((a, b), limit) < limit:
                    found = False
                    break
                if a < 256 and b < 256:
                    break
                # On a tie the left side was merged first, so the right side is undone first.
                if a > b:
                    limit, a = a, self.split[a][1]
                else:
                    limit, b = b + 1, self.split[b][0]
            if len(self.compatible) < 4_000_000:
                self.compatible[left, right] = found
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """Own token numbers of one word."""
        size = len(word)
        longest = [-1] * (size + 1)
        # Of the tokens that start at a place, the automaton reports the longest last.
        for end, (token, back) in self.automaton.iter(word.decode("latin-1")):
            longest[end - back] = token
        out: list[int] = []
        closed: set[int] = set()
        at, token, lengths, compatible = 0, longest[0], self.lengths, self.compatible
        while at < size:
            end = at + lengths[token]
            fits = end not in closed
            if fits and out:
                pair = (out[-1], token)
                fits = compatible[pair] if pair in compatible else self.can_follow(*pair)
            if fits:
                out.append(token)
                at, token = end, longest[end]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                closed.add(at)
                token = out.pop()
                at -= lengths[token]
        return out

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers; null is the empty text."""
        text, at, out = text or "", 0, []
        for hit in self._special.finditer(text) if self.special else ():
            out += [self._encode_plain(text[at : hit.start()]), self.special[hit[0]].to_bytes(4, "little")]
            at = hit.end()
        return b"".join([*out, self._encode_plain(text[at:] if at else text)])

    def _encode_plain(self, text: str) -> bytes:
        words, known = spaced_words(text), self._known
        if len(known) > CACHE_WORDS:
            known.clear()
        long = {}
        for word in set(words):
            if word not in known:
                ids = b"".join([self.id_bytes[t] for t in self.encode_word(word.encode("utf-8", "replace"))])
                (known if len(word) <= CACHE_CHARS else long)[word] = ids
        if long:
            return b"".join([known[w] if w in known else long[w] for w in words])
        return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """Text of ids; bytes that are no UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, "<u4")
        if not len(numbers):
            return ""
        starts = self.offsets[numbers]
        sizes = self.offsets[numbers + 1] - starts
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)
        return self.letters[at].tobytes().decode("utf-8", "replace")


@cache
def codec_for(tokenizer_path: str) -> BytePairCodec:
    """The process's codec for a tokenizer file; later tasks find its words known."""
    return BytePairCodec(tokenizer_path)


@dataclass
class _RoundTrip:
    tokenizer_path: str

    def start(self):
        codec = codec_for(self.tokenizer_path)
        digest = lambda data: hashlib.sha256(data).hexdigest()

        def code(ids, texts):
            tokens = [codec.encode(t) for t in texts]
            return (
                ids,
                [len(t) // 4 for t in tokens],
                [digest(t) for t in tokens],
                [digest(codec.decode(t).encode()) for t in tokens],
            )

        return code


@dataclass
class _Encode:
    tokenizer_path: str

    def start(self):
        codec = codec_for(self.tokenizer_path)
        return lambda ids, texts: (ids, [np.frombuffer(codec.encode(t), "<u4").tolist() for t in texts])


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``; a null text has no ids."""
    return map_slices(docs.select("doc_id", "text"), _Encode(tokenizer_path), "doc_id bigint, ids array<bigint>")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every whole text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The first digest is of the ids as little-endian unsigned 32-bit numbers, the second of the
    decoded text in UTF-8. A null text counts as empty.
    """
    return map_slices(
        docs.select("doc_id", "text"),
        _RoundTrip(tokenizer_path),
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
