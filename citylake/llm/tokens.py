"""Token ids of whole texts by a tokenizer file that drops case and white space.

Texts repeat their words, so each word is encoded once per worker process and then looked up.
"""

from __future__ import annotations

import re
import struct
import unicodedata
from functools import cache

import numpy as np

from citylake.llm.bpe import byte_letters
from citylake.llm.characters import bare_words, category, is_latin

# Distinct words remembered per process, about 200 bytes each. Most words of a large corpus are rare,
# so more of them would take memory and save little.
CACHE_WORDS = 300_000
# Longer words are encoded each time they occur.
CACHE_CHARS = 64


@cache
def _unknown() -> re.Pattern:
    return re.compile(f"[{category('Cn', 0x110000)}]")


class _KnownWords(dict):
    """Ids of words, encoded when first asked for.

    Words live in two generations. When the younger one is full it becomes the older one, and only the words
    that are asked for again move on. So frequent words stay known while rare ones are forgotten."""

    def __init__(self, model):
        self.model = model
        self.older: dict[str, bytes] = {}
        # Byte-level vocabularies write every byte as a printable letter.
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # Printable ASCII stands for itself.
            plain = word.isascii() and word.isprintable()
            spelled = word if plain else word.encode().decode("latin-1").translate(self.letters)
            found = [t.id for t in self.model.tokenize(spelled)]
            ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= CACHE_CHARS:
            self[word] = ids
        return ids

    def age(self) -> None:
        """Forget the words that were not asked for lately, if there are too many."""
        if len(self) > CACHE_WORDS // 2:
            self.older = dict(self)
            self.clear()


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = _KnownWords(self.tokenizer.model)

    def _encode(self, texts: list[str]) -> list[bytes]:
        coded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in coded]

    @staticmethod
    def _plain(text: str) -> str | None:
        """The text in lower case, if the tokenizer's own normalisation does nothing else to it
        and it names no special token. Characters that Python doesn't know yet are left to the
        tokenizer, whose tables may be newer."""
        low = text.lower()
        usual = text.isascii() or (
            (is_latin(text) or not _unknown().search(text)) and "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", low)
        )
        return low if usual and "<|" not in text else None

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; a null text has none."""
        self.known.age()
        ids_of = self.known.__getitem__
        plain = [self._plain(t or "") for t in texts]
        out = [b"".join(map(ids_of, bare_words(p))) if p else b"" for p in plain]
        rest = [i for i, p in enumerate(plain) if p is None]
        for i, ids in zip(rest, self._encode([texts[i] for i in rest])):
            out[i] = ids
        return out


@cache
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file; later tasks find its words known."""
    return WordEncoder(tokenizer_path)
