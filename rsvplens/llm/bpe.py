"""Byte-pair encoding and decoding of whole texts, however long.

A long text is halved, the halves are encoded apart, and their tokens are joined.
Where the cut lies before white space, no token can span it and the two lists simply
follow each other. In long text without such a place, a window around the join is
encoded again and widened until it agrees with both sides; the tokens outside it
are then the ones that encoding the whole text gives.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How byte-level BPE vocabularies of this kind split text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
LEAF_CHARS = 20_000
AGREED = 8


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    the byte's own if it is printable Latin-1, else the next one from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON form of the
    tokenizers library. The vocabulary must number its tokens in the order of merges."""

    def __init__(self, definition: str, leaf_chars: int = LEAF_CHARS):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the vocabulary does not number its tokens in the order of merges")
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in t): i for t, i in vocab.items() if t not in self.special}
        self.plain = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special_text = {i: t.encode() for t, i in self.special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.leaf_chars = leaf_chars

    def encode(self, text: str) -> list[int]:
        """Token ids of `text`; the strings of special tokens become those tokens."""
        if not self.special or not any(s in text for s in self.special):
            return self._encode_part(text)
        ids: list[int] = []
        for part in self.at_special.split(text):
            ids += [self.special[part]] if part in self.special else self._encode_part(part)
        return ids

    def encode_plain(self, text: str) -> np.ndarray:
        """Token ids of `text`, in which the strings of special tokens are plain text."""
        if len(text) <= self.leaf_chars:
            return self.plain.encode_to_numpy(text, disallowed_special=())
        return np.array(self._encode_part(text), "u4")

    def token_bytes(self) -> list[bytes]:
        """What each token id stands for."""
        plain = [self.plain.decode_single_token_bytes(i) if i not in self.special_text else self.special_text[i]
                 for i in range(self.plain.n_vocab + len(self.special_text))]
        return plain

    def _encode_part(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.plain.encode_ordinary(text)
        half = len(text) // 2
        place = BEFORE_SPACE.search(text, half, half + self.leaf_chars // 4)
        cut = place.start() if place else half
        left, right = self._encode_part(text[:cut]), self._encode_part(text[cut:])
        return left + right if place else self._join(left, right)

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        width = 4 * AGREED
        while width < max(len(left), len(right)):
            a, b = left[-width:], right[:width]
            try:
                middle = self.plain.encode_ordinary(self.plain.decode_bytes(a + b).decode())
            except UnicodeDecodeError:  # the window starts or ends inside a character
                width += 1
                continue
            if middle[:AGREED] == a[:AGREED] and middle[-AGREED:] == b[-AGREED:]:
                return left[:-width] + middle + right[width:]
            width *= 2
        return self.plain.encode_ordinary(self.plain.decode_bytes(left + right).decode())

    def decode(self, ids: list[int]) -> str:
        """The text of `ids`, special tokens included."""
        if self.special_text.keys().isdisjoint(ids):
            return self.plain.decode_bytes(ids).decode("utf-8", "replace")
        return b"".join(self.special_text.get(i) or self.plain.decode_single_token_bytes(i) for i in ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(definition: str) -> ByteBpe:
    return ByteBpe(definition)


class Tokenizer:
    """Column functions over one vocabulary. The file (a few MB) is read once where
    the job is started and sent to the executors."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids as array<int>; a null text counts as empty."""
        definition = self.definition

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            bpe = _loaded(definition.value)
            # Arrays, as lists of whole numbers take ten times the memory.
            return pd.Series([np.array(bpe.encode(t or ""), "i4") for t in texts], dtype=object)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of an array of token ids; null stays null."""
        definition = self.definition

        @F.pandas_udf("string")
        def decode(rows: pd.Series) -> pd.Series:
            bpe = _loaded(definition.value)
            return pd.Series([None if r is None else bpe.decode(r.tolist()) for r in rows], dtype=object)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one go: struct of n_tokens, ids_sha256 (of the decimal
        ids joined by commas) and decoded_sha256 (of the decoded text in UTF-8)."""
        definition = self.definition

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def check(texts: pd.Series) -> pd.DataFrame:
            bpe, rows = _loaded(definition.value), []
            for text in texts:
                ids = bpe.encode(text or "")
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return check(text)
