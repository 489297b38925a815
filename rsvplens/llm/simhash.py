"""SimHash near-duplicates found by Golay-code fuzzy hashing.

A document's fingerprint has 64 bits. Two fingerprints that differ in at most two
bits agree in full in one of three segments of theirs, and differ in at most two bits
in any other. The binary Golay code assigns every 23-bit word to one codeword;
decoding a segment and all words one bit away from it gives a few codewords, and two
segments at most two bits apart always share one of these. A key is therefore a whole
segment and a codeword near the next one. Fingerprints that share a key are compared
bit by bit, and links join into groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import written
from rsvplens.llm.components import connected_components

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
GENERATOR = 0b110001110101  # of the cyclic (23, 12) Golay code


def text_fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of `text`, ASCII letters lower-cased, as a signed
    64-bit integer. Fewer words than a shingle form one; no words give zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, view = [0, *ends], memoryview(joined)
    last = max(len(words) - shingle_words + 1, 1)
    hashes = [xxhash.xxh64_intdigest(view[a:b - 1], seed) for a, b in zip(starts[:last], ends[min(shingle_words, len(words)) - 1:])]
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[i:i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return compute(text)


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error of up to three bits that
    belongs to each of the 2048 syndromes."""
    checks = np.arange(1 << 12) << 11
    for bit in range(22, 10, -1):
        checks = np.where(checks >> bit & 1, checks ^ GENERATOR << bit - 11, checks)
    errors = np.zeros(1 << 11, np.int64)
    for n in (1, 2, 3):
        for places in combinations(range(23), n):
            error = sum(1 << p for p in places)
            errors[checks[error >> 11] ^ error & 2047] = error
    return checks, errors


CHECKS, ERRORS = _golay_tables()


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """The 12-bit number of the codeword closest to each 23-bit word."""
    return (words ^ ERRORS[CHECKS[words >> 11] ^ words & 2047]) >> 11


def fuzzy_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """Keys of each fingerprint; any two at most two bits apart share one."""
    bits = fingerprints.astype(np.int64).view(np.uint64)
    parts = [(bits >> np.uint64(a) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
    keys = []
    for i, whole in enumerate(parts):
        near, (_, n) = parts[(i + 1) % 3], SEGMENTS[(i + 1) % 3]
        flips = np.array([0, *(1 << b for b in range(n))])
        keys.append((i << 34) + (whole << 12)[:, None] + nearest_codeword(near[:, None] ^ flips))
    return [np.unique(row) for row in np.hstack(keys)]


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, seed: int = 42, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of
    `documents` (doc_id, text).

    component_id is the smallest doc_id reachable over links between fingerprints at
    most `max_bits` (2 or fewer) bits apart, itself included. Texts without words all
    have fingerprint zero. A row with a null doc_id is given the group of its
    fingerprint, but links no others.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")

    @F.pandas_udf("array<long>")
    def keys(column: pd.Series) -> pd.Series:
        return pd.Series(fuzzy_keys(column.to_numpy()), dtype=object)

    prints = written(documents.select("doc_id", fingerprint(F.col("text"), shingle_words, seed).alias("bits")), "fingerprints")
    # One row per distinct fingerprint: copies, however many, are compared once.
    first = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    keyed = first.where("first is not null").select("bits", "first", F.explode(keys("bits")).alias("key"))
    other = keyed.select("key", F.col("bits").alias("other_bits"), F.col("first").alias("other"))
    links = keyed.join(other, "key").where((F.col("bits") < F.col("other_bits")) & (
        F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits))
    groups = connected_components(links.select(F.col("first").alias("a"), F.col("other").alias("b")))
    known = first.join(groups, F.col("first") == F.col("node"), "left").select(
        "bits", F.coalesce("component", "first").alias("component_id"))
    return prints.join(known, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
