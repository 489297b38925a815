"""Removal of passages that an earlier document holds, by an index of word strings.

Passages with the same anchor are compared in one block, whose index gives the first
document of each string of words of the least length. Every such string of a passage is
looked up by its hash, and those that an earlier document holds are joined where they
touch or overlap. As all strings are looked up, no copied passage depends on where
another begins or ends.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.passages import covered, merged, per_row, removed_spans, repeated_windows, string_hashes

GRAM_WORDS = 10


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def parse_pieces(pieces: list[bytes], first: np.ndarray, size: int) -> list[list[tuple[int, int]]]:
    """For each piece, the stretches covered by strings of `size` words that a piece
    of a document with a smaller number in `first` holds."""
    words = [p.split(b" ") for p in pieces]
    lengths = np.array([len(w) for w in words])
    values = np.concatenate([_word_hashes(w) for w in words])
    ends = np.cumsum(lengths)
    start = np.concatenate([np.arange(e - n, e - size + 1) for e, n in zip(ends, lengths)])
    owner = np.repeat(np.arange(len(pieces)), lengths - size + 1)
    strings = string_hashes(values, start, start + size)
    # The index: for each string, the first document that has it.
    order = np.lexsort((first[owner], strings))
    new = np.concatenate([[True], strings[order[1:]] != strings[order[:-1]]])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = first[owner][order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    known = earliest < first[owner]
    bounds = np.cumsum(lengths - size + 1)
    return [covered(known[b - n:b], size) for b, n in zip(bounds, lengths - size + 1)]


def find_copied_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """doc_id, start and end, in words, of stretches of `documents` (doc_id, text)
    covered by strings of `size` words (GRAM_WORDS or more) that also start in a document
    with a smaller doc_id. Words are parted by ASCII white space. Stretches may overlap."""
    def words_of(text: str) -> tuple[np.ndarray, list[bytes]]:
        words = text.encode().split()
        return _word_hashes(words), words

    def solve(pieces: pd.DataFrame) -> list[list[tuple[int, int]]]:
        return parse_pieces(pieces["piece"].tolist(), pieces["first"].to_numpy(), size)

    return repeated_windows(documents, words_of, lambda words, a, b: b" ".join(words[a:b]), lambda piece: piece.split(b" "),
                            GRAM_WORDS, size, solve, F.col("doc_id") > F.col("first"))


def remove_copied_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """What is left of every row of `documents` (doc_id, text) without the words that
    find_copied_passages reports: doc_id, n_words, n_removed, kept (words joined by one
    space) and kept_sha256. A null text has no words."""
    def remove(text: str | None, spans: list[tuple[int, int]]) -> tuple:
        words, runs = (text or "").encode().split(), merged(spans)
        left = [w for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(words)]) for w in words[a:b]]
        kept = b" ".join(left)
        return len(words), len(words) - len(left), kept.decode(), hashlib.sha256(kept).hexdigest()

    removed = per_row(remove, "n_words long, n_removed long, kept string, kept_sha256 string")
    rows = removed_spans(documents, find_copied_passages(documents, size))
    return rows.select("doc_id", removed("text", "spans").alias("r")).select("doc_id", "r.*")
