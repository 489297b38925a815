"""Removal of byte strings that occur more than once, by suffix arrays.

Stretches whose anchors repeat are brought together in shards, and the suffixes of each
shard are put in order by induced sorting: the suffixes that start at local minima are
sorted first, by names given to the strings between them, and the order of all others
follows from these, one first byte at a time. Strings that start in two places are
neighbours in that order, with a common prefix of full length.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.passages import covered, merged, per_row, removed_spans, repeated_windows, string_hashes

GRAM_BYTES = 32
# A pseudo-random 64-bit value for each byte, by the SplitMix rule.
MIXED = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
MIXED = (MIXED ^ MIXED >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
MIXED ^= MIXED >> np.uint64(27)


class _Buckets:
    """For each first byte, the suffixes queued so far, in order."""

    def __init__(self, dtype: np.dtype) -> None:
        self.none = np.zeros(0, dtype)
        self.parts: list[list[np.ndarray]] = [[] for _ in range(256)]

    def put(self, suffixes: np.ndarray, first: np.ndarray) -> None:
        order = np.argsort(first, kind="stable")
        ends = np.cumsum(np.bincount(first, minlength=256))
        suffixes = suffixes[order]
        for c in np.unique(first) if len(first) < 256 else np.flatnonzero(np.diff(ends, prepend=0)):
            self.parts[c].append(suffixes[ends[c - 1] if c else 0:ends[c]])

    def take(self, c: int) -> np.ndarray:
        return np.concatenate(self.parts[c]) if self.parts[c] else self.none


def _induce(text: np.ndarray, rising: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """All suffixes in order, from those at the local minima in order. `rising` tells
    which suffixes are smaller than the one after them."""
    falling, starts = _Buckets(minima.dtype), _Buckets(minima.dtype)
    starts.put(minima, text[minima])
    falling.put(np.array([len(text) - 1], minima.dtype), text[-1:])
    low: list[np.ndarray] = []
    for c in range(256):
        done, wave = [], falling.take(c)
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[~rising[before]]
            first = text[before]
            falling.put(before[first != c], first[first != c])
            wave = before[first == c]
        low.append(np.concatenate(done) if done else falling.none)
        before = starts.take(c) - 1
        falling.put(before, text[before])
    rest, high = _Buckets(minima.dtype), [low[0]] * 256
    for c in range(255, -1, -1):
        done, wave = [], rest.take(c)
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before]]
            first = text[before]
            rest.put(before[first != c], first[first != c])
            wave = before[first == c]
        high[c] = np.concatenate(done)[::-1] if done else rest.none
        before = low[c][::-1]
        before = before[before > 0] - 1
        before = before[rising[before]]
        rest.put(before, text[before])
    return np.concatenate([x for pair in zip(low, high) for x in pair])


def _hashes_between(text: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """`string_hashes` of strings in order of their start, of about a million bytes at a time, as
    each byte takes many times its size while it is hashed."""
    cuts = np.unique(np.searchsorted(start, np.arange(start[0], len(text), 1 << 20)))
    return np.concatenate([string_hashes(MIXED[text[start[a]:stop[b - 1]]], start[a:b] - start[a], stop[a:b] - start[a])
                           for a, b in pairwise([*cuts, len(start)]) if a < b])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of `text` (bytes), ordered by at least `depth` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    ends = np.flatnonzero(np.concatenate([text[1:] != text[:-1], [True]]))
    up = np.concatenate([text[ends[:-1]] < text[ends[:-1] + 1], [False]])
    rising = np.repeat(up, np.diff(ends, prepend=-1))
    # Small numbers where they do, since there are several for each byte.
    minima = (np.flatnonzero(rising[1:] & ~rising[:-1]) + 1).astype(np.int32 if n < 1 << 31 else np.int64)
    if len(minima) > 1:
        # Name the strings from one minimum to the next by their order.
        place = np.full(n, -1, minima.dtype)
        place[minima] = np.arange(len(minima))
        order = place[_induce(text, rising, minima)]
        order = order[order >= 0]
        stop = np.append(minima[1:] + 1, n)
        held = _hashes_between(text, minima, stop)
        size = stop - minima
        a, b = order[:-1], order[1:]
        names = np.empty(len(minima), np.int64)
        names[order] = np.concatenate([[1], 1 + np.cumsum((held[a] != held[b]) | (size[a] != size[b]))])
        # Then sort the minima by two names, four, and so on; each spans two bytes or more.
        step = 1
        while 2 * step < depth + 2 and names.max() < len(names):
            after = np.concatenate([names[step:], np.zeros(min(step, len(names)), np.int64)])[:len(names)]
            _, names = np.unique(names * (len(names) + 1) + after, return_inverse=True)
            names += 1
            step *= 2
        minima = minima[np.argsort(names, kind="stable")]
    return _induce(text, rising, minima)


def repeated_starts(text: np.ndarray, valid: np.ndarray, size: int) -> np.ndarray:
    """Which of the `valid` places of `text` start a string of `size` bytes that starts
    at another valid place too. Every valid place has `size` bytes after it."""
    order = suffix_order(text, size)
    order = order[valid[order]]
    words = np.ndarray(len(text) + 1, "<u8", text.tobytes() + bytes(8), strides=(1,))
    a, b = order[:-1], order[1:]
    same = np.flatnonzero(words[a] == words[b])
    for shift in (*range(8, size - 7, 8), max(size - 8, 0)):
        same = same[words[a[same] + shift] == words[b[same] + shift]]
    found = np.zeros(len(text), bool)
    found[a[same]] = found[b[same]] = True
    return found


def find_repeated_strings(documents: DataFrame, size: int = 200) -> DataFrame:
    """doc_id, start and end of byte stretches of `documents` (doc_id, text) covered by
    strings of `size` bytes (GRAM_BYTES or more) that start anywhere else too. Stretches
    of a document may overlap."""
    def bytes_of(text: str) -> tuple[np.ndarray, bytes]:
        data = text.encode()
        return MIXED[np.frombuffer(data, np.uint8)], data

    def solve(pieces: pd.DataFrame) -> list[list[tuple[int, int]]]:
        # A piece whose anchor no other piece has can only repeat as a whole.
        open_ = pieces["key"].duplicated(keep=False).to_numpy()
        held = pieces["piece"][open_].tolist()
        if not held:
            return [[] for _ in range(len(pieces))]
        lengths = np.array([len(p) for p in held])
        ends = np.cumsum(lengths)
        valid = np.ones(ends[-1], bool)
        for end in ends:
            valid[end - size + 1:end] = False
        found = repeated_starts(np.frombuffer(b"".join(held), np.uint8), valid, size)
        spans = iter(covered(found[end - n:end], size) for end, n in zip(ends, lengths))
        return [next(spans) if o else [] for o in open_]

    return repeated_windows(documents, bytes_of, lambda data, a, b: data[a:b], lambda piece: piece, GRAM_BYTES, size, solve, F.col("copies") > 1)


def remove_repeated_strings(documents: DataFrame, size: int = 200) -> DataFrame:
    """What is left of every row of `documents` (doc_id, text) without the bytes that
    find_repeated_strings reports: doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept (the bytes, which may start or end inside a character) and kept_sha256. A null
    text counts as empty. Strings are judged on the input, so all copies go."""
    def remove(text: str | None, spans: list[tuple[int, int]]) -> tuple:
        data, runs = (text or "").encode(), merged(spans)
        kept = b"".join(data[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(data)]))
        return len(data), len(data) - len(kept), len(runs), kept, hashlib.sha256(kept).hexdigest()

    removed = per_row(remove, "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
    rows = removed_spans(documents, find_repeated_strings(documents, size))
    return rows.select("doc_id", removed("text", "spans").alias("r")).select("doc_id", "r.*")
