"""Vector codes against an exhaustive search. The vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from rsvplens.llm import vector_codes as V


def test_nearest_entries_with_ties():
    rng = np.random.default_rng(1)
    for size, spread in ((1, 3), (4, 3), (4, 300), (7, 2), (0, 1)):
        parts, book = rng.integers(-spread, spread, (200, size)), rng.integers(-spread, spread, (40, size))
        apart = ((parts[:, None] - book) ** 2).sum(2)
        entry, best = V.nearest_entries(parts, book)
        assert (entry == apart.argmin(1)).all() and (best == apart.min(1)).all()


def plain_codes(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    size = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * size:p * size + size]
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            mine = {}
            for v in whole.values():
                mine.setdefault(near(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(mine[k]) for c in zip(*mine[k])] if k in mine else e for k, e in enumerate(book)]
    found = {i: [near(cut(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, digest


@pytest.mark.parametrize("n, parts, entries", [(300, 4, 16), (5, 2, 64)])
def test_codes_match_exhaustive_search(spark, n, parts, entries):
    rng = random.Random(n)
    rows = [(i * 7 % 1000, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([1, 2, None])) for i in range(n)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows]
    odd = [(2000, None, 1), (2001, [None] * 8, 1), (2002, [math.nan] + [0.0] * 7, 1), (-5, [math.inf] + [0.0] * 7, 1), (2003, [1.0] * 9, 2), (2004, [], 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, error string")
    codes, digest = plain_codes(rows, parts, entries, 2)
    per_label = {label: sum(codes[i][1] for i, _, other in rows if other == label) for *_, label in rows}
    got = V.compress_vectors(table, parts, entries).collect()
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in got) == sorted(
        (i, *codes[i], per_label[label], digest) for i, _, label in rows)


def test_empty_and_repeated(spark):
    table = spark.createDataFrame([(1, [0.5] * 16, 3)] * 3, "vec_id long, embedding array<float>, label int")
    assert V.compress_vectors(table.limit(0)).collect() == []
    assert {(r["code"], r["error"]) for r in V.compress_vectors(table).collect()} == {("00" * 16, 0)}
