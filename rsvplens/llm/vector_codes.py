"""Vectors compressed to one short code per part.

Every part of a vector is replaced by the number of the nearest entry of that part's
codebook. Entries are kept in the order of their component sums. By the Cauchy-Schwarz
inequality two parts of d components whose sums differ by g are at least g * g / d apart
(squared), so the search starts at a part's own sum, moves outward on both sides, and
stops where that bound exceeds the best distance found. Codebooks start from the vectors
with the smallest ids and follow the means of the parts assigned to them.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import broadcast_if_small, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Components below this size leave room for exact squares of 64-component sums in 64 bits.
MAX_COMPONENT = float(1 << 16)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest row of `book` and the squared distance to it for every row of
    `parts`, all integers; ties go to the lower index."""
    n, size = parts.shape
    order = np.argsort(book.sum(1), kind="stable")
    sums, own = book.sum(1)[order], parts.sum(1)
    best = np.full(n, (1 << 62) // max(size, 1))
    entry = np.full(n, len(book))
    start = np.searchsorted(sums, own)
    # Either side of a part is a queue of its own that ends where the gap gets too wide.
    part, at = np.tile(np.arange(n), 2), np.concatenate([start, start - 1])
    step = np.repeat([1, -1], n)
    while True:
        inside = (at >= 0) & (at < len(book))
        part, at, step = part[inside], at[inside], step[inside]
        near = (sums[at] - own[part]) ** 2 <= best[part] * size
        part, at, step = part[near], at[near], step[near]
        if not len(part):
            return entry, best
        for side in (1, -1):  # a part may stand on both sides, so these take turns
            here = step == side
            rows, found = part[here], order[at[here]]
            apart = ((parts[rows] - book[found]) ** 2).sum(1)
            better = (apart < best[rows]) | ((apart == best[rows]) & (found < entry[rows]))
            best[rows[better]], entry[rows[better]] = apart[better], found[better]
        at = at + step


def _usable(vector: Column) -> Column:
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < MAX_COMPONENT))


def _whole_numbers(vectors, scale: int, parts: int) -> np.ndarray:
    """(vector, part, component) of floor(scale * x)."""
    values = np.floor(np.stack([np.asarray(v, "f8") for v in vectors]) * scale).astype("i8")
    return values.reshape(len(values), parts, values.shape[1] // parts)


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """`vectors` (vec_id, embedding and any others) as vec_id, label, code, error, label_error and
    codebooks_sha256.

    code holds two hexadecimal digits for every part, error the squared distance between the
    scaled vector and what its code stands for, and label_error the errors of all vectors of the
    same label added up (nulls count as one label). A codebook has fewer entries when there are
    fewer vectors. Left out are null vectors, those with null, non-finite or huge components
    (2^16 or more), and those of another length than the first one; that length must be a
    multiple of `parts`. Repeated rows are coded alike. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.where(_usable(F.col("embedding"))).select("vec_id", "embedding", "label")
    first = usable.orderBy("vec_id", "embedding").limit(entries).collect()
    length = len(first[0]["embedding"]) if first else 0
    if length % parts:
        raise ValueError(f"vectors of {length} components do not divide into {parts} parts")
    usable = usable.where(F.size("embedding") == length)
    if not first:
        return usable.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                             F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    start = [r["embedding"] for r in first if len(r["embedding"]) == length]
    books = np.ascontiguousarray(_whole_numbers(start, scale, parts).transpose(1, 0, 2))

    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(books)

        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """One row per part, entry and component: the sum over all parts of this task assigned there."""
            books = sent.value
            counts, sums = np.zeros(books.shape[:2], "i8"), np.zeros(books.shape, "i8")
            for frame in frames:
                values = _whole_numbers(frame["embedding"], scale, parts)
                for p in range(parts):
                    entry, _ = nearest_entries(values[:, p], books[p])
                    np.add.at(sums[p], entry, values[:, p])
                    counts[p] += np.bincount(entry, minlength=books.shape[1])
            part, entry = np.nonzero(counts)
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "sums": pd.Series(list(sums[part, entry]), dtype=object)})

        found = usable.select("embedding").mapInPandas(add_up, "part int, entry int, n long, sums array<long>")
        totals = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(
            F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(length // parts)))
        books = books.copy()
        for row in totals.collect():  # at most one row per codebook entry
            books[row["part"], row["entry"]] = [s // row["n"] for s in row[3:]]

    sent = spark.sparkContext.broadcast(books)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = _whole_numbers(frame["embedding"], scale, parts)
            found = [nearest_entries(values[:, p], sent.value[p]) for p in range(parts)]
            codes = np.stack([entry for entry, _ in found], 1).astype("u1")
            yield pd.DataFrame({"vec_id": frame["vec_id"], "label": frame["label"], "code": [c.tobytes().hex() for c in codes],
                                "error": sum(error for _, error in found)})

    types = dict(usable.dtypes)
    coded = written(usable.mapInPandas(encode, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long"), "vector-codes")
    per_label = broadcast_if_small(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
