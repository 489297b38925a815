"""Quality classifier that compares how well good and bad text compress a document.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A document is compressed in short pieces with either one: junk
shrinks more with the dictionary of bad text. The normalised difference of the
compressed sizes, over the document and in its worst piece, and how far its most
repetitive piece shrinks without any dictionary, become a probability through a
logistic curve fitted to labelled rows that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 512
SHARES = 1 << 20


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text and the curve that turns the compressed
    sizes into a score. Without dictionaries every score is `prior`."""

    prior: float
    good: bytes = b""
    bad: bytes = b""
    weights: tuple[float, ...] = ()


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return b"".join(pieces)[-size:] or b" "


@lru_cache(maxsize=4)
def _compressors(good: bytes, bad: bytes) -> tuple:
    options = {"level": 1, "write_content_size": False, "write_dict_id": False}
    return (*(zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options) for d in (good, bad)),
            zstandard.ZstdCompressor(**options))


def size_features(text: str | None, good: bytes, bad: bytes) -> tuple[float, float, float]:
    """Normalised size difference (positive: compresses better as good text) over
    the whole text and in its worst piece, and the least size left of any piece
    without a dictionary. A last piece under half the usual length joins the one before."""
    data = (text or "").encode()
    with_good, with_bad, plain = _compressors(good, bad)
    cuts = [*range(0, max(len(data) - PIECE_BYTES // 2, 1), PIECE_BYTES), len(data)]
    total = most = 0
    worst = left = 1.0
    for a, b in zip(cuts, cuts[1:]):
        piece = data[a:b]
        g, j = len(with_good.compress(piece)), len(with_bad.compress(piece))
        total, most = total + j - g, most + max(g, j)
        worst = min(worst, (j - g) / max(g, j))
        left = min(left, len(plain.compress(piece)) / (len(piece) + 16))
    return total / max(most, 1), worst, left


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights (intercept first) by Newton's method with a slight ridge."""
    centre, spread = x.mean(0), x.std(0) + 1e-9
    a = np.column_stack([np.ones(len(x)), (x - centre) / spread])
    w = np.zeros(a.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -35, 35)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(len(w)), a.T @ (y - p) - 0.01 * w)
    slopes = w[1:] / spread
    return (float(w[0] - slopes @ centre), *map(float, slopes))


def fit_quality_model(documents: DataFrame, labels: DataFrame, max_dictionary_rows: int = 3000,
                      max_curve_rows: int = 16000, dictionary_bytes: int = 110_000,
                      max_dictionary_pieces: int = 10_000) -> CompressionModel:
    """Fit on the texts of `documents` (doc_id, text) that `labels` (doc_id, quality
    0 or 1) marks.

    The labelled rows are drawn by a hash of their id: about `max_dictionary_rows`
    of either label for the dictionaries and `max_curve_rows` others in all for the
    curve, or all there are. Of the former texts, cut into pieces of 2048 bytes, up to
    `max_dictionary_pieces` of either label, drawn by a hash too, make the dictionaries, so
    that long texts do not fill the driver. Null labels, ids and texts are left out. With one label
    only, every document scores that label's share.
    """
    labels = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1) and doc_id is not null")
    counts = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    n = sum(counts.values())
    prior = counts.get(1, 0) / n if n else 0.5
    if len(counts) < 2:
        return CompressionModel(prior)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES))
    part = {q: int(SHARES * min(0.5, max_dictionary_rows / counts[q])) for q in counts}
    first = F.when(F.col("label") == 1, part[1]).otherwise(part[0])
    drawn = labels.select("doc_id", "label", (place < first).alias("for_dictionary"),
                          (place >= SHARES - int(SHARES * min(0.5, max_curve_rows / n))).alias("for_curve"))
    # At most 2 * max_dictionary_rows + max_curve_rows rows, so small enough to broadcast.
    drawn = F.broadcast(drawn.where("for_dictionary or for_curve"))
    rows = documents.select("doc_id", "text").where("text is not null").join(drawn, "doc_id")
    whole = rows.where("for_dictionary").select("doc_id", "label", F.encode("text", "UTF-8").alias("whole"))
    length = 4 * PIECE_BYTES
    pieces = whole.where("octet_length(whole) > 0").select("doc_id", "label", "whole", F.explode(
        F.sequence(F.lit(1), F.octet_length("whole"), F.lit(length))).alias("place")).select(
        "label", F.xxhash64("doc_id", "place").alias("draw"), F.substring("whole", F.col("place"), F.lit(length)).alias("piece"))
    texts = {q: [bytes(r["piece"]) for r in pieces.where(F.col("label") == q).orderBy("draw", "piece").limit(max_dictionary_pieces).collect()]
             for q in (0, 1)}
    if not all(texts.values()):
        return CompressionModel(prior)
    good, bad = (_dictionary(texts[q], dictionary_bytes) for q in (1, 0))
    curve = rows.where("for_curve").select("label", _features(F.col("text"), good, bad).alias("x")).select("label", "x.*").toPandas()
    if curve["label"].nunique() < 2:
        return CompressionModel(prior, good, bad, (0.0, 10.0, 0.0, 0.0))
    return CompressionModel(prior, good, bad, _fit_logistic(curve.iloc[:, 1:].to_numpy(float), curve["label"].to_numpy(float)))


def _features(text: Column, good: bytes, bad: bytes) -> Column:
    @F.pandas_udf("whole double, worst double, plain double")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([size_features(t, good, bad) for t in texts], columns=["whole", "worst", "plain"])

    return features(text)


def quality_score(text: Column, model: CompressionModel) -> Column:
    """Probability that `text` is good. A null text counts as empty; an empty text
    gets the share of good rows among the labels."""
    if not model.weights:
        return F.lit(model.prior)
    x = _features(text, model.good, model.bad)

    @F.pandas_udf("double")
    def score(f: pd.DataFrame) -> pd.Series:
        margin = model.weights[0] + f.to_numpy(float) @ np.array(model.weights[1:])
        return pd.Series(1 / (1 + np.exp(-np.clip(margin, -35, 35))))

    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.lit(model.prior)).otherwise(score(x))
