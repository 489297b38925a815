"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text in Spark, by language and hash
bucket. The table of log-probabilities has a fixed number of buckets and a column
per language, so it is broadcast; texts are scored in numpy, a block at a time, by
summing the rows of the table that their n-grams hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import text_blocks

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """`languages`, and log-probabilities of shape (languages, buckets); languages count as equally
    likely beforehand."""

    languages: tuple[str, ...]
    log_prob: np.ndarray


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order: the bucket at every character of the joined,
    lower-cased texts, and the bounds of the texts in it (start and end in turn).
    Texts are set apart by separators, so that no n-gram that starts in one reaches
    into another."""
    gap = "\n" * max(ORDERS)
    lower = [t.lower() for t in texts]
    codes = np.frombuffer(gap.join([*lower, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.array([len(t) for t in lower])
    starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
    bounds = np.column_stack([starts, starts + sizes]).ravel()
    mixed = np.zeros(len(codes), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        shifted = np.zeros_like(codes)
        shifted[:len(codes) - n + 1] = codes[n - 1:]
        mixed = (mixed ^ shifted) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        if n in ORDERS:
            yield (mixed >> np.uint64(7)).astype(np.int64) & (BUCKETS - 1), bounds


def fit_language_model(documents: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of `documents` (text, lang) with neither of them null."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                texts = rows["text"].tolist()
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for part in text_blocks(texts):
                    for buckets, bounds in ngram_buckets(texts[part]):
                        inside = np.zeros(len(buckets) + 1, np.int8)
                        np.add.at(inside, bounds[::2], 1)
                        np.add.at(inside, bounds[1::2], -1)
                        total += np.bincount(buckets[np.cumsum(inside[:-1]) > 0], minlength=BUCKETS)
        for lang, total in sums.items():
            hit = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": hit, "n": total[hit]})

    labelled = documents.select("lang", "text").where("lang is not null and text is not null")
    counts = (labelled.mapInPandas(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((BUCKETS, len(languages)), smoothing)
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] += counts["n"].to_numpy(float)
    return LanguageModel(languages, np.ascontiguousarray(np.log(table / table.sum(0)).T, np.float32))


def detect_language(documents: DataFrame, model: LanguageModel, *keep: str) -> DataFrame:
    """The columns `keep`, lang_pred and score (the language's posterior probability)
    for every row of `documents` (text). A text that is null or has no letter, and any
    text when nothing was learned, gets "und" and score 0."""
    shared = documents.sparkSession.sparkContext.broadcast((model.languages, model.log_prob))

    @F.pandas_udf("lang_pred string, score double")
    def detect(column: pd.Series) -> pd.DataFrame:
        languages, log_prob = shared.value
        texts = column.fillna("").tolist()
        best = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        for part in text_blocks(texts) if languages else ():
            total = np.zeros((part.stop - part.start, len(languages)))
            for buckets, bounds in ngram_buckets(texts[part]):
                for k in range(len(languages)):
                    total[:, k] += np.add.reduceat(log_prob[k][buckets], bounds, dtype=float)[::2]
            total = np.exp(total - total.max(1, keepdims=True))
            total /= total.sum(1, keepdims=True)
            for i, row in enumerate(total, part.start):
                if any(map(str.isalpha, texts[i])):
                    best[i], score[i] = languages[row.argmax()], row.max()
        return pd.DataFrame({"lang_pred": best, "score": score})

    found = documents.select(*keep, detect(F.col("text")).alias("found"))
    return found.select(*keep, "found.lang_pred", "found.score")
