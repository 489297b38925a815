"""Quality rules: counts of words, symbols and repeats, and divergence from the language.

Every document gets exact base counts. Beyond those, its histogram of character
classes and its histogram of common words are compared with the histograms of its
language by Jensen-Shannon distance. The references are summed over all documents
that pass the base rules. Short documents have rough histograms, so either distance
counts only from a minimum length on, and its limit is higher the shorter they are.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import written

# Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it as was with be by on not he this are or his from at which but have an had they "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie "
    "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son "
    "el y los del las por con no su para al lo como más o pero sus le ha me si sin sobre este ya entre"
).split()
WORDS = {w.encode(): i for i, w in enumerate(dict.fromkeys(COMMON_WORDS))}

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
# Lower-cases A-Z and turns ASCII punctuation into spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if 33 <= c <= 47 or 58 <= c <= 64 or 91 <= c <= 96 or 123 <= c <= 126 else c
              for c in range(256))


def _byte_classes() -> np.ndarray:
    """Class of each byte: 0 lower case, 1 upper case, 2 digit, 3 white space, 4 full
    stop or comma, 5 other ASCII, 6 first byte of a non-ASCII character, 7 its rest."""
    kind = np.full(256, 5)
    kind[97:123], kind[65:91], kind[48:58], kind[SPACES] = 0, 1, 2, 3
    kind[[44, 46]], kind[128:192], kind[192:] = 4, 7, 6
    return kind


CLASSES = _byte_classes()


def _repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of five that occur at least twice, first ones included."""
    grams = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(grams)
    if len(counts) == len(grams):
        return 0
    total = end = 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            total += i + window - max(i, end)
            end = i + window
    return total


def text_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the two
    histograms of one text; a null text has no words."""
    data = (text or "").encode()
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    classes = np.bincount(CLASSES, by_byte, 8).astype(int)
    counts = Counter(data.translate(PLAIN).split())
    common = np.zeros(len(WORDS) + 1, int)
    for word in WORDS.keys() & counts.keys():
        common[WORDS[word]] = counts[word]
    common[-1] = counts.total() - common.sum()
    return (len(words), int(classes[:7].sum() - classes[3]), int(by_byte[SYMBOLS].sum()), len(lines) - len(set(lines)),
            _repeated_words(words), classes[:7].tolist(), common.tolist())


def distances(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to the reference counts."""
    p = histograms / np.maximum(histograms.sum(1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
    return np.sqrt(np.clip(parts.sum(1) / 2, 0, 1))


def judge_documents(documents: DataFrame, max_class_distance: float = 0.15, max_word_distance: float = 0.1,
                    min_chars: int = 200, min_words: int = 40) -> DataFrame:
    """Counts and verdict for every row of `documents` (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance and word_distance. base_failed: fewer than 10
    words, or over a fifth of them in repeated five-word windows. Such rows are never
    kept; others are unless a distance exceeds its limit, which is `max_class_distance`
    plus 2 / sqrt(word_chars), or `max_word_distance` plus 3 / sqrt(n_words). A document without a known
    language is held against the closest one. With no reference at all the distances
    are 0.
    """
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "classes array<long>, common array<long>")
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=[
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "classes", "common"])

    counted = documents.select("doc_id", "lang", count("text").alias("c")).select("doc_id", "lang", "c.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = written(counted.withColumn("base_failed", failed), "text-counts")
    passed = counted.where("lang is not null and not base_failed")
    sums = (passed.select("lang", F.posexplode(F.concat("classes", "common")).alias("place", "n"))
            .groupBy("lang", "place").agg(F.sum("n").alias("n")).toPandas())
    # One pair of histograms per language, each of fixed length.
    table = sums.pivot(index="lang", columns="place", values="n").sort_index()
    languages, table = list(table.index), table.to_numpy(float)

    @F.pandas_udf("class_distance double, word_distance double")
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        if not languages:
            return pd.DataFrame({"class_distance": np.zeros(len(rows)), "word_distance": 0.0})
        both = [np.stack(rows[name].to_list()).astype(float) for name in ("classes", "common")]
        cut = both[0].shape[1]
        found = np.stack([np.column_stack([distances(both[0], r[:cut]), distances(both[1], r[cut:])]) for r in table])
        known = rows["lang"].map({x: i for i, x in enumerate(languages)})
        use = np.where(known.isna(), found.sum(2).argmin(0), known.fillna(0)).astype(int)
        return pd.DataFrame(found[use, np.arange(len(rows))], columns=["class_distance", "word_distance"])

    judged = counted.withColumn("d", compare(F.struct("lang", "classes", "common"))).select("*", "d.*")
    odd = ((F.col("word_chars") >= min_chars) & (F.col("class_distance") > max_class_distance + 2 / F.sqrt("word_chars"))) | (
        (F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance + 3 / F.sqrt("n_words")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~odd).alias("kept"), "class_distance", "word_distance")
