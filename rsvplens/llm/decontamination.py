"""Search of a corpus for passages of benchmark items, with words substituted or not.

Spaced seeds are fixed masks over a few consecutive words that leave some positions
out, so that a substituted word there does not matter. The masked words of every place
in the documents are joined with those of the benchmark items by hash. Around each hit
the item is laid beside the document, and the best run of words decides. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import written

# Word positions that count. Of every passage of 12 or 13 words with up to two substituted
# ones, either mask meets a place where none of its positions is one of them.
MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7))
MASKED_WORDS = 12
# Seeds of this many rows (16 bytes each) are sent to every executor; more are shuffled.
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _short_masks(words: int, changes: int) -> set[tuple[int, ...]]:
    """Masks for a passage of `words` words. Whichever `changes` of them are substituted,
    one mask misses them all: it keeps two of `changes` + 2 blocks of the passage.
    """
    kept = min(2, words - changes)
    cuts = [words * b // (changes + kept) for b in range(changes + kept + 1)]
    blocks = [range(a, b) for a, b in zip(cuts, cuts[1:])]
    masks = ([i for b in chosen for i in b] for chosen in combinations(blocks, kept))
    return {tuple(i - mask[0] for i in mask) for mask in masks}


def _seeds(rows: DataFrame, masks: list[tuple[int, ...]]) -> DataFrame:
    """id, place and seed for every mask and word position of `rows` (id, words)."""
    hashed = rows.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    least = min(m[-1] for m in masks) + 1
    places = hashed.where(F.size("h") >= least).select("id", "h", F.explode(F.sequence(F.lit(0), F.size("h") - least)).alias("place"))
    seeds = F.array(*(F.when(F.col("place") + mask[-1] < F.size("h"), F.xxhash64(
        F.lit(str(mask)), *(F.get("h", F.col("place") + o) for o in mask))) for mask in masks))
    return places.select("id", "place", F.explode(seeds).alias("seed")).where("seed is not null")


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, passage_words: int = 13, threshold: float = 0.8,
                            masks: tuple[tuple[int, ...], ...] = MASKS, least_words: int = 3) -> DataFrame:
    """doc_id, item_id, n_words and place for each pair of a document and a benchmark
    item of which it holds a passage.

    `documents` has doc_id and text, `benchmark` item_id and text. A passage is
    `passage_words` consecutive words of the item (the whole item if it is shorter) of
    which a share of `threshold` or more stand at the same places in the document.
    n_words counts the item's words that agree in the best alignment, place is the
    document's word at which the item begins there (negative if its start is missing);
    of equally good alignments the first counts. `masks` serve passages of 12 words or more,
    shorter ones have masks of their own. Items of fewer than `least_words` words are too
    common in any text to tell of a leak and are not searched for. Null ids and texts hold
    nothing. Repeated rows give one result.
    """
    texts = documents.select(F.col("doc_id").alias("id"), _words(F.col("text")).alias("words")).where("id is not null and text is not null")
    items = benchmark.select(F.col("item_id").alias("id"), _words(F.col("text")).alias("words")).where(
        "id is not null and text is not null").where(F.size("words") >= least_words)
    n = F.size("words")
    length = F.least(n, F.lit(passage_words))
    # At most MASKED_WORDS - 1 numbers.
    lengths = sorted(r[0] for r in items.where(length < MASKED_WORDS).select(length).distinct().collect())
    short = {k: _short_masks(k, k - ceil(threshold * k)) for k in lengths}
    seeds = reduce(DataFrame.union, (_seeds(items.where(length == k), sorted(m)) for k, m in short.items()),
                   _seeds(items.where(length >= MASKED_WORDS), list(masks)))
    seeds = written(seeds.select("seed", F.col("id").alias("item_id"), F.col("place").alias("item_place")).distinct(), "benchmark-seeds")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hits = _seeds(texts, sorted({*masks}.union(*short.values()))).join(seeds, "seed").select(
        F.col("id").alias("doc_id"), "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    sizes = items.groupBy(F.col("id").alias("item_id")).agg(F.max(n).alias("size"))
    hits = written(hits.join(sizes, "item_id"), "benchmark-hits")
    # Only the words beside the item go on from here, not the whole document for every hit.
    before = F.least(F.col("shift"), F.lit(0))
    stretch = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, F.col("size") + before)
    found = texts.join(hits, F.col("id") == F.col("doc_id")).select("doc_id", "item_id", "shift", stretch.alias("stretch")).join(
        items.withColumnRenamed("words", "item_words"), F.col("id") == F.col("item_id"))
    beside = F.transform("item_words", lambda w, i: F.when(
        (i + before >= 0) & (F.get("stretch", F.greatest(i + before, F.lit(0))) == w), 1).otherwise(0))
    window = F.least(F.lit(passage_words), F.size("agree"))
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.size("agree") - window),
                                   lambda i: F.aggregate(F.slice("agree", i + 1, window), F.lit(0), lambda a, x: a + x)))
    judged = found.select("doc_id", "item_id", "shift", beside.alias("agree")).select(
        "doc_id", "item_id", "shift", F.aggregate("agree", F.lit(0), lambda a, x: a + x).alias("n_words"),
        (best >= F.ceil(threshold * window)).alias("passage"))
    return judged.where("passage").groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_words", -F.col("shift"))).alias("m")).select(
        "doc_id", "item_id", F.col("m.n_words").alias("n_words"), (-F.col("m.col2")).alias("place"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of `documents`, all columns, that hold no passage of `benchmark`."""
    found = find_benchmark_passages(documents, benchmark, **options).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")
