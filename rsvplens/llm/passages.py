"""Candidates for passages that occur more than once in a corpus.

Every window of a given length contains one anchor: of the short grams in it, the one
with the smallest hash. Equal windows have equal anchors at equal distances, so only
places whose anchors occur elsewhere can repeat. Each such place is cut out as a piece
that holds all windows of its anchor, and pieces with equal anchors are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import discard, text_blocks, written

BASE = 0x9E3779B97F4A7C15 | 1
HALF = np.uint64(32)
# Half a SHA-256 is enough to tell all pieces of a corpus apart, and takes half the room.
DIGEST_BYTES = 16
# Pieces of about this size are compared at a time.
SHARD_BYTES = 16 << 20


def _powers(base: int, n: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    if len(cache.get(base, ())) < n:
        steps = np.full(max(n, 1 << 21), base, np.uint64)
        steps[0] = 1
        cache[base] = np.multiply.accumulate(steps)
    return cache[base][:n]


def string_hashes(values: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
    """Hash of each string values[start:stop]; equal strings have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    return (sums[stop] - sums[start]) * _powers(pow(BASE, -1, 1 << 64), len(values) + 1)[start]


def _least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every run of `width` neighbours."""
    n = len(values) - width + 1
    table = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    table[:len(values)] = values
    table = table.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def find_anchors(values: np.ndarray, lengths: np.ndarray, gram: int, window: int) -> pd.DataFrame:
    """Anchors of all windows of the sequences that `values` (uint64) holds end to end.

    Returns row (the sequence), key (hash of the gram), low and high (the first and last
    start of the windows that have this anchor) and at (its own start), counted within the
    sequence."""
    n = len(values)
    counts = np.maximum(lengths - window + 1, 0)
    if not counts.sum():
        return pd.DataFrame({k: np.zeros(0, np.int64) for k in ("row", "key", "low", "high", "at")})
    grams = string_hashes(values, slice(0, n - gram + 1), slice(gram, n + 1))
    grams ^= grams >> HALF
    grams *= np.uint64(0xD6E8FEB86659FD93)
    grams ^= grams >> HALF
    # Hash above, place below: the least is the first of the smallest hashes.
    least = _least_within((grams >> HALF << HALF) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
    first = np.cumsum(lengths) - lengths
    row = np.repeat(np.arange(len(lengths)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (least[start + first[row]] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (row[1:] != row[:-1])]))
    last = np.concatenate([new[1:], [len(row)]]) - 1
    return pd.DataFrame({"row": row[new], "key": grams[at[new]].view(np.int64), "low": start[new], "high": start[last],
                         "at": at[new] - first[row[new]]})


def _divided(cuts: DataFrame, parts: Callable[[bytes], object], cut: Callable[[object, int, int], bytes],
             window: int, max_bytes: int) -> DataFrame:
    """`cuts` with new keys for the places of every key whose distinct pieces exceed `max_bytes`.

    Such places are cut in two by how far their windows start before the anchor (near to
    far units). All windows of a half hold the same stretch around the anchor, which is
    longer than what they shared before and becomes the key. Equal windows still meet, and
    this goes on until the pieces of a key are few or all equal.
    """
    def halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for x in batch.itertuples(index=False):
                held, middle = parts(x.piece), (x.near + x.far) // 2
                for near, far in ((x.near, middle), (middle + 1, x.far)):
                    low, high = max(x.low, x.at - far), min(x.high, x.at - near)
                    if low <= high:
                        shared = b"%d %d " % (near, far) + cut(held, x.at - near - x.low, x.at - far + window - x.low)
                        key = int.from_bytes(hashlib.sha256(shared).digest()[:8], "big", signed=True)
                        piece = cut(held, low - x.low, high + window - x.low)
                        out.append((x.doc_id, key, low, high, x.at, near, far, piece, hashlib.sha256(piece).digest()[:DIGEST_BYTES]))
            yield pd.DataFrame(out, columns=columns)

    columns = ["doc_id", "key", "low", "high", "at", "near", "far", "piece", "digest"]
    rest, done = cuts.select(columns), []
    while True:
        sized = rest.where("near < far").select("key", "digest", F.length("piece").alias("size"))
        # Few keys can have so many bytes, so they fit everywhere.
        likely = sized.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > max_bytes).select("key")
        large = written(sized.join(F.broadcast(likely), "key").groupBy("key", "digest").agg(F.max("size").alias("size")).groupBy("key").agg(
            F.sum("size").alias("size"), F.count("*").alias("n")).where((F.col("size") > max_bytes) & (F.col("n") > 1)).select("key"), "large-anchors")
        if large.isEmpty():
            for part in done:
                rest = rest.union(part)
            return rest
        done.append(rest.join(F.broadcast(large), "key", "left_anti").select(columns))
        rest = written(rest.join(F.broadcast(large), "key").select(columns).mapInPandas(halves, rest.schema), "divided-pieces")


def repeated_windows(documents: DataFrame, units: Callable[[str], tuple[np.ndarray, object]],
                     cut: Callable[[object, int, int], bytes], parts: Callable[[bytes], object], gram: int, window: int,
                     solve: Callable[[pd.DataFrame], list[list[tuple[int, int]]]], whole: Column) -> DataFrame:
    """doc_id, start and end (in units) of stretches of `documents` (doc_id long, text)
    covered by windows that `solve` or `whole` mark. Null ids and texts have none.

    `units` turns a text into hashes of its units (bytes or words) and something that
    `cut` takes slices of; `parts` turns such a slice into the same again. Equal pieces, however many, are compared once: `solve` gets
    rows of key, first (the smallest doc_id that holds the piece) and piece, and returns
    the marked stretches of each. `whole` says, from doc_id, first and copies, when a
    place is marked throughout because other places hold the same piece.
    """
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for part in text_blocks(texts):
                values = [units(t)[0] for t in texts[part]]
                found = find_anchors(np.concatenate(values), np.array([len(v) for v in values]), gram, window)
                found["doc_id"] = ids[part][found["row"]]
                yield found[["doc_id", "key", "low", "high", "at"]]

    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    # Written first, so that counting combines before the shuffle and the join can split
    # an anchor that very many places have.
    places = written(texts.mapInPandas(anchors, "doc_id long, key long, low int, high int, at int"), "places")
    several = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    by_document = written(places.join(several, "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "low", "high", "at")).alias("places")), "repeated-places")
    discard(places)

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series, places: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, places):
            held = units(text)[1]
            out.append([cut(held, p["low"], p["high"] + window) for p in own])
        return pd.Series(out, dtype=object)

    cuts = texts.join(by_document, "doc_id").select("doc_id", "places", pieces("text", "places").alias("pieces"))
    cuts = cuts.select("doc_id", F.explode(F.arrays_zip("places", "pieces")).alias("x")).select(
        "doc_id", "x.places.*", F.lit(0).alias("near"), F.lit(window - gram).alias("far"), F.col("x.pieces").alias("piece"),
        F.substring(F.unhex(F.sha2("x.pieces", 256)), 1, DIGEST_BYTES).alias("digest"))
    held = written(cuts, "repeated-pieces")
    discard(by_document)
    cuts = _divided(held, parts, cut, window, SHARD_BYTES)

    def solved(rows: pd.DataFrame) -> pd.DataFrame:
        marked = [[{"start": a, "end": b} for a, b in spans] for spans in solve(rows)]
        return pd.DataFrame({"digest": rows["digest"], "first": rows["first"], "copies": rows["copies"], "marked": marked})

    distinct = cuts.groupBy("key", "digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("piece").alias("piece"))
    results = by_shard(distinct, solved, "digest binary, first long, copies long, marked array<struct<start: int, end: int>>", SHARD_BYTES)
    everything = F.array(F.struct(F.lit(0).alias("start"), (F.col("high") - F.col("low") + window).alias("end")))
    spans = cuts.select("doc_id", "low", "high", "digest").join(results, "digest").select(
        "doc_id", "low", F.explode(F.when(whole, everything).otherwise(F.col("marked"))).alias("s"))
    spans = written(spans.select("doc_id", (F.col("low") + F.col("s.start")).alias("start"), (F.col("low") + F.col("s.end")).alias("end")),
                    "repeated-stretches")
    discard(held)
    return spans


def by_shard(rows: DataFrame, solve: Callable[[pd.DataFrame], pd.DataFrame], schema: str, max_bytes: int) -> DataFrame:
    """Apply `solve` to shards of `rows` (key, piece, ...) that hold whole keys and
    about `max_bytes` of pieces."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(b["piece"].map(len).sum() for b in held) >= max_bytes:
                rest = pd.concat(held, ignore_index=True)
                open_key = rest["key"] == rest["key"].iloc[-1]
                if not open_key.all():
                    yield solve(rest[~open_key].reset_index(drop=True))
                held = [rest[open_key]]
        if held:
            yield solve(pd.concat(held, ignore_index=True))

    return rows.repartition("key").sortWithinPartitions("key").mapInPandas(run, schema)


def covered(flags: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Start and end of the stretches that the flagged windows cover."""
    starts = np.flatnonzero(flags)
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > window)
    return list(zip(starts[np.concatenate([[0], gaps + 1])].tolist(), (starts[np.concatenate([gaps, [len(starts) - 1]])] + window).tolist()))


def merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Union of spans, in order; spans that touch become one."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def removed_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """`documents` (doc_id, text) with an array column spans of (start, end), null
    where a document has none. `spans` has doc_id, start and end."""
    own = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return documents.select("doc_id", "text").join(own, "doc_id", "left")


def per_row(function: Callable[..., tuple], schema: str) -> Callable[..., Column]:
    """A column function that returns a struct of what `function` gives for each row."""
    names = [x.split()[0] for x in schema.split(", ")]

    @F.pandas_udf(schema)
    def apply(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(t, [] if s is None else [(x["start"], x["end"]) for x in s]) for t, s in zip(texts, spans)], columns=names)

    return apply
