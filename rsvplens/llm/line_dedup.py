"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Equal lines are merged first. Each distinct line then gets a MinHash
signature over all its character shingles; bands of the signature bring similar lines
together, the exact Jaccard similarity of their shingles is computed, and links join
lines into groups, of which the first line stays. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.common import broadcast_if_small, written
from rsvplens.llm.components import connected_components

SKETCH_WORDS = 16
# A band with more lines than this outside its first group is not compared pair by pair.
PAIRED_LINES = 100
# Signatures take this many shingles at a time, which costs less than one after the other.
SIGNED_TOGETHER = 4


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no and line for every line that holds more than spaces."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where("trim(line) != ''")


def _shingles(line: str, chars: int) -> Column:
    """64-bit hashes of all distinct runs of `chars` characters of a line, or of the whole of a shorter one."""
    # As in _shingle_hashes, four bytes a character. As an element of an array the encoded
    # line is made once, not again for every place.
    def hashes(wide: Column) -> Column:
        last = F.greatest(F.octet_length(wide) - 4 * chars, F.lit(0))
        return F.transform(F.sequence(F.lit(1), last + 1, F.lit(4)), lambda place: F.xxhash64(F.substring(wide, place, F.lit(4 * chars))))

    return F.array_distinct(F.get(F.transform(F.array(F.encode(line, "UTF-32")), hashes), F.lit(0)))


def _shingle_hashes(lines: DataFrame, chars: int, together: int = 1) -> DataFrame:
    """line_id and h0, h1, ..., the hashes of `together` shingles in a row, until every place of
    every line is covered. The last row of a line repeats its last shingle as often as needed."""
    # Four bytes a character, so that a shingle is cut out without counting from the start.
    # Lines are shuffled whole, so that neither their shingles nor what is made of them need to be.
    wide = lines.select("line_id", "line").repartition("line_id").select("line_id", F.encode("line", "UTF-32").alias("wide"))
    last = F.greatest(F.octet_length("wide") - 4 * chars, F.lit(0)) + 1
    places = wide.select("line_id", "wide", last.alias("last"), F.explode(F.sequence(F.lit(1), last, F.lit(4 * together))).alias("place"))
    return places.select("line_id", *(
        F.xxhash64(F.substring("wide", F.least(F.col("place") + 4 * j, F.col("last")), F.lit(4 * chars))).alias(f"h{j}") for j in range(together)))


def _signed(value: int) -> int:
    return (value + (1 << 63)) % (1 << 64) - (1 << 63)


def _permuted(h: Column, k: int) -> Column:
    """The k-th reordering of 64-bit hashes: their bits rotated, then flipped by a constant."""
    turn = 13 * k % 64
    turned = F.shiftleft(h, turn).bitwiseOR(F.shiftrightunsigned(h, 64 - turn)) if turn else h
    return turned.bitwiseXOR(F.lit(_signed(0x9E3779B97F4A7C15 * (k + 1) % (1 << 64))))


def distinct_lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no and line of the first place of every distinct line, with a line_id."""
    first = _lines(documents).groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return written(first.select("first.*", "line", F.monotonically_increasing_id().alias("line_id")), "distinct-lines")


def shared_bands(lines: DataFrame, shingle_chars: int, bands: int, rows: int) -> DataFrame:
    """band and line_id of the lines whose band occurs more than once."""
    signed = _shingle_hashes(lines, shingle_chars, SIGNED_TOGETHER).groupBy("line_id").agg(*(
        F.min(F.least(*(_permuted(F.col(f"h{j}"), k) for j in range(SIGNED_TOGETHER)))).alias(f"m{k}") for k in range(bands * rows)))
    keys = F.array(*(F.xxhash64(F.lit(b), *(f"m{k}" for k in range(b * rows, b * rows + rows))) for b in range(bands)))
    banded = signed.select("line_id", F.explode(keys).alias("band")).repartition("band")
    several = banded.groupBy("band").agg(F.min("line_id").alias("least"), F.max("line_id").alias("most")).where("least < most")
    return banded.join(several.select("band").hint("shuffle_hash"), "band")


def _sketches(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """line_id, the number of its shingles, and 1024 bits of which each shingle flips one."""
    hashes = lines.repartition("line_id").select("line_id", F.explode(_shingles("line", shingle_chars)).alias("h"))
    hashes = hashes.select("line_id", F.pmod("h", F.lit(SKETCH_WORDS)).alias("word"), F.expr("shiftleft(1L, cast(shiftright(h, 32) & 63 as int))").alias("bit"))
    return hashes.groupBy("line_id").agg(F.count("*").alias("n"), *(
        F.bit_xor(F.when(F.col("word") == k, F.col("bit")).otherwise(0)).alias(f"s{k}") for k in range(SKETCH_WORDS)))


def _similar(pairs: DataFrame, lines: DataFrame, sketches: DataFrame, threshold: float, shingle_chars: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of `threshold` or more.

    Sketches rule out most others first: every bit that differs stands for a shingle that
    only one line has, and similar lines have few of these for their length.
    """
    def close(sets: Column) -> Column:
        both = F.size(F.array_intersect(sets["a"], sets["b"]))
        return both >= threshold * (F.size(sets["a"]) + F.size(sets["b"]) - both)

    def side(df: DataFrame, x: str) -> DataFrame:
        return df.select(*(F.col(c).alias(x if c == "line_id" else f"{c}_{x}") for c in df.columns))

    apart = sum((F.bit_count(F.col(f"s{k}_a").bitwiseXOR(F.col(f"s{k}_b"))) for k in range(SKETCH_WORDS)), F.lit(0))
    likely = pairs.join(side(sketches, "a"), "a").join(side(sketches, "b"), "b").where(
        apart * (1 + threshold) <= (1 - threshold) * (F.col("n_a") + F.col("n_b")) + 1e-6).select("a", "b").distinct()
    # Inside the one-element array, either set is computed once and used several times.
    sets = F.array(F.struct(*(_shingles(f"line_{x}", shingle_chars).alias(x) for x in "ab")))
    # The pairs are few bytes but much work, so they are spread again with their texts. A
    # generator compares them, as a filter would move to before the spreading.
    both = likely.join(side(lines, "a"), "a").join(side(lines, "b"), "b").repartition("a", "b")
    return both.select("a", "b", F.explode(F.filter(sets, close))).select("a", "b")


def _sharing_rare_shingles(lines: DataFrame, threshold: float, shingle_chars: int) -> DataFrame:
    """Pairs (line_id, other) of `lines` (line_id, line, group) of different groups, among
    them all whose shingles have a Jaccard similarity of `threshold` or more.

    With the shingles of each line in one order, rarest first, two lines that have k in
    common have the first of these before the last k - 1 of either line. So lines are
    joined on such early shingles alone, which lines that merely share a common part do
    not have in common. Shingles of a single group come before all others and are only counted.
    """
    hashes = _shingle_hashes(lines, shingle_chars).distinct().select("line_id", F.col("h0").alias("h"))
    sizes = hashes.groupBy("line_id").agg(F.count("*").alias("size")).join(lines.select("line_id", "group"), "line_id")
    mixed = hashes.join(lines.select("line_id", "group"), "line_id").groupBy("h").agg(
        F.count("*").alias("n"), F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("h", "n")
    ranked = hashes.join(mixed, "h").groupBy("line_id").agg(F.array_sort(F.collect_list(F.struct("n", "h"))).alias("mixed")).join(sizes, "line_id")
    n_early = F.floor(F.size("mixed") - threshold * F.col("size") + 1e-6).cast("int") + 1
    early = ranked.where(n_early > 0).select("line_id", "group", "size", (F.col("size") - F.size("mixed")).alias("before"),
                                             F.posexplode(F.slice("mixed", F.lit(1), n_early)).alias("place", "x"))
    early = written(early.select("line_id", "group", "size", (F.col("before") + F.col("place")).alias("rank"), F.col("x.h").alias("h")), "rare-shingles")
    # Similar lines have at least this share of the sum of their sizes in common.
    share = threshold / (1 + threshold)
    # The smaller line of a pair shares more of its own shingles than the larger one must.
    small = early.where(F.col("size") - F.col("rank") >= 2 * share * F.col("size") - 1e-6).select(
        "h", F.col("line_id").alias("other"), F.col("group").alias("own"), F.col("size").alias("s"), F.col("rank").alias("r"))
    common = share * (F.col("size") + F.col("s")) - 1e-6
    return early.join(small, "h").where((F.col("group") != F.col("own")) & (F.col("s") <= F.col("size")) & (
        F.col("size") - F.col("rank") >= common) & (F.col("s") - F.col("r") >= common)).select("line_id", "other").distinct()


def line_groups(lines: DataFrame, threshold: float = 0.8, shingle_chars: int = 8, bands: int = 12, rows: int = 4,
                pivot_rounds: int = 3) -> DataFrame:
    """node (a line_id) and component for those of the distinct `lines` that are linked to others.

    In each of `pivot_rounds` rounds, one line of every band, picked at random outside the
    band's first group, is compared with all lines of the band outside its own
    group. That joins most groups, however large, at a cost in proportion to their size.
    Lines still apart after that are compared with all others of the band outside their
    group, so that no link between groups is missed; where these are many, only with those
    that share a shingle which similar lines must have in common.
    """
    banded = written(shared_bands(lines, shingle_chars, bands, rows), "line-bands")
    wanted = broadcast_if_small(banded.select("line_id").distinct())
    texts = written(lines.select("line_id", "line").join(wanted, "line_id"), "similar-lines")
    sketches = broadcast_if_small(written(_sketches(texts, shingle_chars), "line-sketches"), 300_000)

    groups = texts.select(F.col("line_id").alias("node"), F.col("line_id").alias("component")).limit(0)
    for turn in range(pivot_rounds + 1):
        named = banded.join(broadcast_if_small(groups), F.col("line_id") == F.col("node"), "left").select(
            "band", "line_id", F.coalesce("component", "line_id").alias("group"))
        mixed = named.join(named.groupBy("band").agg(F.min("group").alias("main"), F.max("group").alias("most"))
                           .where("main < most").select("band", "main"), "band")
        if turn < pivot_rounds:
            chance = F.xxhash64("line_id", F.lit(turn))
            others = mixed.where("group != main").groupBy("band").agg(
                F.min_by("line_id", chance).alias("other"), F.min_by("group", chance).alias("own"))
            pairs = mixed.join(others, "band").where("group != own")
        else:
            mixed = written(mixed, "open-bands")
            wide = written(mixed.where("group != main").groupBy("band").count().where(F.col("count") > PAIRED_LINES).select("band"), "wide-bands")
            few = mixed.join(wide, "band", "left_anti")
            others = few.where("group != main").select("band", F.col("line_id").alias("other"), F.col("group").alias("own"))
            pairs = few.join(others, "band").where("group < own").select("line_id", "other")
            if not wide.isEmpty():
                many = mixed.join(wide, "band", "left_semi").select("line_id", "group").distinct()
                pairs = pairs.union(_sharing_rare_shingles(texts.join(many, "line_id"), threshold, shingle_chars))
        pairs = pairs.select(F.least("line_id", "other").alias("a"), F.greatest("line_id", "other").alias("b"))
        found = written(_similar(pairs, texts, sketches, threshold, shingle_chars), "line-links")
        if not found.isEmpty():
            groups = connected_components(found.union(groups))
    return groups


def dedupe_lines(documents: DataFrame, threshold: float = 0.8, shingle_chars: int = 8, bands: int = 12,
                 rows: int = 4) -> DataFrame:
    """The rows of `documents` (doc_id, text and any others) with the lines that stay as
    text, and a last column line_counts: struct of n_lines and n_removed.

    Of all lines whose shingles of `shingle_chars` characters have a Jaccard similarity
    of `threshold` or more, directly or through others, only the first stays (smallest
    doc_id, then line number). Shorter lines are one shingle, so only equal ones match.
    Lines of spaces alone are not compared and stay. A null text stays null with no
    lines. Rows that share a doc_id count as one document; lines with a null doc_id
    are compared like others and come first.
    """
    lines = distinct_lines(documents.select("doc_id", "text"))
    groups = broadcast_if_small(written(line_groups(lines, threshold, shingle_chars, bands, rows), "line-groups"))
    placed = lines.select("doc_id", "line_no", "line_id").join(groups, F.col("line_id") == F.col("node"))
    firsts = placed.groupBy("component").agg(F.min(F.struct("doc_id", "line_no", "line_id")).alias("first"))
    later = groups.join(firsts, "component").where("node != first.line_id").select(F.col("node").alias("line_id"))
    stay = lines.join(later, "line_id", "left_anti").groupBy("doc_id").agg(F.collect_set("line_no").alias("stay"))
    whole = documents.select(F.struct("*").alias("document"))
    split = whole.join(stay, F.col("document.doc_id").eqNullSafe(F.col("doc_id")), "left").select(
        "document", F.split("document.text", "\n").alias("lines"), F.coalesce("stay", F.array().cast("array<int>")).alias("stay"))
    blank = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.trim(F.get("lines", i)) == "")
    kept = split.select("document", "lines", F.array_sort(F.array_union("stay", blank)).alias("kept"))
    text = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    counts = F.struct(F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                      F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_removed"))
    return kept.select(F.col("document").withField("text", text).alias("document"), counts.alias("line_counts")).select(
        "document.*", "line_counts")
