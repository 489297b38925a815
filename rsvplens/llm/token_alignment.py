"""Which tokens of two tokenizers stand for the same text, and how often in a corpus.

The tokens of a text end at increasing byte offsets under either tokenizer. Where both have a
token end, the text can be cut, and the tokens between two cuts form a group. Most of the way
one token meets one token, so that the two lists of offsets agree at a fixed shift of
their indexes: such stretches are jumped by comparing ever longer slices, and only where they
stop agreeing are single offsets followed until they meet again at a new shift.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.bpe import ByteBpe
from rsvplens.llm.common import broadcast_if_small, text_blocks, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An id pair as one number: the first id times this, plus the second id.
PAIR = 1 << 20
# Groups with more links than this are reduced to distinct ids before their links are made.
WIDE_GROUP = 1 << 12


def shared_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For every offset in both increasing lists, how many offsets of `a` and of `b` lie up to it.
    Both lists must end at the same offset."""
    i = j = 0
    n = len(a)
    starts_a: list[int] = []
    starts_b: list[int] = []
    lengths: list[int] = []
    while i < n:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        # They meet: from here on both go up one by one for as long as the slices are equal.
        from_a, from_b, step = i, j, 8
        while (piece := a[i:i + step]) and piece == b[j:j + step]:
            i += len(piece)
            j += len(piece)
            step *= 2
        while step > 1:
            step >>= 1
            if (piece := a[i:i + step]) and piece == b[j:j + step]:
                i += len(piece)
                j += len(piece)
        starts_a.append(from_a)
        starts_b.append(from_b)
        lengths.append(i - from_a)
    size = np.array(lengths)
    within = np.arange(1, size.sum() + 1) - np.repeat(size.cumsum() - size, size)
    return within + np.repeat(starts_a, size), within + np.repeat(starts_b, size)


def linked_pairs(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct id pairs that share a group, and how many links each has."""
    from_a, from_b = np.concatenate([[0], of_a[:-1]]), np.concatenate([[0], of_b[:-1]])
    size_a, size_b = of_a - from_a, of_b - from_b
    links = size_a * size_b
    wide = links > WIDE_GROUP
    codes, counts = [], []
    for g in np.flatnonzero(wide):
        (ids_a, n_a), (ids_b, n_b) = (np.unique(ids[s:e], return_counts=True) for ids, s, e in (
            (a, from_a[g], of_a[g]), (b, from_b[g], of_b[g])))
        codes.append((ids_a[:, None] * PAIR + ids_b).ravel())
        counts.append(np.outer(n_a, n_b).ravel())
    from_a, from_b, size_b, links = from_a[~wide], from_b[~wide], size_b[~wide], links[~wide]
    group = np.repeat(np.arange(len(links)), links)
    place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    plain, n = np.unique(a[from_a[group] + place // size_b[group]] * PAIR + b[from_b[group] + place % size_b[group]], return_counts=True)
    if not codes:
        return plain, n
    codes, where = np.unique(np.concatenate([*codes, plain]), return_inverse=True)
    total = np.zeros(len(codes), "i8")
    np.add.at(total, where, np.concatenate([*counts, n]))
    return codes, total


class TokenAligner:
    """Aligns a byte-level BPE vocabulary with a sentencepiece model that puts a space before each text."""

    def __init__(self, definition: str, model: bytes):
        self.bpe = ByteBpe(definition)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.b_bytes = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in names]
        self.b_size = np.array([len(x) for x in self.b_bytes])
        self.a_size = np.array([len(x) for x in self.bpe.token_bytes()])
        # Every id as text with the mark that follows it: more of the group, or its end.
        ids = range(max(len(self.a_size), len(self.b_size)))
        self.marked, self.n_ids = [f"{i}{mark}" for mark in ",|;" for i in ids], len(ids)

    def align(self, text: str, pieces: list[int]) -> tuple:
        """n_a, n_b, n_groups, n_links, groups as text, and the linked id pairs with their numbers of links."""
        nothing = 0, 0, 0, 0, "", np.zeros(0, "i8"), np.zeros(0, "i8")
        data = f" {text}".encode("utf-8", "surrogatepass")
        if not text or not pieces or b"".join(itemgetter(*pieces, 0)(self.b_bytes)[:-1]) != data:
            return nothing
        a, b = self.bpe.encode_plain(f" {text}").astype("i8"), np.array(pieces, "i8")
        ends_a, ends_b = self.a_size[a].cumsum(), self.b_size[b].cumsum()
        if ends_a[-1] != len(data):
            return nothing
        of_a, of_b = shared_ends(ends_a.tolist(), ends_b.tolist())
        pairs, links = linked_pairs(a, b, of_a, of_b)
        return len(a), len(b), len(of_a), int(links.sum()), self._groups(a, b, of_a, of_b), pairs, links

    def _groups(self, a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray) -> str:
        """The ids of every group: `a1,a2|b1;a3|b2,b3`."""
        size_a, size_b = np.diff(of_a, prepend=0), np.diff(of_b, prepend=0)
        # Before a token stand the other tokenizer's tokens of all earlier groups, or of its own too.
        at_a = np.arange(len(a)) + np.repeat(of_b - size_b, size_a)
        at_b = np.arange(len(b)) + np.repeat(of_a, size_b)
        mark = np.zeros(len(a) + len(b), "i8")
        mark[at_a[of_a - 1]], mark[at_b[of_b - 1]] = 1, 2
        ids = np.empty(len(mark), "i8")
        ids[at_a], ids[at_b] = a, b
        return "".join(itemgetter(*(ids + mark * self.n_ids).tolist())(self.marked))[:-1]


@lru_cache(maxsize=1)
def _loaded(definition: str, model: bytes) -> TokenAligner:
    return TokenAligner(definition, model)


ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, links array<long>"


def align_tokens(documents: DataFrame, vocabulary: str, model: str) -> DataFrame:
    """doc_id of `documents` (doc_id, text) with the tokens of both tokenizers aligned: their numbers,
    the groups as text, and the distinct linked id pairs (first id * PAIR + second id) with
    their numbers of links.

    `vocabulary` is a byte-level BPE vocabulary in JSON, `model` a sentencepiece model. The
    strings of special tokens are plain text. Null and empty texts, and those that one of the
    tokenizers changes, have no tokens. Rows are treated one by one, repeated ids included.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as a, open(model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _loaded(*files.value)
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            for block in text_blocks(texts):
                pieces = aligner.pieces.encode(texts[block], num_threads=1)
                rows = [aligner.align(t, p) for t, p in zip(texts[block], pieces)]
                out = pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")])
                out.insert(0, "doc_id", frame["doc_id"].iloc[block].to_numpy())
                yield out

    return documents.select("doc_id", "text").mapInPandas(align, f"doc_id {dict(documents.dtypes)['doc_id']}, {ALIGNED}")


def score_links(aligned: DataFrame) -> DataFrame:
    """`aligned` (pairs and links as in `align_tokens`, and any other columns) without these two, and
    how its links fare in the corpus: n_best, those whose pair occurs in as many documents as
    any pair of their first id, and count_sum, the numbers of documents added up over all links.
    """
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    documents = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    documents = written(documents, "linked-pairs")
    first = F.floor(F.col("pair") / PAIR)
    most = documents.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    known = written(documents.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "known-pairs")
    each = rows.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", F.col("x.pairs").alias("pair"), "x.links")
    scores = each.join(broadcast_if_small(known, 2_000_000), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("links")).alias("count_sum"))
    return rows.drop("pairs", "links").join(scores, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
