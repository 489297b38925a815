"""Alignment of two tokenizers against plain set arithmetic. The texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from rsvplens.llm import token_alignment as T

VOCABULARY, MODEL = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def test_shared_ends():
    rng = random.Random(1)
    for _ in range(400):
        last = rng.randrange(1, 60)
        a, b = (sorted({*rng.sample(range(1, last + 1), rng.randrange(last + 1)), last}) for _ in "ab")
        if rng.random() < 0.3:
            b = list(a)
        both = sorted(set(a) & set(b))
        assert [x.tolist() for x in T.shared_ends(a, b)] == [[a.index(x) + 1 for x in both], [b.index(x) + 1 for x in both]]


def plain_alignment(text, a, b):
    """Groups of (ids, ids) for one text, or none."""
    a.encode_special_tokens = True
    ids = a.encode(f" {text}", add_special_tokens=False)
    if not text:
        return []
    pieces = b.encode(text)
    byte = lambda p: bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode()
    bytes_b = [byte(b.id_to_piece(i)) for i in pieces]
    if b"".join(bytes_b) != f" {text}".encode():
        return []
    symbols = T.ByteBpe(open(VOCABULARY, encoding="utf-8").read()).token_bytes()
    ends_a, ends_b = np.cumsum([len(symbols[i]) for i in ids.ids]), np.cumsum([len(x) for x in bytes_b])
    groups, start = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        groups.append(([i for i, e in zip(ids.ids, ends_a) if start < e <= end], [i for i, e in zip(pieces, ends_b) if start < e <= end]))
        start = end
    return groups


def test_whole_corpus(spark, monkeypatch):
    monkeypatch.setattr(T, "WIDE_GROUP", 6)
    rng = random.Random(2)
    words = ["alpha", "Überprüfung", "naïve", "the", "  ", "\n\n", "\t", "日本語テキスト", "😀😀", "<|endoftext|>", "<s>", "zzzzqqqq", "1234567", "don't"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "a", "▁", "a ▁ b", "é" * 3000, texts[0], "x\u0000y", "﻿bom", "ﬁ ligature", "é", "word " * 5000]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    a, b = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    aligned = [plain_alignment(t or "", a, b) for _, t in rows]
    links = [collections.Counter((x, y) for xs, ys in groups for x in xs for y in ys) for groups in aligned]
    count = collections.Counter(pair for found in links for pair in found)
    most = collections.defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    want = []
    for (i, _), groups, found in zip(rows, aligned, links):
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        want.append((i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(found.values()),
                     hashlib.sha256(text.encode()).hexdigest(), sum(n for p, n in found.items() if count[p] == most[p[0]]),
                     sum(n * count[p] for p, n in found.items())))
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, pairs int")
    got = T.score_links(T.align_tokens(documents, VOCABULARY, MODEL)).collect()
    assert sorted((r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["n_links"], hashlib.sha256(r["groups"].encode()).hexdigest(),
                   r["n_best"], r["count_sum"]) for r in got) == sorted(want)
    assert T.score_links(T.align_tokens(documents.limit(0), VOCABULARY, MODEL)).count() == 0
