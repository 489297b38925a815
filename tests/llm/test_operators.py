"""The corpus operators against brute-force versions on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rsvplens.llm import (bpe, decontamination, language_id, line_dedup, page_archive, passage_dedup, quality_classifier,
                          passages, quality_rules, simhash, suffix_dedup)
from rsvplens.llm.components import connected_components

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [(900, None), (901, ""), (902, " \n\t\n "), (903, "one"), (904, "é" * 3000), (905, "a b c d e " * 4000), (905, "a b c d e " * 4000)]


def sentence(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def groups_of(pairs, nodes):
    """Smallest member of each node's component, by repeated merging."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(least[a], least[b])
            changed |= least[a] != m or least[b] != m
            least[a] = least[b] = m
    return least


def corpus(seed, n=40):
    """Made-up texts: some copy passages of others, a few are copies with a word changed."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.choice([3, 30, 120, 200])) for _ in range(n)]
    for i in range(0, n, 3):
        source = rng.choice(texts).split()
        cut = rng.randrange(max(len(source) - 60, 1))
        texts[i] = " ".join([sentence(rng, 20), *source[cut:cut + rng.choice([49, 50, 51, 90])], sentence(rng, 5)])
        changed = texts[i - 1].split()
        changed[rng.randrange(len(changed))] = "other"
        texts[i - 2] = " ".join(changed)
    return [*enumerate(texts), *ODD]


def test_components_match_merging(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(i, i + 1) for i in range(200, 260)]
    got = {r["node"]: r["component"] for r in connected_components(frame(spark, [*pairs, (None, 5)], "a long, b long")).collect()}
    want = groups_of(pairs, {x for p in pairs for x in p})
    assert got == {n: want[n] for a, b in pairs if a != b for n in (a, b)}


def test_repeated_strings_match_every_window(spark):
    rows = corpus(1)
    size, seen = 64, {}
    for k, (_, text) in enumerate(rows[:-1]):  # the last row repeats an id, and so stands for the same document
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            seen.setdefault(data[i:i + size], set()).add((k, i))
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeated_strings(frame(spark, rows[:-1]), size).collect()}
    for i, text in rows[:-1]:
        data = (text or "").encode()
        gone = {x for s in range(len(data) - size + 1) if len(seen[data[s:s + size]]) > 1 for x in range(s, s + size)}
        kept = bytes(c for x, c in enumerate(data) if x not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"], bytes(got[i]["kept"])) == (len(data), len(gone), kept)
        assert got[i]["n_spans"] == sum(x - 1 not in gone for x in gone)
        assert got[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_a_common_sentence_is_divided(spark, monkeypatch):
    rng, sizes, by_shard = random.Random(16), [], passages.by_shard
    monkeypatch.setattr(passages, "SHARD_BYTES", 5000)

    def watched(rows, *rest):
        sizes.append(rows.groupBy("key").agg(F.sum(F.length("piece")).alias("n"), F.count("*").alias("k")).where("k > 1").agg(F.max("n")).first()[0])
        return by_shard(rows, *rest)

    monkeypatch.setattr(passages, "by_shard", watched)
    common = sentence(rng, 30)[:120]
    texts = [f"{sentence(rng, 60, 9000)} {common} {sentence(rng, 60, 9000)}" for _ in range(120)]
    texts += [sentence(rng, 9, 9000) + t[250:600] for t in texts[:20]]
    seen = {}
    for k, t in enumerate(texts):
        for i in range(len(t) - 199):
            seen.setdefault(t[i:i + 200], []).append((k, i))
    want = {(k, x) for places in seen.values() if len(places) > 1 for k, i in places for x in range(i, i + 200)}
    found = suffix_dedup.find_repeated_strings(frame(spark, list(enumerate(texts)))).collect()
    assert want and {(r["doc_id"], x) for r in found for x in range(r["start"], r["end"])} == want
    assert max(sizes) <= 5000


def test_suffixes_are_in_order():
    rng = random.Random(5)
    for _ in range(60):
        data = bytes(rng.choice(b"ab\xff") for _ in range(rng.randrange(1, 50))) * rng.choice([1, 3])
        order = suffix_dedup.suffix_order(suffix_dedup.np.frombuffer(data, "u1"), len(data) + 1)
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_copied_passages_match_every_window(spark):
    rows, first = corpus(2), {}
    for i, text in rows:
        words = (text or "").split()
        for s in range(len(words) - 49):
            first.setdefault(tuple(words[s:s + 50]), i)
    got = {r["doc_id"]: r for r in passage_dedup.remove_copied_passages(frame(spark, rows)).collect()}
    assert sum(r["n_removed"] for r in got.values()) > 100
    for i, text in rows:
        words = (text or "").split()
        gone = {x for s in range(len(words) - 49) if first[tuple(words[s:s + 50])] < i for x in range(s, s + 50)}
        assert got[i]["kept"] == " ".join(w for x, w in enumerate(words) if x not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(4)
    long = [sentence(rng, 400) for _ in range(5)]
    rows = corpus(4) + [(1000 + 3 * i + k, f"{text} {x}") for i, text in enumerate(long) for k, x in enumerate(("", "one", "Two three"))]
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(frame(spark, rows)).collect()}
    prints = {i: plain_simhash(t) for i, t in rows}
    want = groups_of([(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2], prints)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", want[i]) for i, p in prints.items()}


def test_fingerprints_two_bits_apart_share_a_key():
    rng = random.Random(6)
    base = [rng.getrandbits(64) for _ in range(300)]
    near = [b ^ 1 << rng.randrange(64) ^ 0 for b in base]
    near = [b ^ 1 << rng.randrange(64) for b in near]
    signed = lambda xs: simhash.np.array(xs, "u8").view("i8")
    for a, b in zip(simhash.fuzzy_keys(signed(base)), simhash.fuzzy_keys(signed(near))):
        assert set(a.tolist()) & set(b.tolist())


def test_near_duplicate_lines_leave_one(spark):
    rng = random.Random(7)
    lines = [sentence(rng, 30, 5000) for _ in range(12)]
    rows = []
    for i in range(60):
        words = lines[i % 12].split()
        words[rng.randrange(30)] = f"v{i}"
        rows.append((i, "\n".join([" ".join(words), "", rng.choice(["short", "tiny"]), sentence(rng, 20, 5000)])))
    rows += ODD
    shingles = lambda s: {s[i:i + 8] for i in range(max(len(s) - 7, 1))}
    places = {}
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            if line.strip(" "):
                places.setdefault(line, (i, n))
    sets = {p: shingles(line) for line, p in places.items()}
    close = [(a, b) for a, b in combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    least = groups_of(close, sets)
    documents = frame(spark, [(i, t, 1) for i, t in rows], "doc_id long, text string, stay int")
    for r in line_dedup.dedupe_lines(documents).collect():
        text = dict(rows)[r["doc_id"]]
        own = [] if text is None else text.split("\n")
        want = [x for n, x in enumerate(own) if not x.strip(" ") or least.get((r["doc_id"], n)) == (r["doc_id"], n)]
        assert r["text"] == (None if text is None else "\n".join(want)) and r["stay"] == 1
        assert tuple(r["line_counts"]) == (len(own), len(own) - len(want))


def test_short_lines_with_a_changed_character_leave_one(spark):
    rng = random.Random(13)
    lines = [rng.choice(" /\t").join("".join(rng.choice("abcdefghijklmnop") for _ in range(10)) for _ in range(rng.choice([2, 3]))) for _ in range(200)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(x.capitalize() for x in lines))]
    assert {r["doc_id"]: r["line_counts"]["n_removed"] for r in line_dedup.dedupe_lines(frame(spark, rows)).collect()} == {1: 0, 2: 200}


def test_unlike_lines_with_a_common_part_are_not_all_compared(spark, monkeypatch):
    rng, compared, similar = random.Random(14), [], line_dedup._similar
    monkeypatch.setattr(line_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    # Made-up addresses; every tenth has a longer twin.
    lines = ["https://example.com/watch?v=" + "".join(rng.choice("abcdefghijklmnop") for _ in range(11)) for _ in range(1500)]
    rows = list(enumerate(lines + [f"{x}#" for x in lines[::10]]))
    groups = line_dedup.line_groups(frame(spark, rows, "line_id long, line string")).collect()
    assert {(r["node"], r["component"]) for r in groups} == {(x, 10 * k) for k in range(150) for x in (10 * k, 1500 + k)}
    assert sum(compared) < 40 * len(rows)


def test_similar_lines_share_rare_shingles(spark):
    rng = random.Random(15)
    make = lambda n: "".join(rng.choice("abcd") for _ in range(n))
    lines = ["tiny", "tinier"]
    for core in (make(40), make(90)):
        lines += [make(rng.randrange(12)) + core + make(rng.randrange(12)) for _ in range(60)]
    sets = [{s[i:i + 8] for i in range(max(len(s) - 7, 1))} for s in lines]
    close = {(a, b) for a, b in combinations(range(len(lines)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    rows = frame(spark, [(i, x, i) for i, x in enumerate(lines)], "line_id long, line string, group long")
    found = {tuple(sorted(r)) for r in line_dedup._sharing_rare_shingles(rows, 0.8, 8).collect()}
    assert close <= found and len(found) < 1.3 * len(close)


def test_only_shingles_that_groups_share_are_joined(spark, monkeypatch):
    rng, joined, written = random.Random(16), {}, line_dedup.written
    monkeypatch.setattr(line_dedup, "written", lambda df, name: joined.setdefault(name, written(df, name)))
    make = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    common, end = make(60), make(30)
    # One group of similar lines, lines that only share a passage with it, and a pair across groups.
    lines = [(common + make(30) if i >= 50 else common + end + str(i), max(i, 49)) for i in range(100)]
    lines += [(lines[-1][0] + "y", 100)]
    rows = frame(spark, [(i, line, group) for i, (line, group) in enumerate(lines)], "line_id long, line string, group long")
    assert {tuple(sorted(r)) for r in line_dedup._sharing_rare_shingles(rows, 0.8, 8).collect()} == {(99, 100)}
    assert joined["rare-shingles"].count() < 100


def test_short_benchmark_items_are_found_with_every_allowed_change(spark):
    rng = random.Random(21)
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(2, 13)}
    rows, want = [], set()
    for n, words in items.items():
        allowed = n - math.ceil(0.8 * n)
        for changed in [c for k in range(allowed + 2) for c in combinations(range(n), k)]:
            text = ["other" if i in changed else w for i, w in enumerate(words)]
            rows.append((len(rows), " ".join([sentence(rng, rng.randrange(4), 9000), *text, sentence(rng, rng.randrange(4), 9000)])))
            if len(changed) <= allowed and n > 2:
                want.add((len(rows) - 1, n))
    benchmark = frame(spark, [(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = decontamination.find_benchmark_passages(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want


def test_benchmark_passages_are_found_with_substitutions(spark):
    rng = random.Random(8)
    items = [(i, sentence(rng, 30, 9000)) for i in range(12)] + [(50, None), (51, ""), (52, "two words")]
    rows, want = list(ODD), set()
    for i in range(12):
        words = items[i][1].split()
        part = words[8:21]
        for x in rng.sample(range(13), 2 if i % 3 else 3):
            part[x] = "changed"
        rows.append((i, f"{sentence(rng, 40, 9000)}. {' '.join(part).upper()}, {sentence(rng, 9, 9000)}"))
        if i % 3:
            want.add((i, i))
    rows.append((20, items[0][1]))
    benchmark = frame(spark, items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(frame(spark, rows), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == want | {(20, 0)}
    left = decontamination.without_benchmark_passages(frame(spark, rows), benchmark)
    assert left.count() == len(rows) - len(want) - 1


@pytest.mark.parametrize("text", ["", "a  b \n\n c<|endoftext|>d", "x" * 5000, "ab'se1!é" * 900, " " * 3000 + "a", "日本語テキスト" * 700, "It's 12 o'clock. " * 400])
def test_joined_encodings_equal_the_library(text):
    with open(VOCABULARY, encoding="utf-8") as file:
        ours = bpe.ByteBpe(file.read(), leaf_chars=97)
    library = Tokenizer.from_file(VOCABULARY)
    ids = library.encode(text, add_special_tokens=False).ids
    assert ours.encode(text) == ids and ours.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_joined_encodings_of_unsplit_noise():
    rng = random.Random(9)
    with open(VOCABULARY, encoding="utf-8") as file:
        ours = bpe.ByteBpe(file.read(), leaf_chars=150)
    for _ in range(150):
        text = "".join(rng.choice("'stvedllreé1!?漢") if rng.random() < 0.4 else rng.choice(["the", "ing", "'re", "\n", "er"]) for _ in range(900))
        assert ours.encode(text) == ours.plain.encode_ordinary(text)


def test_tokenizer_columns_round_trip(spark):
    tokenizer = bpe.Tokenizer(spark, VOCABULARY)
    rows = frame(spark, ODD).withColumn("ids", tokenizer.encode(F.col("text")))
    for r in rows.withColumn("back", tokenizer.decode(F.col("ids"))).withColumn("r", tokenizer.round_trip(F.col("text"))).collect():
        assert r["back"] == (r["text"] or "") and r["r"]["n_tokens"] == len(r["ids"])
        assert r["r"]["decoded_sha256"] == hashlib.sha256(r["back"].encode()).hexdigest()


def test_rule_counts_match_plain_counting(spark):
    rows = [(i, t, "en") for i, t in corpus(10)] + [(800, "a b c d e f a b c d e g #1 <x>|\nq r\n\nq r\n q r", None)]
    rows.append((801, "x y z a b x y z a b x y z", "en"))
    got = {r["doc_id"]: r for r in quality_rules.judge_documents(frame(spark, rows, "doc_id long, text string, lang string")).collect()}
    for i, text, _ in rows:
        words = (text or "").split()
        grams = [tuple(words[s:s + 5]) for s in range(len(words) - 4)]
        repeated = {x for s, g in enumerate(grams) if grams.count(g) > 1 for x in range(s, s + 5)} if len(grams) < 999 else None
        lines = [x for x in (text or "").split("\n") if x.split()]
        r = got[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        if repeated is not None:
            assert r["n_repeat_words"] == len(repeated)
            assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_archive_gives_back_records(spark, workdir):
    html = "<p>" + "é" * 600
    pages = [(1, "http://a", html), (2, "http://b", html), (3, None, html), (4, "u", "small"), (5, "u", "small"), (6, "u", None)]
    records = page_archive.page_records(frame(spark, pages, "page_id long, url string, html string"))
    page_archive.write_archive(records, f"{workdir}/archive")
    assert spark.read.parquet(f"{workdir}/archive/payloads").count() == 3
    back = page_archive.read_archive(spark, f"{workdir}/archive")
    key = lambda r: r["page_id"]
    assert sorted(records.collect(), key=key) == sorted(back.select(records.columns).collect(), key=key)
    for r in page_archive.record_bytes(back).collect():
        head, block = bytes(r["record"]).split(b"\r\n\r\n", 1)
        revisit = r["page_id"] in (1, 2)
        assert (b"WARC-Type: revisit" in head) == (b"WARC-Refers-To: <urn:page:3>" in head) == revisit
        assert f"Content-Length: {len(block) - 4}".encode() in head
        assert block == (b"" if revisit else bytes(r["payload"])) + b"\r\n\r\n"


def test_languages_are_told_apart(spark):
    rng = random.Random(11)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcdef"), "aa") for i in range(30)] + [(100 + i, make("defghi"), "bb") for i in range(30)]
    schema = "doc_id long, text string, lang string"
    model = language_id.fit_language_model(frame(spark, rows + [(1, None, "cc"), (2, "x", None)], schema))
    new = [(i, make("abcdef") if i % 2 else make("defghi")) for i in range(40)]
    got = {r["doc_id"]: r for r in language_id.detect_language(frame(spark, new + ODD + [(990, "12 !")]), model, "doc_id").collect()}
    assert all(got[i]["lang_pred"] == ("aa" if i % 2 else "bb") and 0.5 < got[i]["score"] <= 1 for i, _ in new)
    assert all(got[i]["lang_pred"] == "und" for i in (900, 901, 902, 990))
    nothing = language_id.fit_language_model(frame(spark, [], schema))
    assert language_id.detect_language(frame(spark, ODD), nothing, "doc_id").where("lang_pred != 'und'").count() == 0


def test_quality_of_unseen_documents(spark):
    rng = random.Random(12)
    junk = lambda: " ".join(f"{sentence(rng, 1)}$$$ ||" for _ in range(60))
    rows = [(i, sentence(rng, 90) if i % 2 else junk()) for i in range(400)]
    labels = frame(spark, [(i, i % 2) for i in range(300)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    model = quality_classifier.fit_quality_model(frame(spark, rows), labels)
    scored = frame(spark, rows[300:] + ODD).withColumn("score", quality_classifier.quality_score(F.col("text"), model))
    got = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in range(300, 400)) >= 97
    assert all(0 <= s <= 1 for s in got.values()) and got[900] == got[901] == model.prior
    one = quality_classifier.fit_quality_model(frame(spark, rows), labels.where("quality = 1"))
    assert one.prior == 1 and not one.weights


def test_empty_tables_give_empty_results(spark):
    none, items = frame(spark, []), frame(spark, [], "item_id long, text string")
    assert line_dedup.dedupe_lines(none).count() == 0
    assert suffix_dedup.remove_repeated_strings(none).count() == 0
    assert passage_dedup.remove_copied_passages(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert decontamination.find_benchmark_passages(frame(spark, ODD), items).count() == 0
    assert quality_rules.judge_documents(none.withColumn("lang", F.lit("en"))).count() == 0
    assert quality_classifier.fit_quality_model(none, frame(spark, [], "doc_id long, quality int")).prior == 0.5
