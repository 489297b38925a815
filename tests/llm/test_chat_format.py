"""Chat windows against the conversations they were made from. All turns are made up."""

from __future__ import annotations

import hashlib
import os
import random

from rsvplens.llm import chat_format as C

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
MARKS = ["<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "\\", "<", "[", "s>", "<\\s>", "a", "\n", "é"]


def test_escaping_is_reversible():
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(MARKS) for _ in range(rng.randrange(8)))
        safe = C.escape(text)
        assert C.unescape(safe) == text
        assert not any(mark in safe for mark in MARKS[:7])


def test_windows_keep_to_the_budget():
    rng = random.Random(4)
    for _ in range(300):
        turns = [("system", "s" * rng.choice([5, 500]), False)] * rng.randrange(2)
        turns += [(rng.choice(["user", "assistant"]), str(i) + "x" * rng.choice([0, 20, 60, 300]), False) for i in range(rng.randrange(1, 20))]
        windows = C.cut_windows(turns, len, 400, 120)
        new = [t for w in windows for t in C.TURN.findall(w["text"], w["new_from"])]
        assert new == [(role, text) for role, text, _ in turns]
        assert [w["text"][s["start"]:s["end"]] for w in windows for s in w["targets"]] == [t for r, t, _ in turns if r == "assistant"]
        for w in windows[1:]:
            shown = C.TURN.findall(w["text"])
            assert len(w["text"]) <= 400 or len(C.TURN.findall(w["text"], w["new_from"])) == 1
            assert (shown[0] == turns[0][:2]) or turns[0][0] != "system" or len(turns[0][1]) > 100


def test_conversations_read_back(spark, monkeypatch):
    # Sections this small divide most conversations.
    for section in (1_000_000, 900):
        monkeypatch.setattr(C, "SECTION_CHARS", section)
        rng, rows = random.Random(5), []
        for conv_id in range(12):
            for turn in range(rng.randrange(1, 40)):
                role = "system" if turn == 0 and conv_id % 2 else ("user", "assistant")[turn % 2]
                rows.append((conv_id, turn, role, "".join(rng.choice(MARKS) for _ in range(rng.choice([0, 3, 60])))))
        rows += [(20, 0, "user", None), (20, 1, None, "x"), (None, 0, "user", "no id"), (21, None, "assistant", "last"), (21, 5, "user", "first")]
        rows += [(22, 1, "assistant", "twice")] * 2
        table = spark.createDataFrame([(*r, "y") for r in rows], "conv_id long, turn long, role string, text string, section string")
        formatted = C.format_conversations(table, VOCABULARY, 120, 40)
        assert (formatted.where("not whole").count() > 0) == (section == 900)
        got = {r["conv_id"]: r for r in C.read_back(formatted).collect()}
        for conv_id in {r[0] for r in rows}:
            turns = sorted((r[1] is None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id)
            said = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
            loss = "".join(text for *_, role, text in turns if role == "assistant")
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, loss)]
            r = got[conv_id]
            assert (r["n_turns"], r["loss_chars"], r["turns_sha256"], r["loss_sha256"]) == (len(turns), len(loss), *digests)
        assert len(got) == len({r[0] for r in rows})
        assert C.read_back(C.format_conversations(table.limit(0), VOCABULARY)).count() == 0
