"""Conversations as training text, in windows that fit a budget of tokens.

Running totals of the tokens of all turns choose where a window ends, always between two
turns. A window after the first starts with the conversation's system turn and its last few
turns again, so that it can be read alone; what is repeated is not trained on again. The
loss covers the texts of assistants, each in one window only.

A conversation of ordinary size is cut in one go. A very long one is first divided into
sections of bounded size, which are then cut apart from each other.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rsvplens.llm.bpe import ByteBpe
from rsvplens.llm.common import broadcast_if_small
from rsvplens.operators.running import totals_before

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A turn is START role, line break, text, END. These and the marks of other common templates are
# never left as they are in a text: a backslash follows their first character, and one more if
# there are some already, so that taking one away gives the text back.
START, END = "<|im_start|>", "<|im_end|>\n"
CONTROL = r"([<\[])(\\*)(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\])"
ESCAPED = CONTROL.replace(r"(\\*)", r"\\(\\*)")
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)

SECTION_CHARS = 1_000_000
WINDOWS = "array<struct<text:string,new_from:int,targets:array<struct<start:int,end:int>>>>"


def escape(text: str) -> str:
    return re.sub(CONTROL, r"\1\\\2", text)


def unescape(text: str) -> str:
    return re.sub(ESCAPED, r"\1\2", text)


def cut_windows(turns: list[tuple[str, str, bool]], count, budget: int, history: int) -> list[dict]:
    """Windows over `turns` (role, text, whether it only repeats an earlier section).

    A window takes as many new turns as fit into `budget` tokens beside what it repeats: the
    system turn at the start if that takes no more than half of the budget, and as many of
    the last turns as fit into `history` tokens. A turn that does not fit stands alone with
    the system turn; it is never divided.
    """
    heads = [f"{START}{escape(role).translate({10: ' ', 13: ' '})}\n" for role, _, _ in turns]
    texts = [escape(text) for _, text, _ in turns]
    whole = [head + text + END for head, text in zip(heads, texts)]
    total = np.concatenate([[0], np.cumsum([count(t) for t in whole])])
    system = int(turns[0][0] == "system" and total[1] <= budget // 2)
    start, windows = sum(repeated for *_, repeated in turns), []
    while start < len(turns):
        back = max(int(np.searchsorted(total, total[start] - history)), min(system, start))
        head = total[system] if start else 0
        end = int(np.searchsorted(total, total[back] + budget - head, "right")) - 1
        if end <= start:  # not even one new turn fits beside the history
            back = start
            end = max(int(np.searchsorted(total, total[start] + budget - head, "right")) - 1, start + 1)
        before = "".join(whole[:system] if start else []) + "".join(whole[back:start])
        at, targets = len(before), []
        for i in range(start, end):
            if turns[i][0] == "assistant":
                targets.append({"start": at + len(heads[i]), "end": at + len(heads[i]) + len(texts[i])})
            at += len(whole[i])
        windows.append({"text": before + "".join(whole[start:end]), "new_from": len(before), "targets": targets})
        start = end
    return windows


@lru_cache(maxsize=1)
def _loaded(definition: str) -> ByteBpe:
    return ByteBpe(definition)


def _sections(turns: DataFrame, history: int) -> DataFrame:
    """The turns of long conversations with the section that each belongs to. Later sections also get the
    system turn and the last turns before them, marked as repeated."""
    sized = turns.withColumn("place", F.col("place").withField("row", F.monotonically_increasing_id())).withColumn(
        "chars", F.length("text") + F.length("role") + 1)
    placed = totals_before(sized, ["conversation"], "place", ["chars"])
    own = F.floor(F.col("before_chars") / SECTION_CHARS).cast("int")
    # Eight characters a token are room for more history than the windows will take.
    reach = (F.col("chars") <= 8 * history) & (F.col("before_chars") + 8 * history >= (own + 1) * SECTION_CHARS)
    here = F.struct(own.alias("section"), F.lit(False).alias("repeated"))
    following = F.struct((own + 1).alias("section"), F.lit(True).alias("repeated"))
    rows = placed.select("*", F.explode(F.when(reach, F.array(here, following)).otherwise(F.array(here))).alias("in")).select(
        "conversation", "place", "role", "text", "in.*")
    # The last section may have nothing but repeated turns; then it is none.
    later = rows.where("section > 0 and not repeated").select("conversation", "section").distinct()
    system = placed.where("before_chars = 0 and role = 'system'").select("conversation", "place", "role", "text")
    leads = later.join(system, "conversation").select("conversation", "place", "role", "text", "section", F.lit(True).alias("repeated"))
    return rows.join(later.withColumn("real", F.lit(True)), ["conversation", "section"], "left").where(
        "section = 0 or real").select("conversation", "place", "role", "text", "section", "repeated").union(leads)


def format_conversations(conversations: DataFrame, vocabulary: str, budget: int = 2048, history: int = 256) -> DataFrame:
    """One row per section of every conversation: conv_id, section, whole (whether it is all of the
    conversation) and windows, each with its text, where its new turns start, and the spans of
    the text that the loss covers.

    `conversations` has conv_id, turn, role and text; turns are taken by their number, those without
    one last, and equal numbers in a fixed order. Null texts and roles are empty, repeated rows
    are turns of their own, and a line break in a role becomes a space. Tokens are counted with
    the byte-level BPE vocabulary in the JSON file `vocabulary`. No conversations give no rows.
    """
    spark = conversations.sparkSession
    with open(vocabulary, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = conversations.select(
        F.col("conv_id").cast("string").alias("conversation"), text("role").alias("role"), text("text").alias("text"),
        F.struct(F.col("turn").isNull().alias("none"), "turn", text("role").alias("role"), F.xxhash64("text").alias("text"),
                 F.lit(0).cast("long").alias("row")).alias("place"))
    turns = turns.fillna("", ["conversation"])
    long = broadcast_if_small(conversations.groupBy(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation")).agg(
        F.sum(F.coalesce(F.length("text"), F.lit(0)) + 9).alias("chars")).where(F.col("chars") > SECTION_CHARS).select("conversation"))
    rows = turns.join(long, "conversation", "left_anti").select(
        "conversation", "place", "role", "text", F.lit(0).alias("section"), F.lit(False).alias("repeated"), F.lit(True).alias("whole"))
    if not long.isEmpty():
        parts = _sections(turns.join(long, "conversation", "left_semi"), history)
        rows = rows.union(parts.withColumn("whole", F.lit(False)))

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _loaded(definition.value)
        count = lambda t: len(bpe.encode_plain(t))
        found, size = [], 0
        every = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for (conversation, section, whole), rows in groupby(every, lambda r: r[:3]):
            windows = cut_windows([r[3:] for r in rows], count, budget, history)
            found.append((conversation, section, whole, windows))
            size += sum(len(w["text"]) for w in windows)
            if size > 1 << 20:
                yield pd.DataFrame(found, columns=["conversation", "section", "whole", "windows"])
                found, size = [], 0
        yield pd.DataFrame(found, columns=["conversation", "section", "whole", "windows"])

    ordered = rows.repartition("conversation", "section").sortWithinPartitions("conversation", "section", F.desc("repeated"), "place")
    made = ordered.select("conversation", "section", "whole", "role", "text", "repeated").mapInPandas(
        cut, f"conversation string, section int, whole boolean, windows {WINDOWS}")
    return made.select(_conv_id(conversations).alias("conv_id"), "section", "whole", "windows")


def _conv_id(conversations: DataFrame) -> Column:
    return F.nullif("conversation", F.lit("")).cast(dict(conversations.dtypes)["conv_id"])


def read_back(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say: per conv_id the turns (number, and digest of role, line break, text
    and line break of each), the text that the loss covers (length and digest), and how long all
    windows are.

    Conversations in one section are read where they lie. Only the sections of longer ones are
    brought together, and a digest takes in one at a time.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        found = []
        for conversation, rows in groupby(every, lambda r: r[0]):
            turns, loss, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, windows in rows:
                for window in windows:
                    text = window["text"]
                    chars += len(text)
                    for role, said in TURN.findall(text, window["new_from"]):
                        n_turns += 1
                        turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    for span in window["targets"]:
                        said = unescape(text[span["start"]:span["end"]])
                        loss_chars += len(said)
                        loss.update(said.encode())
            found.append((conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
        yield pd.DataFrame(found, columns=["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conversation string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    rows = formatted.withColumn("conversation", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    short = rows.where("whole").select("conversation", "windows").mapInPandas(digest, schema)
    long = rows.where("not whole").repartition("conversation").sortWithinPartitions("conversation", "section").select(
        "conversation", "windows").mapInPandas(digest, schema)
    return short.union(long).select(_conv_id(formatted).alias("conv_id"), *[c for c in short.columns if c != "conversation"])
