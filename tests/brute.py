"""Plain-Python statements of the feed's rules, used as brute-force checks."""

from __future__ import annotations

import json
import math


def _reject_constant(token):
    raise ValueError(token)


def strict_json(text: str):
    """The JSON value of `text` under RFC 8259 (no NaN/Infinity tokens)."""
    return json.loads(text, parse_constant=_reject_constant)


def payload_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    text = value.decode("utf-8", "replace")
    if text.strip(" \t\n\r") == "":
        return "empty"
    try:
        doc = strict_json(text)
    except ValueError:
        return "malformed"
    return None if isinstance(doc, dict) else "not_an_object"


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def coordinate(x):
    if is_number(x):
        return float(x)
    if isinstance(x, str):
        import re
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", x):
            return float(x)
    return None


def text_of(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"), ensure_ascii=False)


def sigmoid(z: float) -> float:
    try:
        return 1.0 / (1.0 + math.exp(-z))
    except OverflowError:
        return 0.0


def online_weights(batches, start=(0.0, 0.0), step=0.1, iterations=50, tol=1e-3):
    """The online recurrence over batches of (label, lat, lon) rows, row by row."""
    w0, w1 = start
    out = []
    for rows in batches:
        n = len(rows)
        t_done = 0
        for t in range(1, iterations + 1):
            g0 = sum((sigmoid(w0 * a + w1 * b) - y) * a for y, a, b in rows) / n
            g1 = sum((sigmoid(w0 * a + w1 * b) - y) * b for y, a, b in rows) / n
            rate = step / math.sqrt(t)
            n0, n1 = w0 - rate * g0, w1 - rate * g1
            t_done = t
            done = t > 1 and math.hypot(n0 - w0, n1 - w1) < tol * max(math.hypot(n0, n1), 1.0)
            w0, w1 = n0, n1
            if done:
                break
        out.append((w0, w1, n, t_done))
    return out


def typed_leaf(doc: dict, path: str, kind: str):
    """The value at a dotted path as the declared record reads it: kind long, double or string."""
    for key in path.split("."):
        doc = doc.get(key) if isinstance(doc, dict) else None
    if kind == "string":
        return text_of(doc)
    whole = isinstance(doc, int) and not isinstance(doc, bool)
    return (float(doc) if is_number(doc) else None) if kind == "double" else (doc if whole else None)


def winning_answers(documents, messages):
    """{rsvp_id: document} of the latest answer among (_id, doc) and (partition, offset, value) rows."""
    best = {}
    rows = [((0, -1, -1, i), json.loads(d)) for i, d in documents]
    rows += [((1, p, o, ""), strict_json(v.decode("utf-8", "replace"))) for p, o, v in messages if payload_reason(v) is None]
    for place, doc in rows:
        rsvp, time = typed_leaf(doc, "rsvp_id", "long"), typed_leaf(doc, "m_time", "long")
        if rsvp is not None and time is not None and (rsvp not in best or best[rsvp][0] < (time, place)):
            best[rsvp] = ((time, place), doc)
    return {rsvp: doc for rsvp, (_, doc) in best.items()}


def area_under_roc(scored):
    """The share of (label 1, label 0) pairs of (score, label) rows won by label 1, ties counting one half."""
    yes, no = ([s for s, label in scored if label == x] for x in (1.0, 0.0))
    if not yes or not no:
        return None
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no)
