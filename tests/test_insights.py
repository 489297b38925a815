"""Feed description jobs against plain-Python counts."""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq

from rsvplens.plans import insights

from . import brute
from .conftest import data_dir


def test_group_response_rates(spark):
    folder = data_dir("odd")
    stats = collections.defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in pq.read_table(f"{folder}/rsvp_archive.parquet").to_pylist():
        d = json.loads(r["doc"])
        g = d.get("group")
        gid = g.get("group_id") if isinstance(g, dict) else None
        gid = gid if isinstance(gid, int) and not isinstance(gid, bool) else None
        m = d.get("member")
        mid = m.get("member_id") if isinstance(m, dict) else None
        mid = mid if isinstance(mid, int) and not isinstance(mid, bool) else None
        resp = brute.text_of(d.get("response"))
        s = stats[gid]
        s[0] += 1
        s[1] += resp is not None
        s[2] += resp == "yes"
        s[3] += resp == "no"
        if mid is not None:
            s[4].add(mid)
    got = {r["group_id"]: r for r in insights.group_response_rates(spark, folder).collect()}
    assert set(got) == set(stats)
    for gid, (n, answered, yes, no, members) in stats.items():
        r = got[gid]
        assert (r["documents"], r["answered"], r["yes"], r["no"], r["members"]) == (n, answered, yes, no, len(members))
        assert r["yes_rate"] == (yes / answered if answered else None)


def test_message_lateness_profile(spark):
    folder = data_dir("odd")
    lags = collections.defaultdict(list)
    for r in pq.read_table(f"{folder}/rsvp_messages.parquet").to_pylist():
        if r["topic"] != "rsvp.live" or brute.payload_reason(r["value"]):
            continue
        d = brute.strict_json(r["value"].decode("utf-8", "replace"))
        mt = d.get("m_time")
        if not isinstance(mt, int) or isinstance(mt, bool):
            continue
        ts = r["timestamp"]
        lags[r["partition"]].append(int(ts.timestamp() * 1000) - mt if ts.microsecond % 1000 == 0
                                    else (int(ts.timestamp() * 1_000_000) // 1000) - mt)
    got = {r["partition"]: r for r in insights.message_lateness_profile(spark, folder).collect()}
    assert set(got) == set(lags)
    for p, xs in lags.items():
        xs.sort()
        r = got[p]
        assert (r["n"], r["min_ms"], r["max_ms"]) == (len(xs), xs[0], xs[-1])
        assert r["late_3s"] == sum(1 for x in xs if x > 3000)
        assert xs[0] <= r["p50_ms"] <= xs[-1]


def test_resent_copies_report(spark):
    folder = data_dir("odd")
    rows = [r for r in pq.read_table(f"{folder}/rsvp_messages.parquet").to_pylist()
            if r["topic"] == "rsvp.live" and r["value"] is not None]
    classes = collections.defaultdict(list)
    for r in rows:
        classes[bytes(r["value"])].append(r)
    want = collections.defaultdict(lambda: [0, 0, set(), None])
    for payload, members in classes.items():
        first = min(members, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        for r in members:
            w = want[r["partition"]]
            w[0] += 1
            if r is not first:
                w[1] += 1
                w[2].add(payload)
                d = (r["timestamp"] - first["timestamp"]).total_seconds()
                w[3] = d if w[3] is None else max(w[3], d)
    got = {r["partition"]: r for r in insights.resent_copies_report(spark, folder).collect()}
    assert set(got) == set(want)
    for p, (n, resent, payloads, delay) in want.items():
        r = got[p]
        assert (r["messages"], r["resent"], r["payloads_resent"]) == (n, resent, len(payloads))
        assert (r["max_delay_s"] is None and delay is None) or abs(r["max_delay_s"] - delay) < 1e-6
