"""Current-state upsert and consumer positions against brute force."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rsvplens.operators import archive as A
from rsvplens.operators import messages as M
from rsvplens.operators import positions as Pos
from rsvplens.operators import state as St

from .conftest import data_dir


def test_state_merge_is_idempotent_and_incremental(spark, workdir):
    folder = data_dir("odd")
    archive = A.load_archive_typed(spark.read.parquet(f"{folder}/rsvp_archive.parquet"))
    live = M.parse_rsvp_records(spark.read.parquet(f"{folder}/rsvp_messages.parquet"))
    full = St.merge_rsvp_state(archive, live)
    want = sorted(tuple(r) for r in full.collect())
    recs = St.state_records(archive, live).cache()
    part1 = recs.filter(F.col("source") == "archive")
    part2 = recs.filter(F.col("source") == "live")
    St.upsert_state(spark, workdir, part1)
    St.upsert_state(spark, workdir, part2)
    got = St.upsert_state(spark, workdir, part2)
    assert sorted(tuple(r) for r in got.collect()) == want
    rows = recs.collect()
    best = {}
    for r in rows:
        k = (r["m_time"], r["_live"], r["partition"] or -1, r["offset"] or -1, r["_id"] or "")
        if r["rsvp_id"] not in best or k > best[r["rsvp_id"]][0]:
            best[r["rsvp_id"]] = (k, r)
    counts = {}
    for r in rows:
        counts[r["rsvp_id"]] = counts.get(r["rsvp_id"], 0) + 1
    brute = sorted((i, r["m_time"], r["response"], r["group_id"], r["member_id"], r["source"], counts[i])
                   for i, (k, r) in best.items())
    assert want == brute


def test_consumer_lag_against_brute_force(spark):
    folder = data_dir("odd")
    commits = pq.read_table(f"{folder}/consumer_commits.parquet").to_pylist()
    msgs = pq.read_table(f"{folder}/rsvp_messages.parquet", columns=["topic", "partition", "offset"]).to_pylist()
    latest = {}
    for c in commits:
        if c["topic"] != "rsvp.live":
            continue
        key = (c["consumer_group"], c["partition"])
        k = (c["committed_at"], c["committed_offset"])
        if key not in latest or k > latest[key]:
            latest[key] = k
    live = [m for m in msgs if m["topic"] == "rsvp.live"]
    want = set()
    for (g, p), (at, pos) in latest.items():
        offs = [m["offset"] for m in live if m["partition"] == p]
        want.add((g, p, pos, max(offs) + 1, sum(1 for o in offs if o >= pos)))
    got = Pos.consumer_lag(spark.read.parquet(f"{folder}/consumer_commits.parquet"),
                           spark.read.parquet(f"{folder}/rsvp_messages.parquet")).collect()
    assert {(r["consumer_group"], r["partition"], r["position"], r["end_offset"], r["lag"]) for r in got} == want
    unread = Pos.unread_messages(spark.read.parquet(f"{folder}/rsvp_messages.parquet"),
                                 spark.read.parquet(f"{folder}/consumer_commits.parquet"), "rsvp-archiver")
    starts = {p: pos for (g, p), (at, pos) in latest.items() if g == "rsvp-archiver"}
    expect = sum(1 for m in live if m["partition"] not in starts or m["offset"] >= starts[m["partition"]])
    assert unread.count() == expect
