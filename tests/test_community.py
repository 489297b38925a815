"""Suggested groups, clashing events and renamed fields against plain Python. Documents written out here are made up."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from rsvplens.functions.field_names import with_declared_names
from rsvplens.operators import clashes, recommend
from rsvplens.plans import community, feed

from . import brute
from .conftest import data_dir


def winners(spark, folder):
    documents = [tuple(r) for r in spark.read.parquet(f"{folder}/rsvp_archive.parquet").collect()]
    messages = spark.read.parquet(f"{folder}/rsvp_messages.parquet").where("topic = 'rsvp.live'").select("partition", "offset", "value")
    best = brute.winning_answers(documents, [(p, o, None if v is None else bytes(v)) for p, o, v in messages.collect()])
    leaf = brute.typed_leaf
    return [{"rsvp": r, "m_time": leaf(d, "m_time", "long"), "yes": leaf(d, "response", "string") == "yes", "guests": leaf(d, "guests", "long") or 0,
             "event": leaf(d, "event.eventID", "string"), "time": leaf(d, "event.time", "long"), "group": leaf(d, "group.group_id", "long"),
             "member": leaf(d, "member.member_id", "long"), "lat": leaf(d, "venue.lat", "double"), "lon": leaf(d, "venue.lon", "double")}
            for r, d in best.items()]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_suggested_groups(spark, scale):
    answered, attends = defaultdict(set), defaultdict(set)
    for a in winners(spark, data_dir(scale)):
        if a["member"] is not None and a["group"] is not None:
            answered[a["member"]].add(a["group"])
            if a["yes"]:
                attends[a["group"]].add(a["member"])
    want = set()
    for member, known in answered.items():
        own = [g for g in known if member in attends[g]]
        found = []
        for group in attends.keys() - known:
            likeness = [(-len(attends[g] & attends[group]) / len(attends[g] | attends[group]), g) for g in own if attends[g] & attends[group]]
            if likeness:
                found.append((min(likeness)[0], group, min(likeness)[1]))
        want |= {(member, i + 1, group, -x, why) for i, (x, group, why) in enumerate(sorted(found)[:5])}
    assert {tuple(r) for r in community.recommend_groups(spark, data_dir(scale)).collect()} == want


def test_only_the_groups_a_member_can_need_are_paired(spark):
    alike = spark.range(300).selectExpr("id % 3 group_id", "id + 10 other", "1 / (1 + id div 6) likeness")
    answered = spark.createDataFrame([(m, g, g < 3) for m in range(20) for g in (0, 1, 10, 11)], "member_id long, group_id long, attends boolean")
    near = recommend.near_groups(answered, alike, 5)
    assert near.count() == 20 * 2 * (4 + 5)
    suggested = recommend.recommend_groups(answered, alike).where("member_id = 7").orderBy("rank").collect()
    assert [(r["group_id"], r["because_of"]) for r in suggested] == [(13, 0), (14, 1), (16, 0), (17, 1), (19, 0)]


def km(a, b):
    x, y = ((math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)),
             math.sin(math.radians(p))) for p, q in (a, b))
    return 2 * 6371 * math.asin(min(math.dist(x, y) / 2, 1))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_clashing_events(spark, scale):
    by_event, events = defaultdict(list), {}
    for a in winners(spark, data_dir(scale)):
        if a["event"] is not None:
            by_event[a["event"]].append(a)
    for event, rows in by_event.items():
        time = max((a["time"] for a in rows if a["time"] is not None), default=None)
        places = [(a["m_time"], a["rsvp"], a["lat"], a["lon"]) for a in rows
                  if a["lat"] is not None and a["lon"] is not None and abs(a["lat"]) <= 90 and abs(a["lon"]) <= 180]
        if time is not None and places:
            members = {a["member"] for a in rows if a["yes"] and a["member"] is not None}
            events[event] = (time, max(places)[2:], sum(1 + a["guests"] for a in rows if a["yes"]), members)
    want = {}
    for a, b in combinations(sorted(events, key=str.encode), 2):
        (time_a, at_a, n_a, in_a), (time_b, at_b, n_b, in_b) = events[a], events[b]
        if abs(time_a - time_b) <= 7_200_000 and km(at_a, at_b) <= 10:
            want[a, b] = (abs(time_a - time_b) / 60_000, n_a, n_b, len(in_a & in_b), km(at_a, at_b))
    got = {(r["event_a"], r["event_b"]): (r["minutes"], r["expected_a"], r["expected_b"], r["shared"], r["km"])
           for r in community.clashing_events(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:4] == want[k][:4] and abs(got[k][4] - want[k][4]) < 1e-3 for k in want)


def test_clashes_across_the_date_line_and_at_the_poles(spark):
    hour, far = 3_600_000, 2**63 - 1
    rows = [("a", 0, 1, 10.0, 179.99), ("b", 2 * hour, 1, 10.0, -179.99), ("c", 2 * hour + 1, 1, 10.0, 180.0), ("d", -1, 1, 89.99, 0.0),
            ("e", 1, 1, 89.99, 180.0), ("f", far, 1, 0.0, 0.0), ("g", far - hour, 1, 0.05, 0.05), ("h", -far, 1, 0.0, 0.0)]
    events = spark.createDataFrame(rows, "event_id string, event_time long, expected long, lat double, lon double")
    coming = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2)], "event_id string, member_id long")
    got = {(r["event_a"], r["event_b"], r["shared"]) for r in clashes.clashing_events(events, coming).collect()}
    assert got == {("a", "b", 1), ("b", "c", 1), ("d", "e", 0), ("f", "g", 0)}


@pytest.mark.parametrize("doc, want", [
    ('{"mtime": 1.50, "x": [1e400, "\\u00e9"]}', '{"x":[1e400, "\\u00e9"],"m_time":1.50}'),
    ('{"Response":null}', '{"response":null}'),
    ('{ "Response" : "yes", "response" : null }', '{"response":"yes"}'),
    ('{"Response":"yes","response":"no","mTime":3}', None),
    ('{"m\\u0074ime":3,"event":"event_id"}', '{"event":"event_id","m_time":3}'),
    ('{"event":{"event_id":"a","event_url":"u","eventURL":"v","mtime":2},"event_name":"n"}',
     '{"event":{"event_url":"u","eventURL":"v","mtime":2,"eventID":"a"},"event_name":"n"}'),
    ("{}", None), ('{"m_time":null,"m_time":5,"mtime":6}', None)])
def test_renamed_fields(doc, want):
    assert with_declared_names(doc) == want
    assert want is None or with_declared_names(want) is None


def test_migrated_archive_can_be_trained_on(spark, workdir):
    exact = lambda doc: json.loads(doc, parse_float=Decimal)
    before = {r["_id"]: exact(r["doc"]) for r in spark.read.parquet(f"{data_dir('odd')}/rsvp_archive.parquet").collect()}
    after = community.migrate_archive_fields(spark, data_dir("odd"), workdir).collect()
    assert len(after) == len(before) and any(r["changed"] for r in after)
    for r in after:
        doc = dict(before[r["_id"]])
        event = doc["event"] = dict(doc["event"]) if isinstance(doc.get("event"), dict) else doc.get("event")
        places = [(doc, "mtime", "m_time"), (doc, "Response", "response")]
        if isinstance(event, dict):
            places += [(event, "event_id", "eventID"), (event, "event_name", "eventName"), (event, "event_url", "eventURL")]
        for fields, other, name in places:
            if other in fields and fields.get(name) is None:
                fields[name] = fields.pop(other)
        if "event" not in before[r["_id"]]:
            del doc["event"]
        assert exact(r["doc"]) == doc and r["changed"] == (doc != before[r["_id"]])
    assert feed.build_training_table(spark, workdir).count() >= feed.build_training_table(spark, data_dir("odd")).count()
    assert not community.migrate_archive_fields(spark, workdir).where("changed").count()
