"""Payload classification, typed parsing, validation and path extraction."""

from __future__ import annotations

import datetime
import json

import pyarrow.parquet as pq
import pytest

from rsvplens.operators import messages as M
from rsvplens.schema import ENVELOPE, RECORD, declared_paths

from . import brute
from .conftest import data_dir

# A complete record; every value in it is made up for the tests.
BASE = {"event": {"eventID": "e7", "eventName": "event_7", "eventURL": "https://example.org/e7",
                  "time": 1704153600000},
        "group": {"group_city": "city_7", "group_country": "c2", "group_id": 7, "group_lat": 18.75,
                  "group_lon": 78.5, "group_name": "group_7", "group_state": "s1"},
        "guests": 1, "member": {"member_id": 8, "member_name": "member_8"},
        "m_time": 1704067200000, "response": "yes", "rsvp_id": 1,
        "venue": {"lat": 18.75, "lon": 78.5, "venue_id": 7, "venue_name": "venue_7"},
        "visibility": "public"}


def variant(**changes):
    doc = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        parts = path.split("__")
        target = doc
        for p in parts[:-1]:
            target = target[p]
        if value is _DROP:
            target.pop(parts[-1], None)
        else:
            target[parts[-1]] = value
    return json.dumps(doc)


_DROP = object()

# Made-up payloads covering each way a message can be unusable, plus odd but
# valid ones (escapes, white space, extra fields, integer coordinates).
PAYLOADS = [
    None, b"", b"  \n\t ", b"[1,2]", b'"yes"', b"null", b"42", b"true", b"{}",
    b'{"a":NaN}', b'{"a":1', b'{"a":1} x', b'{"a":1}{"b":2}', b'{"a":1},{"b":2}', b"{'a':1}",
    b'{"a":01}', b'\xef\xbb\xbf{"a":1}', b' {"a":"caf\\u00e9"}\r\n', b'{"a":"x\xff\xfey"}',
    variant().encode(), variant(response="no").encode(), variant(response="waitlist").encode(),
    variant(response=" yes").encode(), variant(response=1).encode(), variant(response=_DROP).encode(),
    variant(Response="no", response=_DROP).encode(), variant(venue=_DROP).encode(),
    variant(group__group_city=_DROP).encode(), variant(group__group_lat=_DROP).encode(),
    variant(group__group_lat="18.75").encode(), variant(group__group_lat="1e5").encode(),
    variant(group__group_lat=True).encode(), variant(group=_DROP).encode(), variant(group="g").encode(),
    variant(group=[1]).encode(), variant(group__group_lon=78).encode(), variant(tags=[["a"], [1, 2.5]]).encode(),
    variant(guests=1.0).encode(), variant(guests="1").encode(), variant(member__member_name=5).encode(),
    variant(member__member_name={"b": 1, "a": [1, 2]}).encode(), variant(event=None).encode(),
    variant(rsvp_id=2.5).encode(), variant(venue__lat="x").encode(),
]


@pytest.fixture(scope="module")
def envelopes(spark):
    ts = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc)
    rows = [(None, v, "rsvp.live", 0, i, ts, 0) for i, v in enumerate(PAYLOADS)]
    rows.append((None, variant().encode(), "rsvp.sandbox", 0, 999, ts, 0))
    return spark.createDataFrame(rows, ENVELOPE)


def test_quarantine_reasons_match_strict_json(envelopes):
    got = {r["offset"]: r["reason"] for r in M.quarantine_bad_messages(envelopes).collect()}
    want = {i: brute.payload_reason(v) for i, v in enumerate(PAYLOADS) if brute.payload_reason(v)}
    assert got == want
    assert got[0] == "null_value" and got[1] == "empty" and got[3] == "not_an_object"
    assert got[11] == "malformed" and got[12] == "malformed"


def test_decode_replaces_invalid_bytes(envelopes):
    got = {r["offset"]: r["payload"] for r in M.decode_payloads(envelopes).collect()}
    for i, v in enumerate(PAYLOADS):
        assert got[i] == (None if v is None else v.decode("utf-8", "replace"))
    assert 999 not in got


def _typed(value, dtype):
    from pyspark.sql import types as T
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        if not isinstance(value, dict):
            return None
        return tuple(_typed(value.get(f.name), f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.DoubleType):
        return float(value) if brute.is_number(value) else None
    if isinstance(dtype, T.LongType):
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    return brute.text_of(value)


def test_parse_records_follow_typed_rules(envelopes):
    got = {r["offset"]: r for r in M.parse_rsvp_records(envelopes).collect()}
    for i, v in enumerate(PAYLOADS):
        row = got[i]
        if brute.payload_reason(v):
            assert row["corrupt"] and all(row[f.name] is None for f in RECORD.fields)
            continue
        doc = brute.strict_json(v.decode("utf-8", "replace"))
        assert not row["corrupt"]
        for f in RECORD.fields:
            want = _typed(doc.get(f.name), f.dataType)
            have = row[f.name]
            have = tuple(have) if have is not None and hasattr(have, "asDict") else have
            assert have == want, (i, f.name)


def test_drop_incomplete_keeps_only_full_records(envelopes):
    kept = {r["offset"] for r in M.drop_incomplete_records(M.parse_rsvp_records(envelopes)).collect()}
    for i, v in enumerate(PAYLOADS):
        if brute.payload_reason(v):
            assert i not in kept
            continue
        doc = brute.strict_json(v.decode("utf-8", "replace"))
        typed = {f.name: _typed(doc.get(f.name), f.dataType) for f in RECORD.fields}
        assert (i in kept) == all(x is not None for x in typed.values()), i


def _validation(doc):
    from pyspark.sql import types as T
    missing = [f.name for f in RECORD.fields if doc.get(f.name) is None]
    wrong = []
    for path, dtype in declared_paths(RECORD):
        parts = path.split(".")
        parent = doc if len(parts) == 1 else doc.get(parts[0])
        if not isinstance(parent, dict):
            continue
        x = parent.get(parts[-1])
        if x is None:
            continue
        if isinstance(dtype, T.StructType) and not isinstance(x, dict):
            wrong.append(path)
        elif isinstance(dtype, T.DoubleType) and not brute.is_number(x):
            wrong.append(path)
        elif isinstance(dtype, T.LongType) and not (isinstance(x, int) and not isinstance(x, bool)):
            wrong.append(path)
    return missing, wrong


def _live_docs(folder):
    t = pq.read_table(f"{folder}/rsvp_messages.parquet").to_pylist()
    for r in t:
        if r["topic"] != "rsvp.live":
            continue
        reason = brute.payload_reason(r["value"])
        doc = None if reason else brute.strict_json(r["value"].decode("utf-8", "replace"))
        yield r, reason, doc


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_validate_fields_against_brute_force(spark, scale):
    folder = data_dir(scale)
    got = {(r["partition"], r["offset"]): (list(r["missing"]), list(r["mistyped"]))
           for r in M.validate_record_fields(spark.read.parquet(f"{folder}/rsvp_messages.parquet")).collect()}
    want = {(r["partition"], r["offset"]): _validation(doc) for r, reason, doc in _live_docs(folder) if not reason}
    assert got == want


def test_validate_made_up_payloads(envelopes):
    got = {r["offset"]: (list(r["missing"]), list(r["mistyped"]))
           for r in M.validate_record_fields(envelopes).collect()}
    for i, v in enumerate(PAYLOADS):
        if brute.payload_reason(v):
            assert i not in got
        else:
            assert got[i] == _validation(brute.strict_json(v.decode("utf-8", "replace"))), i


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_online_points_and_rejects_against_brute_force(spark, scale):
    folder = data_dir(scale)
    msgs = spark.read.parquet(f"{folder}/rsvp_messages.parquet")
    points = {(r["partition"], r["offset"]): (r["label"], r["group_lat"], r["group_lon"])
              for r in M.online_labeled_points(msgs).collect()}
    rejects = {(r["partition"], r["offset"]): r["reason"] for r in M.online_rejects(msgs).collect()}
    extracted = {(r["partition"], r["offset"]): (r["response"], r["group_lat"], r["group_lon"])
                 for r in M.extract_feature_paths(msgs).collect()}
    want_points, want_rejects, want_extract = {}, {}, {}
    for r, reason, doc in _live_docs(folder):
        key = (r["partition"], r["offset"])
        if reason:
            want_rejects[key] = reason
            continue
        group = doc.get("group")
        lat = brute.coordinate(group.get("group_lat")) if isinstance(group, dict) else None
        lon = brute.coordinate(group.get("group_lon")) if isinstance(group, dict) else None
        want_extract[key] = (brute.text_of(doc.get("response")), lat, lon)
        if not isinstance(group, dict):
            want_rejects[key] = "missing_group"
        elif lat is None or lon is None:
            want_rejects[key] = "bad_coordinate"
        else:
            want_points[key] = (1.0 if doc.get("response") == "yes" else 0.0, lat, lon)
    assert points == want_points
    assert rejects == want_rejects
    assert extracted == want_extract
