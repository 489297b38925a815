"""Tables stored as folders of files give the same rows as single files. All records here are made up."""

from __future__ import annotations

import datetime
import json

import pyarrow.parquet as pq
import pytest

from rsvplens.plans import streams
from rsvplens.schema import ARCHIVE, ENVELOPE

NOON = datetime.datetime(2026, 10, 1, 12)
COMMITS = "consumer_group string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string"
MODELS = ("model_id string, created_at timestamp, feature_cols array<string>, coefficients array<double>, intercept double, threshold double, "
          "reg_param double, elastic_net_param double, max_iter int, train_rows long, notes string")


def record(i: int) -> str:
    lat, lon = float(i * 7 % 11 - 5), float(i * 5 % 13 - 6)
    return json.dumps({
        "event": {"eventID": f"e{i % 4}", "eventName": "Walk", "eventURL": "https://example.org/", "time": 5},
        "group": {"group_city": "A", "group_country": "b", "group_id": i % 5, "group_lat": lat, "group_lon": lon, "group_name": "G",
                  "group_state": "s", "group_topics": [{"urlkey": f"t{i % 3}"}]},
        "guests": i % 3, "member": {"member_id": i % 6, "member_name": "M"}, "m_time": 1_790_000_000_000 + i * 40_000_000,
        "response": "yes" if lat + i % 3 > 0 else "no", "rsvp_id": i % 50,
        "venue": {"lat": lat, "lon": lon, "venue_id": 1, "venue_name": "V"}, "visibility": "public"})


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    sent = [(None, record(i).encode(), "rsvp.live", i % 2, i // 2, NOON + datetime.timedelta(seconds=i), 0) for i in range(60)]
    sent.append((None, b"nonsense", "rsvp.live", 0, 30, NOON, 0))
    tables = {
        "rsvp_messages": (sent, ENVELOPE),
        "rsvp_archive": ([(f"{i:024x}", record(i)) for i in range(40, 100)], ARCHIVE),
        "consumer_commits": ([(g, "rsvp.live", 0, 9, NOON, None) for g in ("rsvp-archiver", "rsvp-scorer")], COMMITS),
        "saved_models": ([("m", NOON, ["group_lat", "group_lon"], [0.5, 0.1], 0.0, 0.5, 0.0, 0.0, 10, 9, None)], MODELS),
    }
    single, split = (str(tmp_path_factory.mktemp(name)) for name in ("single", "split"))
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        pq.write_table(table.toArrow(), f"{single}/{name}.parquet")
        table.repartition(3).write.parquet(f"{split}/{name}.parquet")
    return single, split


def rows_of(df) -> list[str]:
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in row]) for row in df.collect())


@pytest.mark.parametrize("job", [
    streams.archive_rsvp_stream,
    streams.offset_ranges_per_batch,
    streams.commit_archiver_progress,
    streams.read_live_topic,
    streams.resume_archive_from_commits,
    streams.resume_scoring_from_commits,
    streams.train_on_archived_topic,
    streams.trending_topics,
    streams.event_headcount,
    streams.online_learn_and_predict,
    streams.prediction_pairs_text,
], ids=lambda job: job.__name__)
def test_folder_of_files_is_read_as_one_file(spark, folders, job):
    single, split = (rows_of(job(spark, folder)) for folder in folders)
    assert single == split != []
