"""Jobs about the deployed model, checked with plain Python."""

from __future__ import annotations

import datetime
import json
import math
import random

import duckdb
import pytest

from rsvplens.operators import evaluation, history, registry, thresholds
from rsvplens.operators import model as Mdl
from rsvplens.operators.running import totals_before
from rsvplens.plans import deployment, training

from . import brute
from .conftest import data_dir


def test_totals_before_skip_ties_and_span_ranges(spark):
    rng = random.Random(2)
    # One group holds most of the cells, so that it is spread over several ranges.
    cells = {(0 if rng.random() < 0.8 else rng.randrange(5), rng.randrange(3000)): rng.randrange(9) for _ in range(2000)}
    rows = spark.createDataFrame([(g, t, n) for (g, t), n in cells.items()], "g int, t int, n long")
    got = {(r["g"], r["t"]): r["before_n"] for r in totals_before(rows, ["g"], "t", ["n"]).collect()}
    assert got == {(g, t): sum(n for (h, u), n in cells.items() if h == g and u < t) for g, t in cells}


def archived_rows(spark, folder):
    rows = []
    for r in spark.read.parquet(f"{folder}/rsvp_archive.parquet").collect():
        doc = json.loads(r["doc"])
        leaf = lambda path, kind: brute.typed_leaf(doc, path, kind)
        row = (r["_id"], leaf("group.group_lat", "double"), leaf("group.group_lon", "double"), leaf("response", "string"),
               leaf("group.group_id", "long"), leaf("m_time", "long"))
        if None not in row and leaf("group.group_city", "string") is not None:
            rows.append((*row[:3], 0.0 if row[3] == "no" else 1.0, *row[4:]))
    return rows


def test_group_history(spark):
    folder = data_dir("odd")
    rows = archived_rows(spark, folder)
    table = spark.createDataFrame(rows, "_id string, group_lat double, group_lon double, label double, group_id long, m_time long")
    got = {r["_id"]: r["history"] for r in history.with_group_history(table).collect()}
    for i, _, _, _, group, time in rows:
        earlier = [r[3] for r in rows if r[4] == group and r[5] < time]
        assert got[i] == pytest.approx(sum(earlier) / len(earlier) if earlier else 0.5)
    con = duckdb.connect()
    con.execute("CREATE TABLE timed_features (_id VARCHAR, group_lat DOUBLE, group_lon DOUBLE, label DOUBLE, group_id BIGINT, m_time BIGINT)")
    con.executemany("INSERT INTO timed_features VALUES (?, ?, ?, ?, ?, ?)", rows)
    assert dict(con.execute(history.GROUP_HISTORY_SQL).fetchall()) == pytest.approx(got)

    result = deployment.train_with_group_history(spark, folder).first()
    split = {r["_id"]: r["split"] for r in training.split_feature_table(deployment.common.archive(spark, folder), False).collect()}
    sides = {s: spark.createDataFrame([(*r[1:4], got[r[0]]) for r in rows if split[r[0]] == s],
                                      "group_lat double, group_lon double, label double, history double") for s in ("train", "test")}
    assert (result["train_rows"], result["test_rows"]) == (sides["train"].count(), sides["test"].count())
    for cols, area in ((["group_lat", "group_lon"], "auc_location"), (["group_lat", "group_lon", "history"], "auc_history")):
        fitted = Mdl.model_from_pipeline(Mdl.fit_pipeline(sides["train"], cols))
        scored = fitted.score(sides["test"], keep_margin=True).select("margin", "label").collect()
        assert result[area] == pytest.approx(brute.area_under_roc([tuple(r) for r in scored]), abs=1e-3)
    assert result["coef_history"] == pytest.approx(fitted.coefficients[2], abs=1e-3)


def test_daily_quality(spark):
    folder = data_dir("odd")
    model = Mdl.select_registry_model(deployment.common.registry(spark, folder))
    days = {}
    for r in spark.read.parquet(f"{folder}/rsvp_messages.parquet").where("topic = 'rsvp.live'").collect():
        value = None if r["value"] is None else bytes(r["value"])
        if brute.payload_reason(value) is None:
            doc = brute.strict_json(value.decode("utf-8", "replace"))
            at = [brute.typed_leaf(doc, f"group.{c}", "double") for c in model.feature_cols]
            answer = brute.typed_leaf(doc, "response", "string")
            if None not in at and answer is not None:
                margin = model.intercept + sum(w * x for w, x in zip(model.coefficients, at))
                day = r["timestamp"].astimezone(datetime.timezone.utc).date()
                days.setdefault(day, []).append((round(margin, 9), 0.0 if answer == "no" else 1.0))
    got = {r["day"]: r for r in deployment.daily_quality_of_deployed_model(spark, folder).collect()}
    assert got.keys() == days.keys()
    for day, rows in days.items():
        chance = [1 / (1 + math.exp(-m)) for m, _ in rows]
        right = sum((p > model.threshold) == (label == 1.0) for p, (_, label) in zip(chance, rows))
        want = (len(rows), sum(label for _, label in rows), sum(chance) / len(rows), right / len(rows), brute.area_under_roc(rows))
        assert tuple(got[day])[1:] == pytest.approx(want)


def test_area_by_group_is_null_for_one_label(spark):
    rows = spark.createDataFrame([("a", 0.5, 1.0), ("a", 0.5, 0.0), ("a", 0.7, 0.0), ("b", 1.0, 1.0)], "k string, margin double, label double")
    assert {tuple(r) for r in evaluation.area_under_roc_by(rows, ["k"]).collect()} == {("a", 0.25), ("b", None)}


def test_promotion(spark, workdir):
    folder, path = data_dir("sf0.01"), f"{workdir}/registry"
    models = deployment.common.registry(spark, folder)
    registry.create_registry(models, path)
    result = deployment.retrain_and_promote(spark, folder, path).first()
    kept = registry.read_registry(spark, path)
    assert result["promoted"] == (result["candidate_auc"] > result["deployed_auc"])
    assert kept.count() == models.count() + result["promoted"]
    newest = Mdl.select_registry_model(kept)
    fitted = training.train_and_evaluate(deployment.common.archive(spark, folder)).first()
    assert result["promoted"] and result["candidate_auc"] == pytest.approx(fitted["auc"])
    assert newest.coefficients == pytest.approx((fitted["coef_lat"], fitted["coef_lon"])) and newest.threshold == 0.1
    again = deployment.retrain_and_promote(spark, folder, path).first()
    assert again["deployed_id"] == newest.model_id and not again["promoted"]
    assert registry.read_registry(spark, path).count() == kept.count()


def test_of_two_promotions_at_once_one_has_to_look_again(spark, workdir):
    path = f"{workdir}/registry"
    models = deployment.common.registry(spark, data_dir("sf0.01"))
    registry.create_registry(models, path)
    model = Mdl.select_registry_model(models)
    first, second = (registry.registry_rows(spark, model, n) for n in (1, 2))
    assert registry.promote(first, path, 0)
    assert not registry.promote(second, path, 0)
    assert registry.promote(second, path, 1)
    kept = registry.read_registry(spark, path).orderBy("created_at").collect()
    assert [r["train_rows"] for r in kept[-2:]] == [1, 2] and len({r["model_id"] for r in kept}) == len(kept) == models.count() + 2


def test_most_balanced_threshold(spark):
    rng = random.Random(7)
    for n in (0, 1, 2, 40, 300):
        rows = [(rng.randrange(30) / 32, float(rng.random() < 0.6)) for _ in range(n)]
        frame = spark.createDataFrame(rows, "probability double, label double")
        yes, no = ([p for p, label in rows if label == x] for x in (1.0, 0.0))
        seen = sorted({p for p, _ in rows})
        best = [(sum(p > t for p in yes) * len(no) + sum(p <= t for p in no) * len(yes), -t) for t in ((a + b) / 2 for a, b in zip(seen, seen[1:]))]
        want = -max(best)[1] if best and yes and no else None
        assert thresholds.most_balanced(frame) == want
        if want is not None:
            assert thresholds.balance(frame, [want]) == pytest.approx([max(best)[0] / len(yes) / len(no) / 2])


def test_threshold_is_deployed(spark, workdir):
    folder, path = data_dir("sf0.01"), f"{workdir}/registry"
    models = deployment.common.registry(spark, folder)
    registry.create_registry(models, path)
    result = deployment.set_decision_threshold(spark, folder, path).first()
    old, new = Mdl.select_registry_model(models), Mdl.select_registry_model(registry.read_registry(spark, path))
    assert result["deployed"] and result["new_balance"] > result["old_balance"]
    assert (new.threshold, new.coefficients, new.intercept) == (result["new_threshold"], old.coefficients, old.intercept)


def test_learners_are_judged_on_the_same_rows(spark):
    found = {r["learner"]: r for r in deployment.compare_batch_and_online_learner(spark, data_dir("odd")).collect()}
    points = deployment.labeled_points_in_batches(spark, data_dir("odd")).collect()
    batches = {}
    for r in points:
        batches.setdefault(r["batch_id"], []).append((r["label"], r["group_lat"] / 90, r["group_lon"] / 180))
    order = sorted(batches)
    weights = [(0.0, 0.0), *((w[0], w[1]) for w in brute.online_weights([batches[b] for b in order]))]
    said = [(y, float(w[0] * a + w[1] * b > 0)) for k, w in zip(order, weights) for y, a, b in batches[k]]
    yes, no = [p for y, p in said if y == 1.0], [p for y, p in said if y == 0.0]
    scaled = found["online_scaled"]
    assert {r["n_rows"] for r in found.values()} == {len(points)}
    assert (scaled["recall"], scaled["false_alarms"]) == pytest.approx((sum(yes) / len(yes), sum(no) / len(no)))
    assert scaled["accuracy"] == pytest.approx(sum(y == p for y, p in said) / len(said))
