"""Numbers in documents compare by value, however they are written. The documents are made up."""

from __future__ import annotations

import json
import random
from decimal import Decimal, localcontext

from rsvplens.functions.json_numbers import plain_numbers
from rsvplens.operators import archive as A
from rsvplens.plans import feed, online


def value(doc: str) -> str:
    """The JSON object with exact numbers and its keys in order, as text."""
    number = lambda text: ("number", Decimal(text).normalize() + 0)
    return repr(sorted(json.loads(doc, parse_int=number, parse_float=number).items()))


def test_equal_documents_are_those_of_equal_value(spark):
    numbers = ["10000000", "1e7", "1.0E+7", "10000000.0", "0.00001", "1e-5", "1e400", "1e401", "10e399", "-0", "0", "0e9", "0.0", "1.5", "15e-1",
               "1" * 40, "1" * 39 + "2", "1" * 40 + ".0", "0." + "1" * 45, "0." + "1" * 44 + "2", "-1e7", "123456789012345678901234567890.25", "1e37", "1e38"]
    docs = [f'{{"n": {n}, "t": "1e7 \\" 1e7"}}' for n in numbers] + [f'{{"t":"1e7 \\" 1e7","n":[{n}]}}' for n in numbers]
    docs += ['{"n": "1e7", "t": 1}', '{"n": "10000000", "t": 1}']
    archive = spark.createDataFrame([(f"{i:03}", d) for i, d in enumerate(docs)], "_id string, doc string")
    with localcontext(prec=900):
        classes = {}
        for i, doc in enumerate(docs):
            classes.setdefault(value(doc), []).append(f"{i:03}")
    got = {(r["_id"], r["copies"]) for r in A.dedupe_archive_documents(archive).collect()}
    assert got == {(min(ids), len(ids)) for ids in classes.values()}


def test_rewriting_keeps_the_value():
    rng = random.Random(8)
    with localcontext(prec=200):
        for _ in range(3000):
            n = f"{rng.choice(['', '-'])}{rng.choice([0, 7, 120, 10**20])}{rng.choice(['', '.0', '.050', '.125'])}{rng.choice(['', 'e0', 'E+12', 'e-14'])}"
            assert Decimal(plain_numbers(n)) == Decimal(n)


def test_results_do_not_depend_on_earlier_queries(spark, workdir):
    doc = '{"response": "no", "response": "yes", "group": {"group_lat": 1.5, "group_lon": 2}}'
    spark.createDataFrame([("6a0000000000000000000000", doc)], "_id string, doc string").write.parquet(f"{workdir}/rsvp_archive.parquet")
    for job, found in ((feed.profile_response_values, lambda r: r["response"] == "yes"), (feed.infer_archive_schema, lambda r: r["docs"] == 1)):
        spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
        assert all(map(found, job(spark, workdir).collect()))
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert online.online_backfill_from_archive(spark, workdir).count() == 1
