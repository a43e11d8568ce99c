"""Request decoding, validation and answers on made-up request bodies."""

from __future__ import annotations

import json

from reviewlens.operators import requests as R
from reviewlens.plans.tables import Tables

# Made-up request bodies covering each rejection and a few valid shapes.
BODIES = [
    (1, "/predict", None, None),
    (2, "/predict", '{"text": "Great', "bad_json"),
    (3, "/predict", "{}", "missing_field"),
    (4, "/predict", '{"text": 12}', "wrong_type"),
    (5, "/predict", '{"text": null}', "wrong_type"),
    (6, "/predict", '{"text": ""}', "too_short"),
    (7, "/predict", json.dumps({"text": "x" * 5001}), "too_long"),
    (8, "/predict", '{"text": "good \\u00e9l\\u00e0n", "extra": 1}', None),
    (9, "/predict/batch", '{"texts": "good"}', "wrong_type"),
    (10, "/predict/batch", '{"texts": ["a", null]}', "wrong_type"),
    (11, "/predict/batch", '{"texts": []}', "empty_list"),
    (12, "/predict/batch", json.dumps({"texts": ["a"] * 101}), "too_many"),
    (13, "/predict/batch", '{"texts": ["a", "  \\t"]}', "blank_member"),
    (14, "/predict/batch", '{"texts": ["good", "bad", "good"]}', None),
    (15, "/predict/batch", '{"text": "good"}', "missing_field"),
]


def _answered(spark, small):
    df = spark.createDataFrame([(i, r, b) for i, r, b, _ in BODIES], "request_id long, route string, body string")
    df = df.withColumns({"client_id": df.route, "received_at": df.request_id.cast("timestamp")})
    return R.answer_requests(df, Tables(spark, small).model())


def test_reject_reasons(spark, small):
    got = {r.request_id: (r.status, r.reject_reason) for r in _answered(spark, small).collect()}
    for rid, _, body, reason in BODIES:
        want = reason if body is not None else "no_body"
        assert got[rid][1] == want, (rid, got[rid])
        assert got[rid][0] == (200 if want is None else 422)


def test_batch_results_in_order(spark, small):
    batch = R.batch_responses(_answered(spark, small)).where("request_id = 14").collect()[0]
    assert batch["count"] == 3
    assert [m.text for m in batch.results] == ["good", "bad", "good"]
    assert batch.results[0] == batch.results[2]
    flat = R.flatten_results(R.batch_responses(_answered(spark, small))).orderBy("pos").collect()
    assert [(f.pos, f.text) for f in flat] == [(1, "good"), (2, "bad"), (3, "good")]


def test_escapes_decode_and_json_numbers_stay_numbers(spark, small):
    dec = {r.request_id: r for r in R.decode_bodies(_answered(spark, small)).collect()}
    assert dec[8].text == "good élàn"
    assert dec[4].text is None and dec[4].text_type == "number"
    assert dec[3].text_type == "missing"
