"""Request reports against a plain-Python reading of every request body."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from reviewlens.models import lexicon as L
from reviewlens.plans import requests
from reviewlens.plans.tables import Tables

def _strip_blank(text: str) -> bool:
    return not text.strip("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0                　")


def _outcome(route: str, body: str | None) -> tuple[str | None, list[str]]:
    """Reject reason and texts of a request."""
    if body is None:
        return "no_body", []
    try:
        found = json.loads(body)
    except ValueError:
        return "bad_json", []
    if not isinstance(found, dict):
        return "bad_json", []
    if route == "/predict":
        text = found.get("text")
        if "text" not in found:
            return "missing_field", []
        if not isinstance(text, str):
            return "wrong_type", []
        return ("too_short" if not text else "too_long" if len(text) > 5000 else None), [text]
    texts = found.get("texts")
    if "texts" not in found:
        return "missing_field", []
    if not isinstance(texts, list) or not all(isinstance(t, str) for t in texts):
        return "wrong_type", []
    return ("empty_list" if not texts else "too_many" if len(texts) > 100 else "blank_member" if any(map(_strip_blank, texts)) else None), texts


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def told(request, spark, data_dir):
    """The folder and, for every delivery, its row, reject reason and texts."""
    folder = f"{data_dir}/{request.param}"
    return folder, [(r, *_outcome(r["route"], r["body"])) for r in spark.read.parquet(f"{folder}/api_requests.parquet").collect()]


def _rows(df) -> list:
    return sorted(map(tuple, df.collect()), key=str)


def test_failures_stay_with_their_request(spark, told):
    folder, rows = told
    spec = Tables(spark, folder).model()
    want = []
    for row, reason, texts in rows:
        sizes = [len(L.py_tokens(t)) for t in texts]
        error = next((f"text has {n} tokens, limit is {spec.max_tokens}" for n in sizes if n > spec.max_tokens), None)
        if reason:
            want.append((row["request_id"], row["route"], 422, reason, None, None))
        elif error:
            want.append((row["request_id"], row["route"], 500, None, error, None))
        else:
            want.append((row["request_id"], row["route"], 200, None, None, [L.py_label_score(L.py_logit(L.py_tokens(t), spec), spec)[0] for t in texts]))
    assert _rows(requests.failed_request_isolation(spark, folder)) == sorted(want, key=str)


def test_outcomes_and_counts(spark, told):
    folder, rows = told
    outcomes = [(r["request_id"], r["route"], r["client_id"], 422 if reason else 200, reason, 0 if reason else len(texts)) for r, reason, texts in rows]
    assert _rows(requests.request_outcomes(spark, folder).drop("received_at", "error")) == sorted(outcomes, key=str)
    n, texts = Counter(), Counter()
    for _, route, _, status, reason, size in outcomes:
        n[route, status, reason] += 1
        texts[route, status, reason] += size
    assert _rows(requests.request_status_counts(spark, folder)) == sorted(((*k, n[k], texts[k]) for k in n), key=str)
    totals = [(i, size, 0.0) for i, route, _, status, _, size in outcomes if status == 200 and route == "/predict/batch"]
    assert _rows(requests.batch_totals(spark, folder)) == sorted(totals, key=str)


def test_usage_counts_each_request_once(spark, told):
    folder, rows = told
    want: dict = {}
    for row, reason, texts in {r[0]["request_id"]: r for r in rows}.values():
        own = want.setdefault((row["client_id"], row["received_at"].date()), [0, 0, 0, 0])
        for i, n in enumerate((1, not reason, bool(reason), 0 if reason else len(texts))):
            own[i] += n
    assert _rows(requests.client_usage_daily(spark, folder)) == sorted(((*k, *v) for k, v in want.items()), key=str)


def test_batch_checks(spark, told):
    folder, rows = told
    size, items = [], []
    for row, _, _ in rows:
        if row["route"] != "/predict/batch":
            continue
        try:
            texts = json.loads(row["body"] or "")["texts"]
        except (ValueError, KeyError, TypeError):
            texts = None
        texts = texts if isinstance(texts, list) else None
        reason = "null_list" if texts is None else "empty_list" if not texts else "too_many" if len(texts) > 100 else None
        size.append((row["request_id"], None if texts is None else len(texts), reason is None, reason))
        if texts is not None:
            odd, blank = sum(not isinstance(t, str) for t in texts), sum(isinstance(t, str) and _strip_blank(t) for t in texts)
            reason = "bad_member" if odd else "blank_member" if blank else None
            items.append((row["request_id"], odd + blank, reason is None, reason))
    assert _rows(requests.validate_batch_size(spark, folder)) == sorted(size, key=str)
    assert _rows(requests.validate_batch_items(spark, folder)) == sorted(items, key=str)


def test_filters_do_not_multiply_the_decoding(spark, small):
    for job in (requests.batch_results_flat, requests.validation_error_bodies, requests.model_usage_by_version, requests.batch_totals, requests.validate_batch_size):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.count("parseJson") <= 4, job.__name__
