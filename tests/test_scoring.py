"""Lexicon scoring inside the JVM checked against a plain-Python brute force."""

from __future__ import annotations

import math

import numpy as np
from types import MappingProxyType

from pyspark.sql import functions as F

from reviewlens.functions.labels import normalize_label, round_score
from reviewlens.models import lexicon as L
from reviewlens.models.spec import ModelSpec
from reviewlens.operators import scoring as S
from reviewlens.plans.tables import Tables

SPEC = ModelSpec(
    model_id="test-lexicon",
    version="0.0.1",
    kind="lexicon",
    class_labels=("LABEL_0", "LABEL_1"),
    max_length=6,
    batch_size=8,
    bias=0.5,
    temperature=2.0,
    weights=MappingProxyType({"good": 2, "bad": -3, "great": 4, "élan": 1, "10": -1}),
)

# Odd texts: empty, blanks, accents, emoji, digits, upper case, more tokens than the limit.
TEXTS = [
    None,
    "",
    "   ",
    "\t\n 　",
    "Good GOOD good",
    "bad, bad; not good",
    "ÉLAN élan élan 🙂 great",
    "10 10 10 10 10 10 10 10",
    "good good good good bad bad bad bad",
    "great\r\nbad",
]


def _py(text):
    if text is None:
        return None, None
    toks = L.py_tokens(text)
    z = L.py_logit(toks, SPEC)
    return L.py_label_score(z, SPEC)


def test_column_scoring_equals_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "id int, review_text string")
    rows = S.score_table(df, SPEC).orderBy("id").collect()
    for r, text in zip(rows, TEXTS):
        label, score = _py(text)
        assert r.sentiment_label == label
        if score is None:
            assert r.sentiment_score is None
        else:
            assert math.isclose(r.sentiment_score, score, rel_tol=1e-12)


def test_truncation_keeps_first_tokens(spark):
    df = spark.createDataFrame([(1, "good good good good bad bad bad bad")], "id int, review_text string")
    r = S.truncated_scoring(df, SPEC).collect()[0]
    assert r.n_tokens == 8 and r.n_kept == 4
    assert r.z_kept == 0.5 + 8 and r.z_full == 0.5 + 8 - 12
    assert r.sentiment_label == "LABEL_1" and r.full_label == "LABEL_0"


def test_top_class_softmax_and_ties(spark):
    df = spark.createDataFrame(
        [([0.0, 2.0],), ([3.0, 3.0],), ([1000.0, -1000.0],), (None,), ([],)], "logits array<double>"
    )
    labels = F.array(F.lit("NEGATIVE"), F.lit("POSITIVE"))
    rows = df.select(S.top_class(F.col("logits"), labels).alias("t")).collect()
    assert rows[0].t.class_index == 1 and math.isclose(rows[0].t.prob, 1 / (1 + math.exp(-2)))
    assert rows[1].t.class_index == 0 and math.isclose(rows[1].t.prob, 0.5)
    assert rows[2].t.label == "NEGATIVE" and rows[2].t.prob == 1.0
    assert rows[3].t is None and rows[4].t is None


def test_label_normalization_and_rounding(spark):
    df = spark.createDataFrame(
        [("LABEL_0", 0.12344999), ("LABEL_1", 0.53125), ("label_1", 0.99995), ("OTHER", None)],
        "raw string, score double",
    )
    rows = df.select(normalize_label(F.col("raw")).alias("l"), round_score(F.col("score")).alias("s")).collect()
    assert [r.l for r in rows] == ["NEGATIVE", "POSITIVE", "label_1", "OTHER"]
    assert rows[0].s == 0.1234
    assert rows[1].s == 0.5312
    assert rows[2].s == 1.0
    assert rows[3].s is None


def test_default_model_scores_every_review(spark, small):
    t = Tables(spark, small)
    spec = t.model()
    assert spec.is_default
    reviews = t.product_reviews.select("review_id", "review_text")
    got = {(r.review_id, r.review_text): (r.sentiment_label, r.sentiment_score) for r in S.score_table(reviews, spec).collect()}
    for (rid, text), (label, score) in got.items():
        if text is None:
            assert label is None and score is None
            continue
        want_label, want_score = L.py_label_score(L.py_logit(L.py_tokens(text), spec), spec)
        assert label == want_label
        assert math.isclose(score, want_score, rel_tol=1e-12)


def test_conversation_batches_by_brute_force(spark, small):
    import pandas as pd

    from reviewlens.plans import requests

    got = {r.conv_id: r for r in requests.conversation_batch_requests(spark, small).collect()}
    conv = pd.read_parquet(f"{small}/conversations.parquet")
    users = conv[conv.role == "user"]
    assert set(got) == set(users.conv_id)
    for cid, g in users.groupby("conv_id"):
        r = got[cid]
        if len(g) > 100:
            assert (r.status, r.reject_reason) == (422, "too_many")
        elif r.status == 200:
            assert r.n_turns == len(g)
            assert g.text.notna().all()
        else:
            assert r.reject_reason == "blank_member"
            assert r.n_turns is None and r.mean_score is None


def test_models_side_by_side(spark, small):
    from itertools import combinations

    from reviewlens.plans import products, reviews

    tables = Tables(spark, small)
    specs = tables.lexicon_models()
    rows = [r for r in tables.product_reviews.collect() if r.review_text and r.review_text.strip(" ")]
    scored = {s.model_id: [L.py_label_score(L.py_logit(L.py_tokens(r.review_text), s), s) for r in rows] for s in specs}
    readable = {"LABEL_0": "NEGATIVE", "LABEL_1": "POSITIVE"}
    got = sorted((r.model_id, r.review_id, r.raw_label, r.label, round(r.score, 12)) for r in reviews.multi_model_scoring(spark, small).collect())
    assert got == sorted((m, r.review_id, a, readable.get(a, a), round(b, 12)) for m, own in scored.items() for r, (a, b) in zip(rows, own))
    for r in reviews.model_disagreement(spark, small).collect():
        a, b = ([readable.get(x, x) for x, _ in scored[m]] for m in (r.model_a, r.model_b))
        assert (r.n_rows, r.n_disagree) == (len(rows), sum(x != y for x, y in zip(a, b)))
    assert reviews.model_disagreement(spark, small).count() == len(list(combinations(specs, 2)))
    want: dict = {}
    for model, own in scored.items():
        for label, score in {r.review_id: x for r, x in zip(rows, own)}.values():
            key = (model, label, min(9, int((score - 0.5) / 0.05)))
            want[key] = want.get(key, 0) + 1
    assert {(r.model_id, r.sentiment_label, r.bin): r.n for r in products.confidence_histogram(spark, small).collect()} == want


def test_every_text_is_cached_once(spark, small):
    from reviewlens.plans import products, requests

    tables = Tables(spark, small)
    spec = tables.model()
    texts = [r.review_text for r in tables.product_reviews.collect() if r.review_text is not None]
    asked = [r.text for r in requests.score_single_requests(spark, small).where("status = 200").collect()]
    asked += [m.text for r in requests.score_batch_requests(spark, small).where("status = 200").collect() for m in r.results]
    rows = products.text_score_cache(spark, small).collect()
    assert {r.text: (r.n_reviews, r.n_requests) for r in rows} == {t: (texts.count(t), asked.count(t)) for t in {*texts, *asked}}
    assert len(rows) == len({*texts, *asked})
    assert all(math.isclose(r.score, L.py_label_score(L.py_logit(L.py_tokens(r.text), spec), spec)[1]) for r in rows)
