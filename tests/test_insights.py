"""Calibration, shifts and complaints against brute force over small tables."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from reviewlens.models import lexicon as L
from reviewlens.models import onnx
from reviewlens.models.onnx import load_encoder, logits, score_with_encoder
from reviewlens.models.spec import list_specs
from reviewlens.plans import insights, languages
from reviewlens.plans.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def told(request, spark, data_dir):
    """The folder, its tables, and the cleaned reviews, each once."""
    folder = f"{data_dir}/{request.param}"
    tables = Tables(spark, folder)
    reviews = {r["review_id"]: r for r in tables.product_reviews.collect() if r["review_text"] and r["review_text"].strip(" ")}
    return folder, tables, list(reviews.values())


def _positive(text: str, spec) -> bool:
    return L.py_logit(L.py_tokens(text), spec) > 0


def test_calibration_has_the_least_loss(spark, told):
    folder, tables, reviews = told
    rated = [r for r in reviews if r["rating"] in (1, 2, 4, 5)]
    y = np.array([r["rating"] > 3 for r in rated])
    got = {r["model_id"]: r for r in insights.confidence_calibration(spark, folder).collect()}
    assert set(got) == {s.model_id for s in tables.lexicon_models()}
    for spec in tables.lexicon_models():
        row = got[spec.model_id]
        s = np.array([L.py_logit(L.py_tokens(r["review_text"]), spec) - (spec.bias or 0) for r in rated])

        def loss(bias: float, temperature: float, s=s) -> float:
            x = (s + bias) / temperature
            return np.logaddexp(0, np.where(y, -x, x)).mean()

        assert row["n"] == len(rated) and math.isclose(row["loss_before"], loss(spec.bias or 0, spec.temperature))
        if row["fitted_bias"] is None:
            continue
        assert math.isclose(row["loss_after"], loss(row["fitted_bias"], row["fitted_temperature"]))
        grid = [loss(row["fitted_bias"] + b, row["fitted_temperature"] * t) for b in np.linspace(-2, 2, 21) for t in np.geomspace(0.3, 3, 21)]
        assert row["loss_after"] <= min(*grid, row["loss_before"]) + 1e-12


def test_calibration_without_a_single_optimum():
    def fit(*rows):
        return insights.fit_logistic(*np.array(rows, float).T)

    assert fit((0, 0, 3), (1, 2, 0)) is None  # told apart without error
    assert fit((0, 0, 3), (1, 2, 2), (2, 1, 0)) is None  # they meet in one sum only
    assert fit((1, 2, 2)) is None
    assert fit((0, 3, 1), (1, 1, 3)) is None  # greater sums are worse
    assert fit((0, 1, 0), (1, 1, 0)) is None
    slope, offset = fit((0, 1, 3), (1, 3, 1))
    assert math.isclose(slope, 2 * math.log(3)) and math.isclose(offset, -math.log(3))


def test_shifts_match_brute_force(spark, told):
    folder, tables, reviews = told
    spec, known = tables.model(), {r["product_id"] for r in tables.products.collect()}
    days: dict = {}
    for r in reviews:
        if r["submitted_at"] and r["product_id"] in known:
            days.setdefault(r["product_id"], []).append((r["submitted_at"].date(), _positive(r["review_text"], spec)))
    want = {}
    for product, own in days.items():
        p, found = sum(g for _, g in own) / len(own), []
        for day in sorted({d for d, _ in own})[1:]:
            before, since = [g for d, g in own if d < day], [g for d, g in own if d >= day]
            if 0 < p < 1:
                z = (sum(before) / len(before) - sum(since) / len(since)) / math.sqrt(p * (1 - p) * (1 / len(before) + 1 / len(since)))
                found.append((z, day, len(before), len(since)))
        top = max((f[0] for f in found), default=0)
        if top > 1e-12:
            want[product] = next(f for f in found if f[0] >= top - 1e-9)
    got = {r["product_id"]: (r["z"], r["day"], r["n_before"], r["n_since"]) for r in insights.product_sentiment_shift(spark, folder).collect() if r["z"] > 1e-12}
    assert {k: v[1:] for k, v in got.items()} == {k: v[1:] for k, v in want.items()}
    assert all(math.isclose(got[k][0], want[k][0]) for k in want)


def test_complaints_match_brute_force(spark, told):
    folder, tables, reviews = told
    spec, category = tables.model(), {r["product_id"]: r["category"] for r in tables.products.collect()}
    sizes, held = Counter(), Counter()
    for r in reviews:
        if r["product_id"] in category:
            kind, good = category[r["product_id"]], _positive(r["review_text"], spec)
            sizes[kind, good] += 1
            held.update((kind, w, good) for w in set(L.py_tokens(r["review_text"])) - set(spec.weights))
    want: dict = {}
    for kind, word in {k[:2] for k in held}:
        n, m, a, b = sizes[kind, False], sizes[kind, True], held[kind, word, False], held[kind, word, True]
        if n and m and a + b < n + m:
            p = (a + b) / (n + m)
            z = (a / n - b / m) / math.sqrt(p * (1 - p) * (1 / n + 1 / m))
            if z > 1e-12:
                want.setdefault(kind, []).append((-round(z, 9), word, a, b))
    got: dict = {}
    for r in insights.complaint_topics(spark, folder).orderBy("category", "rank").collect():
        got.setdefault(r["category"], []).append((-round(r["z"], 9), r["word"], r["n_negative"], r["n_positive"]))
    assert got == {k: sorted(v)[:20] for k, v in want.items()}


def test_evaluation_counts_every_pair(spark, told):
    folder, tables, reviews = told
    got = {r["model_id"]: r for r in insights.model_evaluation(spark, folder).collect()}
    rated = [r for r in reviews if r["rating"] in (1, 2, 4, 5)]
    good = np.array([r["rating"] > 3 for r in rated])
    margins = {s.model_id: np.array([L.py_logit(L.py_tokens(r["review_text"]), s) for r in rated]) for s in tables.lexicon_models()}
    for spec in list_specs(tables.model_specs, "onnx"):
        x = logits([r["review_text"] for r in rated], load_encoder(spec, tables.model_files))
        margins[spec.model_id] = x[:, 1] - x[:, 0]
    assert set(got) == set(margins) and len(margins) > len(tables.lexicon_models())
    for model, z in margins.items():
        row, called = got[model], z > 0
        assert (row["tp"], row["fp"], row["tn"], row["fn"]) == tuple(int(x.sum()) for x in (called & good, called & ~good, ~called & ~good, ~called & good))
        assert row["n"] == len(rated) and math.isclose(row["accuracy"], (called == good).mean())
        pairs = z[good][:, None] - z[~good]
        assert math.isclose(row["auc"], ((pairs > 0) + 0.5 * (pairs == 0)).mean(), rel_tol=1e-6)


def test_encoder_scores_do_not_depend_on_neighbours(spark, small):
    tables = Tables(spark, small)
    model = load_encoder(list_specs(tables.model_specs, "onnx")[0], tables.model_files)
    texts = ["good", None, "", "a much longer text " * 300, "good", "bad 日本"]
    rows = score_with_encoder(spark.createDataFrame([(t, "mine") for t in texts], "review_text string, margin string").coalesce(1), model).collect()
    assert [r["review_text"] for r in rows] == texts and rows[1]["sentiment_label"] is rows[1]["sentiment_score"] is None
    for row in rows:
        if row["review_text"] is not None:
            x = logits([row["review_text"]], model)[0]
            assert math.isclose(row["margin"], x[1] - x[0], abs_tol=1e-6)
            assert row["sentiment_label"] == model.spec.class_labels[int(x[1] > x[0])] and row["sentiment_score"] >= 0.5


def test_floods_match_brute_force(spark, told):
    folder, tables, _ = told
    known = {r["product_id"] for r in tables.products.collect()}
    rows = {r["review_id"]: r for r in tables.product_reviews.collect() if r["submitted_at"] and r["product_id"] in known}
    shop, own = Counter(), {}
    for r in rows.values():
        shop[r["submitted_at"].date()] += 1
        own.setdefault(r["product_id"], Counter())[r["submitted_at"].date()] += 1
    got = {r["product_id"]: r for r in insights.product_review_bursts(spark, folder).collect()}
    for product, days in own.items():
        size, found, order = sum(days.values()), [], sorted(days)
        if len(order) > 40:
            continue
        for i, first in enumerate(order):
            for last in order[i:]:
                n = sum(k for d, k in days.items() if first <= d <= last)
                expected = size * sum(k for d, k in shop.items() if first <= d <= last) / len(rows)
                if n > expected + 1e-9:
                    found.append((n * math.log(n / expected) + ((size - n) * math.log((size - n) / (size - expected)) if n < size else 0), first, last, n))
        if found:
            top = max(f[0] for f in found)
            score, *period = next(f for f in found if f[0] >= top - 1e-9)
            row = got[product]
            assert [row["first_day"], row["last_day"], row["n_period"]] == period and math.isclose(row["score"], score, abs_tol=1e-8)


def test_languages_match_brute_force(spark, small):
    rows = {r["review_id"]: r for r in Tables(spark, small).product_reviews.collect() if r["review_text"] is not None}
    runs = {i: Counter(f" {w} "[k : k + 3] for w in L.py_tokens(r["review_text"]) if not any(unicodedata.category(c)[0] == "N" for c in w) for k in range(len(w))) for i, r in rows.items()}
    held, texts = {}, Counter()
    for i, r in rows.items():
        if r["lang"] is not None:
            texts[r["lang"]] += 1
            held.setdefault(r["lang"], Counter()).update(runs[i])
    distinct = len(set().union(*held.values()))
    got = {r["review_id"]: r for r in languages.review_language_detection(spark, small).collect()}
    assert set(got) == set(rows)
    for i, own in runs.items():
        if not own:
            assert got[i]["detected_lang"] is got[i]["confidence"] is None
            continue
        scores = {c: math.log(texts[c] / sum(texts.values())) + sum(k * math.log((n[g] + 1) / (n.total() + distinct)) for g, k in own.items()) for c, n in held.items()}
        top = max(scores.values())
        assert scores[got[i]["detected_lang"]] >= top - 1e-6 and got[i]["lang"] == rows[i]["lang"]
        assert math.isclose(got[i]["confidence"], 1 / sum(math.exp(s - top) for s in scores.values()), rel_tol=1e-6)


def test_letter_runs_are_looked_up_where_the_texts_are(spark, capsys):
    # Texts made up for the test, one with letters outside of the basic plane.
    texts = ["The cat, the CAT 4u", "le chat 𐐨𐐩 𐐨 a", "7 !", None]
    rows = spark.createDataFrame([(i, "en" if i % 2 else "fr", t) for i, t in enumerate(texts)], "review_id long, lang string, review_text string")
    got = {r["review_id"]: r["runs"] for r in rows.select("review_id", languages.letter_runs("review_text").alias("runs")).collect()}
    assert got == {0: [" th", "the", "he ", " ca", "cat", "at "] * 2, 1: [" le", "le ", " ch", "cha", "hat", "at ", " 𐐨𐐩", "𐐨𐐩 ", " 𐐨 ", " a "], 2: [], 3: None}
    languages.detect_languages(rows).explain()
    # A shuffle by runs would bring all texts' uses of a common one into one task.
    plan = capsys.readouterr().out
    assert "run" in plan and "hashpartitioning(run" not in plan and "hashpartitioning(review_id" in plan


def test_long_texts_run_in_small_groups(monkeypatch):
    runs = []

    def run(_, given):
        runs.append(given["input_ids"].shape)
        return [given["input_ids"][:, :2]]

    encode = SimpleNamespace(encode=lambda text: SimpleNamespace(ids=[int(text[0])] * len(text)))
    monkeypatch.setattr(onnx, "_loaded", lambda model: (SimpleNamespace(run=run), encode))
    spec = SimpleNamespace(class_labels=["a", "b"], batch_size=64)
    texts = [str(i % 10) * (512 if i % 2 else 16) for i in range(200)]
    assert logits(texts, SimpleNamespace(spec=spec)).tolist() == [[i % 10] * 2 for i in range(200)]
    assert max(n * length**2 for n, length in runs) <= onnx.TOKEN_PAIRS and max(runs) == (64, 16)
