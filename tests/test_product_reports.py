"""Product and text reports against a plain-Python pass over the same reviews."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from reviewlens.models import lexicon as L
from reviewlens.plans import products, reviews
from reviewlens.plans.tables import Tables


def _rows(found) -> list[tuple]:
    """Rows in a fixed order, with numbers rounded so that sums in another order agree."""
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in found), key=str)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def told(request, spark, data_dir):
    """The folder, all review rows, and each cleaned review once with its label and score."""
    folder = f"{data_dir}/{request.param}"
    spec = Tables(spark, folder).model()
    rows = spark.read.parquet(f"{folder}/product_reviews.parquet").collect()
    once = {}
    for r in rows:
        if r["review_text"] is not None and r["review_text"].strip(" "):
            label, score = L.py_label_score(L.py_logit(L.py_tokens(r["review_text"]), spec), spec)
            once[r["review_id"]] = (r, {"LABEL_0": "NEGATIVE", "LABEL_1": "POSITIVE"}.get(label, label), score)
    return folder, rows, list(once.values())


def test_product_summary_and_the_worst_products(spark, told):
    folder, _, scored = told
    by_product = defaultdict(list)
    for r, label, score in scored:
        by_product[r["product_id"]].append((label, score, r["rating"]))
    want, ranked = [], []
    for p in spark.read.parquet(f"{folder}/products.parquet").collect():
        own = by_product.get(p["product_id"], [])
        stars = [s for _, _, s in own if s is not None and 1 <= s <= 5]
        n, bad = len(own), sum(label == "NEGATIVE" for label, _, _ in own)
        want.append((p["product_id"], p["title"], p["category"], n, n - bad, bad, fmean(s for _, s, _ in own) if own else None, fmean(stars) if stars else None))
        if n >= 2:
            ranked.append((-bad / n, -n, p["product_id"], p["category"], bad))
    assert _rows(products.product_sentiment_summary(spark, folder).collect()) == _rows(want)
    top = [(k + 1, i, c, -n, bad, -share) for k, (share, n, i, c, bad) in enumerate(sorted(ranked)[:5])]
    assert _rows(products.top_negative_products(spark, folder, k=5, min_reviews=2).collect()) == _rows(top)


def test_daily_counts_of_categories(spark, told):
    folder, _, scored = told
    category = {p["product_id"]: p["category"] for p in spark.read.parquet(f"{folder}/products.parquet").collect()}
    n = Counter((category[r["product_id"]], r["submitted_at"].date(), label) for r, label, _ in scored if r["product_id"] in category and r["submitted_at"])
    want = []
    for c, day in {k[:2] for k in n}:
        good, bad = n[c, day, "POSITIVE"], n[c, day, "NEGATIVE"]
        want.append((c, day, good + bad, good, bad, bad / (good + bad)))
    assert _rows(products.category_sentiment_daily(spark, folder).collect()) == _rows(want)


def test_stars_and_languages_against_labels(spark, told):
    folder, _, scored = told
    n, total = Counter((r["rating"], label) for r, label, _ in scored), Counter(r["rating"] for r, _, _ in scored)
    fits = {1: "NEGATIVE", 2: "NEGATIVE", 4: "POSITIVE", 5: "POSITIVE"}
    want = [(stars, label, k, k / total[stars], fits[stars] == label if stars in fits else None) for (stars, label), k in n.items()]
    assert _rows(products.rating_sentiment_agreement(spark, folder).collect()) == _rows(want)
    by_lang = defaultdict(list)
    for r, label, _ in scored:
        by_lang[r["lang"]].append((label == "POSITIVE", len(L.py_tokens(r["review_text"]))))
    want = [(lang, len(own), sum(p for p, _ in own), sum(p for p, _ in own) / len(own), fmean(k for _, k in own)) for lang, own in by_lang.items()]
    assert _rows(products.language_sentiment_split(spark, folder).collect()) == _rows(want)


def test_most_confident_reviews_and_quartiles(spark, told):
    folder, _, scored = told
    groups, signed = defaultdict(list), defaultdict(list)
    for r, label, score in scored:
        if r["product_id"] is not None:
            groups[r["product_id"], label].append((-round(score, 12), r["review_id"], r["rating"], r["review_text"]))
            signed[r["product_id"]].append(1 - score if label == "NEGATIVE" else score)
    want = [(p, label, k + 1, i, -s, stars, text) for (p, label), own in groups.items() for k, (s, i, stars, text) in enumerate(sorted(own)[:3])]
    assert _rows(products.top_reviews_per_product(spark, folder).collect()) == _rows(want)
    found = products.product_score_quantiles(spark, folder).collect()
    assert {r["product_id"]: r["n_reviews"] for r in found} == {p: len(v) for p, v in signed.items()}
    for r in found:
        own = signed[r["product_id"]]
        for q, share in ((r["q25"], 0.25), (r["q50"], 0.5), (r["q75"], 0.75)):
            # The value's rank is the one asked for, to within one row.
            assert sum(v < q - 1e-9 for v in own) <= share * len(own) + 1 and sum(v <= q + 1e-9 for v in own) >= share * len(own) - 1


def test_text_lengths_by_language(spark, told):
    folder, rows, _ = told
    limit = Tables(spark, folder).model().max_tokens
    by_lang = defaultdict(list)
    for r in rows:
        by_lang[r["lang"]].append(r["review_text"])
    want, sizes = [], {}
    for lang, own in by_lang.items():
        texts = [t for t in own if t is not None]
        n = sizes[lang] = sorted(len(L.py_tokens(t)) for t in texts)
        want.append((lang, len(own), len(own) - len(texts), sum(not t.strip(" ") for t in texts), sum(len(t) > 5000 for t in texts), sum(k > limit for k in n), max(map(len, texts), default=None)))
    assert _rows(reviews.text_length_profile(spark, folder).collect()) == _rows(want)
    for r in reviews.token_length_quantiles(spark, folder).collect():
        own = sizes[r["lang"]]
        assert (r["n_texts"], r["max_tokens"]) == (len(own), own[-1])
        for q, share in ((r["p50"], 0.5), (r["p90"], 0.9), (r["p99"], 0.99)):
            assert sum(v < q for v in own) <= share * len(own) + 1 and sum(v <= q for v in own) >= share * len(own) - 1


def test_words_behind_the_scores(spark, told):
    folder, rows, _ = told
    want = []
    texts = [L.py_tokens(r["review_text"]) for r in rows if r["review_text"] is not None]
    for spec in Tables(spark, folder).lexicon_models():
        hits, held = Counter(), Counter()
        for own in texts:
            kept = Counter(t for t in own[: spec.max_tokens] if t in spec.weights)
            hits.update(kept)
            held.update(kept.keys())
        want += [(spec.model_id, t, w, hits[t], held[t], w * hits[t]) for t, w in spec.weights.items()]
    assert _rows(reviews.lexicon_token_hits(spark, folder).collect()) == _rows(want)


def test_hot_products_on_a_stream_and_with_many_products(spark, scratch_dir):
    # Made-up rows: 60,000 products that occur once, and three that are hot, of which one only just.
    n = 64_000
    hot = {"A": 2_000, "B": 1_360, "C": 640}
    rows = spark.range(n).selectExpr("CASE WHEN id < 2000 THEN 'A' WHEN id < 3360 THEN 'B' WHEN id < 4000 THEN 'C' ELSE 'P' || id END AS product_id")
    rows = rows.repartition(6).unionByName(spark.sql("SELECT string(NULL) AS product_id"))
    rows.write.parquet(f"{scratch_dir}/rows")
    stream = products.hot_products(spark.readStream.schema("product_id string").option("maxFilesPerTrigger", 2).parquet(f"{scratch_dir}/rows"))
    query = stream.writeStream.format("memory").queryName("hot_products").outputMode("complete").option("checkpointLocation", f"{scratch_dir}/state").trigger(availableNow=True).start()
    query.awaitTermination()
    for found in (products.hot_products(rows), spark.table("hot_products")):
        got = {r["product_id"]: r for r in found.collect()}
        assert got.keys() == hot.keys()
        assert all(r["n_total"] == n and 0 <= r["est"] - hot[p] <= 0.001 * n for p, r in got.items())
