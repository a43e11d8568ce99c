"""Gold jobs against a plain-Python scoring of the same reviews."""

from __future__ import annotations

import pytest

from reviewlens.models import lexicon as L
from reviewlens.plans import gold, reviews
from reviewlens.plans.tables import Tables


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def told(request, spark, data_dir):
    """The folder and its cleaned review rows, each with its raw label and score."""
    folder = f"{data_dir}/{request.param}"
    spec = Tables(spark, folder).model()
    rows = spark.read.parquet(f"{folder}/product_reviews.parquet").collect()
    kept = [r for r in rows if r["review_text"] is not None and r["review_text"].strip(" ")]
    return folder, [(r, *L.py_label_score(L.py_logit(L.py_tokens(r["review_text"]), spec), spec)) for r in kept]


def _rows(found, columns) -> list[tuple]:
    return sorted((tuple(round(r[c], 9) if isinstance(r[c], float) else r[c] for c in columns) for r in found), key=str)


def _scored(scored) -> list[dict]:
    return [{**r.asDict(), "sentiment_label": label, "sentiment_score": score} for r, label, score in scored]


COLUMNS = ["review_id", "product_id", "rating", "review_text", "sentiment_label", "sentiment_score"]


def test_gold_rows_and_a_repeated_write(spark, told):
    folder, scored = told
    want = _rows(_scored(scored), COLUMNS)
    for job in (reviews.reviews_to_gold, gold.gold_parquet_sink):
        found = job(spark, folder)
        assert _rows(found.collect(), COLUMNS) == want, job.__name__
        assert found.where("processed_at IS NULL").count() == 0 and found.select("processed_at").distinct().count() == 1


def test_merged_gold_has_each_review_once(spark, told):
    folder, scored = told
    found = gold.gold_merge_by_review(spark, folder).collect()
    newest: dict = {}
    for r, label, _ in scored:
        newest.setdefault(r["review_id"], []).append((r["ingested_at"], label))
    assert sorted(map(str, (r["review_id"] for r in found))) == sorted(map(str, newest))
    for r in found:
        last = max(at for at, _ in newest[r["review_id"]])
        assert r["ingested_at"] == last and (last, r["sentiment_label"]) in newest[r["review_id"]]


def test_incremental_runs_add_up_to_one_run(spark, told):
    folder, scored = told
    found = gold.gold_incremental_by_ingest(spark, folder).collect()
    assert _rows(found, COLUMNS) == _rows([r for r in _scored(scored) if r["ingested_at"] is not None], COLUMNS)
