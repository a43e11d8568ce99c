"""The trained lexicon has the least loss, and scores again once it is saved."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel

from reviewlens.plans import training
from reviewlens.plans.tables import Tables


def test_training_reaches_the_least_loss(spark, small, scratch_dir):
    tables = Tables(spark, small)
    rated = training.rated_tokens(tables.product_reviews, tables.model()).collect()
    rows = training.sentiment_model_training(spark, small, f"{scratch_dir}/model").collect()
    place = {r["token"]: i for i, r in enumerate(rows)}
    assert set(place) == {w for r in rated for w in r["tokens"]} and len(place) == len(rows)
    assert all(r["n_reviews"] == sum(r["token"] in x["tokens"] for x in rated) for r in rows[:50])
    x = np.zeros((len(rated), len(rows)))
    for i, r in enumerate(rated):
        np.add.at(x[i], [place[w] for w in r["tokens"]], 1)
    y = np.array([1 if r["label"] else -1 for r in rated])
    weights, bias = np.array([r["weight"] for r in rows]), rows[0]["bias"]
    z = x @ weights + bias
    loss = np.logaddexp(0, -y * z).sum() + (weights**2).sum() / 2
    pull = -y / (1 + np.exp(y * z))
    slope = np.append(x.T @ pull + weights, pull.sum())
    # The penalty makes the loss at least this steep away from its least value.
    assert (slope**2).sum() / 2 <= 1e-6 * loss
    again = PipelineModel.load(f"{scratch_dir}/model").transform(spark.createDataFrame(rated[:20], "review_id long, tokens array<string>, label double"))
    assert [bool(r["prediction"]) for r in again.collect()] == (z[:20] > 0).tolist()


def test_equal_ratings_teach_nothing(spark):
    # Made-up rows.
    assert training.train_lexicon(spark.createDataFrame([(["good"], 1.0), ([], 1.0)], "tokens array<string>, label double")) is None
