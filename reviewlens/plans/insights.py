"""What reviews tell about models and products: calibration, sudden changes and complaints.

Reviews are scored where they lie and reduced to counts before anything is compared, so
what is sorted or fitted grows with days, words or weight sums and not with reviews.  A
hot product or category reaches a shuffle as a few partial counts from each task.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.json import with_values
from reviewlens.functions.labels import normalize_label
from reviewlens.functions.text import tokens
from reviewlens.functions.time import utc_day
from reviewlens.models import lexicon as L
from reviewlens.models.onnx import load_encoder, score_with_encoder
from reviewlens.models.spec import ModelError, ModelSpec, list_specs
from reviewlens.operators import quality as Q
from reviewlens.operators import scoring as S
from reviewlens.plans.tables import Tables

#: Scores of days that differ by less are taken as equal.
TIE = 1e-9


def _labelled(reviews: DataFrame, spec: ModelSpec) -> DataFrame:
    """Cleaned reviews with ``positive``, true or false by the model's label."""
    return S.score_table(Q.clean_reviews(reviews), spec).withColumn("positive", normalize_label(F.col("sentiment_label")) == "POSITIVE")


# ---- calibration -------------------------------------------------------------------


def loss(sums: np.ndarray, good: np.ndarray, bad: np.ndarray, slope: float, offset: float) -> float:
    """Mean logistic loss of ``slope * sum + offset``, over counts of good and bad ratings per weight sum."""
    x = slope * sums + offset
    return float((good * np.logaddexp(0, -x) + bad * np.logaddexp(0, x)).sum() / (good.sum() + bad.sum()))


def fit_logistic(sums: np.ndarray, good: np.ndarray, bad: np.ndarray) -> tuple[float, float] | None:
    """Slope and offset of least loss; None unless there is a single such pair with a slope above 0."""
    with_good, with_bad = sums[good > 0], sums[bad > 0]
    # The loss has a least value only if good and bad ratings overlap in more than one sum.
    if not len(with_good) or not len(with_bad) or with_good.min() >= with_bad.max() or with_bad.min() >= with_good.max():
        return None
    centre, spread = sums.mean(), sums.std()
    x, n = np.stack(((sums - centre) / spread, np.ones(len(sums)))), good + bad
    if (x[0] * (good - n * good.sum() / n.sum())).sum() <= 0:
        return None
    at = np.array([0.0, math.log(good.sum() / bad.sum())])
    for _ in range(200):
        p = 1 / (1 + np.exp(-(at @ x)))
        step = np.linalg.solve((x * (n * p * (1 - p))) @ x.T, x @ (good - n * p))
        size, now = 1.0, loss(x[0], good, bad, *at)
        while size > 1e-12 and loss(x[0], good, bad, *(at + size * step)) > now:
            size /= 2
        if size <= 1e-12 or np.abs(step).max() < 1e-13:
            break
        at = at + size * step
    slope = at[0] / spread
    return slope, at[1] - slope * centre


def confidence_calibration(spark: SparkSession, root: str) -> DataFrame:
    """For every lexicon model, the bias and temperature with which its confidence fits star ratings best.

    Ratings of 4 and 5 count as good, 1 and 2 as bad.  Reviews are reduced to counts per
    model and weight sum.  Weights are whole numbers and a model reads a limited number
    of tokens, so these counts stay few however many reviews there are, and the convex
    fit over them is done in place.
    """
    t = Tables(spark, root)
    specs = t.lexicon_models()
    rated = Q.clean_reviews(t.product_reviews).where("rating IN (1, 2, 4, 5)").select("review_id", (F.col("rating") > 3).alias("good"), tokens("review_text").alias("toks"))
    sums = F.array(*(L.weight_sum(L.kept(F.col("toks"), s), s) for s in specs)) if specs else F.array().cast("array<bigint>")
    scored = with_values(rated, sums=sums).select("review_id", "good", "sums").dropDuplicates(["review_id"])
    counts = scored.select("good", F.posexplode("sums").alias("model", "s")).groupBy("model", "s").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()
    rows = []
    for i, spec in enumerate(specs):
        own = counts[counts["model"] == i].sort_values("s")
        s, good, bad = (own[c].to_numpy(float) for c in ("s", "good", "bad"))
        if not len(own):
            rows.append((spec.model_id, 0, None, None, None, None))
            continue
        before = loss(s, good, bad, 1 / spec.temperature, (spec.bias or 0.0) / spec.temperature)
        fitted = fit_logistic(s, good, bad)
        after = (fitted[1] / fitted[0], 1 / fitted[0], min(before, loss(s, good, bad, *fitted))) if fitted else (None, None, None)
        rows.append((spec.model_id, int(good.sum() + bad.sum()), before, *map(lambda v: v and float(v), after)))
    return spark.createDataFrame(rows, "model_id string, n bigint, loss_before double, fitted_bias double, fitted_temperature double, loss_after double")


# ---- evaluation --------------------------------------------------------------------


def ranking_quality(margins: DataFrame) -> DataFrame:
    """model_id and auc: the share of pairs of a good and a bad review in which the good one has the greater margin.

    ``margins`` has model_id, margin and good.  Equal margins count half.  Reviews are
    counted per margin, the counts are sorted in ranges, and each range starts from what
    those before it hold, so no task sees all of them and no pair is ever formed.
    """
    counts = margins.groupBy("model_id", "margin").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    ranged = counts.repartitionByRange("model_id", "margin").withColumn("part", F.spark_partition_id()).checkpoint()
    up_to = Window.partitionBy("model_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("model_id", "part").agg(F.sum("bad").alias("held")).select("model_id", "part", F.coalesce(F.sum("held").over(up_to), F.lit(0)).alias("before"))
    below = F.coalesce(F.sum("bad").over(Window.partitionBy("model_id", "part").orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = ranged.withColumn("below", below).join(parts, ["model_id", "part"]).withColumn("won", F.expr("CAST(good AS DECIMAL(19, 0)) * (2 * (before + below) + bad)"))
    sums = won.groupBy("model_id").agg(F.sum("won").alias("won"), F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    return sums.select("model_id", F.expr("CASE WHEN good > 0 AND bad > 0 THEN double(won) / 2 / good / bad END AS auc"))


def model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Every lexicon and ONNX model against star ratings: 4 and 5 are good, 1 and 2 bad."""
    t = Tables(spark, root)
    rated = Q.clean_reviews(t.spread("product_reviews")).where("rating IN (1, 2, 4, 5)").select("review_id", "review_text", (F.col("rating") > 3).alias("good"))
    scored, ids = [], []
    for spec in t.lexicon_models():
        own = rated.withColumn("margin", L.logit(tokens("review_text"), spec))
        scored.append(own.select("review_id", "good", F.lit(spec.model_id).alias("model_id"), "margin"))
        ids.append(spec.model_id)
    for spec in list_specs(t.model_specs, "onnx"):
        own = score_with_encoder(rated, load_encoder(spec, t.model_files))
        scored.append(own.select("review_id", "good", F.lit(spec.model_id).alias("model_id"), "margin"))
        ids.append(spec.model_id)
    every = spark.createDataFrame([(i,) for i in ids], "model_id string")
    if not scored:
        scored = [rated.limit(0).select("review_id", "good", F.lit("").alias("model_id"), F.lit(0.0).alias("margin"))]
    # The scores are used twice, so they are written once.
    margins = reduce(DataFrame.unionByName, scored).dropDuplicates(["model_id", "review_id"]).checkpoint()
    called = F.col("margin") > 0
    counts = margins.groupBy("model_id").agg(
        F.count("*").alias("n"),
        F.count_if(called & F.col("good")).alias("tp"),
        F.count_if(called & ~F.col("good")).alias("fp"),
        F.count_if(~called & ~F.col("good")).alias("tn"),
        F.count_if(~called & F.col("good")).alias("fn"),
    )
    out = every.join(counts, "model_id", "left").na.fill(0).join(ranking_quality(margins), "model_id", "left")
    ratios = {"accuracy": ("tp + tn", "n"), "precision": ("tp", "tp + fp"), "recall": ("tp", "tp + fn"), "f1": ("2 * tp", "2 * tp + fp + fn")}
    return out.select("model_id", "n", "tp", "fp", "tn", "fn", *(F.expr(f"try_divide(double({a}), {b})").alias(c) for c, (a, b) in ratios.items()), "auc")


# ---- sudden changes ----------------------------------------------------------------


def share_drop(part: str, n: str, other_part: str, other_n: str) -> str:
    """SQL for how clearly the second share of two samples is below the first, in standard errors."""
    p = f"(({part} + {other_part}) / ({n} + {other_n}))"
    return f"({part} / {n} - {other_part} / {other_n}) / sqrt({p} * (1 - {p}) * (1D / {n} + 1D / {other_n}))"


def worst_days(daily: DataFrame) -> DataFrame:
    """For each product the day since which its reviews have become most clearly worse.

    ``daily`` has product_id, day, n and positive.  Products whose reviews never got
    worse, or are all alike, have no row.
    """
    product = Window.partitionBy("product_id")
    before = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    split = daily.withColumns(
        {"n_before": F.sum("n").over(before), "good_before": F.sum("positive").over(before), "n_all": F.sum("n").over(product), "good_all": F.sum("positive").over(product)}
    ).where("n_before > 0 AND good_all > 0 AND good_all < n_all")
    split = split.withColumns({"n_since": F.expr("n_all - n_before"), "good_since": F.expr("good_all - good_before")})
    scored = split.withColumn("z", F.expr(share_drop("good_before", "n_before", "good_since", "n_since"))).where("z > 0")
    best = scored.withColumn("top", F.max("z").over(product)).where(F.col("z") >= F.col("top") - TIE)
    first = best.groupBy("product_id").agg(F.min_by(F.struct("day", "n_before", "n_since", "good_before", "good_since", "z"), "day").alias("r")).select("product_id", "r.*")
    return first.select("product_id", "day", "n_before", "n_since", F.expr("good_before / n_before AS share_before"), F.expr("good_since / n_since AS share_since"), "z")


def product_sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog product, the day since which its reviews have become most clearly worse."""
    t = Tables(spark, root)
    scored = _labelled(t.spread("product_reviews").where("submitted_at IS NOT NULL"), t.model()).select("review_id", "product_id", utc_day("submitted_at").alias("day"), "positive")
    daily = scored.dropDuplicates(["review_id"]).groupBy("product_id", "day").agg(F.count("*").alias("n"), F.count_if("positive").alias("positive"))
    return worst_days(daily.join(t.products.select("product_id"), "product_id", "left_semi"))


# ---- floods of reviews -------------------------------------------------------------


def _fullest_period(days: pa.Table) -> pa.Table:
    """The period of one product that is most flooded; ``days`` are the days on which it has reviews."""
    days = days.sort_by("day")
    n, before, upto = (days.column(c).to_numpy().astype(float) for c in ("n", "before", "upto"))
    held, own = np.concatenate(([0.0], np.cumsum(n))), n.sum()

    def scores(i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score, reviews and expected reviews of the periods from day ``i`` to each day from it on."""
        inside, expected = held[i + 1 :] - held[i], own * (upto[i:] - before[i])
        rest = np.where(inside < own, (own - inside) * np.log(np.maximum(own - inside, 1) / np.maximum(own - expected, 1e-300)), 0)
        return np.where(inside > expected, inside * np.log(inside / expected) + rest, -np.inf), inside, expected

    best = max(scores(i)[0].max() for i in range(len(n)))
    out = {"product_id": [], "first_day": [], "last_day": [], "n_reviews": [], "n_period": [], "expected": [], "score": []}
    for i in range(len(n) if best > -np.inf else 0):
        score, inside, expected = scores(i)
        near = np.flatnonzero(score >= best - TIE)
        if len(near):
            j = int(near[0])
            row = (days.column("product_id")[i].as_py(), days.column("day")[i].as_py(), days.column("day")[i + j].as_py(), int(own), int(inside[j]), expected[j], score[j])
            out = {name: [value] for name, value in zip(out, row)}
            break
    return pa.table(out, schema=pa.schema([("product_id", pa.string()), ("first_day", pa.date32()), ("last_day", pa.date32()), ("n_reviews", pa.int64()), ("n_period", pa.int64()), ("expected", pa.float64()), ("score", pa.float64())]))


def product_review_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog product, the period most flooded with reviews compared with the whole shop.

    Reviews are counted per product and day first, so the periods of a product are
    compared in one task that holds a number for each of its days.
    """
    t = Tables(spark, root)
    reviews = t.product_reviews.where("submitted_at IS NOT NULL").select("review_id", "product_id", utc_day("submitted_at").alias("day")).dropDuplicates(["review_id"])
    daily = reviews.groupBy("product_id", "day").agg(F.count("*").alias("n")).join(t.products.select("product_id"), "product_id", "left_semi")
    shop, up_to = daily.groupBy("day").agg(F.sum("n").alias("all")), Window.orderBy("day")
    total = F.sum("all").over(Window.partitionBy())
    shop = shop.withColumns({"upto": F.sum("all").over(up_to) / total, "before": (F.sum("all").over(up_to) - F.col("all")) / total}).drop("all")
    schema = "product_id string, first_day date, last_day date, n_reviews bigint, n_period bigint, expected double, score double"
    return daily.join(shop, "day").groupBy("product_id").applyInArrow(_fullest_period, schema)


# ---- complaints --------------------------------------------------------------------


def typical_words(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words of each category that negative reviews hold most clearly more often than positive ones.

    ``reviews`` has category, positive and words (distinct).
    """
    sizes = reviews.groupBy("category").agg(F.count_if(~F.col("positive")).alias("negatives"), F.count_if("positive").alias("positives")).where("negatives > 0 AND positives > 0")
    held = (
        reviews.select("category", "positive", F.explode("words").alias("word"))
        .groupBy("category", "word")
        .agg(F.count_if(~F.col("positive")).alias("n_negative"), F.count_if("positive").alias("n_positive"))
    )
    scored = held.join(sizes, "category").where("n_negative + n_positive < negatives + positives")
    scored = scored.withColumn("z", F.expr(share_drop("n_negative", "negatives", "n_positive", "positives"))).where("z > 0")
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("z"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "category", "rank", "word", "n_negative", "n_positive", F.expr("n_negative / negatives AS share_negative"), F.expr("n_positive / positives AS share_positive"), "z"
    )


def complaint_topics(spark: SparkSession, root: str) -> DataFrame:
    """Per product category, the twenty words most typical of negative reviews.

    Words of the default model's lexicon are left out, as they decide the label.
    """
    t = Tables(spark, root)
    spec = t.model()
    words = F.filter(F.array_distinct(tokens("review_text")), lambda w: ~L.in_lexicon(w, spec))
    reviews = _labelled(t.spread("product_reviews"), spec).select("review_id", "product_id", "positive", words.alias("words")).dropDuplicates(["review_id"])
    return typical_words(reviews.join(t.products.select("product_id", "category"), "product_id"))


# ---- encoder scores ----------------------------------------------------------------


def onnx_score_table(spark: SparkSession, root: str) -> DataFrame:
    """Every review scored by the catalog's ONNX models, cut at their token limits."""
    t = Tables(spark, root)
    reviews = t.spread("product_reviews").select("review_id", "review_text")
    scored = [score_with_encoder(reviews, load_encoder(s, t.model_files)).withColumn("model_id", F.lit(s.model_id)) for s in list_specs(t.model_specs, "onnx")]
    if not scored:
        raise ModelError("the catalog has no ONNX model")
    return reduce(DataFrame.unionByName, scored).select("review_id", "model_id", "sentiment_label", "sentiment_score")
