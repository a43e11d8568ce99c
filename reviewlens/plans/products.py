"""Analytics over scored reviews: per-product, per-category and per-language sentiment.

The scored rows are the Gold rows with re-deliveries removed.  Review text
is the widest column, so it is dropped right after scoring and only narrow
rows reach the ``review_id`` shuffle that removes the copies.

Reports are grouped aggregations, partially combined in each task before
the shuffle, so the one product holding a tenth of all reviews costs one
partial row per task.  The catalog is joined after the aggregation, to one
row per product: the join never meets the hot key more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.labels import normalize_label
from reviewlens.functions.text import tokens
from reviewlens.functions.time import utc_day
from reviewlens.operators import quality as Q
from reviewlens.operators import scoring as S
from reviewlens.plans.tables import Tables

POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"

# Rank error allowed in the approximate quantiles, as a share of the group.
QUANTILE_ACCURACY = 10_000


def scored_reviews(spark: SparkSession, root: str, columns: list[str], model_id: str | None = None) -> DataFrame:
    """Cleaned reviews scored by a model, one row per ``review_id``, in narrow form.

    Gives ``review_id``, the requested review columns, ``label`` (normalized)
    and ``sentiment_score``.  Copies of a review are equal, so scoring before
    removing them gives the same rows while the shuffle carries no text.
    """
    t = Tables(spark, root)
    scored = S.score_table(Q.clean_reviews(t.spread("product_reviews")), t.model(model_id))
    keep = ["review_id", *[c for c in columns if c != "review_id"]]
    return (
        scored.select(*keep, normalize_label(F.col("sentiment_label")).alias("label"), "sentiment_score")
        .dropDuplicates(["review_id"])
    )


def _share(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def sentiment_by_product(scored: DataFrame) -> DataFrame:
    """Counts, mean confidence and mean rating per ``product_id`` of scored reviews."""
    valid_rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    return scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("label") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("label") == NEGATIVE).alias("n_negative"),
        F.avg("sentiment_score").alias("mean_score"),
        F.avg(valid_rating).alias("mean_rating"),
    )


def product_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog product with its review counts and means; zero counts when unreviewed."""
    t = Tables(spark, root)
    scored = scored_reviews(spark, root, ["product_id", "rating"]).where(F.col("product_id").isNotNull())
    per_product = sentiment_by_product(scored)
    catalog = t.products.select("product_id", "title", "category")
    return catalog.join(per_product, "product_id", "left").select(
        "product_id",
        "title",
        "category",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_reviews", "n_positive", "n_negative")],
        "mean_score",
        "mean_rating",
    )


def top_negative_products(spark: SparkSession, root: str, k: int = 20, min_reviews: int = 20) -> DataFrame:
    """The ``k`` products with the highest negative share among those with enough reviews.

    The ranking runs over one row per qualifying product, which the global
    ``limit`` keeps to ``k`` rows per task before the single final sort.
    """
    summary = product_sentiment_summary(spark, root).where(F.col("n_reviews") >= min_reviews)
    ranked = summary.withColumn("negative_share", F.col("n_negative") / F.col("n_reviews")).orderBy(
        F.col("negative_share").desc(), F.col("n_reviews").desc(), F.col("product_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("negative_share").desc(), F.col("n_reviews").desc(), F.col("product_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "category",
        "n_reviews",
        "n_negative",
        "negative_share",
    )


def category_sentiment_daily(spark: SparkSession, root: str) -> DataFrame:
    """Positive and negative counts per catalog category and UTC day of writing.

    Reviews are first counted per (product_id, day), then joined to the
    catalog and summed per (category, day).
    """
    t = Tables(spark, root)
    scored = scored_reviews(spark, root, ["product_id", "submitted_at"]).where(
        F.col("submitted_at").isNotNull() & F.col("product_id").isNotNull()
    )
    per_product_day = scored.groupBy("product_id", utc_day("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == POSITIVE).alias("pos"),
        F.count_if(F.col("label") == NEGATIVE).alias("neg"),
    )
    catalog = t.products.select("product_id", "category")
    return (
        per_product_day.join(catalog, "product_id")
        .groupBy("category", "day")
        .agg(
            F.sum("n").cast("bigint").alias("n_reviews"),
            F.sum("pos").cast("bigint").alias("n_positive"),
            F.sum("neg").cast("bigint").alias("n_negative"),
        )
        .withColumn("negative_share", _share("n_negative", "n_reviews"))
    )


def rating_sentiment_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Star rating against predicted label: counts, share within the rating, agreement."""
    scored = scored_reviews(spark, root, ["rating"]).withColumnRenamed("label", "sentiment_label")
    counts = scored.groupBy("rating", "sentiment_label").agg(F.count(F.lit(1)).alias("n"))
    per_rating = Window.partitionBy("rating")
    r, lab = F.col("rating"), F.col("sentiment_label")
    agrees = (
        F.when(r.isin(4, 5), lab == POSITIVE)
        .when(r.isin(1, 2), lab == NEGATIVE)
        .otherwise(F.lit(None).cast("boolean"))
    )
    return counts.select(
        "rating",
        "sentiment_label",
        "n",
        (F.col("n") / F.sum("n").over(per_rating)).alias("share_of_rating"),
        agrees.alias("agrees"),
    )


def language_sentiment_split(spark: SparkSession, root: str) -> DataFrame:
    """Per review language: reviews scored, positive share and mean token count."""
    t = Tables(spark, root)
    spec = t.model()
    scored = S.score_table(Q.clean_reviews(t.spread("product_reviews")), spec).select(
        "review_id",
        "lang",
        normalize_label(F.col("sentiment_label")).alias("label"),
        F.size(tokens("review_text")).alias("n_tokens"),
    ).dropDuplicates(["review_id"])
    return (
        scored.groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.count_if(F.col("label") == POSITIVE).alias("n_positive"),
            F.avg("n_tokens").alias("mean_tokens"),
        )
        .select("lang", "n_reviews", "n_positive", _share("n_positive", "n_reviews").alias("positive_share"), "mean_tokens")
    )


def product_score_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of the signed confidence per product.

    The signed score is the confidence for POSITIVE and one minus it for
    NEGATIVE.  Each product keeps a bounded quantile sketch, merged across
    tasks, so the hot product needs no more memory than the others.
    """
    scored = scored_reviews(spark, root, ["product_id"]).where(F.col("product_id").isNotNull())
    s = F.when(F.col("label") == NEGATIVE, F.lit(1.0) - F.col("sentiment_score")).otherwise(F.col("sentiment_score"))
    return (
        scored.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.percentile_approx(s, [0.25, 0.5, 0.75], accuracy).alias("_q"))
        .select("product_id", "n_reviews", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def top_reviews_per_product(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most confident reviews per (product, label), with rating and full text.

    Copies of a review tie on every ordering column, so ``dense_rank`` keeps
    all copies of the top ``k`` distinct reviews and removing them afterwards
    touches only the kept rows.  A rank filter over a window lets Spark keep
    the top ``k`` per group inside each task before the shuffle, so the hot
    product sends ``k`` rows per task, not all of its reviews.
    """
    t = Tables(spark, root)
    scored = S.score_table(Q.clean_reviews(t.spread("product_reviews")), t.model()).where(F.col("product_id").isNotNull())
    scored = scored.withColumn("label", normalize_label(F.col("sentiment_label")))
    w = Window.partitionBy("product_id", "label").orderBy(F.col("sentiment_score").desc(), F.col("review_id").asc())
    top = (
        scored.withColumn("rank", F.dense_rank().over(w))
        .where(F.col("rank") <= k)
        .dropDuplicates(["product_id", "label", "rank"])
    )
    return top.select(
        "product_id", "label", F.col("rank").cast("int").alias("rank"), "review_id", "sentiment_score", "rating", "review_text"
    )


def confidence_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Ten equal confidence bins over [0.5, 1] per lexicon model and raw label.

    Reviews are scored where they lie; what is shuffled to count each once are its
    labels and bins, not its text.
    """
    t = Tables(spark, root)
    specs, width = t.lexicon_models(), 0.5 / bins
    ids = F.array(*(F.lit(s.model_id) for s in specs)) if specs else F.array().cast("array<string>")
    found = F.transform(
        "_sentiments",
        lambda s, i: F.struct(
            F.get(ids, i).alias("model_id"),
            s["label"].alias("sentiment_label"),
            F.least(F.lit(bins - 1), F.floor((s["score"] - 0.5) / width).cast("int")).alias("bin"),
        ),
    )
    scored = S.with_sentiments(Q.clean_reviews(t.spread("product_reviews")).select("review_id", "review_text"), specs)
    once = scored.select("review_id", found.alias("found")).dropDuplicates(["review_id"])
    counts = once.select(F.explode("found").alias("m")).groupBy("m.model_id", "m.sentiment_label", "m.bin").agg(F.count(F.lit(1)).alias("n"))
    per_model_total = Window.partitionBy("model_id")
    return counts.select(
        "model_id",
        "sentiment_label",
        F.col("bin").cast("int").alias("bin"),
        (F.lit(0.5) + F.lit(width) * F.col("bin")).alias("lower"),
        "n",
        (F.col("n") / F.sum("n").over(per_model_total)).alias("share"),
    )


def orphan_product_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review rows whose product id is null or not in the catalog, with a near match.

    The exact check is a left-anti join against the catalog's ids; only the
    orphans then look for a catalog id equal to their trimmed, upper-cased id.
    """
    t = Tables(spark, root)
    catalog = t.products.select("product_id")
    reviews = t.product_reviews.select("review_id", "product_id")
    unknown = reviews.where(F.col("product_id").isNotNull()).join(catalog, "product_id", "left_anti")
    near = catalog.select(F.col("product_id").alias("near_match"))
    unknown = unknown.join(near, F.upper(F.btrim(F.col("product_id"), F.lit(" "))) == F.col("near_match"), "left").select(
        "review_id", "product_id", F.lit("unknown_product").alias("reason"), "near_match"
    )
    nulls = reviews.where(F.col("product_id").isNull()).select(
        "review_id", "product_id", F.lit("null_product").alias("reason"), F.lit(None).cast("string").alias("near_match")
    )
    return nulls.unionByName(unknown)


def late_arrivals(spark: SparkSession, root: str, threshold_s: int = 86_400) -> DataFrame:
    """Per UTC ingest day: reviews, those that landed more than a day after writing, largest lag."""
    reviews = (
        Tables(spark, root)
        .product_reviews.where(F.col("submitted_at").isNotNull())
        .select("review_id", "submitted_at", "ingested_at")
        .dropDuplicates(["review_id"])
    )
    lag = F.unix_seconds("ingested_at") - F.unix_seconds("submitted_at")
    return (
        reviews.withColumn("_lag", lag)
        .groupBy(utc_day("ingested_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_lag") > threshold_s).alias("n_late"),
            F.max("_lag").cast("bigint").alias("max_lag_s"),
        )
    )


def redelivered_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review ids with more than one row, and whether all their rows are equal.

    Rows are compared by a 64-bit hash of every column and of where its nulls
    are; the minimum and maximum hash of a group agree when its rows do.
    """
    reviews = Tables(spark, root).product_reviews
    h = F.xxhash64(*[x for c in reviews.columns for x in (F.col(c).isNull(), F.col(c))])
    return (
        reviews.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(h).alias("_lo"), F.max(h).alias("_hi"))
        .where(F.col("copies") > 1)
        .select("review_id", "copies", (F.col("_lo") == F.col("_hi")).alias("identical"))
    )


#: Products that the heavy-hitter sketch tracks; estimates are at most about 1/5000 of all rows too high.
TRACKED_PRODUCTS = 16_384


def hot_products(reviews: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all non-null product rows, with estimated counts.

    One pass over a table or a stream (in complete mode): each task keeps a sketch
    of bounded size, and the sketches are merged.  An estimate is never below the
    count, so no hot product is missed; where fewer products occur than the sketch
    tracks, estimates are exact.
    """
    found = reviews.where(F.col("product_id").isNotNull()).agg(
        F.expr(f"approx_top_k(product_id, {2 * int(1 / share)}, {TRACKED_PRODUCTS})").alias("top"), F.count("*").alias("n_total")
    )
    return found.select(F.explode("top").alias("p"), "n_total").select(F.col("p.item").alias("product_id"), F.col("p.count").alias("est"), "n_total").where(
        F.col("est") >= F.lit(share) * F.col("n_total")
    )


def hot_products_approx(spark: SparkSession, root: str) -> DataFrame:
    return hot_products(Tables(spark, root).product_reviews)


def text_score_cache(spark: SparkSession, root: str) -> DataFrame:
    """One scored entry per distinct text of reviews and accepted requests.

    Occurrences are counted per text with map-side combining, then each
    distinct text is scored once by the default model.
    """
    from reviewlens.operators import requests as R

    t = Tables(spark, root)
    spec = t.model()
    reviews = t.product_reviews.where(F.col("review_text").isNotNull()).select(
        F.col("review_text").alias("text"), F.lit(1).alias("r"), F.lit(0).alias("q")
    )
    accepted = R.with_reject_reason(R.decode_bodies(t.api_requests)).where(F.col("reject_reason").isNull())
    request_texts = accepted.select(
        F.explode(
            F.when(F.col("route") == R.SINGLE_ROUTE, F.array(F.col("text"))).otherwise(F.col("texts"))
        ).alias("text"),
        F.lit(0).alias("r"),
        F.lit(1).alias("q"),
    )
    counts = reviews.unionByName(request_texts).groupBy("text").agg(
        F.sum("r").cast("bigint").alias("n_reviews"), F.sum("q").cast("bigint").alias("n_requests")
    )
    scored = S.score_table(counts, spec, "text", "_raw_label", "score")
    return scored.select(
        "text",
        normalize_label(F.col("_raw_label")).alias("label"),
        "score",
        "n_reviews",
        "n_requests",
        F.lit(spec.model_id).alias("model_id"),
    )


def duplicate_upload_files(spark: SparkSession, root: str) -> DataFrame:
    """Upload files whose body equals another file's, with the group's original.

    Bodies are grouped by their SHA-256 digest and length, so whole files are
    never shuffled.  The group is reduced by an aggregation (earliest
    ``(landed_at, file_id)`` and a count), then joined back to its files.
    """
    files = Tables(spark, root).review_files.select(
        "file_id", "path", "landed_at", F.sha2(F.col("body"), 256).alias("_digest"), F.octet_length("body").alias("_len")
    )
    groups = (
        files.groupBy("_digest", "_len")
        .agg(F.min(F.struct("landed_at", "file_id")).alias("_first"), F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )
    return files.join(groups, ["_digest", "_len"]).select(
        "file_id",
        "path",
        F.col("_first.file_id").alias("original_id"),
        (F.col("file_id") == F.col("_first.file_id")).alias("is_original"),
        "n_copies",
    )


# Reference SQL of the reports above that need no scoring, over the tables
# registered as views under their own names; tests compare each job with it.

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT DISTINCT review_id, submitted_at, ingested_at FROM product_reviews
  WHERE submitted_at IS NOT NULL)
SELECT CAST(to_timestamp(floor(epoch(ingested_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(ingested_at) - epoch(submitted_at) > 86400) AS n_late,
       CAST(max(floor(epoch(ingested_at)) - floor(epoch(submitted_at))) AS BIGINT) AS max_lag_s
FROM r GROUP BY 1
"""

REDELIVERED_REVIEWS_SQL = """
SELECT review_id, count(*) AS copies,
       count(DISTINCT (product_id, rating, review_text, lang, submitted_at, ingested_at, source_file)) = 1 AS identical
FROM product_reviews GROUP BY review_id HAVING count(*) > 1
"""

ORPHAN_PRODUCT_REVIEWS_SQL = """
SELECT r.review_id, r.product_id,
       CASE WHEN r.product_id IS NULL THEN 'null_product' ELSE 'unknown_product' END AS reason,
       n.product_id AS near_match
FROM product_reviews r
LEFT JOIN products n ON r.product_id IS NOT NULL AND n.product_id = upper(trim(r.product_id, ' '))
WHERE r.product_id IS NULL OR r.product_id NOT IN (SELECT product_id FROM products)
"""

HOT_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS est FROM product_reviews
           WHERE product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT sum(est) AS n_total FROM c)
SELECT product_id, est, CAST(n_total AS BIGINT) AS n_total FROM c, t WHERE est >= 0.01 * n_total
"""

DUPLICATE_UPLOAD_FILES_SQL = """
WITH g AS (
  SELECT body, arg_min(file_id, (landed_at, file_id)) AS original_id, count(*) AS n_copies
  FROM review_files GROUP BY body HAVING count(*) > 1)
SELECT f.file_id, f.path, g.original_id, f.file_id = g.original_id AS is_original, g.n_copies
FROM review_files f JOIN g USING (body)
"""
