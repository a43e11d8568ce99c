"""Jobs over the typed review table: cleaning, scoring, Gold layout and text profiles.

Each job takes a session and the folder that holds the tables, reads what it
needs and returns a lazy DataFrame.  Nothing is collected except the model
catalog, which is a handful of rows.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import normalize_label, round_score
from reviewlens.functions.text import MAX_REQUEST_CHARS, has_non_space, n_chars, tokens
from reviewlens.models import lexicon as L
from reviewlens.operators import quality as Q
from reviewlens.operators import scoring as S
from reviewlens.operators.gold import gold_projection, model_provenance as add_provenance, stamp_processed_at
from reviewlens.plans.tables import Tables

log = logging.getLogger(__name__)

REVIEW_COLUMNS = ["review_id", "product_id", "rating", "review_text", "lang", "submitted_at", "ingested_at", "source_file"]


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).product_reviews


def drop_null_text(spark: SparkSession, root: str) -> DataFrame:
    """Review rows with non-null text, all columns unchanged."""
    return Q.drop_null_text(_reviews(spark, root)).select(*REVIEW_COLUMNS)


def drop_blank_text(spark: SparkSession, root: str) -> DataFrame:
    """Review rows whose text holds a code point other than U+0020."""
    return Q.drop_blank_text(_reviews(spark, root)).select(*REVIEW_COLUMNS)


def validate_text_length(spark: SparkSession, root: str) -> DataFrame:
    """Each review text judged by the single-request rule of 1 to 5,000 code points."""
    return Q.validate_text_length(_reviews(spark, root)).select("review_id", "n_chars", "accepted", "reject_reason")


def empty_text_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The table, single-request and batch-member notions of empty text per review."""
    return Q.empty_text_matrix(_reviews(spark, root)).select(
        "review_id", "table_kept", "single_accepted", "member_accepted"
    )


def score_table(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Raw label and unrounded confidence for every review row."""
    t = Tables(spark, root)
    return S.score_table(t.spread("product_reviews"), t.model(model_id)).select(
        "review_id", "sentiment_label", "sentiment_score"
    )


def truncated_scoring(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Scores with and without the model's token limit, per review."""
    t = Tables(spark, root)
    spec = t.model(model_id)
    return S.truncated_scoring(Q.drop_null_text(t.spread("product_reviews")), spec).select(
        "review_id", "model_id", "n_chars", "n_tokens", "n_kept", "z_kept", "z_full",
        "sentiment_label", "sentiment_score", "full_label", "full_score",
    )


def top_class(spark: SparkSession, root: str) -> DataFrame:
    """Winning class, label and softmax probability of each lexicon model's logits per review."""
    t = Tables(spark, root)
    reviews = Q.drop_null_text(t.product_reviews).select("review_id", "review_text")
    per_model = []
    for spec in t.lexicon_models():
        logits = L.lexicon_logits(tokens("review_text"), spec)
        labels = F.array(*[F.lit(x) for x in spec.class_labels])
        per_model.append(
            F.struct(F.lit(spec.model_id).alias("model_id"), logits.alias("logits"), labels.alias("class_labels"))
        )
    rows = reviews.withColumn("_m", F.explode(F.array(*per_model))).select(
        "review_id", F.col("_m.model_id").alias("model_id"), F.col("_m.logits").alias("logits"),
        F.col("_m.class_labels").alias("_labels"),
    )
    top = S.top_class(F.col("logits"), F.col("_labels"))
    return rows.withColumn("_top", top).select(
        "review_id", "model_id", "logits",
        F.col("_top.class_index").alias("class_index"),
        F.col("_top.label").alias("label"),
        F.col("_top.prob").alias("prob"),
    )


def normalize_labels(spark: SparkSession, root: str, model_id: str = "lexicon-sentiment-v2") -> DataFrame:
    """Raw class names of a model and their readable labels, per review."""
    t = Tables(spark, root)
    scored = S.score_table(t.spread("product_reviews"), t.model(model_id), label_col="raw_label", score_col="_score")
    return scored.select("review_id", "raw_label", normalize_label(F.col("raw_label")).alias("label"))


def round_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded confidence and its four-decimal form, per review."""
    t = Tables(spark, root)
    scored = S.score_table(t.spread("product_reviews"), t.model(), score_col="score")
    return scored.select("review_id", "score", round_score(F.col("score")).alias("score_4"))


def model_provenance(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Scores with the id, version, batch size and token limit of the model that ran."""
    t = Tables(spark, root)
    spec = t.model(model_id)
    return add_provenance(S.score_table(t.spread("product_reviews"), spec), spec).select(
        "review_id", "sentiment_label", "sentiment_score", "model_id", "version", "batch_size", "max_length"
    )


def stamp_processed_at_job(spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """One processing timestamp on every review row of the run."""
    return stamp_processed_at(_reviews(spark, root), run_ts).select("review_id", "processed_at")


def gold_projection_job(spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None) -> DataFrame:
    """Every review row scored, stamped and arranged in the Gold column order."""
    t = Tables(spark, root)
    scored = S.score_table(t.spread("product_reviews"), t.model())
    return gold_projection(stamp_processed_at(scored, run_ts))


def to_gold(df: DataFrame, spec, run_ts=None, text_col: str = "review_text") -> DataFrame:
    """Clean, score, stamp and project a DataFrame of reviews into the Gold layout."""
    return gold_projection(stamp_processed_at(S.score_table(Q.clean_reviews(df, text_col), spec, text_col), run_ts))


def reviews_to_gold(
    spark: SparkSession, root: str, run_ts: dt.datetime | str | None = None, model_id: str | None = None
) -> DataFrame:
    """The batch job over the typed review table, in the Gold layout."""
    t = Tables(spark, root)
    return to_gold(t.product_reviews, t.model(model_id), run_ts)


def sentiment_struct_udf(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Every review's sentiment from the vectorised UDF, as a label and 32-bit score struct."""
    from reviewlens.functions.udf import sentiment

    t = Tables(spark, root)
    return t.spread("product_reviews").select("review_id", sentiment("review_text", t.model(model_id)).alias("sentiment"))


def multi_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned review scored by every lexicon model side by side."""
    t = Tables(spark, root)
    return S.multi_model_scoring(Q.clean_reviews(t.spread("product_reviews")), t.lexicon_models()).select(
        "review_id", "model_id", "version", "raw_label", "label", "score"
    )


def model_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of lexicon models, how many cleaned reviews get different normalized labels.

    Every model's label is computed in one projection per row, and the pairs
    are exploded from that row, so no self-join over reviews is needed; only
    the per-pair counters are shuffled.
    """
    t = Tables(spark, root)
    specs = t.lexicon_models()
    reviews = Q.clean_reviews(t.spread("product_reviews")).select("review_text")
    ids = [s.model_id for s in specs]
    wide = S.with_sentiments(reviews, specs).select(*(normalize_label(F.col("_sentiments")[i]["label"]).alias(f"l{i}") for i in range(len(ids))))
    pairs = []
    for i in range(len(ids)):
        for j in range(i + 1, len(ids)):
            a, b = F.col(f"l{i}"), F.col(f"l{j}")
            pairs.append(
                F.struct(
                    F.lit(ids[i]).alias("model_a"),
                    F.lit(ids[j]).alias("model_b"),
                    (~a.eqNullSafe(b)).alias("disagree"),
                    (a == "POSITIVE").alias("a_pos"),
                    (b == "POSITIVE").alias("b_pos"),
                )
            )
    if not pairs:
        return spark.createDataFrame(
            [], "model_a string, model_b string, n_rows bigint, n_disagree bigint, share double, n_a_pos bigint, n_b_pos bigint"
        )
    exploded = wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    counts = exploded.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("disagree").alias("n_disagree"),
        F.count_if("a_pos").alias("n_a_pos"),
        F.count_if("b_pos").alias("n_b_pos"),
    )
    # Pairs with no scored rows still get a row, with zero counts and a null share.
    all_pairs = spark.createDataFrame(
        [(ids[i], ids[j]) for i in range(len(ids)) for j in range(i + 1, len(ids))], "model_a string, model_b string"
    )
    out = all_pairs.join(counts, ["model_a", "model_b"], "left").na.fill(0, ["n_rows", "n_disagree", "n_a_pos", "n_b_pos"])
    return out.select(
        "model_a", "model_b", "n_rows", "n_disagree",
        F.when(F.col("n_rows") > 0, F.col("n_disagree") / F.col("n_rows")).alias("share"),
        "n_a_pos", "n_b_pos",
    )


def lexicon_token_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per lexicon model and token: occurrences among scored tokens, and reviews holding it.

    Each row first reduces its own scored tokens to (token, occurrences)
    pairs that are in the lexicon, so only those pairs are shuffled, and the
    shuffle is partially aggregated on the map side.
    """
    t = Tables(spark, root)
    specs = t.lexicon_models()
    weights = t.lexicon_weights.select("model_id", "token", "weight").distinct()
    texts = Q.drop_null_text(t.spread("product_reviews")).select(tokens("review_text").alias("toks"))
    per_model = []
    for spec in specs:
        hits = F.filter(L.kept(F.col("toks"), spec), L.lexicon_member(spec))
        per_token = F.transform(
            F.array_distinct(hits),
            lambda tok: F.struct(
                F.lit(spec.model_id).alias("model_id"),
                tok.alias("token"),
                F.size(F.filter(hits, lambda x: x == tok)).alias("n"),
            ),
        )
        per_model.append(per_token)
    if not per_model:
        return weights.select("model_id", "token", "weight", *(F.lit(0).cast("bigint").alias(c) for c in ("hits", "n_reviews", "contribution")))
    found = (
        texts.select(F.explode(F.flatten(F.array(*per_model))).alias("h"))
        .groupBy(F.col("h.model_id").alias("model_id"), F.col("h.token").alias("token"))
        .agg(F.sum("h.n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("n_reviews"))
    )
    out = weights.join(found, ["model_id", "token"], "left").na.fill(0, ["hits", "n_reviews"])
    return out.select(
        "model_id", "token", F.col("weight").cast("int").alias("weight"), "hits", "n_reviews",
        (F.col("weight").cast("bigint") * F.col("hits")).alias("contribution"),
    )


def score_documents(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Every document of the text corpus scored by the default lexicon model, with token counts."""
    t = Tables(spark, root)
    return S.score_with_counts(t.spread("documents").select("doc_id", "text"), t.model(model_id), "text").select(
        "doc_id", "sentiment_label", "sentiment_score", "n_tokens", "n_scored"
    )


def text_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per language: null, blank, over-limit and longest review text."""
    t = Tables(spark, root)
    spec = t.model()
    text = F.col("review_text")
    return (
        t.product_reviews.select("lang", "review_text")
        .withColumn("_n_tok", F.size(tokens(text)))
        .groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(text.isNull()).alias("n_null"),
            F.count_if(text.isNotNull() & ~has_non_space(text)).alias("n_blank"),
            F.count_if(n_chars(text) > MAX_REQUEST_CHARS).alias("n_over_5000"),
            F.count_if(text.isNotNull() & (F.col("_n_tok") > spec.max_tokens)).alias("n_over_limit"),
            F.max(n_chars(text)).cast("int").alias("max_chars"),
        )
    )


def token_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of token counts per language."""
    t = Tables(spark, root)
    counts = Q.drop_null_text(t.product_reviews).select("lang", F.size(tokens("review_text")).alias("n"))
    return counts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("n").cast("int").alias("max_tokens"),
    ).select(
        "lang", "n_texts",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
        "max_tokens",
    )


# Reference SQL of the null filter, over the tables registered as views under
# their own names; tests compare the job with it.

DROP_NULL_TEXT_SQL = """
SELECT review_id, product_id, rating, review_text, lang, submitted_at, ingested_at, source_file
FROM product_reviews WHERE review_text IS NOT NULL
"""
