"""Scoring operators: add label and confidence columns to a DataFrame of texts.

Scoring is a map-only step.  It adds columns to each row where it lies and
never shuffles, so the cost grows with the text, not with any key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.json import with_values
from reviewlens.functions.labels import normalize_label, round_score
from reviewlens.functions.text import col_of, n_chars, tokens
from reviewlens.models import lexicon as L
from reviewlens.models.spec import ModelSpec


def score_table(
    df: DataFrame,
    spec: ModelSpec,
    text_col: str = "review_text",
    label_col: str = "sentiment_label",
    score_col: str = "sentiment_score",
) -> DataFrame:
    """Adds the raw class label and the unrounded confidence of ``spec``.

    Null text gives null label and score; empty text is scored on the bias.
    """
    spec.require_kind("lexicon")
    # The logit is computed once in its own projection; label and score read it.
    z = F.when(F.col(text_col).isNotNull(), L.logit(tokens(text_col), spec))
    return (
        df.withColumn("_z", z)
        .withColumns(
            {
                label_col: L.label_of(F.col("_z"), spec),
                score_col: F.when(F.col("_z").isNotNull(), L.score_of(F.col("_z"), spec)),
            }
        )
        .drop("_z")
    )


def token_counts(df: DataFrame, spec: ModelSpec, text_col: str, total_col: str, kept_col: str) -> DataFrame:
    """Adds the number of tokens and the number that fit the model's limit."""
    n = F.size(tokens(text_col))
    return df.withColumn(total_col, F.when(F.col(text_col).isNotNull(), n).cast("int")).withColumn(
        kept_col, F.least(F.col(total_col), F.lit(spec.max_tokens)).cast("int")
    )


def score_with_counts(df: DataFrame, spec: ModelSpec, text_col: str = "text") -> DataFrame:
    """Label, score, token count and scored-token count in one pass over the text."""
    toks = tokens(text_col)
    z = L.logit(F.col("_toks"), spec)
    return (
        df.withColumn("_toks", toks)
        .withColumn("_z", F.when(F.col(text_col).isNotNull(), z))
        .withColumns(
            {
                "sentiment_label": L.label_of(F.col("_z"), spec),
                "sentiment_score": F.when(F.col("_z").isNotNull(), L.score_of(F.col("_z"), spec)),
                "n_tokens": F.size(F.col("_toks")).cast("int"),
            }
        )
        .withColumn("n_scored", F.least(F.col("n_tokens"), F.lit(spec.max_tokens)).cast("int"))
        .drop("_toks", "_z")
    )


def truncated_scoring(df: DataFrame, spec: ModelSpec, text_col: str = "review_text") -> DataFrame:
    """Scores with and without the token limit, side by side."""
    z_kept = L.logit(F.col("_toks"), spec, truncate=True)
    z_full = L.logit(F.col("_toks"), spec, truncate=False)
    return (
        df.withColumn("_toks", tokens(text_col))
        .withColumns(
            {
                "model_id": F.lit(spec.model_id),
                "n_chars": n_chars(text_col).cast("int"),
                "n_tokens": F.size("_toks").cast("int"),
                "z_kept": z_kept,
                "z_full": z_full,
            }
        )
        .withColumns(
            {
                "n_kept": F.least(F.col("n_tokens"), F.lit(spec.max_tokens)).cast("int"),
                "sentiment_label": L.label_of(F.col("z_kept"), spec),
                "sentiment_score": L.score_of(F.col("z_kept"), spec),
                "full_label": L.label_of(F.col("z_full"), spec),
                "full_score": L.score_of(F.col("z_full"), spec),
            }
        )
        .drop("_toks")
    )


def top_class(logits: str | Column, class_labels: Column) -> Column:
    """``struct<class_index:int, label:string, prob:double>`` of a logits array.

    The first maximal position wins a tie.  The softmax is taken after
    subtracting the maximum, so large logits do not overflow.
    """
    x = col_of(logits)
    m = F.array_max(x)
    idx = (F.array_position(x, m) - 1).cast("int")
    denom = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.exp(v - m))
    return F.when(
        x.isNotNull() & (F.size(x) > 0),
        F.struct(
            idx.alias("class_index"),
            F.element_at(class_labels, idx + 1).alias("label"),
            (F.lit(1.0) / denom).alias("prob"),
        ),
    )


def sentiment_for_response(df: DataFrame, spec: ModelSpec, text_col: str) -> DataFrame:
    """Adds ``label`` (normalized) and ``score`` (four decimals), as the request path returns them."""
    return (
        score_table(df, spec, text_col, "_raw_label", "_raw_score")
        .withColumns({"label": normalize_label(F.col("_raw_label")), "score": round_score(F.col("_raw_score"))})
        .drop("_raw_label", "_raw_score")
    )


def with_sentiments(df: DataFrame, specs: list[ModelSpec], text_col: str = "review_text") -> DataFrame:
    """Adds ``_sentiments``, an array with the label and score of each of ``specs`` in order.

    The text is cut into tokens once for all models.
    """
    held = with_values(df, _toks=tokens(text_col))
    each = F.array(*(L.sentiment_of(F.col("_toks"), s) for s in specs)) if specs else F.array().cast("array<struct<label:string,score:double>>")
    return with_values(held, _sentiments=each).drop("_toks")


def multi_model_scoring(df: DataFrame, specs: list[ModelSpec], text_col: str = "review_text") -> DataFrame:
    """One row per input row and model, with raw and normalized labels.

    The models are a short list known on the driver, so each row is scored
    by every model where it lies and then exploded: no join is needed.
    """
    named = [F.struct(F.lit(s.model_id).alias("model_id"), F.lit(s.version).alias("version"), F.col("_sentiments")[i].alias("s")) for i, s in enumerate(specs)]
    each = F.array(*named) if named else F.array().cast("array<struct<model_id:string,version:string,s:struct<label:string,score:double>>>")
    rows = with_sentiments(df, specs, text_col).withColumn("_m", F.explode(each)).drop("_sentiments")
    return rows.withColumns(
        {
            "model_id": F.col("_m.model_id"),
            "version": F.col("_m.version"),
            "raw_label": F.col("_m.s.label"),
            "label": normalize_label(F.col("_m.s.label")),
            "score": F.col("_m.s.score"),
        }
    ).drop("_m")
