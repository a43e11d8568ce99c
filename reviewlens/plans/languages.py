"""Which language a review is written in, learnt from the reviews that say so.

Each language is known by how often its texts hold each run of three letters.  These
counts are as few as a language has runs, so they are sent to the texts: the runs of a
text are looked up where the text is, and only one sum per text and language is kept.
Only runs that a language has are looked up: what the others add depends on a text's
length alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens
from reviewlens.plans.tables import Tables

#: Counts of runs that are sent to every executor at most; more are joined by a shuffle.
SENT_COUNTS = 1_000_000


def letter_runs(text: str | Column) -> Column:
    """All runs of three characters in the tokens of a text, each token between spaces; tokens with digits are left out."""
    words = F.filter(tokens(text), lambda w: ~w.rlike(r"\p{N}"))
    # Neighbours share a space, so a run has its token's character in the middle.
    return F.regexp_extract_all(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), F.lit("(?=(.[^ ].))."), 1)


def detect_languages(texts: DataFrame) -> DataFrame:
    """review_id, lang, detected_lang and confidence for ``texts`` (review_id, lang, review_text), whose ids are unique.

    The confidence is the language's share of all languages' likelihoods.  Both are null
    for a text without letters, and for all where no text with a language has any.
    """
    # Read three times, so written once.
    texts = texts.checkpoint()
    named = texts.where("lang IS NOT NULL")
    known = named.select("lang", F.explode(letter_runs("review_text")).alias("run")).groupBy("lang", "run").agg(F.count("*").alias("n")).checkpoint()
    # One row for each language code that is in use.
    learnt = known.groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("runs")).collect()
    sizes = {r["lang"]: r["n"] for r in learnt}
    shares = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    distinct = known.select("run").distinct().count()
    if not distinct:
        return texts.select("review_id", "lang", F.lit(None).cast("string").alias("detected_lang"), F.lit(None).cast("double").alias("confidence"))
    weights = known.select("run", F.col("lang").alias("code"), F.log(F.col("n") + 1).alias("weight"))
    if sum(r["runs"] for r in learnt) <= SENT_COUNTS:
        weights = F.broadcast(weights)
    runs = texts.select("review_id", letter_runs("review_text").alias("runs")).select("review_id", F.size("runs").alias("length"), F.explode("runs").alias("run"))
    sums = runs.join(weights, "run", "left").groupBy("review_id", "length", "code").agg(F.sum("weight").alias("sum"))
    # Runs that no language has come without a code.
    found = F.collect_list(F.when(F.col("code").isNotNull(), F.struct("code", "sum")))
    total = sum(shares.values())
    scores = F.array(
        *(
            F.struct(
                (F.lit(math.log(shares[code] / total)) - F.col("length") * math.log(sizes.get(code, 0) + distinct) + F.coalesce(F.try_element_at("sums", F.lit(code)), F.lit(0.0))).alias("score"),
                F.lit(code).alias("code"),
            )
            for code in sorted(shares)
        )
    )
    scored = sums.groupBy("review_id", "length").agg(F.map_from_entries(found).alias("sums")).select("review_id", scores.alias("scores")).withColumn("best", F.array_max("scores"))
    likelihoods = F.aggregate("scores", F.lit(0.0), lambda sum_, s: sum_ + F.exp(s["score"] - F.col("best.score")))
    best = scored.select("review_id", F.col("best.code").alias("detected_lang"), (1 / likelihoods).alias("confidence"))
    return texts.select("review_id", "lang").join(best, "review_id", "left")


def review_language_detection(spark: SparkSession, root: str) -> DataFrame:
    """The language of every review with a text, to fill in missing codes and find wrong ones."""
    reviews = Tables(spark, root).product_reviews.where("review_text IS NOT NULL")
    return detect_languages(reviews.select("review_id", "lang", "review_text").dropDuplicates(["review_id"]))
