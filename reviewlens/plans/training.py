"""Training a lexicon on star ratings, so that it knows the words of a shop's own customers."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import tokens
from reviewlens.models import lexicon as L
from reviewlens.models.spec import ModelSpec
from reviewlens.operators import quality as Q
from reviewlens.plans.gold import scratch_folder
from reviewlens.plans.tables import Tables

TRAINED = "token string, n_reviews bigint, weight double, bias double"


def rated_tokens(reviews: DataFrame, spec: ModelSpec) -> DataFrame:
    """review_id, tokens and label of cleaned reviews with a clear rating: 1 for 4 and 5 stars, 0 for 1 and 2; each review once."""
    rated = Q.clean_reviews(reviews).where("rating IN (1, 2, 4, 5)")
    return rated.select("review_id", L.kept(tokens("review_text"), spec).alias("tokens"), (F.col("rating") > 3).cast("double").alias("label")).dropDuplicates(["review_id"])


def train_lexicon(rated: DataFrame) -> PipelineModel | None:
    """The ridge-penalized logistic model of least loss over ``rated`` (tokens, label); None if all labels are equal.

    Every token has a weight, whatever its number of occurrences.  The penalty is half
    the sum of the squared weights against the summed loss of the reviews.
    """
    labels, size = rated.agg(F.countDistinct("label"), F.count("*")).first()
    words = rated.select(F.explode("tokens").alias("token")).distinct().count()
    if labels < 2 or not words:
        return None
    counts = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=words, minDF=1)
    # The library divides the summed loss by the number of reviews, and so the penalty.
    fit = LogisticRegression(regParam=1 / size, elasticNetParam=0, standardization=False, tol=1e-12, maxIter=1000)
    return Pipeline(stages=[counts, fit]).fit(rated)


def trained_weights(rated: DataFrame, model: PipelineModel) -> DataFrame:
    """token, n_reviews, weight and bias of a trained lexicon; ``n_reviews`` counts the reviews that hold the token."""
    words, fitted = model.stages
    weights = rated.sparkSession.createDataFrame(list(zip(words.vocabulary, fitted.coefficients.toArray().tolist())), "token string, weight double")
    held = rated.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(F.count("*").alias("n_reviews"))
    return held.join(weights, "token").select("token", "n_reviews", "weight", F.lit(fitted.intercept).alias("bias"))


def sentiment_model_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The lexicon learnt from the shop's ratings.

    The model is saved to ``out``, from where ``PipelineModel.load(out).transform`` scores
    any table with a column ``tokens``.
    """
    t = Tables(spark, root)
    rated = rated_tokens(t.spread("product_reviews"), t.model()).checkpoint()
    model = train_lexicon(rated)
    if model is None:
        return spark.createDataFrame([], TRAINED)
    model.save(out or scratch_folder(spark, "lexicon"))
    return trained_weights(rated, model)
