"""Jobs over the request table: answers, outcomes, response bodies and usage reports.

Answering is a projection over ``api_requests`` (see
``reviewlens.operators.requests``).  Reports that count requests once use
``request_dedup`` first, which shuffles on ``request_id`` only; grouped
reports aggregate partially on the map side, so a hot client or route costs
one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.labels import normalize_label, round_score
from reviewlens.functions.text import is_member_blank
from reviewlens.functions.time import utc_day
from reviewlens.models import lexicon as L
from reviewlens.operators import quality as Q
from reviewlens.operators import requests as R
from reviewlens.operators import scoring as S
from reviewlens.plans.tables import Tables

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).api_requests


def dedup_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; re-deliveries are identical copies."""
    return requests.dropDuplicates(["request_id"])


def _answered(spark: SparkSession, root: str, dedup: bool = False, model_id: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    req = dedup_requests(t.api_requests) if dedup else t.spread("api_requests")
    return R.answer_requests(req, t.model(model_id))


def request_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each request id once, with its columns."""
    return dedup_requests(_requests(spark, root)).select("request_id", "route", "client_id", "received_at", "body")


def decode_request_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every raw body, with the JSON type found under each key."""
    return R.decode_bodies(_requests(spark, root)).select(
        "request_id", "route", "decode_error", "text", "text_type", "texts", "texts_type"
    )


def validate_batch_size(spark: SparkSession, root: str) -> DataFrame:
    """Batch requests judged by their number of texts, 1 to 100."""
    req = _requests(spark, root).where(F.col("route") == R.BATCH_ROUTE)
    return Q.validate_batch_size(req).select("request_id", "n_texts", "accepted", "reject_reason")


def validate_batch_items(spark: SparkSession, root: str) -> DataFrame:
    """Batch requests whose texts are an array, judged by their members."""
    req = _requests(spark, root).where(F.col("route") == R.BATCH_ROUTE)
    return Q.validate_batch_items(req).select("request_id", "n_bad", "accepted", "reject_reason")


def score_single_requests(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """The response record of every ``/predict`` delivery."""
    return R.single_responses(_answered(spark, root, model_id=model_id))


def score_batch_requests(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """The response record of every ``/predict/batch`` delivery, results in member order."""
    return R.batch_responses(_answered(spark, root, model_id=model_id))


def request_outcomes(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """One outcome row per delivery of either route."""
    return R.outcomes(_answered(spark, root, model_id=model_id))


def failed_request_isolation(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery answered by a model that fails on texts beyond its token limit, with the failure's message."""
    t = Tables(spark, root)
    spec = t.model()
    a = R.answer_requests(t.spread("api_requests"), spec, scorer=R.length_limited(spec))
    labels = F.transform(F.coalesce("results", F.array("result")), lambda x: x["label"])
    return a.select("request_id", "route", "status", "reject_reason", "error", F.when(F.col("status") == 200, labels).alias("labels"))


def batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted batch delivery: number of results and total model time."""
    return (
        score_batch_requests(spark, root)
        .where(F.col("status") == 200)
        .select("request_id", "count", "total_ms")
    )


def batch_results_flat(spark: SparkSession, root: str) -> DataFrame:
    """Accepted batch responses, one row per member and position, each request once."""
    return R.flatten_results(R.batch_responses(_answered(spark, root, dedup=True)))


def batch_vs_single_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Each batch member's result beside the result of scoring its text alone.

    The single score is computed on the member's own row by the single-request
    scoring expression, so no join between the two paths is needed.
    """
    t = Tables(spark, root)
    spec = t.model()
    flat = R.flatten_results(R.batch_responses(R.answer_requests(dedup_requests(t.api_requests), spec)))
    alone = L.sentiment(F.col("text"), spec)
    out = flat.withColumns(
        {
            "single_label": normalize_label(alone["label"]),
            "single_score": round_score(alone["score"]),
        }
    )
    return out.select(
        "request_id", "pos", "label", "score", "single_label", "single_score",
        (F.col("label").eqNullSafe(F.col("single_label")) & F.col("score").eqNullSafe(F.col("single_score"))).alias("same"),
    )


def request_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and texts per route, status and reject reason, re-deliveries counted."""
    return (
        request_outcomes(spark, root)
        .groupBy("route", "status", "reject_reason")
        .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("n_texts").cast("bigint").alias("n_texts"))
    )


def client_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per client and UTC day: requests, accepted, rejected and texts scored, each request once."""
    out = R.outcomes(_answered(spark, root, dedup=True))
    return (
        out.withColumn("day", utc_day("received_at"))
        .groupBy("client_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_if(F.col("status") == 200).alias("n_accepted"),
            F.count_if(F.col("status") == 422).alias("n_rejected"),
            F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("n_texts"))), F.lit(0)).cast("bigint").alias("n_texts_scored"),
        )
    )


def model_usage_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Answered requests, scored texts and positive results per model, version and UTC day."""
    a = _answered(spark, root, dedup=True).where(F.col("status") == 200)
    n_pos = F.when(F.col("route") == R.SINGLE_ROUTE, (F.col("result.label") == "POSITIVE").cast("int")).otherwise(
        F.size(F.filter("results", lambda x: x["label"] == "POSITIVE"))
    )
    return (
        a.withColumns({"day": utc_day("received_at"), "_pos": n_pos})
        .groupBy("model_id", "version", "day")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.sum("n_texts").cast("bigint").alias("n_texts"),
            F.sum("_pos").cast("bigint").alias("n_positive"),
        )
    )


def approx_distinct_clients_daily(spark: SparkSession, root: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct clients (HyperLogLog++) and exact request count per UTC day and route."""
    return (
        _requests(spark, root)
        .withColumn("day", utc_day("received_at"))
        .groupBy("day", "route")
        .agg(
            F.approx_count_distinct("client_id", rsd).cast("bigint").alias("n_clients"),
            F.count(F.lit(1)).alias("n_requests"),
        )
    )


def response_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The JSON body the service returns for every delivery, beside its status code."""
    a = _answered(spark, root)
    return a.select("request_id", "status", R.response_body(a).alias("body"))


def validation_error_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The detailed 422 body of every rejected delivery: each failed check with location and message."""
    a = _answered(spark, root).where(F.col("status") == 422)
    return a.select(
        "request_id", "route", "reject_reason",
        R.error_details().alias("detail"),
        R.response_body(a).alias("body"),
    )


def request_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """One access-log record per delivery: method, path, status and model time in ms."""
    a = _answered(spark, root)
    ms = F.when(F.col("route") == R.SINGLE_ROUTE, F.col("result.latency_ms")).otherwise(F.col("total_ms"))
    return a.select(
        "request_id", "received_at", F.lit("POST").alias("method"), F.col("route").alias("path"), "status",
        F.round(F.coalesce(ms, F.lit(0.0)), 1).alias("ms"),
    )


# Reference SQL of the de-duplicated request table, over the tables
# registered as views under their own names; tests compare the job with it.

REQUEST_DEDUP_SQL = """
SELECT DISTINCT request_id, route, client_id, received_at, body FROM api_requests
"""


def conversation_batch_requests(spark: SparkSession, root: str, model_id: str | None = None) -> DataFrame:
    """Each conversation's user turns taken as one batch request, validated and summarized.

    The batch rules and the summary only need counts and sums over the
    members, so every turn is scored on its own row and the conversation is
    reduced by a partially aggregated group-by; no list of turns is built,
    however long a conversation is.
    """
    t = Tables(spark, root)
    spec = t.model(model_id)
    turns = t.spread("conversations").where(F.col("role") == "user").select("conv_id", "text")
    scored = S.score_table(turns, spec, "text", "_raw_label", "score").withColumn(
        "label", normalize_label(F.col("_raw_label"))
    )
    per_conv = scored.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_member_blank(F.col("text")) | F.col("text").isNull()).alias("_blank"),
        F.count_if(F.col("label") == "POSITIVE").alias("_pos"),
        F.count_if(F.col("label") == "NEGATIVE").alias("_neg"),
        F.avg("score").alias("_mean"),
    )
    reason = F.when(F.col("_n") > Q.MAX_BATCH_TEXTS, F.lit("too_many")).when(F.col("_blank") > 0, F.lit("blank_member"))
    ok = reason.isNull()
    return per_conv.select(
        "conv_id",
        F.when(ok, F.lit(200)).otherwise(F.lit(422)).alias("status"),
        reason.alias("reject_reason"),
        F.when(ok, F.col("_n")).cast("int").alias("n_turns"),
        F.when(ok, F.col("_pos")).cast("int").alias("n_positive"),
        F.when(ok, F.col("_neg")).cast("int").alias("n_negative"),
        F.when(ok, F.col("_mean")).alias("mean_score"),
    )

