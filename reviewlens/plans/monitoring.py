"""Jobs over the model logs: call roll-ups, latency quantiles, errors and load health.

``inference_calls`` has one row per model call and ``model_loads`` one row
per attempt to load a model.  Every report here is a grouped aggregation,
which Spark combines partially inside each task before the shuffle, so a
busy worker or model costs one partial row per task, not one row per call.
The few joins are between aggregates whose size is bounded by the number of
(model, device) or (model, worker) pairs, not by the number of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.time import utc_hour
from reviewlens.plans.tables import Tables

# Accuracy asked of ``percentile_approx``: rank error at most 1/ACCURACY of the group.
QUANTILE_ACCURACY = 10_000


def _ok_timed() -> F.Column:
    return (F.col("status") == "ok") & F.col("latency_ms").isNotNull()


def _div(num: F.Column, den: F.Column) -> F.Column:
    """``num / den`` as a double, null when the denominator is null or zero."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def call_metrics(calls: DataFrame, loads: DataFrame) -> DataFrame:
    """Calls, items and time per (model_id, device), with the mean successful load time."""
    ok = F.col("status") == "ok"
    per_call = calls.groupBy("model_id", "device").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count(F.when(F.col("status") == "error", 1)).alias("n_failed"),
        F.sum(F.when(ok, F.col("n_items"))).cast("bigint").alias("n_items"),
        F.count(F.when(ok, 1)).alias("_n_ok"),
        F.sum(F.when(_ok_timed(), F.col("latency_ms"))).alias("total_ms"),
        F.max(F.when(_ok_timed(), F.col("latency_ms"))).alias("max_ms"),
        F.sum(F.when(_ok_timed(), F.col("n_items"))).alias("_timed_items"),
    )
    load_time = (
        loads.where(F.col("loaded") & F.col("load_time_s").isNotNull())
        .groupBy("model_id", "device")
        .agg(F.avg("load_time_s").alias("mean_load_s"))
    )
    return per_call.join(load_time, ["model_id", "device"], "left").select(
        "model_id",
        "device",
        "n_calls",
        "n_failed",
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
        _div(F.col("n_items"), F.col("_n_ok")).alias("items_per_call"),
        "total_ms",
        "max_ms",
        _div(F.col("total_ms"), F.col("_timed_items")).alias("per_item_ms"),
        "mean_load_s",
    )


def inference_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return call_metrics(t.inference_calls, t.model_loads)


def latency_quantiles(calls: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p95 and p99 of per-item latency per (model_id, device).

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches across tasks, so a model with most of the calls needs no more
    memory than any other.
    """
    per_item = calls.where(_ok_timed() & (F.col("n_items") > 0)).select(
        "model_id", "device", (F.col("latency_ms") / F.col("n_items")).alias("item_ms")
    )
    q = F.percentile_approx("item_ms", [0.50, 0.95, 0.99], accuracy)
    return (
        per_item.groupBy("model_id", "device")
        .agg(F.count(F.lit(1)).alias("n_calls"), q.alias("_q"))
        .select(
            "model_id",
            "device",
            "n_calls",
            F.col("_q")[0].alias("p50_ms"),
            F.col("_q")[1].alias("p95_ms"),
            F.col("_q")[2].alias("p99_ms"),
        )
    )


def inference_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return latency_quantiles(Tables(spark, root).inference_calls)


def error_summary(calls: DataFrame) -> DataFrame:
    """Failed calls per (model_id, worker_id, error), with their share of that pair's calls."""
    failed = (
        calls.where(F.col("status") == "error")
        .groupBy("model_id", "worker_id", "error")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.sum("n_items").cast("bigint").alias("n_items"),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )
    all_calls = calls.groupBy("model_id", "worker_id").agg(F.count(F.lit(1)).alias("_n_all"))
    return failed.join(all_calls, ["model_id", "worker_id"], "left").select(
        "model_id",
        "worker_id",
        "error",
        "n_calls",
        "n_items",
        "first_at",
        "last_at",
        _div(F.col("n_calls"), F.col("_n_all")).alias("share_failed"),
    )


def inference_error_summary(spark: SparkSession, root: str) -> DataFrame:
    return error_summary(Tables(spark, root).inference_calls)


def throughput_hourly(calls: DataFrame) -> DataFrame:
    """Calls, items, busy time and items per second per (worker_id, device, UTC hour)."""
    ok = F.col("status") == "ok"
    agg = (
        calls.withColumn("hour", utc_hour("started_at"))
        .groupBy("worker_id", "device", "hour")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count(F.when(F.col("status") == "error", 1)).alias("n_failed"),
            F.sum(F.when(ok, F.col("n_items"))).alias("n_items"),
            F.sum(F.when(_ok_timed(), F.col("latency_ms"))).alias("busy_ms"),
            F.sum(F.when(_ok_timed(), F.col("n_items"))).alias("_timed_items"),
        )
    )
    return agg.select(
        "worker_id",
        "device",
        "hour",
        "n_calls",
        "n_failed",
        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"),
        "busy_ms",
        _div(F.lit(1000.0) * F.col("_timed_items"), F.col("busy_ms")).alias("items_per_s"),
    )


def worker_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    return throughput_hourly(Tables(spark, root).inference_calls)


def model_status(loads: DataFrame) -> DataFrame:
    """Latest load attempt per (worker_id, model_id) with attempt counts.

    The latest attempt is the greatest ``(requested_at, load_id)``; taking the
    maximum of a struct that leads with those fields picks it in one
    aggregation, with no sort of the group.
    """
    latest = F.max(
        F.struct("requested_at", "load_id", "loaded", "device", "load_time_s", "error")
    ).alias("_last")
    return (
        loads.groupBy("worker_id", "model_id")
        .agg(
            latest,
            F.count(F.lit(1)).alias("n_attempts"),
            F.count(F.when(~F.col("loaded"), 1)).alias("n_failed"),
            F.max(F.when(F.col("loaded"), F.col("requested_at"))).alias("last_ok_at"),
        )
        .select(
            "worker_id",
            "model_id",
            F.col("_last.loaded").alias("loaded"),
            F.col("_last.device").alias("device"),
            F.col("_last.load_time_s").alias("load_time_s"),
            F.col("_last.error").alias("error"),
            "n_attempts",
            "n_failed",
            "last_ok_at",
        )
    )


def worker_model_status(spark: SparkSession, root: str) -> DataFrame:
    return model_status(Tables(spark, root).model_loads)


def failed_loads(loads: DataFrame) -> DataFrame:
    """Each failed load with the first later successful load of the same worker and model.

    A window over (worker_id, model_id) ordered by request time takes the
    least successful time strictly after each row.  Latest first, the frame
    only grows, so the work is linear in the attempts of a worker.
    """
    micros = F.unix_micros("requested_at")
    after = (
        Window.partitionBy("worker_id", "model_id")
        .orderBy(micros.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    next_ok = F.min(F.when(F.col("loaded"), F.col("requested_at"))).over(after)
    return (
        loads.withColumn("recovered_at", next_ok)
        .where(~F.col("loaded"))
        .select(
            "load_id",
            "worker_id",
            "model_id",
            "requested_at",
            "error",
            "recovered_at",
            (
                (F.unix_micros("recovered_at") - F.unix_micros("requested_at")).cast("double") / 1e6
            ).alias("recovery_s"),
        )
    )


def failed_model_loads(spark: SparkSession, root: str) -> DataFrame:
    return failed_loads(Tables(spark, root).model_loads)


# Reference SQL of the reports above, over the tables registered as views
# under their own names; tests compare each job with it.

INFERENCE_METRICS_SQL = """
WITH c AS (
  SELECT model_id, device,
         count(*) AS n_calls,
         count(*) FILTER (WHERE status = 'error') AS n_failed,
         coalesce(sum(n_items) FILTER (WHERE status = 'ok'), 0) AS n_items,
         count(*) FILTER (WHERE status = 'ok') AS n_ok,
         sum(latency_ms) FILTER (WHERE status = 'ok' AND latency_ms IS NOT NULL) AS total_ms,
         max(latency_ms) FILTER (WHERE status = 'ok' AND latency_ms IS NOT NULL) AS max_ms,
         sum(n_items) FILTER (WHERE status = 'ok' AND latency_ms IS NOT NULL) AS timed_items
  FROM inference_calls GROUP BY model_id, device),
l AS (
  SELECT model_id, device, avg(load_time_s) AS mean_load_s
  FROM model_loads WHERE loaded AND load_time_s IS NOT NULL GROUP BY model_id, device)
SELECT c.model_id, c.device, c.n_calls, c.n_failed, CAST(c.n_items AS BIGINT) AS n_items,
       CASE WHEN c.n_ok <> 0 THEN c.n_items / c.n_ok END AS items_per_call,
       c.total_ms, c.max_ms,
       CASE WHEN c.timed_items <> 0 THEN c.total_ms / c.timed_items END AS per_item_ms,
       l.mean_load_s
FROM c LEFT JOIN l USING (model_id, device)
"""

INFERENCE_ERROR_SUMMARY_SQL = """
WITH f AS (
  SELECT model_id, worker_id, error, count(*) AS n_calls, sum(n_items) AS n_items,
         min(started_at) AS first_at, max(started_at) AS last_at
  FROM inference_calls WHERE status = 'error' GROUP BY model_id, worker_id, error),
a AS (SELECT model_id, worker_id, count(*) AS n_all FROM inference_calls GROUP BY model_id, worker_id)
SELECT f.model_id, f.worker_id, f.error, f.n_calls, CAST(f.n_items AS BIGINT) AS n_items,
       f.first_at, f.last_at, f.n_calls / a.n_all AS share_failed
FROM f JOIN a USING (model_id, worker_id)
"""

WORKER_THROUGHPUT_HOURLY_SQL = """
SELECT worker_id, device,
       to_timestamp(floor(epoch(started_at) / 3600) * 3600) AS hour,
       count(*) AS n_calls,
       count(*) FILTER (WHERE status = 'error') AS n_failed,
       CAST(coalesce(sum(n_items) FILTER (WHERE status = 'ok'), 0) AS BIGINT) AS n_items,
       sum(latency_ms) FILTER (WHERE status = 'ok' AND latency_ms IS NOT NULL) AS busy_ms,
       CASE WHEN sum(latency_ms) FILTER (WHERE status = 'ok' AND latency_ms IS NOT NULL) <> 0
            THEN 1000.0 * sum(n_items) FILTER (WHERE status = 'ok' AND latency_ms IS NOT NULL)
                 / sum(latency_ms) FILTER (WHERE status = 'ok' AND latency_ms IS NOT NULL) END AS items_per_s
FROM inference_calls
GROUP BY 1, 2, 3
"""

WORKER_MODEL_STATUS_SQL = """
SELECT worker_id, model_id,
       arg_max(loaded, (requested_at, load_id)) AS loaded,
       arg_max(device, (requested_at, load_id)) AS device,
       arg_max(load_time_s, (requested_at, load_id)) AS load_time_s,
       arg_max(error, (requested_at, load_id)) AS error,
       count(*) AS n_attempts,
       count(*) FILTER (WHERE NOT loaded) AS n_failed,
       max(requested_at) FILTER (WHERE loaded) AS last_ok_at
FROM model_loads GROUP BY worker_id, model_id
"""

FAILED_MODEL_LOADS_SQL = """
SELECT f.load_id, f.worker_id, f.model_id, f.requested_at, f.error,
       min(s.requested_at) AS recovered_at,
       epoch(min(s.requested_at)) - epoch(f.requested_at) AS recovery_s
FROM model_loads f
LEFT JOIN model_loads s
  ON s.worker_id = f.worker_id AND s.model_id = f.model_id AND s.loaded
 AND s.requested_at > f.requested_at
WHERE NOT f.loaded
GROUP BY f.load_id, f.worker_id, f.model_id, f.requested_at, f.error
"""
