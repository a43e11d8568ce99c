"""Structured Streaming jobs: scoring, de-duplication, live windows and summary tables.

Every job takes a streaming DataFrame, writes through a sink with a
checkpoint, and runs until the input available at start is consumed
(``availableNow``), so the same code serves a scheduled catch-up run and,
with another trigger, a continuously running stream.  A restart resumes
from the checkpoint: committed micro-batches are not replayed, and a
micro-batch that was cut off is replayed into the same place.

* Row-per-input jobs append to a Parquet file sink, whose commit log makes
  each micro-batch appear once.
* De-duplication keeps the seen keys in the checkpointed state store, so a
  re-delivery is dropped however late it comes.
* Aggregates run in update mode and each micro-batch upserts the changed
  keys into a table of versioned parts (``reviewlens.sources.versions``); a
  replayed micro-batch writes the same values again, so the table stays exact.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.labels import normalize_label
from reviewlens.functions.time import utc_day
from reviewlens.models.spec import ModelSpec
from reviewlens.operators import quality as Q
from reviewlens.operators import requests as R
from reviewlens.operators import scoring as S
from reviewlens.operators.gold import gold_projection
from reviewlens.sources.versions import Version, commit, latest, upsert

log = logging.getLogger(__name__)

POSITIVE, NEGATIVE = "POSITIVE", "NEGATIVE"

# The columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def run(query: StreamingQuery) -> StreamingQuery:
    """Waits until an ``availableNow`` query has consumed its input; re-raises its failure."""
    query.awaitTermination()
    return query


def _append_parquet(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return run(w.start(sink)) if available_now else w.start(sink)


def _upsert_stream(
    spark: SparkSession, df: DataFrame, table: str, checkpoint: str, keys: list[str], available_now: bool = True
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table, batch, keys)

    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return run(w.start()) if available_now else w.start()


def batch_time() -> Column:
    """The micro-batch's timestamp as wall-clock ``timestamp_ntz``; one value per micro-batch."""
    return F.current_timestamp().cast("timestamp_ntz")


# ---- late rows -------------------------------------------------------------------


#: Rows whose running maximum one task works out.
SPAN = 100_000


def on_time(rows: DataFrame, time_col: str, order_col: str, delay: str, seen: int | None = None) -> DataFrame:
    """Rows that are at most ``delay`` behind the greatest time of all rows before them.

    ``order_col`` numbers the rows in the order in which they arrived, and ``seen`` is the
    greatest time, in microseconds, of what came before these rows.  Spans of rows are
    reduced to their greatest time first, so only one value per span is put in sequence.
    """
    rest = Window.rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumns({"_time": F.unix_micros(time_col), "_span": F.floor(F.col(order_col) / SPAN)})
    before = F.greatest(F.max("_top").over(rest.orderBy("_span")), F.lit(seen).cast("bigint"))
    tops = marked.groupBy("_span").agg(F.max("_time").alias("_top")).select("_span", before.alias("_before"))
    own = marked.withColumn("_own", F.max("_time").over(rest.partitionBy("_span").orderBy(order_col))).join(tops, "_span")
    behind = F.timestamp_micros(F.greatest("_own", "_before")) - F.expr(f"INTERVAL {delay}") > F.col(time_col)
    return own.where(~F.coalesce(behind, F.lit(False))).select(*rows.columns)


def on_time_stream(rows: DataFrame, time_col: str, order_col: str, lateness: str, folder: str, checkpoint: str) -> DataFrame:
    """The rows of a stream that are ``on_time``, written to ``folder`` and read from there as a stream.

    Which rows are late does not depend on the micro-batches.  One that is run again
    writes the same rows to the same place.
    """
    spark = rows.sparkSession

    def keep(batch: DataFrame, batch_id: int) -> None:
        old = latest(spark, folder)
        if int(old.notes.get("batch", -1)) >= batch_id:
            return
        seen = int(old.notes["seen"]) if "seen" in old.notes else None
        on_time(batch, time_col, order_col, lateness, seen).write.mode("overwrite").parquet(f"{folder}/rows/batch={batch_id}")
        commit(spark, folder, Version(old.step + 1, batch.schema, notes=_progress(batch, time_col, batch_id, seen)))

    run(rows.writeStream.option("checkpointLocation", f"{checkpoint}/on-time").foreachBatch(keep).trigger(availableNow=True).start())
    return spark.readStream.schema(rows.schema).parquet(f"{folder}/rows/*")


def _progress(batch: DataFrame, time_col: str, batch_id: int, seen: int | None) -> dict[str, str]:
    """What the next micro-batch has to know: the last one's number and the greatest time so far."""
    times = [x for x in (seen, batch.agg(F.max(F.unix_micros(time_col))).first()[0]) if x is not None]
    return {"batch": str(batch_id), **({"seen": str(max(times))} if times else {})}


# ---- requests ------------------------------------------------------------------


def request_responses(answered: DataFrame) -> DataFrame:
    """One row per request: outcome, single-route label and score, batch results and count."""
    single = F.col("route") == R.SINGLE_ROUTE
    return answered.select(
        "request_id",
        "route",
        "status",
        "reject_reason",
        F.when(single, F.col("result.label")).alias("label"),
        F.when(single, F.col("result.score")).alias("score"),
        F.col("results").cast(f"array<{R.RESULT_TYPE}>").alias("results"),
        "count",
        "model_id",
        "version",
    )


def score_request_stream(requests: DataFrame, spec: ModelSpec, sink: str, checkpoint: str) -> StreamingQuery:
    """Answers every delivered request, re-deliveries included, into an append-only file sink.

    The model spec is resolved once on the driver and its lexicon is part of
    the plan, so the model stays loaded for the life of the query.
    """
    return _append_parquet(request_responses(R.answer_requests(requests, spec)), sink, checkpoint)


def request_stream_dedup(requests: DataFrame, spec: ModelSpec, sink: str, checkpoint: str) -> StreamingQuery:
    """Answers each request id once, however far apart its re-deliveries arrive.

    The seen ids live in the checkpointed state store, partitioned by id
    over the shuffle partitions; choose the RocksDB state store provider
    when the number of ids outgrows executor memory.
    """
    first = requests.dropDuplicates(["request_id"])
    return _append_parquet(R.outcomes(R.answer_requests(first, spec)), sink, checkpoint)


def request_status_windows(
    requests: DataFrame, spec: ModelSpec, table: str, checkpoint: str, order_col: str = "row_no", lateness: str = "1 day", width: str = "5 minutes"
) -> StreamingQuery:
    """Requests and texts per window of received time, route and status, each request once.

    A request received more than ``lateness`` before the latest one ahead of it in
    ``order_col`` is left out.  As any other may still come, the state keeps all request
    ids and windows; choose the RocksDB state store when they outgrow executor memory.
    """
    arrived = on_time_stream(requests, "received_at", order_col, lateness, f"{table}-on-time", checkpoint)
    distinct = arrived.dropDuplicates(["request_id"])
    answered = R.answer_requests(distinct, spec)
    counts = answered.groupBy(F.window("received_at", width).alias("w"), "route", "status").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_texts").cast("bigint").alias("n_texts")
    )
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "route", "status", "n", "n_texts"
    )
    return _upsert_stream(requests.sparkSession, out, table, f"{checkpoint}/windows", ["window_start", "route", "status"])


# ---- model calls ---------------------------------------------------------------


def inference_call_windows(
    calls: DataFrame, table: str, checkpoint: str, order_col: str = "row_no", lateness: str = "1 hour", width: str = "10 minutes"
) -> StreamingQuery:
    """Calls, failures, items and call time per window of call start, model and device.

    A call that started more than ``lateness`` before the latest one ahead of it in
    ``order_col`` is left out, however the stream is cut into micro-batches.  The greatest
    start so far and the last micro-batch are kept with the table and change in one step
    with it, so a micro-batch that is run again adds nothing.
    """
    spark, ok, keys = calls.sparkSession, F.col("status") == "ok", ["window_start", "window_end", "model_id", "device"]

    def add(batch: DataFrame, batch_id: int) -> None:
        notes = latest(spark, table).notes
        if int(notes.get("batch", -1)) >= batch_id:
            return
        seen = int(notes["seen"]) if "seen" in notes else None
        counts = (
            on_time(batch, "started_at", order_col, lateness, seen)
            .groupBy(F.window("started_at", width).alias("w"), "model_id", "device")
            .agg(
                F.count(F.lit(1)).alias("n_calls"),
                F.count_if(F.col("status") == "error").alias("n_failed"),
                F.coalesce(F.sum(F.when(ok, F.col("n_items"))), F.lit(0)).cast("bigint").alias("n_items"),
                F.sum(F.when(ok, F.col("latency_ms"))).cast("double").alias("total_ms"),
            )
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_id", "device", "n_calls", "n_failed", "n_items", "total_ms")
        )
        upsert(spark, table, counts, keys, add=["n_calls", "n_failed", "n_items", "total_ms"], notes=_progress(batch, "started_at", batch_id, seen))

    return run(calls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add).trigger(availableNow=True).start())


# ---- reviews -------------------------------------------------------------------


def review_stream_dedup_to_gold(reviews: DataFrame, spec: ModelSpec, sink: str, checkpoint: str) -> StreamingQuery:
    """Cleaned reviews scored into an append-only Gold sink, each review id once."""
    first = Q.clean_reviews(reviews).dropDuplicates(["review_id"])
    gold = gold_projection(S.score_table(first, spec).withColumn("processed_at", batch_time()))
    lead = ["review_id"] + [c for c in gold.columns if c != "review_id"]
    return _append_parquet(gold.select(*lead), sink, checkpoint)


def _scored_once(reviews: DataFrame, spec: ModelSpec) -> DataFrame:
    first = Q.clean_reviews(reviews).where(F.col("product_id").isNotNull()).dropDuplicates(["review_id"])
    return S.score_table(first, spec).withColumn("label", normalize_label(F.col("sentiment_label")))


def product_sentiment_stream(reviews: DataFrame, spec: ModelSpec, table: str, checkpoint: str) -> StreamingQuery:
    """Per-product counts and means kept current; each micro-batch rewrites only changed products."""
    scored = _scored_once(reviews, spec)
    valid_rating = F.when(F.col("rating").between(1, 5), F.col("rating"))
    summary = scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("label") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("label") == NEGATIVE).alias("n_negative"),
        F.avg("sentiment_score").alias("mean_score"),
        F.avg(valid_rating).alias("mean_rating"),
    )
    return _upsert_stream(reviews.sparkSession, summary, table, checkpoint, ["product_id"])


def review_sentiment_windows(
    reviews: DataFrame, spec: ModelSpec, table: str, checkpoint: str, order_col: str = "row_no", lateness: str = "90 days"
) -> StreamingQuery:
    """Daily positive and negative counts and mean confidence per product, by time written.

    Late reviews are told as in ``request_status_windows``.
    """
    arrived = on_time_stream(reviews, "submitted_at", order_col, lateness, f"{table}-on-time", checkpoint)
    scored = _scored_once(arrived.where(F.col("submitted_at").isNotNull()), spec)
    daily = scored.groupBy(F.window("submitted_at", "1 day").alias("w"), "product_id").agg(
        F.count_if(F.col("label") == POSITIVE).alias("n_positive"),
        F.count_if(F.col("label") == NEGATIVE).alias("n_negative"),
        F.avg("sentiment_score").alias("mean_score"),
    )
    out = daily.select(utc_day(F.col("w.start")).alias("day"), "product_id", "n_positive", "n_negative", "mean_score")
    return _upsert_stream(reviews.sparkSession, out, table, f"{checkpoint}/windows", ["day", "product_id"])


# ---- landed files ----------------------------------------------------------------


def by_extension(path: Column) -> Column:
    """``csv`` or ``json`` from a file name ending in .csv, .json or .jsonl."""
    return F.when(path.rlike(r"(?i)\.csv$"), F.lit("csv")).when(path.rlike(r"(?i)\.jsonl?$"), F.lit("json"))


@contextmanager
def listing_by_slots(spark: SparkSession) -> Iterator[None]:
    """Lists folders and files with one task per slot for as long as it lasts.

    Spark starts a task for each of up to 10,000 paths otherwise, and starting it takes
    longer than looking up a file.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def bronze_stream_to_gold(
    spark: SparkSession,
    landing: str,
    spec: ModelSpec,
    gold: str,
    checkpoint: str,
    format_of: Callable[[Column], Column] = by_extension,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Scores newly landed upload files into Gold, one folder per micro-batch.

    The file source lists new files only; each micro-batch passes its file
    paths (at most ``max_files_per_trigger``) to the batch readers, and
    writes its Gold rows to ``<gold>/batch_id=<n>`` with overwrite, so a
    replayed micro-batch replaces its own output instead of adding to it.
    """
    from reviewlens.plans.bronze import csv_reviews, json_reviews
    from reviewlens.plans.reviews import to_gold

    def score_files(batch: DataFrame, batch_id: int) -> None:
        files = batch.collect()
        parts = []
        csv = [r["path"] for r in files if r["format"] == "csv"]
        js = [r["path"] for r in files if r["format"] == "json"]
        if csv:
            parts.append(csv_reviews(spark, csv))
        if js:
            parts.append(json_reviews(spark, js))
        if not parts:
            return
        reviews = parts[0]
        for p in parts[1:]:
            reviews = reviews.unionByName(p)
        rows = to_gold(reviews.select("review_id", "review_text", "product_id", "rating"), spec)
        rows.withColumn("processed_at", batch_time()).write.mode("overwrite").parquet(f"{gold}/batch_id={batch_id}")

    with listing_by_slots(spark):
        listing = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .load(landing)
            .select("path", format_of(F.col("path")).alias("format"))
        )
        q = listing.writeStream.option("checkpointLocation", checkpoint).foreachBatch(score_files).trigger(availableNow=True)
        return run(q.start())
