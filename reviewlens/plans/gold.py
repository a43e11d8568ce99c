"""Writing Gold: Parquet sink, upsert by review id and incremental loads by ingest time.

A plain Gold folder is replaced whole by each run.  Upserts and incremental loads
change a table of versioned parts (``reviewlens.sources.versions``), so a run that is
cut off at any point loses nothing and can simply be repeated.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import has_non_space
from reviewlens.models.spec import ModelSpec
from reviewlens.plans.reviews import to_gold
from reviewlens.plans.tables import Tables
from reviewlens.sources import versions

log = logging.getLogger(__name__)

# Run time used by the registered sink, merge and incremental jobs, so that
# two runs of the same job write the same rows.
FIXED_RUN_TS = "2026-01-01 00:00:00"


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the session's checkpoint directory.

    That directory is the shared folder the cluster names for intermediate
    data, so every executor can reach what is written there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_gold(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Writes Gold as Parquet, replacing any earlier output of the folder, and returns its rows.

    Rows are counted as they are written, without another read.  An empty input still
    writes the schema, so the folder reads back as an empty table with every column.
    """
    written = Observation()
    w = df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return written.get["n"]


def write_reviews(
    spark: SparkSession, reviews: DataFrame, spec: ModelSpec, path: str, run_ts: dt.datetime | str | None = None, text_col: str = "review_text"
) -> dict[str, int]:
    """Cleans, scores and writes ``reviews`` as Gold in one pass.

    Returns the rows read (``n_input``), those with a text (``n_after_null``) and those
    with more than spaces in it (``n_after_blank``), which are the rows written.
    """
    counts, text = Observation(), F.col(text_col)
    read = reviews.observe(
        counts,
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(text.isNotNull()).alias("n_after_null"),
        F.count_if(text.isNotNull() & has_non_space(text)).alias("n_after_blank"),
    )
    to_gold(read, spec, run_ts, text_col).write.mode("overwrite").parquet(path)
    log.info("wrote %(n_after_blank)d of %(n_input)d reviews", counts.get)
    return counts.get


def clean_row_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows before cleaning, after dropping null and after dropping blank text, counted by the job that writes Gold."""
    t = Tables(spark, root)
    n = write_reviews(spark, t.product_reviews, t.model(), out or scratch_folder(spark, "gold-counted"), FIXED_RUN_TS)
    return spark.range(1).select(*(F.lit(n[c]).cast("bigint").alias(c) for c in ("n_input", "n_after_null", "n_after_blank")))


def gold_parquet_sink(spark: SparkSession, root: str, out: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """The Gold rows of the review table written twice to one folder, read back.

    The second write replaces the first, so the folder holds one run's rows.
    """
    from reviewlens.plans.reviews import reviews_to_gold

    out = out or scratch_folder(spark, "gold-sink")
    for _ in range(2):
        write_gold(reviews_to_gold(spark, root, run_ts=FIXED_RUN_TS), out, partition_by)
    return spark.read.parquet(out)


def gold_merge_by_review(spark: SparkSession, root: str, out: str | None = None, split_at: str = "2025-10-01") -> DataFrame:
    """Cleaned, scored reviews merged into an empty Gold table in two halves by ingest time."""
    t = Tables(spark, root)
    spec = t.model()
    out = out or scratch_folder(spark, "gold-merge")
    reviews = t.spread("product_reviews")
    cut = F.lit(split_at).cast("timestamp")
    for half in (reviews.where(F.col("ingested_at") < cut), reviews.where(F.col("ingested_at") >= cut)):
        gold = to_gold(half, spec, FIXED_RUN_TS)
        lead = ["review_id"] + [c for c in gold.columns if c != "review_id"]
        versions.upsert(spark, out, gold.select(*lead), ["review_id"], "ingested_at")
    return versions.read_table(spark, out)


def incremental_run(
    spark: SparkSession,
    reviews: DataFrame,
    spec: ModelSpec,
    path: str,
    mark: dt.datetime | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> None:
    """Scores reviews ingested after the previous run's mark and up to ``mark``, and adds them to Gold.

    ``mark`` defaults to the latest ingest time of the input.  The rows and their mark
    become part of the table in one step, so a run that was cut off is simply
    repeated, and a run with a mark that was reached before adds nothing.
    """
    old = versions.latest(spark, path)
    reached = max((int(m) for m in old.parts), default=None)
    source, up_to = (reviews, F.col("ingested_at")) if mark is None else (spark.range(1), F.lit(mark).cast("timestamp"))
    new = source.agg(F.max(F.unix_micros(up_to))).first()[0]
    if new is None or (reached is not None and new <= reached):
        return
    batch = reviews.where(F.col("ingested_at") <= F.timestamp_micros(F.lit(new)))
    if reached is not None:
        batch = batch.where(F.col("ingested_at") > F.timestamp_micros(F.lit(reached)))
    gold, folder = to_gold(batch, spec, run_ts), versions.new_part(path)
    n = write_gold(gold, folder)
    versions.commit(spark, path, versions.Version(old.step + 1, gold.schema, {**old.parts, str(new): folder}))
    log.info("incremental run added %d reviews", n)


def gold_incremental_by_ingest(
    spark: SparkSession, root: str, out: str | None = None, marks: tuple[str | None, ...] = ("2025-07-01", "2026-01-01", None)
) -> DataFrame:
    """Gold built by successive incremental runs at the given high-water marks."""
    t = Tables(spark, root)
    spec = t.model()
    out = out or scratch_folder(spark, "gold-incremental")
    reviews = t.spread("product_reviews")
    for m in marks:
        incremental_run(spark, reviews, spec, out, m, FIXED_RUN_TS)
    return versions.read_table(spark, out)


# Reference SQL of the cleaning counts, over the tables registered as views
# under their own names; tests compare the job with it.

CLEAN_ROW_COUNT_SQL = """
SELECT count(*) AS n_input,
       count(review_text) AS n_after_null,
       count(*) FILTER (WHERE review_text IS NOT NULL AND length(trim(review_text, ' ')) > 0) AS n_after_blank
FROM product_reviews
"""
