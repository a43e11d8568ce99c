"""The corpus pipeline: from raw documents to token-ready text.

Each stage takes the documents that the one before it kept and returns a table
with the same columns; the last adds token ids.  Stages are written as Parquet
and read again, so a failed run resumes from whole tables, and no stage's plan
carries the ones before it.

Document ids may be null or stand in several rows, so the first stage gives every
row a ``row_key`` of its own.  It is written with the table, and later stages
decide by it which rows to drop; the last one leaves it out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.byte_bpe import ByteBpe, decode, encode
from reviewlens.llm.decontaminate import find_leaks
from reviewlens.llm.minhash import near_duplicates
from reviewlens.llm.repeats import remove_repeats
from reviewlens.llm.shared import saved
from reviewlens.llm.toxicity import fit_severity, score_severity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, and adds ``row_key``."""
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    keyed = docs.withColumn("row_key", F.monotonically_increasing_id())
    return score_severity(keyed, model).where("toxicity < 0.5").select(keyed.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row of every class of near-duplicates: that with the smallest id, or any if none has an id."""
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    copies = near_duplicates(docs.select(place.alias("doc_id"), "text")).where("doc_id <> class_id").select("doc_id.row_key")
    return docs.join(copies, "row_key", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that stand earlier in the corpus; documents stay, if need be empty."""
    kept = remove_repeats(docs, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.decode("kept", "UTF-8"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    keyed = docs.select(F.col("row_key").alias("doc_id"), "text")
    leaks = find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("doc_id").alias("row_key")).distinct()
    return docs.join(leaks, "row_key", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the byte-level BPE ids of every text, and whether they decode to it."""
    bpe = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode(encode(docs.drop("row_key"), bpe), bpe)
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.withColumn("round_trip", exact).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
