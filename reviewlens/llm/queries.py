"""Corpus jobs over a folder of tables: functions of (spark, folder) that return a DataFrame.

Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.byte_bpe import ByteBpe, decode, encode
from reviewlens.llm.decontaminate import find_leaks
from reviewlens.llm.lexical_search import search
from reviewlens.llm.minhash import near_duplicates
from reviewlens.llm.repeats import remove_repeats
from reviewlens.llm.shared import new_folder
from reviewlens.llm.sharding import assign_shards
from reviewlens.llm.substrings import remove_shared_words
from reviewlens.llm.token_counts import count_tokens
from reviewlens.llm.toxicity import fit_severity, score_severity
from reviewlens.llm.warc import read_archives, write_archives

#: Longest text, in tokens, that fits the training context.
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's training shard: equal texts together, row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("text_key")
    )
    return assign_shards(rows, "doc_id", ["text_key"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it outgrows the training context."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, _vocabulary("piece_bpe_32k.model")).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC files in a new shared folder and lists the records read back."""
    archives = new_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    bpe = ByteBpe.from_file(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(docs, bpe).drop("text"), bpe).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_severity(docs, _table(spark, folder, "labels"))
    return score_severity(docs, model).select("doc_id", "toxicity", "severity", "grade", (F.col("toxicity") >= 0.5).alias("is_toxic"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or in reordered passages, with that item."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 100 bytes that stand earlier are cut."""
    return remove_repeats(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to look for leaks and for material on its subject."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_shared_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all passages of 35 words that stand in several places are cut."""
    return remove_shared_words(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
