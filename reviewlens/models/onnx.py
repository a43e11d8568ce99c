"""Encoder models in ONNX form, run on the workers over Arrow batches.

A model is its graph and its tokenizer, both read from the table of model files and
sent to the workers with the job.  Each worker loads them once.  Texts are cut at the
model's token limit and run together only with texts of equal length: nothing is
padded, so a text's result does not depend on its neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import onnxruntime
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from tokenizers import Tokenizer

from reviewlens.models.spec import ModelError, ModelSpec


@dataclass(frozen=True)
class Encoder:
    """An ONNX model ready to be sent to workers."""

    spec: ModelSpec
    graph: bytes
    tokenizer: str

    @property
    def key(self) -> str:
        return hashlib.sha256(self.graph + self.tokenizer.encode()).hexdigest()


def load_encoder(spec: ModelSpec, model_files: DataFrame) -> Encoder:
    """The graph and tokenizer of ``spec``; each has to be there exactly once."""
    spec.require_kind("onnx")
    wanted = model_files.where((F.col("model_id") == spec.model_id) & F.col("file_name").isin("model.onnx", "tokenizer.json"))
    rows = wanted.select("file_name", "content").limit(3).collect()
    files = {r["file_name"]: bytes(r["content"]) for r in rows}
    if len(rows) != 2 or len(files) != 2:
        raise ModelError(f"model {spec.model_id} needs one model.onnx and one tokenizer.json")
    return Encoder(spec, files["model.onnx"], files["tokenizer.json"].decode("utf-8"))


#: Pairs of tokens that one run of a model compares at most; memory grows with them.
TOKEN_PAIRS = 2**20

_LOADED: dict[str, tuple[onnxruntime.InferenceSession, Tokenizer]] = {}


def _loaded(model: Encoder) -> tuple[onnxruntime.InferenceSession, Tokenizer]:
    key = f"{model.key}-{model.spec.max_length}"
    if key not in _LOADED:
        options = onnxruntime.SessionOptions()
        # Spark runs one task per core already.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        # Memory of the largest run so far, and a plan for each shape, would be kept otherwise.
        options.enable_cpu_mem_arena = options.enable_mem_pattern = False
        tokenizer = Tokenizer.from_str(model.tokenizer)
        tokenizer.no_padding()
        tokenizer.enable_truncation(model.spec.max_length)
        _LOADED[key] = onnxruntime.InferenceSession(model.graph, options, providers=["CPUExecutionProvider"]), tokenizer
    return _LOADED[key]


def logits(texts: list[str], model: Encoder) -> np.ndarray:
    """One row of class logits per text."""
    session, tokenizer = _loaded(model)
    out = np.zeros((len(texts), len(model.spec.class_labels)))
    by_length: dict[int, list[tuple[int, list[int]]]] = {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text).ids
        by_length.setdefault(len(ids), []).append((i, ids))
    for length, rows in by_length.items():
        size = max(1, min(model.spec.batch_size, TOKEN_PAIRS // max(1, length) ** 2))
        for at in range(0, len(rows), size):
            part = rows[at : at + size]
            ids = np.array([r[1] for r in part], np.int64)
            out[[r[0] for r in part]] = session.run(["logits"], {"input_ids": ids, "attention_mask": np.ones_like(ids)})[0]
    return out


def score_with_encoder(df: DataFrame, model: Encoder, text_col: str = "review_text") -> DataFrame:
    """Adds ``sentiment_label``, ``sentiment_score`` (its softmax probability) and ``margin`` (second minus first logit).

    All three are null for null text.
    """
    added = StructType([StructField("sentiment_label", StringType()), StructField("sentiment_score", DoubleType()), StructField("margin", DoubleType())])
    df = df.drop(*added.names)
    names, labels = df.columns, np.array(model.spec.class_labels, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(names.index(text_col))
            x = logits([t or "" for t in column.to_pylist()], model)
            top = x.argmax(axis=1)
            score = 1 / np.exp(x - x.max(axis=1, keepdims=True)).sum(axis=1) if len(x) else np.empty(0)
            missing = column.is_null().to_numpy(zero_copy_only=False)
            values = [pa.array(labels[top], pa.string(), mask=missing), pa.array(score, mask=missing), pa.array(x[:, 1] - x[:, 0], mask=missing)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *values], [*names, *added.names])

    return df.mapInArrow(run, StructType([*df.schema.fields, *added.fields]))
