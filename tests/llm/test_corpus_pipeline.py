"""The stages of the corpus pipeline on rows whose ids repeat or are missing."""

from __future__ import annotations

import random

import corpus_pipeline
from reviewlens.llm.shared import saved


def test_rows_are_dropped_by_row_and_not_by_id(spark, scratch_dir):
    # Made-up documents and a made-up benchmark item.
    draw = random.Random(8)
    twice, clean, other, more, copied, item = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(6))
    rows = [(1, twice), (1, twice), (2, clean), (2, item), (None, item), (None, f"{item} {more}"), (None, other), (3, copied), (4, copied), (4, other + " end"), (None, copied)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name != "repeated_passages":
            docs = saved(stage(spark, docs, scratch_dir), name)
    assert sorted((r["doc_id"], r["text"]) for r in docs.collect()) == [(1, twice), (2, clean), (3, copied), (4, other + " end")]
