"""Keyed tables and incremental loads that are cut off between their writes."""

from __future__ import annotations

import pytest

from reviewlens.plans import gold
from reviewlens.plans.tables import Tables
from reviewlens.sources import versions

COLUMNS = "id long, at int, name string, n long"


def _rows(spark, path):
    return sorted(map(tuple, versions.read_table(spark, path).collect()), key=str)


def test_upsert_keeps_the_newest_row_and_untouched_parts(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    versions.upsert(spark, path, spark.createDataFrame([(i, 1, f"a{i}", 1) for i in range(40)], COLUMNS), ["id"], "at")
    before = versions.latest(spark, path).parts
    versions.upsert(spark, path, spark.createDataFrame([(3, 2, None, 5), (3, 1, "old", 0), (7, 0, "late", 0), (50, 1, "new", 0)], COLUMNS), ["id"], "at")
    want = {i: (i, 1, f"a{i}", 1) for i in range(40)} | {3: (3, 2, None, 5), 50: (50, 1, "new", 0)}
    assert _rows(spark, path) == sorted(want.values(), key=str)
    after = versions.latest(spark, path).parts
    assert len({b for b in after if after[b] != before.get(b)}) <= 3
    versions.upsert(spark, path, spark.createDataFrame([], COLUMNS), ["id"], "at")
    assert _rows(spark, path) == sorted(want.values(), key=str)


def test_sums_add_up(spark, scratch_dir):
    for n in (2, None, 3):
        versions.upsert(spark, f"{scratch_dir}/sums", spark.createDataFrame([(1, n), (n, None)], "id long, n long"), ["id"], add=["n"])
    assert _rows(spark, f"{scratch_dir}/sums") == [(1, 5), (2, None), (3, None), (None, None)]


def test_a_run_cut_off_before_its_last_write_changes_nothing(spark, scratch_dir, small, monkeypatch):
    def stopped(*args):
        raise KeyboardInterrupt

    path = f"{scratch_dir}/table"
    versions.upsert(spark, path, spark.createDataFrame([(1, 1, "a", 1)], COLUMNS), ["id"])
    tables = Tables(spark, small)
    reviews, spec = tables.product_reviews, tables.model()
    gold.incremental_run(spark, reviews, spec, f"{scratch_dir}/gold", "2025-07-01")
    first = versions.read_table(spark, f"{scratch_dir}/gold").count()
    with monkeypatch.context() as cut:
        cut.setattr(versions, "commit", stopped)
        with pytest.raises(KeyboardInterrupt):
            versions.upsert(spark, path, spark.createDataFrame([(1, 2, "b", 1)], COLUMNS), ["id"])
        with pytest.raises(KeyboardInterrupt):
            gold.incremental_run(spark, reviews, spec, f"{scratch_dir}/gold", "2025-12-01")
    assert _rows(spark, path) == [(1, 1, "a", 1)]
    assert versions.read_table(spark, f"{scratch_dir}/gold").count() == first > 0
    # The next run takes up all that the other one left, and its mark is reached once.
    for _ in range(2):
        gold.incremental_run(spark, reviews, spec, f"{scratch_dir}/gold")
    written = versions.read_table(spark, f"{scratch_dir}/gold").drop("processed_at")
    whole = gold.to_gold(reviews, spec).drop("processed_at")
    assert written.exceptAll(whole).count() == whole.exceptAll(written).count() == 0


def test_counts_come_with_the_writing_pass(spark, scratch_dir, small):
    texts = [None, "", "  ", "\t", "good", "bad"]
    table = spark.createDataFrame([(t,) for t in texts], "review_text string")
    counts = gold.write_reviews(spark, table, Tables(spark, small).model(), f"{scratch_dir}/gold")
    assert counts == {"n_input": 6, "n_after_null": 5, "n_after_blank": 3}
    assert spark.read.parquet(f"{scratch_dir}/gold").count() == 3
    assert gold.write_gold(table, f"{scratch_dir}/plain") == 6
