"""Corpus operators on odd tables: clashing column names, no rows, repetitive texts, few labels."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reviewlens.llm import decontaminate, minhash, repeats, sharding, spotsigs, toxicity, warc
from reviewlens.llm.shared import new_folder

#: Names that the operators use for working columns.
WORKING = ["gone", "_id", "_hash", "asked", "_to", "_lead", "_at", "_rank", "c0", "bucket"]


@pytest.fixture()
def clashing(spark):
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = spark.createDataFrame([(i, f"{i} own words {passage}" if i % 2 else None, f"g{i // 4}") for i in range(40)], "doc_id long, text string, `group` string")
    return rows.withColumns({c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in WORKING})


def _carried(row) -> bool:
    return all(row[c] == f"{c}{row['doc_id']}" for c in WORKING)


def test_repeats_carry_columns_with_clashing_names(clashing):
    out = repeats.remove_repeats(clashing)
    assert out.columns == [*clashing.columns, "kept", "n_removed", "n_spans"]
    rows = out.collect()
    assert len(rows) == 40 and all(map(_carried, rows))
    assert sum(r["n_removed"] > 0 for r in rows) == 19


def test_shards_carry_columns_with_clashing_names(clashing):
    out = sharding.assign_shards(clashing, "doc_id", ["group"], 4)
    assert out.columns == [*clashing.columns, "shard", "slot"]
    rows = out.collect()
    assert all(map(_carried, rows))
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in range(4) for i in range(10)]


def test_tables_without_rows_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = new_folder(spark, "archives")
    assert warc.write_archives(pages, folder).count() == 0
    model = toxicity.fit_severity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    results = [
        repeats.remove_repeats(docs),
        minhash.near_duplicates(docs),
        decontaminate.find_leaks(docs, items),
        toxicity.score_severity(docs, model),
        *spotsigs.similar_texts(docs),
        warc.read_archives(spark, folder),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    full = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    assert decontaminate.find_leaks(full, items.limit(0)).count() == 0


def test_archives_do_not_depend_on_how_pages_are_dealt_out(spark):
    draw = random.Random(2)
    pages = [(draw.choice([None, *range(300)]), f"http://h/{i}", "".join(draw.choices("abcdef ", k=draw.randint(0, 400)))) for i in range(600)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifests = []
    for rows in (table.repartition(7), table.orderBy(F.desc("url")).coalesce(2)):
        manifest = warc.write_archives(rows, new_folder(spark, "archives"), roll_bytes=6_000, part_bytes=20_000)
        manifests.append(sorted(map(tuple, manifest.collect())))
    assert manifests[0] == manifests[1]
    names = [m[0] for m in manifests[0]]
    assert len({n.split("-")[1] for n in names}) > 3 and any(n.endswith("-00001.warc.gz") for n in names)
    assert sum(m[1] for m in manifests[0]) == 600


def test_archive_folders_of_hadoop_are_known_to_arrow():
    assert [warc.arrow_uri(f) for f in ("s3a://b/x", "s3n://b/x", "s3://b/x", "/tmp/s3a://x", "hdfs://n/x")] == ["s3://b/x", "s3://b/x", "s3://b/x", "/tmp/s3a://x", "hdfs://n/x"]


def _longest(item: list[int], doc: list[int], free_item: list[bool], free_doc: list[bool]) -> int:
    best = 0
    for i in range(len(item)):
        for j in range(len(doc)):
            n = 0
            while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and free_item[i + n] and free_doc[j + n]:
                n += 1
            best = max(best, n)
    return best


def test_tiles_are_disjoint_and_leave_no_match():
    draw = random.Random(9)
    for turn in range(150):
        letters = draw.choice([1, 2, 3, 6])
        item, doc = ([draw.randrange(letters) for _ in range(draw.randint(3, 40))] for _ in range(2))
        free_item, free_doc = [True] * len(item), [True] * len(doc)
        longest = _longest(item, doc, free_item, free_doc)
        found = decontaminate.tiles(item, doc, 3)
        assert max((n for _, _, n in found), default=0) == (longest if longest >= 3 else 0)
        for i, j, n in found:
            assert item[i : i + n] == doc[j : j + n] and all(free_item[i : i + n]) and all(free_doc[j : j + n])
            free_item[i : i + n] = free_doc[j : j + n] = [False] * n
        assert _longest(item, doc, free_item, free_doc) < 3


def test_markers_are_learnt_from_two_texts(spark):
    # Made-up texts; each invented marker stands in two labelled toxic texts and in one without a label.
    draw = random.Random(7)
    plain = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(40)]
    markers = ["vilest", "grubby", "snarled"]
    rows = [(3 * i + k, " ".join([*draw.choices(plain, k=40), m]), 1) for i, m in enumerate(markers) for k in range(3)]
    rows += [(100 + i, " ".join(draw.choices(plain, k=40)), 0) for i in range(90)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.where("doc_id >= 130 OR doc_id < 100 AND doc_id % 3 < 2").select("doc_id", "toxic")
    scored = toxicity.score_severity(table, toxicity.fit_severity(table.select("doc_id", "text"), labels)).collect()
    assert [r["doc_id"] for r in scored if (r["toxicity"] >= 0.5) != bool(r["toxic"])] == []
