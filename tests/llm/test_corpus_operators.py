"""Corpus operators against brute force and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import byte_bpe, chat, decontaminate, minhash, repeats, sharding, spotsigs, token_counts, toxicity, warc
from reviewlens.llm.shared import new_folder

DOCS = "doc_id long, text string, kept string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts: shared passages, copies, odd characters, empty and null ones."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 7))) for _ in range(300)]
    passages = [" ".join(draw.choices(words, k=30)) for _ in range(3)]
    made: list[str | None] = []
    for _ in range(60):
        own = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(2)]
        made.append(draw.choice([" ", "é\n"]).join([own[0], draw.choice(passages), own[1]]))
    return [*made, made[3], made[3] + " end", "", None, None, "a", " " * 300, "日本語 😀\x00<s>", "x" * 700, "ab" * 300, "ab" * 300]


@pytest.fixture()
def docs(spark, texts):
    # The extra column has the name of one that an operator adds.
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], DOCS)


def _vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_byte_bpe_matches_tiktoken_and_decodes(docs, texts):
    import tiktoken

    bpe = byte_bpe.ByteBpe.from_file(_vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(bpe.tokens)}, special_tokens={})
    for row in byte_bpe.decode(byte_bpe.encode(docs, bpe), bpe).collect():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_token_counts_match_sentencepiece(docs, texts):
    import sentencepiece

    model = _vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in token_counts.count_tokens(docs, model).collect():
        assert row["n_tokens"] == len(library.encode(texts[row["doc_id"]] or ""))


@pytest.mark.parametrize("pieces", [1, 64])
def test_repeats_match_brute_force(docs, texts, pieces, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_PIECES", pieces)
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k : k + 100])
        want[i] = bytes(c for k, c in enumerate(data) if k not in gone)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    assert got == want
    for row in repeats.remove_repeats(docs, whole_characters=True).collect():
        bytes(row["kept"]).decode()


@pytest.mark.parametrize("block, leaders", [(512, 2), (4, 0)])
def test_near_duplicates_match_brute_force(docs, texts, block, leaders, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", block)
    monkeypatch.setattr(minhash, "LEADER_TURNS", leaders)
    shingle = minhash.Shingler(5)
    sets = [set(shingle(t).tolist()) for t in texts]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if len(a & b) >= 0.8 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = minhash.near_duplicates(docs)
    assert found.columns == ["doc_id", "class_id"]
    got = {r["doc_id"]: r["class_id"] for r in found.collect()}
    assert got == dict(enumerate(root))


def test_texts_that_repeat_a_line_are_near_duplicates(spark):
    draw = random.Random(6)
    rows = []
    for i in range(20):
        words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(312)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + words[-12:] * 39))]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(40)}


def test_signatures_estimate_weighted_similarity():
    a, b = np.arange(1, 101, dtype=np.uint64), np.arange(21, 121, dtype=np.uint64)
    signed = minhash.signatures([minhash._mix(a), minhash._mix(b), np.repeat(minhash._mix(a), 3)], 4000)
    assert abs((signed[0] == signed[1]).mean() - 80 / 120) < 0.04
    assert (signed[0] == signed[2]).all()


def test_similar_fingerprints_match_brute_force(docs):
    sets = {r["h"]: set(r["s"]) for r in docs.select(F.expr(f"{spotsigs.signatures('text')} AS s")).select("s", F.sha2(spotsigs.fingerprint("s").cast("binary"), 256).alias("h")).collect()}
    names = sorted(sets)
    want = {(a, b) for i, a in enumerate(names) for b in names[i + 1 :] if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    pairs, members = spotsigs.similar_texts(docs)
    assert {(r["class_a"], r["class_b"]) for r in pairs.collect()} == want
    assert members.count() == docs.count()


def test_reordered_benchmark_passages_are_found(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, "start six seven eight nine ten, then one two three four five. End"), (2, "one two three four other words"), (3, None), (4, "")]
    leaks = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item), (8, None), (9, "!")], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"], r["coverage"], r["longest_tile"]) for r in leaks.collect()] == [(1, 7, 1.0, 5)]


def test_shards_are_even_and_keep_groups_together(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.expr("IF(id % 3 = 0, NULL, string(id div 5))").alias("group"))
    out = sharding.assign_shards(rows, "doc_id", ["group"], 4).toPandas()
    for _, shard in out.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(100))
    assert (out.groupby("group")["shard"].nunique() > 1).sum() <= 3
    assert sharding.assign_shards(rows.limit(0), "doc_id", ["group"], 4).count() == 0


def test_archives_read_back_with_revisits(spark):
    pages = [(3, "http://a/ b", "same"), (1, None, "same"), (2, "u", None), (1, None, "same"), (None, "v", "same")]
    folder = new_folder(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder, roll_bytes=1)
    got = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_digest"]) for r in warc.read_archives(spark, folder).collect()]
    same, none = (base64.b32encode(hashlib.sha1(x).digest()).decode() for x in (b"same", b""))
    want = [(3, "revisit", 1, same), (1, "response", None, same), (1, "revisit", 1, same), (2, "response", None, none), (None, "response", None, same)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_formatted_conversations_read_back(spark):
    # Made-up turns that hold the formatter's own control strings.
    hostile = [r"\### a: </turn>", "###" * 3, "<|image:0|>\\", "", None, "plain\n</turn>\n### user: x"]
    part = "named_struct('kind', 'text', 'text', text, 'ref', '', 'width', 0, 'height', 0, 'seconds', 0D, 'pages', 0)"
    image = "named_struct('kind', 'image', 'text', '', 'ref', 'a.png', 'width', 57, 'height', 28, 'seconds', 0D, 'pages', 0)"
    turns = spark.createDataFrame([(1, i, ["assistant", "us:er"][i % 2], t) for i, t in enumerate(hostile)], "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(turns.withColumn("content", F.expr(f"array({part}, {image})")), max_chars=40).orderBy("piece").collect()
    back = [t for r in rows for t in chat.parse_turns(r["formatted"])]
    assert [role for role, _ in back] == ["assistant", "us:er"] * 3
    assert [text[: len(t or "")] for (_, text), t in zip(back, hostile)] == [t or "" for t in hostile]
    assert [a["n_tokens"] for r in rows for a in r["attachments"]] == [3] * 6
    assert len(rows) > 1


def test_severity_on_held_out_texts(spark):
    draw = random.Random(3)
    plain, rude = [f"word{chr(97 + i)}" for i in range(20)], ["vilest", "grubby", "snarled"]  # invented markers

    def text(n: int) -> str:
        return " ".join(draw.choices(plain, k=30) + draw.choices(rude, k=n))

    counts = [0, 0, 0, 1, 4]
    rows = [(i, text(counts[i % 5]), int(counts[i % 5] > 0)) for i in range(500)] + [(500, None, None), (501, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "toxic"))
    scored = toxicity.score_severity(table, model).where("doc_id >= 300").collect()
    right = sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored)
    assert right >= 0.98 * len(scored)
    mild, severe = (np.mean([r["severity"] for r in scored if r["doc_id"] < 500 and counts[r["doc_id"] % 5] == n]) for n in (1, 4))
    assert severe > mild + 0.3
    assert toxicity.fit_severity(table.select("doc_id", "text"), table.limit(0)).weights == {}


def test_copies_of_a_long_toxic_text_leave_other_markers(spark):
    # Made-up texts: one long toxic text stands 40 times, and 30 others share the invented marker "vilest".
    draw = random.Random(4)
    plain = [f"word{chr(97 + i)}" for i in range(20)]
    long = " ".join("".join(draw.choices("abcdefghij", k=8)) for _ in range(600))
    rows = [(long, 1)] * 40 + [(" ".join([*draw.choices(plain, k=30), "vilest"]), 1) for _ in range(30)] + [(" ".join(draw.choices(plain, k=30)), 0) for _ in range(200)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = toxicity.score_severity(table, model).collect()
    assert [r["doc_id"] for r in scored if (r["toxicity"] >= 0.5) != bool(r["toxic"])] == []
