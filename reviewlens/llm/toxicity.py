"""Severity of toxic language, by cumulative-link ordinal regression on sparse text features.

Grades run from 0 (clean) to K - 1.  One weight vector serves all thresholds:
``P(grade > k) = sigmoid(w.x - t_k)`` with ``t_0 < t_1 < ...``, so the grades keep
their order, and the expected severity is the sum of these probabilities.

Features are a text's lower-case words and their first 4, 5 and 6 letters, so
an unseen form of a known stem still counts; a feature's value is
``log(1 + occurrences)``.  Spark counts them over a bounded sample of labelled
texts and keeps those that toxic texts use far more than clean ones, as long as
they mark texts that stronger ones do not; so their number is bounded by that of
the toxic texts in the sample.  The small model that comes of it is fitted on the driver and scores every whole text in
the scan's own tasks.

Defined cases: null and empty texts have severity 0; a document labelled twice
takes its highest grade, and of several texts under one id the last in order counts; null labels are left out; without labels of both kinds
nothing is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.shared import saved

_WORDS = re.compile(r"[^\W\d_]+")

#: Words that a worker remembers before it starts afresh.
MEMO_ENTRIES = 1 << 19


def _features(word: str) -> set[str]:
    """The word, and its first letters marked with a hyphen."""
    return {word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n)}


@dataclass
class SeverityModel:
    """Shared weights by feature, and the ordered thresholds between grades."""

    weights: dict[str, float] = field(default_factory=dict)
    thresholds: list[float] = field(default_factory=list)

    def scorer(self):
        """A function from texts to P(grade > k) for each threshold."""
        memo: dict[str, tuple[str, ...]] = {}

        def score(text: str | None) -> np.ndarray:
            if len(memo) > MEMO_ENTRIES:
                memo.clear()
            found: Counter = Counter()
            for word in _WORDS.findall((text or "").lower()):
                hit = memo.get(word)
                if hit is None:
                    hit = memo[word] = tuple(f for f in _features(word) if f in self.weights)
                if hit:
                    found.update(hit)
            if not found:
                return np.zeros(len(self.thresholds))
            x = sum(self.weights[f] * np.log1p(n) for f, n in found.items())
            return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - x, -50, 50)))

        return score


def fit_ordinal(text: np.ndarray, feature: np.ndarray, value: np.ndarray, width: int, grades: np.ndarray, steps: int = 1500, rate: float = 0.05, ridge: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of the cumulative-link model, by Adam on the full sample.

    Text number ``text[i]`` has ``value[i]`` of feature ``feature[i]``; what is not listed is 0.
    The first threshold is free; each later one adds an exponential, which keeps them ordered.
    Features are markers of toxicity, so no weight may fall below 0.
    """
    n = len(grades)
    k = int(grades.max())
    p = np.zeros(width + k)
    p[width] = 1.0
    above = (grades[:, None] > np.arange(k)).astype(np.float64)
    m, v = np.zeros_like(p), np.zeros_like(p)
    for step in range(1, steps + 1):
        gaps = np.exp(p[width + 1 :])
        t = p[width] + np.concatenate(([0.0], np.cumsum(gaps)))
        over = 1 / (1 + np.exp(np.clip(t - np.bincount(text, value * p[feature], n)[:, None], -50, 50)))
        # P(grade) is the difference of neighbouring cumulative probabilities.
        edge = np.concatenate((np.ones((n, 1)), over, np.zeros((n, 1))), axis=1)
        share = np.maximum(np.take_along_axis(edge, grades[:, None], 1) - np.take_along_axis(edge, grades[:, None] + 1, 1), 1e-9)
        slope = over * (1 - over)
        below = np.zeros_like(above)
        below[np.arange(n)[grades < k], grades[grades < k]] = 1
        reached = np.zeros_like(above)
        reached[np.arange(n)[grades > 0], grades[grades > 0] - 1] = 1
        pull = (below - reached) * slope / share / n
        by_t = -pull.sum(axis=0)
        by_text = pull.sum(axis=1)
        grad = np.concatenate((np.bincount(feature, value * by_text[text], width) + ridge * p[:width], [by_t.sum()], gaps * np.cumsum(by_t[::-1])[::-1][1:]))
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad * grad
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        np.maximum(p[:width], 0, out=p[:width])
    return p[:width], p[width] + np.concatenate(([0.0], np.cumsum(np.exp(p[width + 1 :]))))


def fit_severity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> SeverityModel:
    """Fits a model on at most ``max_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has doc_id and toxic.  Grades above 1 are taken as they are.  Where
    labels say only toxic or not, toxic texts are split in two grades: those with
    more marked words than the median are the severe ones.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("_grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The sample is bounded by max_rows pairs of numbers.  Its texts are written once, since they are read three times.
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    texts = saved(labelled.groupBy("doc_id").agg(F.max("text").alias("text"), F.max("_grade").alias("_grade")), "labelled")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used: dict[bool, Counter] = {True: Counter(), False: Counter()}
            for text, grade in zip(batch.column("text"), batch.column("_grade").to_pylist()):
                words = set(_WORDS.findall(text.as_py().lower()))
                used[grade > 0].update(set().union(*map(_features, words)))
                used[grade > 0][""] += 1
            names = list(used[True].keys() | used[False].keys())
            yield pa.RecordBatch.from_pydict(
                {"feature": names, "toxic": pa.array([used[True][f] for f in names], pa.int64()), "clean": pa.array([used[False][f] for f in names], pa.int64())}
            )

    # The empty feature counts the texts themselves.
    use = texts.select("text", "_grade").mapInArrow(counted, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = use.where("feature = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return SeverityModel()
    base = total["toxic"] / (total["toxic"] + total["clean"])
    # Log-likelihood ratio against chance.  The bound is low, so that two texts can make a marker where labels are few;
    # on held-out texts, higher bounds missed more toxic ones and spared no more clean ones.
    surprise = f"toxic * ln(toxic / (toxic + clean) / {base}D) + IF(clean > 0, clean * ln(clean / (toxic + clean) / {1 - base}D), 0)"
    marks = use.where(f"feature <> '' AND toxic > 0 AND toxic / (toxic + clean) > 0.8").withColumn("_surprise", F.expr(surprise)).where("_surprise >= 4")
    names = [r["feature"] for r in marks.orderBy(F.desc("_surprise"), "feature").select("feature").collect()]
    number = {f: i for i, f in enumerate(names)}

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = (set(_WORDS.findall(t.as_py().lower())) for t in batch.column("text"))
            at = [[number[f] for f in set().union(*map(_features, w)) if f in number] for w in words]
            yield pa.RecordBatch.from_arrays([batch.column("_grade"), pa.array(at, pa.list_(pa.int32()))], ["grade", "at"])

    marked = texts.select("text", "_grade").mapInArrow(held, "grade int, at array<int>").toArrow()
    at = marked.column("at").combine_chunks()
    feature, text = at.flatten().to_numpy(), np.repeat(np.arange(len(at)), at.value_lengths().to_numpy())
    order = np.argsort(feature, kind="stable")
    by_feature = np.split(text[order], np.searchsorted(feature[order], np.arange(1, len(names)))) if names else []
    chosen = [names[i] for i in _telling(by_feature, marked.column("grade").to_numpy() > 0)]
    if not chosen:
        return SeverityModel()
    place = {f: i for i, f in enumerate(chosen)}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, grade in zip(batch.column("text"), batch.column("_grade").to_pylist()):
                words = _WORDS.findall(text.as_py().lower())
                hits = Counter(place[f] for w in words for f in _features(w) if f in place)
                marked = sum(1 for w in words if any(f in place for f in _features(w)))
                rows.append({"grade": grade, "at": list(hits), "n": list(hits.values()), "marked": marked})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("grade", pa.int32()), ("at", pa.list_(pa.int32())), ("n", pa.list_(pa.int32())), ("marked", pa.int64())]))

    rows = texts.select("text", "_grade").mapInArrow(found, "grade int, at array<int>, n array<int>, marked long").collect()
    # In a fixed order, so that sums do not depend on how the rows arrive.
    rows.sort(key=lambda r: (r["grade"], r["marked"], r["at"], r["n"]))
    at = np.repeat(np.arange(len(rows)), [len(r["at"]) for r in rows])
    hit = np.array([f for r in rows for f in r["at"]], np.int64)
    value = np.log1p(np.array([n for r in rows for n in r["n"]], np.float64))
    grades = np.array([r["grade"] for r in rows])
    if grades.max() == 1:
        marked = np.array([r["marked"] for r in rows])
        grades = grades + ((grades == 1) & (marked > np.median(marked[grades == 1])))
    weights, thresholds = fit_ordinal(at, hit, value, len(chosen), grades)
    return SeverityModel({f: float(w) for f, w in zip(chosen, weights) if w > 0}, thresholds.tolist())


def _telling(by_feature: list[np.ndarray], toxic: np.ndarray, enough: int = 2, least: int = 2) -> list[int]:
    """The features, strongest first, that tell on at least ``least`` toxic texts which fewer than ``enough`` earlier ones mark.

    ``by_feature`` has the texts of each feature, in ascending order.  Copies of one
    toxic text make its harmless words look toxic as well; those texts are explained
    by their true markers before such words get a turn.
    """
    marks, kept, seen = np.zeros(len(toxic), int), [], set()
    for i, texts in enumerate(by_feature):
        # A word and its first letters often mark the very same texts.
        if (same := texts.tobytes()) in seen:
            continue
        seen.add(same)
        own = texts[toxic[texts]]
        if (marks[own] < enough).sum() >= least:
            kept.append(i)
            marks[own] += 1
    return kept


def score_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """Adds ``toxicity`` (chance of any grade above 0), ``severity`` (expected grade) and ``grade`` (the likeliest)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    new = T.StructType.fromDDL("toxicity double, severity double, grade int")
    docs = docs.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            over = [score(t.as_py()) for t in batch.column(text)]
            chance = [float(o[0]) if len(o) else 0.0 for o in over]
            grade = [int(np.argmax(-np.diff([1.0, *o, 0.0]))) for o in over]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chance, pa.float64()), pa.array([float(o.sum()) for o in over], pa.float64()), pa.array(grade, pa.int32())],
                [*batch.schema.names, *new.names],
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *new.fields]))
