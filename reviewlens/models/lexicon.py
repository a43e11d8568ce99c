"""Lexicon sentiment model: signed token weights summed into one logit.

For a text, lower-case it and take its tokens (maximal runs of Unicode
letters and digits).  The first ``max_length - 2`` tokens are scored::

    z     = bias + sum of the weights of the scored tokens (0 when absent)
    label = class_labels[1] if z > 0 else class_labels[0]
    score = 1 / (1 + exp(-|z| / temperature))

which is the softmax of the logits ``[0, z / temperature]``.  Two forms are
given: column expressions, which keep scoring inside the JVM, and plain
Python, which the vectorised UDF backend calls on Arrow batches.
"""

from __future__ import annotations

import math

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import TOKEN_PATTERN, tokens
from reviewlens.models.spec import ModelSpec

_PY_TOKEN = regex.compile(TOKEN_PATTERN)


# Most distinct weight values for which a lexicon is looked up by set
# membership; a lexicon with more distinct weights uses the literal map.
MAX_WEIGHT_GROUPS = 64


def weights_map(spec: ModelSpec) -> Column:
    """The lexicon as a literal ``map<string,int>``; constant-folded by Catalyst."""
    spec.require_kind("lexicon")
    keys = sorted(spec.weights)
    if not keys:
        return F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<int>"))
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.lit(int(spec.weights[k])) for k in keys]),
    )


def weight_groups(spec: ModelSpec) -> dict[int, list[str]]:
    """Lexicon tokens grouped by their weight, zero weights left out."""
    groups: dict[int, list[str]] = {}
    for k in sorted(spec.weights):
        w = int(spec.weights[k])
        if w != 0:
            groups.setdefault(w, []).append(k)
    return groups


def weight_of(tok: Column, spec: ModelSpec) -> Column:
    """Weight of one token, 0 when it is not in the lexicon.

    A literal map is searched key by key, so each token is instead tested for
    membership in one set per distinct weight.  Catalyst turns each ``IN``
    list into a hash set, which makes a lookup cost a few hash probes
    whatever the size of the lexicon.
    """
    spec.require_kind("lexicon")
    groups = weight_groups(spec)
    if not groups:
        return F.lit(0).cast("bigint")
    if len(groups) > MAX_WEIGHT_GROUPS:
        return F.coalesce(F.try_element_at(weights_map(spec), tok), F.lit(0)).cast("bigint")
    expr = None
    for w, keys in groups.items():
        cond = tok.isin(*keys)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(0)).cast("bigint")


def in_lexicon(tok: Column, spec: ModelSpec) -> Column:
    """True when the token is a key of the lexicon (a hash-set probe)."""
    spec.require_kind("lexicon")
    keys = sorted(spec.weights)
    if not keys:
        return F.lit(False)
    return tok.isin(*keys)


def lexicon_member(spec: ModelSpec):
    """A one-argument predicate for ``F.filter``: is the token in the lexicon."""
    return lambda tok: in_lexicon(tok, spec)


def kept(toks: Column, spec: ModelSpec) -> Column:
    """The first ``max_length - 2`` tokens."""
    if spec.max_tokens == 0:
        return F.array().cast("array<string>")
    return F.slice(toks, 1, spec.max_tokens)


def weight_sum(toks: Column, spec: ModelSpec) -> Column:
    """Sum of the lexicon weights over a token array, each occurrence counted."""
    return F.aggregate(toks, F.lit(0).cast("bigint"), lambda acc, t: acc + weight_of(t, spec))


def logit(toks: Column, spec: ModelSpec, truncate: bool = True) -> Column:
    """``z`` as a double: bias plus the weight sum of the (kept) tokens."""
    scored = kept(toks, spec) if truncate else toks
    return F.lit(float(spec.bias or 0.0)) + weight_sum(scored, spec).cast("double")


def label_of(z: Column, spec: ModelSpec) -> Column:
    neg, pos = spec.class_labels[0], spec.class_labels[1]
    return F.when(z.isNull(), F.lit(None).cast("string")).when(z > 0, F.lit(pos)).otherwise(F.lit(neg))


def score_of(z: Column, spec: ModelSpec) -> Column:
    t = float(spec.temperature)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.abs(z) / F.lit(t)))


def lexicon_logits(toks: Column, spec: ModelSpec) -> Column:
    """Class logits ``[0, z / temperature]`` of the kept tokens."""
    z = logit(toks, spec)
    return F.array(F.lit(0.0), z / F.lit(float(spec.temperature)))


def sentiment(text: str | Column, spec: ModelSpec) -> Column:
    """``struct<label:string, score:double>`` for a text column; null for null text."""
    return sentiment_of(tokens(text), spec)


def sentiment_of(toks: Column, spec: ModelSpec) -> Column:
    """``struct<label:string, score:double>`` for a column of tokens; null for null."""
    spec.require_kind("lexicon")
    z = logit(toks, spec)
    # The logit is bound to a lambda variable, so label and score read one
    # evaluation of it instead of each expanding the whole expression.
    both = F.transform(
        F.array(z), lambda v: F.struct(label_of(v, spec).alias("label"), score_of(v, spec).alias("score"))
    )
    return F.when(toks.isNotNull(), F.get(both, 0))


# ---- Python form, for the vectorised UDF backend ---------------------------------


def py_tokens(text: str) -> list[str]:
    return _PY_TOKEN.findall(text.lower())


def py_logit(toks: list[str], spec: ModelSpec, truncate: bool = True) -> float:
    w = spec.weights
    scored = toks[: spec.max_tokens] if truncate else toks
    return float(spec.bias or 0.0) + float(sum(w.get(t, 0) for t in scored))


def py_label_score(z: float, spec: ModelSpec) -> tuple[str, float]:
    label = spec.class_labels[1] if z > 0 else spec.class_labels[0]
    return label, 1.0 / (1.0 + math.exp(-abs(z) / float(spec.temperature)))
