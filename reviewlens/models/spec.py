"""Model specifications: which classifier to run and with which settings.

A spec is a small, picklable value read from the ``model_specs`` table (and,
for lexicon models, from ``lexicon_weights``).  Scoring code receives a spec,
never a loaded model object, so the same spec can be shipped to every worker.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ModelError(ValueError):
    """The requested model is missing, ambiguous or of the wrong kind."""


@dataclass(frozen=True)
class ModelSpec:
    model_id: str
    version: str
    kind: str
    class_labels: tuple[str, ...]
    max_length: int
    batch_size: int
    bias: float | None = None
    temperature: float | None = None
    artifact_uri: str | None = None
    is_default: bool = False
    weights: MappingProxyType = field(default_factory=lambda: MappingProxyType({}))

    @property
    def max_tokens(self) -> int:
        """Content tokens that fit, after the two boundary tokens."""
        return max(self.max_length - 2, 0)

    def require_kind(self, *kinds: str) -> ModelSpec:
        if self.kind not in kinds:
            raise ModelError(f"model {self.model_id} is of kind {self.kind}, expected one of {kinds}")
        return self


def _spec_from_row(row, weights: dict[str, int] | None = None) -> ModelSpec:
    def num(x):
        return None if x is None or x != x else float(x)

    return ModelSpec(
        model_id=row["model_id"],
        version=row["version"],
        kind=row["kind"],
        class_labels=tuple(row["class_labels"]),
        max_length=int(row["max_length"]),
        batch_size=int(row["batch_size"]),
        bias=num(row["bias"]),
        temperature=num(row["temperature"]),
        artifact_uri=row["artifact_uri"],
        is_default=bool(row["is_default"]),
        weights=MappingProxyType(dict(weights or {})),
    )


def list_specs(specs: DataFrame, kind: str | None = None) -> list[ModelSpec]:
    """All specs of the catalog (optionally of one kind), ordered by model_id, without weights."""
    df = specs if kind is None else specs.where(F.col("kind") == kind)
    rows = df.collect()
    return sorted((_spec_from_row(r) for r in rows), key=lambda s: s.model_id)


def _lexicon_weights(weights: DataFrame, model_id: str) -> dict[str, int]:
    rows = weights.where(F.col("model_id") == model_id).select("token", "weight").distinct().collect()
    out: dict[str, int] = {}
    for r in rows:
        if r["token"] in out and out[r["token"]] != r["weight"]:
            raise ModelError(f"lexicon of {model_id} gives two weights to {r['token']!r}")
        out[r["token"]] = int(r["weight"])
    return out


def load_spec(specs: DataFrame, weights: DataFrame | None = None, model_id: str | None = None) -> ModelSpec:
    """The spec named ``model_id``, or the catalog's default model.

    Exactly one match is required; there is no fallback to another model.
    Lexicon models come with their weights.
    """
    if model_id is None:
        df = specs.where(F.col("is_default"))
        what = "default model"
    else:
        df = specs.where(F.col("model_id") == model_id)
        what = f"model {model_id}"
    rows = df.collect()
    if len(rows) != 1:
        raise ModelError(f"{what}: expected one catalog row, found {len(rows)}")
    spec = _spec_from_row(rows[0])
    if spec.kind == "lexicon":
        if weights is None:
            raise ModelError(f"lexicon model {spec.model_id} needs its weights table")
        spec = _spec_from_row(rows[0], _lexicon_weights(weights, spec.model_id))
    return spec


def load_lexicon_specs(specs: DataFrame, weights: DataFrame) -> list[ModelSpec]:
    """Every lexicon model of the catalog with its weights, ordered by model_id."""
    return [load_spec(specs, weights, s.model_id) for s in list_specs(specs, kind="lexicon")]
