"""Scoring requests held in a table: decode, validate, score and shape responses.

A request table has one row per delivery with at least ``route`` and a raw
JSON ``body``.  Every operator here is a projection: it adds columns to a
row from that row alone, so request tables of any size are processed
without a shuffle and one bad request never affects another.

Outcomes follow the service's rules:

* ``/predict`` takes ``{"text": string}`` of 1 to 5,000 code points;
* ``/predict/batch`` takes ``{"texts": [string, ...]}`` of 1 to 100 members,
  none blank after stripping white space (member length is not limited).

Rejected requests get status 422 and the first reason that applies, in the
order of ``REJECT_REASONS``; a request the model failed on gets 500.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import json as J
from reviewlens.functions.labels import normalize_label, round_score
from reviewlens.functions.text import MAX_REQUEST_CHARS, is_member_blank, tokens
from reviewlens.models import lexicon as L
from reviewlens.models.spec import ModelSpec
from reviewlens.operators.quality import MAX_BATCH_TEXTS

SINGLE_ROUTE = "/predict"
BATCH_ROUTE = "/predict/batch"

# Reject reasons, in the order in which they are tested.
REJECT_REASONS = (
    "no_body",
    "bad_json",
    "missing_field",
    "wrong_type",
    "too_short",
    "too_long",
    "empty_list",
    "too_many",
    "blank_member",
)

RESULT_TYPE = "struct<text:string,label:string,score:double,latency_ms:double>"


def _member_is_string(m: Column) -> Column:
    return m.isNotNull() & (F.schema_of_variant(m) == "STRING")


def _member_is_null(m: Column) -> Column:
    return m.isNull() | (F.schema_of_variant(m) == "VOID")


def decode_bodies(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds the decoded fields of a JSON request body.

    ``decode_error`` is ``no_body`` or ``bad_json`` (not one complete JSON
    object), else null.  ``text`` is the value of key ``text`` when it is a
    JSON string; ``texts`` the value of key ``texts`` when it is an array of
    strings and nulls.  ``text_type`` and ``texts_type`` name the JSON type
    found under each key, ``missing`` when absent, null when the body did not
    decode.  The private columns ``_text_v`` and ``_members`` keep the raw
    VARIANT values for validation; ``drop_private`` removes them.
    """
    b = F.col(body_col)
    out = J.with_values(df, _obj=J.parse_object(b)).withColumns(
        {
            "_text_v": J.field(F.col("_obj"), "text"),
            "_texts_v": J.field(F.col("_obj"), "texts"),
        }
    )
    members = J.as_variant_array(F.col("_texts_v"))
    decoded = F.col("_obj").isNotNull()
    out = out.withColumns(
        {
            "decode_error": F.when(b.isNull(), F.lit("no_body")).when(~decoded, F.lit("bad_json")),
            "text": J.as_string(F.col("_text_v")),
            "text_type": F.when(decoded, J.kind(F.col("_text_v"))),
            "texts_type": F.when(decoded, J.kind(F.col("_texts_v"))),
            "_members": members,
        }
    )
    all_str_or_null = F.forall(F.col("_members"), lambda m: _member_is_string(m) | _member_is_null(m))
    texts = F.when(
        all_str_or_null,
        F.transform(F.col("_members"), lambda m: F.when(_member_is_string(m), F.try_variant_get(m, "$", "string"))),
    )
    return out.withColumn("texts", texts).drop("_obj", "_texts_v")


def drop_private(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def single_reason() -> Column:
    """Reject reason of a decoded ``/predict`` row, null when valid."""
    n = F.length(F.col("text"))
    return (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(F.col("text_type") == "missing", F.lit("missing_field"))
        .when(F.col("text_type") != "string", F.lit("wrong_type"))
        .when(n < 1, F.lit("too_short"))
        .when(n > MAX_REQUEST_CHARS, F.lit("too_long"))
    )


def batch_reason() -> Column:
    """Reject reason of a decoded ``/predict/batch`` row, null when valid."""
    members = F.col("_members")
    any_not_string = F.exists(members, lambda m: ~_member_is_string(m))
    n = F.size(members)
    return (
        F.when(F.col("decode_error").isNotNull(), F.col("decode_error"))
        .when(F.col("texts_type") == "missing", F.lit("missing_field"))
        .when(F.col("texts_type") != "array", F.lit("wrong_type"))
        .when(any_not_string, F.lit("wrong_type"))
        .when(n == 0, F.lit("empty_list"))
        .when(n > MAX_BATCH_TEXTS, F.lit("too_many"))
        .when(F.exists(F.col("texts"), lambda t: is_member_blank(t)), F.lit("blank_member"))
    )


def with_reject_reason(df: DataFrame, route_col: str = "route") -> DataFrame:
    """Adds ``reject_reason`` by the rules of each row's route.

    Rows of any other route get ``unknown_route``.
    """
    r = F.col(route_col)
    return df.withColumn(
        "reject_reason",
        F.when(r == SINGLE_ROUTE, single_reason())
        .when(r == BATCH_ROUTE, batch_reason())
        .otherwise(F.lit("unknown_route")),
    )


#: From a text to ``struct<label, score, error>``; a scorer that fails on a text returns its message.
Scorer = Callable[[Column], Column]


def length_limited(spec: ModelSpec) -> Scorer:
    """The model without truncation: it fails on texts that do not fit its token limit."""

    def score(text: Column) -> Column:
        size = F.size(tokens(text))
        message = F.concat(F.lit("text has "), size.cast("string"), F.lit(f" tokens, limit is {spec.max_tokens}"))
        return F.when(size > spec.max_tokens, _scored(F.lit(None), F.lit(None), message)).otherwise(never_failing(spec)(text))

    return score


def never_failing(spec: ModelSpec) -> Scorer:
    """The model as the jobs use it: longer texts are cut at its token limit."""

    def score(text: Column) -> Column:
        # The lambda's variable holds the sentiment, so the text is scored once
        # however often its label and score are used.
        return F.transform(F.array(L.sentiment(text, spec)), lambda s: _scored(s["label"], s["score"], F.lit(None)))[0]

    return score


def _scored(label: Column, score: Column, error: Column) -> Column:
    return F.struct(label.cast("string").alias("label"), score.cast("double").alias("score"), error.cast("string").alias("error"))


def _result(text: Column, scored: Column) -> Column:
    """Response result of one text: normalized label, four-decimal score.

    The native lexicon backend runs inside the query's projection, with no
    separate model call to time, so its latency share is 0.0.
    """
    return F.struct(
        text.alias("text"), normalize_label(scored["label"]).alias("label"), round_score(scored["score"]).alias("score"), F.lit(0.0).alias("latency_ms")
    )


def answer_requests(df: DataFrame, spec: ModelSpec, route_col: str = "route", body_col: str = "body", scorer: Scorer | None = None) -> DataFrame:
    """Decodes, validates and scores every request of either route.

    Adds ``status`` (200, 422, 500 or 404 for an unknown route), ``reject_reason``,
    ``error``, ``n_texts``, the single result ``result``, the batch ``results`` and
    ``count``, ``total_ms``, ``model_id`` and ``version``.  Only valid rows
    reach the model: the text is nulled before scoring on invalid rows.

    A ``scorer`` may fail on a text.  Its request then has status 500 and the message
    for its first such text in ``error``; no other request is affected.
    """
    spec.require_kind("lexicon")
    d = with_reject_reason(decode_bodies(df, body_col), route_col)
    valid = F.col("reject_reason").isNull()
    r = F.col(route_col)
    single_ok, batch_ok = valid & (r == SINGLE_ROUTE), valid & (r == BATCH_ROUTE)
    asked = F.when(single_ok, F.array("text")).when(batch_ok, F.col("texts"))
    score = scorer or never_failing(spec)
    d = J.with_values(d, _scored=F.transform(asked, lambda t: F.struct(t.alias("text"), score(t).alias("s"))))
    error = F.get(F.filter("_scored", lambda x: x["s"]["error"].isNotNull()), F.lit(0))["s"]["error"] if scorer else F.lit(None).cast("string")
    d = d.withColumn("error", error).withColumn(
        "status",
        F.when(F.col("error").isNotNull(), F.lit(500)).when(valid, F.lit(200)).when(F.col("reject_reason") == "unknown_route", F.lit(404)).otherwise(F.lit(422)),
    )
    ok = F.col("status") == 200
    results = F.transform(F.when(ok, F.col("_scored")), lambda x: _result(x["text"], x["s"]))
    d = d.withColumns({"result": F.when(r == SINGLE_ROUTE, F.get(results, F.lit(0))), "results": F.when(r == BATCH_ROUTE, results)}).drop("_scored")
    return d.withColumns(
        {
            "count": F.when(batch_ok & ok, F.size("texts")).cast("int"),
            "n_texts": F.when(single_ok, F.lit(1)).when(batch_ok, F.size("texts")).otherwise(F.lit(0)).cast("int"),
            "total_ms": F.when(batch_ok & ok, F.round(F.aggregate("results", F.lit(0.0), lambda acc, x: acc + x["latency_ms"]), 1)),
            "model_id": F.when(ok, F.lit(spec.model_id)),
            "version": F.when(ok, F.lit(spec.version)),
        }
    )


def single_responses(answered: DataFrame) -> DataFrame:
    """``/predict`` rows as response records: status, text, label, score, latency and model."""
    return answered.where(F.col("route") == SINGLE_ROUTE).select(
        "request_id",
        "status",
        F.col("result.text").alias("text"),
        F.col("result.label").alias("label"),
        F.col("result.score").alias("score"),
        F.col("result.latency_ms").alias("latency_ms"),
        "model_id",
        "version",
    )


def batch_responses(answered: DataFrame) -> DataFrame:
    """``/predict/batch`` rows as response records: status, results in order, count and model."""
    return answered.where(F.col("route") == BATCH_ROUTE).select(
        "request_id",
        "status",
        F.col("results").cast(f"array<{RESULT_TYPE}>").alias("results"),
        "count",
        "model_id",
        "version",
        "total_ms",
    )


def outcomes(answered: DataFrame) -> DataFrame:
    """One outcome row per request: status, reason, error and number of texts."""
    return answered.select(
        "request_id", "route", "client_id", "received_at", "status", "reject_reason", "error", "n_texts"
    )


def flatten_results(batch: DataFrame) -> DataFrame:
    """One row per member of each accepted batch response, with its 1-based position."""
    return batch.where(F.col("status") == 200).select(
        "request_id", F.posexplode("results").alias("_pos", "_r")
    ).select(
        "request_id",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_r.text").alias("text"),
        F.col("_r.label").alias("label"),
        F.col("_r.score").alias("score"),
    )


def response_body(answered: DataFrame) -> Column:
    """The JSON response body of an answered request, for either route and status."""
    single = F.struct(F.col("result"), F.col("model_id"), F.col("version"))
    batch = F.struct(F.col("results"), F.col("count"), F.col("model_id"), F.col("version"), F.col("total_ms"))
    detail = F.struct(error_details().alias("detail"))
    return (
        F.when((F.col("status") == 200) & (F.col("route") == SINGLE_ROUTE), F.to_json(single))
        .when((F.col("status") == 200) & (F.col("route") == BATCH_ROUTE), F.to_json(batch))
        .when(F.col("status") == 500, F.to_json(F.struct(F.col("error").alias("detail"))))
        .otherwise(F.to_json(detail))
    )


_DETAIL_TYPE = "array<struct<type:string,loc:array<string>,msg:string>>"


def error_details() -> Column:
    """Each failed check of a rejected request: error type, location and message.

    Locations follow the request: ``["body"]``, ``["body", "text"]`` or
    ``["body", "texts", "<index>"]`` with a 0-based member index.  Every
    non-string member of a batch is listed on its own.
    """
    field = F.when(F.col("route") == SINGLE_ROUTE, F.lit("text")).otherwise(F.lit("texts"))
    reason = F.col("reject_reason")
    members = F.col("_members")
    indexed = F.transform(members, lambda m, i: F.struct(m.alias("m"), i.alias("i")))
    bad_members = F.transform(
        F.filter(indexed, lambda x: ~_member_is_string(x["m"])),
        lambda x: F.struct(
            F.lit("string_type").alias("type"),
            F.array(F.lit("body"), F.lit("texts"), x["i"].cast("string")).alias("loc"),
            F.lit("Input should be a valid string").alias("msg"),
        ),
    )

    def one(type_: str, msg: Column | str, loc_field: bool = True) -> Column:
        loc = F.array(F.lit("body"), field) if loc_field else F.array(F.lit("body"))
        m = F.lit(msg) if isinstance(msg, str) else msg
        return F.array(F.struct(F.lit(type_).alias("type"), loc.alias("loc"), m.alias("msg")))

    n = F.size(members).cast("string")
    details = (
        F.when(reason == "no_body", one("missing", "Field required", loc_field=False))
        .when(reason == "bad_json", one("json_invalid", "JSON decode error", loc_field=False))
        .when(reason == "missing_field", one("missing", "Field required"))
        .when((reason == "wrong_type") & (F.col("route") == SINGLE_ROUTE), one("string_type", "Input should be a valid string"))
        .when((reason == "wrong_type") & (F.col("texts_type") != "array"), one("list_type", "Input should be a valid list"))
        .when(reason == "wrong_type", bad_members)
        .when(reason == "too_short", one("string_too_short", "String should have at least 1 character"))
        .when(reason == "too_long", one("string_too_long", f"String should have at most {MAX_REQUEST_CHARS} characters"))
        .when(reason == "empty_list", one("too_short", "List should have at least 1 item after validation, not 0"))
        .when(
            reason == "too_many",
            one("too_long", F.concat(F.lit(f"List should have at most {MAX_BATCH_TEXTS} items after validation, not "), n)),
        )
        .when(reason == "blank_member", one("value_error", "Each text of a batch needs a character other than white space"))
        .when(reason == "unknown_route", one("not_found", "Not Found", loc_field=False))
    )
    return details.cast(_DETAIL_TYPE)
