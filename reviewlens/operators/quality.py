"""Text cleaning and request validation as DataFrame and Column operators.

There are three notions of "empty text", one per path, and they are kept
apart on purpose:

* the table job drops null text and text with no code point other than U+0020;
* a single request needs 1 to 5,000 code points, so spaces alone pass;
* a batch member must keep a character after stripping ``STRIP_CLASS``.

Validators never drop rows.  They add ``accepted`` and ``reject_reason``
columns so that rejected rows can be quarantined beside accepted ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions import json as J
from reviewlens.functions.text import MAX_REQUEST_CHARS, col_of, has_non_space, is_member_blank, n_chars

MAX_BATCH_TEXTS = 100


def drop_null_text(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Rows whose text is not null; empty and white-space text stays."""
    return df.where(F.col(text_col).isNotNull())


def drop_blank_text(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Rows whose text holds a code point other than U+0020; text is not trimmed."""
    return df.where(F.col(text_col).isNotNull() & has_non_space(text_col))


def clean_reviews(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """The table job's cleaning: drop null, then blank, text."""
    return drop_blank_text(drop_null_text(df, text_col), text_col)


def text_length_reason(text: str | Column) -> Column:
    """Reject reason of the single-request length rule, null when accepted."""
    t = col_of(text)
    n = n_chars(t)
    return (
        F.when(t.isNull(), F.lit("null_text"))
        .when(n < 1, F.lit("too_short"))
        .when(n > MAX_REQUEST_CHARS, F.lit("too_long"))
    )


def validate_text_length(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Adds ``n_chars``, ``accepted`` and ``reject_reason`` by the 1 to 5,000 code point rule."""
    reason = text_length_reason(text_col)
    return df.withColumns(
        {
            "n_chars": n_chars(text_col).cast("int"),
            "reject_reason": reason,
        }
    ).withColumn("accepted", F.col("reject_reason").isNull())


def batch_size_reason(n_texts: Column) -> Column:
    return (
        F.when(n_texts.isNull(), F.lit("null_list"))
        .when(n_texts == 0, F.lit("empty_list"))
        .when(n_texts > MAX_BATCH_TEXTS, F.lit("too_many"))
    )


def member_checks(members: Column) -> tuple[Column, Column]:
    """Counts of non-string members and of blank string members of an ``array<variant>``."""
    n_bad_type = F.size(F.filter(members, lambda m: J.kind(m) != "string"))
    n_blank = F.size(
        F.filter(members, lambda m: (J.kind(m) == "string") & is_member_blank(J.as_string(m)))
    )
    return n_bad_type, n_blank


def _with_members(df: DataFrame, body_col: str) -> DataFrame:
    """Adds ``_members``, the array under key ``texts`` of a JSON object body, else null."""
    decoded = J.with_values(df, _body=J.parse_object(body_col))
    return J.with_values(decoded, _members=J.as_variant_array(J.field(F.col("_body"), "texts"))).drop("_body")


def validate_batch_size(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds ``n_texts``, ``accepted`` and ``reject_reason`` for the 1 to 100 texts rule.

    ``texts`` is the array under key ``texts`` of a JSON object body, else null.
    Members are not inspected.
    """
    n = F.when(F.col("_members").isNotNull(), F.size("_members")).cast("int")
    return (
        _with_members(df, body_col)
        .withColumn("n_texts", n)
        .withColumn("reject_reason", batch_size_reason(F.col("n_texts")))
        .withColumn("accepted", F.col("reject_reason").isNull())
        .drop("_members")
    )


def validate_batch_items(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Whole-list member check on batch bodies whose ``texts`` is a JSON array.

    Rows without such an array are left out.  ``bad_member`` (a JSON null or
    a non-string member) wins over ``blank_member``; ``n_bad`` counts every
    offending member of either kind.  An empty array passes this check.
    """
    out = _with_members(df, body_col).where(F.col("_members").isNotNull())
    n_bad_type, n_blank = member_checks(F.col("_members"))
    return (
        out.withColumns({"_n_type": n_bad_type, "_n_blank": n_blank})
        .withColumns(
            {
                "n_bad": (F.col("_n_type") + F.col("_n_blank")).cast("int"),
                "reject_reason": F.when(F.col("_n_type") > 0, F.lit("bad_member")).when(
                    F.col("_n_blank") > 0, F.lit("blank_member")
                ),
            }
        )
        .withColumn("accepted", F.col("reject_reason").isNull())
        .drop("_members", "_n_type", "_n_blank")
    )


def empty_text_matrix(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """The three definitions of empty text side by side, one boolean each."""
    t = F.col(text_col)
    return df.withColumns(
        {
            "table_kept": F.coalesce(t.isNotNull() & has_non_space(t), F.lit(False)),
            "single_accepted": F.coalesce(text_length_reason(t).isNull(), F.lit(False)),
            "member_accepted": F.coalesce(t.isNotNull() & ~is_member_blank(t), F.lit(False)),
        }
    )
