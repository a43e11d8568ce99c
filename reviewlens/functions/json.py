"""Column functions that decode JSON request bodies through Spark's VARIANT type.

``try_parse_json`` keeps JSON types intact, so a number is never mistaken for
a string the way a ``from_json`` cast to ``string`` would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import col_of


def parse_object(body: str | Column) -> Column:
    """VARIANT of the body when it is one complete JSON object, else null."""
    # The parser stops after the first value.  With the body as one of two members,
    # anything after it breaks the object or adds a third.  The other member is named
    # by the body's own digest, which no body can hold.
    text = col_of(body)
    digest = F.md5(text.cast("binary"))
    framed = F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit(',"'), digest, F.lit('":1}')))
    members = F.try_variant_get(framed, "$", "map<string,variant>")
    v = F.try_variant_get(framed, "$.body", "variant")
    return F.when((F.size(members) == 2) & F.map_contains_key(members, digest) & F.schema_of_variant(v).startswith("OBJECT"), v)


def with_values(df: DataFrame, **values: Column) -> DataFrame:
    """Adds columns that are worked out once, however often later filters and columns use them.

    Spark copies a column's expression into every filter that it moves below it.  It
    cannot do so with what a generator gives, so the values come out of one.
    """
    return df.select("*", F.inline(F.array(F.struct(*(v.alias(n) for n, v in values.items())))))


def field(obj: Column, key: str) -> Column:
    """VARIANT of ``obj[key]``; SQL null when the key is missing."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def kind(v: Column) -> Column:
    """JSON type name of a VARIANT: string, number, boolean, null, array or object.

    A SQL null (the key was absent) gives ``missing``.
    """
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("missing"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def as_string(v: Column) -> Column:
    """The decoded string when the VARIANT holds a JSON string, else null."""
    return F.when(kind(v) == "string", F.try_variant_get(v, "$", "string"))


def as_variant_array(v: Column) -> Column:
    """``array<variant>`` when the VARIANT holds a JSON array, else null."""
    return F.when(kind(v) == "array", F.try_variant_get(v, "$", "array<variant>"))


def is_json_integer(v: Column) -> Column:
    """True for a JSON number written without fraction or exponent."""
    s = F.schema_of_variant(v)
    return s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | (s.startswith("DECIMAL") & s.endswith(",0)"))
