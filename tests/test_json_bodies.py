"""Which request bodies count as one complete JSON object."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.functions.json import field, parse_object


def test_only_one_complete_object_is_accepted(spark):
    # Made-up request bodies, some of them broken on purpose.
    bodies = {
        '{"a":4}': True,
        '{"a":4}\n': True,
        ' {"a":4}\t': True,
        "{}": True,
        '{"a":4} junk}': False,
        '{"a":4}{"b":1}': False,
        '{"a":4},"end":1} junk': False,
        '{"a":4},"end":1}': False,
        '{"a":4},"b":{"c":1}': False,
        '{"a":4': False,
        "[1]": False,
        '"text"': False,
        "": False,
        None: False,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r["body"]: r["ok"] for r in rows.select("body", parse_object("body").isNotNull().alias("ok")).collect()}
    assert got == bodies


def test_fields_of_an_accepted_body(spark):
    row = spark.createDataFrame([('{"text":"hi"}\n',)], "body string").select(F.try_variant_get(field(parse_object("body"), "text"), "$", "string")).first()
    assert row[0] == "hi"
