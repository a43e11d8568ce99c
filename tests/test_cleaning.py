"""Blank-text rules of the table job, the single request and the batch member."""

from __future__ import annotations

from reviewlens.operators import quality as Q

TEXTS = [
    (1, None),
    (2, ""),
    (3, "   "),
    (4, "\t"),
    (5, " 　"),
    (6, " x "),
    (7, "a" * 5000),
    (8, "a" * 5001),
    (9, "🙂" * 5000),
]


def _df(spark):
    return spark.createDataFrame(TEXTS, "review_id int, review_text string")


def test_table_cleaning_drops_null_and_space_only(spark):
    kept = sorted(r.review_id for r in Q.clean_reviews(_df(spark)).collect())
    # Only U+0020 counts as blank for the table job: tabs and U+00A0 stay.
    assert kept == [4, 5, 6, 7, 8, 9]


def test_single_request_length_rule(spark):
    rows = {r.review_id: r for r in Q.validate_text_length(_df(spark)).collect()}
    assert rows[2].accepted is False and rows[2].reject_reason == "too_short"
    assert rows[7].accepted is True
    assert rows[8].reject_reason == "too_long"
    # Length counts code points, so 5,000 emoji are accepted.
    assert rows[9].accepted is True and rows[9].n_chars == 5000


def test_empty_text_matrix(spark):
    rows = {r.review_id: r for r in Q.empty_text_matrix(_df(spark)).collect()}
    assert (rows[3].table_kept, rows[3].single_accepted, rows[3].member_accepted) == (False, True, False)
    assert (rows[5].table_kept, rows[5].member_accepted) == (True, False)
    assert rows[6].member_accepted is True
