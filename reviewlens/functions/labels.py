"""Column functions that shape labels and scores for responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw class names some checkpoints emit, and the readable labels they stand for.
LABEL_MAP = {"LABEL_0": "NEGATIVE", "LABEL_1": "POSITIVE"}


def normalize_label(label: Column) -> Column:
    """Exact, case-sensitive mapping of raw class names; anything else passes through."""
    m = F.create_map(*[F.lit(x) for kv in LABEL_MAP.items() for x in kv])
    return F.coalesce(F.try_element_at(m, label), label)


def round_score(score: Column) -> Column:
    """Four decimals, nearest to the exact binary value of the double.

    Ties between two four-decimal neighbours (true binary midpoints such as
    0.53125) go to the even digit.  ``bround`` on a double rounds its
    shortest decimal form, which differs from the exact value only when that
    form ends in a 5 at the fifth decimal; for those values the exact value
    is compared with the midpoint in integer arithmetic.
    """
    x = score.cast("double")
    ax = F.abs(x)
    q = F.bround(ax, 4)
    d5 = ax.try_cast("decimal(38,18)") * F.lit(100000)
    mid = F.floor(d5)
    is_mid = (d5 == mid) & (F.pmod(mid, F.lit(10)) == 5)
    # For |x| < 8 with an ulp of at least 2**-60, x * 2**60 is an exact integer.
    scaled = ax * F.lit(float(2**60))
    exact = is_mid & (ax < 8) & (scaled == F.floor(scaled))
    n = F.when(exact, scaled).try_cast("bigint").cast("decimal(38,0)")
    cmp = n * F.lit(100000).cast("decimal(38,0)") - mid.cast("decimal(38,0)") * F.lit(2**60).cast("decimal(38,0)")
    lower = (mid - 5) / F.lit(100000.0)
    upper = (mid + 5) / F.lit(100000.0)
    fixed = F.when(exact & (cmp > 0), upper).when(exact & (cmp < 0), lower).otherwise(q)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.signum(x) * fixed.cast("double"))
