"""SpotSigs fingerprints: chains of content words that follow common words.

A run of common words is an anchor; it and the next two content words make one
signature.  Running text has anchors all over, while menus, lists and other
boilerplate have few, so two pages with the same story share signatures whatever
surrounds it.  A text's fingerprint is the sorted set of its signatures' hashes.

Everything is a Spark SQL expression over whole texts.

Defined cases: a null text is an empty one; in a text without any chain each word
is a signature, and a text without words has one, its own hash.  So equal texts
always have equal fingerprints and no fingerprint is empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux dans des du en est et il la le les ou par pour que qui sur un une "
    "con de del el en es las lo los no para por se su una y"
).split()

_ANCHOR = "(?<![^ ])(" + "|".join(sorted(set(ANCHORS))) + ") "


def signatures(text: str) -> str:
    """SQL for the sorted set of signature hashes (array<int>) of the text that ``text`` names."""
    words = rf"trim(regexp_replace(lower(coalesce({text}, '')), '[^\\p{{L}}\\p{{N}}]+', ' '))"
    # Common words are tied to the word that follows them: "of the house" becomes "of_the_house".
    tied = f"split(regexp_replace(concat({words}, ' '), '{_ANCHOR}', '$1_'), ' ')"
    chain = "IF(instr(w, '_') > 0 AND get(ws, i + 1) <> '', hash(w, substring_index(get(ws, i + 1), '_', -1)), NULL)"
    # A list of one, so that the words are worked out once and named ws.
    chains = f"flatten(transform(array({tied}), ws -> filter(transform(ws, (w, i) -> {chain}), h -> h IS NOT NULL)))"
    plain = f"IF({words} = '', array(hash(coalesce({text}, ''))), transform(split({words}, ' '), w -> hash(w)))"
    return f"transform(array({chains}), s -> array_sort(array_distinct(IF(size(s) > 0, s, {plain}))))[0]"


def fingerprint(signatures: str) -> Column:
    """A signature set as text: eight hexadecimal digits for each hash."""
    return F.expr(f"array_join(transform({signatures}, h -> lpad(hex(h & 4294967295L), 8, '0')), '')")


def likeness(a: str, b: str, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets.

    Sets whose lengths alone rule ``at_least`` out are not compared and give 0.
    """
    shared = f"size(array_intersect({a}, {b}))"
    exact = f"transform(array({shared}), n -> n / (size({a}) + size({b}) - n))[0]"
    return F.expr(f"IF(least(size({a}), size({b})) < {at_least}D * greatest(size({a}), size({b})), 0D, {exact})")


def similar_texts(docs: DataFrame, threshold: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Pairs of different signature sets at least ``threshold`` alike, and the members of each set.

    Returns (class_a, class_b, likeness) with class_a < class_b, and (doc_id,
    class_id), where a class is named by a hash of its set.  Equal sets are joined
    once, however many copies there are.

    Two sets can only reach the threshold if they share one of their few rarest
    signatures and lie in the same or neighbouring length classes, so these make
    the join key; its partners are then compared in full.
    """
    sets = docs.select("doc_id", F.expr(f"{signatures('text')} AS sigs")).withColumn("class_id", F.sha2(fingerprint("sigs").cast("binary"), 256))
    members = sets.select("doc_id", "class_id")
    classes = sets.groupBy("class_id").agg(F.first("sigs").alias("sigs"))
    each = classes.select("class_id", F.size("sigs").alias("n"), F.explode("sigs").alias("sig"))
    rarity = each.groupBy("sig").count()
    ordered = each.join(rarity, "sig").groupBy("class_id", "n").agg(F.array_sort(F.collect_list(F.struct("count", "sig"))).alias("by_rarity"))
    band = f"int(floor(ln(n) / {-math.log(threshold)}D + 1e-9D))"
    keys = ordered.select(
        "class_id", "n", F.expr(f"{band} AS band"), F.explode(F.expr(f"slice(by_rarity, 1, n - int(ceil({threshold}D * n - 1e-9D)) + 1).sig")).alias("sig")
    )
    other = keys.select(F.col("class_id").alias("class_b"), F.col("n").alias("n_b"), "sig", F.explode(F.expr("array(band, band + 1)")).alias("band"))
    # The shorter set (by class name where equally long) looks in its own band and is looked up from the one above.
    pairs = (
        keys.join(other, ["sig", "band"])
        .where(f"(n_b < n OR n_b = n AND class_b < class_id) AND n_b >= {threshold}D * n - 1e-9D")
        .select("class_id", "class_b")
        .distinct()
    )
    left = classes.select("class_id", F.col("sigs").alias("sigs_a"))
    right = classes.select(F.col("class_id").alias("class_b"), F.col("sigs").alias("sigs_b"))
    compared = pairs.join(left, "class_id").join(right, "class_b").withColumn("likeness", likeness("sigs_a", "sigs_b", threshold))
    found = compared.where(F.col("likeness") >= threshold).select(
        F.least("class_id", "class_b").alias("class_a"), F.greatest("class_id", "class_b").alias("class_b"), "likeness"
    )
    return found, members
