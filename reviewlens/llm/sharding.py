"""Balanced label propagation: linked rows gather in one shard while shards stay even.

Rows that share a value in a link column are neighbours.  Each starts in a
shard drawn from its id.  In every round, a grouped count tells how many rows
of each link value sit in each shard, a join brings those votes to the rows,
and each row wants the shard with most of its neighbours.  Capacity quotas,
worked out from the k x k table of wanted moves, decide which share of them may
take place; rows of one link value are let through together.

A last pass makes the sizes exact: rows are ranked by (shard, link, id) over
the whole table and cut into runs whose lengths differ by one at most, so no
more than one group of neighbours is cut at each of the k - 1 borders (a group
larger than a shard spans as few shards as it can).

Votes are summed before they are shuffled and have at most k entries, so a link
shared by a third of all rows is one small row on its side of the join.

Defined cases: rows with a null link have no neighbours there; null ids sort
first; repeated rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.shared import saved


def _draw(*key: str) -> str:
    """SQL for a number in [0, 1) that the key alone decides."""
    return f"pmod(xxhash64({', '.join(key)}), 1048576) / 1048576"


def _quotas(wanted: dict[tuple[int, int], int], sizes: dict[int, int], shards: int, slack: float) -> dict[tuple[int, int], float]:
    """Share of the wanted moves from i to j that may take place.

    Moves both ways between two shards cancel out; beyond them, j takes what
    its capacity has room for, in proportion to the demand.
    """
    capacity = (1 + slack) * sum(sizes.values()) / shards
    shares = {}
    for (i, j), n in wanted.items():
        swaps = min(n, wanted.get((j, i), 0))
        demand = sum(max(0, m - wanted.get((j, h), 0)) for (h, to), m in wanted.items() if to == j)
        room = max(0.0, capacity - sizes.get(j, 0))
        rest = n - swaps
        shares[i, j] = (swaps + (min(rest, room * rest / demand) if demand else 0)) / n
    return shares


def assign_shards(rows: DataFrame, id_column: str, links: list[str], shards: int, rounds: int = 6, slack: float = 0.05) -> DataFrame:
    """Adds ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``rows`` should be narrow, since it is rewritten each round.  Stops early
    once no row wants to move.
    """
    given = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    # Numbered while at work, so that no name clashes with a working column.
    own = {c: f"c{i}" for i, c in enumerate(given)}
    names, id_column, links = list(own.values()), own[id_column], [own[c] for c in links]
    rows = rows.select(*(F.col(f"`{c}`").alias(n) for c, n in own.items())).select(*names, F.pmod(F.xxhash64(id_column), F.lit(shards)).cast("int").alias("shard"))
    current = saved(rows, "shards")
    lead = "CASE " + " ".join(f"WHEN {c} IS NOT NULL THEN xxhash64({c})" for c in links) + f" ELSE xxhash64({id_column}) END" if links else f"xxhash64({id_column})"
    for turn in range(rounds if links else 0):
        voted = current
        for k, link in enumerate(links):
            counts = ", ".join(f"count_if(shard = {s})" for s in range(shards))
            votes = (
                current.where(f"{link} IS NOT NULL")
                .groupBy(F.col(link).alias(f"_link{k}"))
                .agg(F.expr(f"array({counts}) AS _votes{k}"), F.expr(f"count(*) - 1 AS _others{k}"))
            )
            voted = voted.join(votes, F.col(link) == F.col(f"_link{k}"), "left")
        total = " + ".join(f"coalesce(_votes{k}[s], 0)" for k in range(len(links)))
        neighbours = " + ".join(f"coalesce(_others{k}, 0)" for k in range(len(links)))
        # On ties the neighbours agree on one shard, drawn anew for each link.
        ballots = f"transform(sequence(0, {shards - 1}), s -> struct({total} AS n, {_draw(lead, 's')} AS tie, s AS to))"
        wish = f"CASE WHEN {neighbours} > 0 THEN array_max({ballots}).to ELSE shard END AS _to"
        wishes = saved(voted.select(*names, "shard", F.expr(wish)), "wishes")
        moves = {(r["shard"], r["_to"]): r["count"] for r in wishes.groupBy("shard", "_to").count().collect()}
        wanted = {k: n for k, n in moves.items() if k[0] != k[1]}
        if not wanted:
            current = wishes.drop("_to")
            break
        sizes = {s: sum(n for (i, _), n in moves.items() if i == s) for s in range(shards)}
        if turn == rounds - 1:
            # The ranking below evens the sizes out, so the last stragglers may follow their neighbours.
            current = wishes.select(*names, F.col("_to").alias("shard"))
            break
        quotas = _quotas(wanted, sizes, shards, slack)
        shares = ", ".join(f"{quotas.get((i, j), 0):.6f}D" for i in range(shards) for j in range(shards))
        moved = f"{_draw(lead, str(turn), '1')} < array({shares})[shard * {shards} + _to]"
        current = saved(wishes.select(*names, F.expr(f"CASE WHEN {moved} THEN _to ELSE shard END AS shard")), "shards")
    return _even(current, ["shard", lead, id_column], shards, names).select(*(F.col(n).alias(c) for c, n in own.items()), "shard", "slot")


def _even(rows: DataFrame, order: list[str], shards: int, names: list[str]) -> DataFrame:
    """Ranks all rows by ``order`` and cuts the ranking into even shards."""
    spark = rows.sparkSession
    ordered = rows.withColumn("_lead", F.expr(order[1]))
    keys = [order[0], "_lead", order[2]]
    # The id holds the partition in its upper bits and the place in it below.
    ranked = saved(ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()), "ranked")
    parts = ranked.groupBy(F.shiftright("_at", 33).alias("_part")).count().orderBy("_part").collect()
    offsets, total = [], 0
    for part in parts:
        offsets.append((part["_part"], total))
        total += part["count"]
    # One row for each partition.
    starts = F.broadcast(spark.createDataFrame(offsets, "_part long, _before long"))
    rows_in_all = max(total, 1)
    return (
        ranked.join(starts, F.expr("shiftright(_at, 33) = _part"))
        .withColumn("_rank", F.expr(f"_before + (_at & {(1 << 33) - 1})"))
        .withColumn("shard", F.expr(f"int(((_rank + 1) * {shards} - 1) div {rows_in_all})"))
        .withColumn("slot", F.expr(f"_rank - shard * bigint({rows_in_all}) div {shards}"))
        .select(*names, "shard", "slot")
    )
