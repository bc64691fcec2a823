"""Connected components of a link table by alternating star contraction.

Every round hangs the neighbours of each node under their smallest neighbour: first the larger
ones, then the smaller ones.  The links stay in Spark tables; each round is written to the stage
folder, so lineage stays short and a lost executor costs one round.  The number of rounds grows
with the logarithm of the longest chain, not with the size of a component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunage.sources.stages import StageStore


def connected_components(store: StageStore, links: DataFrame, name: str = "components") -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    ``links`` has two columns of one ordered type, in either direction, repeated or not; nulls and
    links of a node with itself are left out.  A node without links to others has no row.
    """
    a, b = (F.col(c) for c in links.columns)
    current = store.stage(f"{name}_0", lambda: links.where(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    state, turn = _state(current), 0
    while state[0]:
        turn += 1
        current = store.stage(f"{name}_{turn}", lambda before=current: _contract(before))
        previous, state = state, _state(current)
        if state == previous:
            break
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select("low", "low").distinct())


def _state(links: DataFrame) -> tuple:
    """Number and order-free checksum of the links; two equal states are the same set of links."""
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
    return tuple(row)


def _contract(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    hung = both.where("other > node").join(least, "node").select(
        F.col("other").alias("high"), F.col("least").alias("low")).distinct()
    lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
    small = hung.join(lowest, "high")
    return small.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low")).union(
        lowest.select("high", F.col("least").alias("low"))).distinct()


def spanning_links(neighbours, count: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over ``count`` items.

    ``neighbours(item, rest)`` gives a boolean array that marks the members of the index array
    ``rest`` linked to ``item``.  Items leave ``rest`` once reached, so dense groups cost little
    more than one comparison per item.
    """
    rest, found = np.arange(count), []
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            item = waiting.pop()
            near = neighbours(item, rest)
            if near.any():
                reached = rest[near]
                rest = rest[~near]
                found.extend((int(item), int(other)) for other in reached)
                waiting.extend(reached)
    return found
