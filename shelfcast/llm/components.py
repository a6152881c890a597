"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (a, b).

    Each step gives an id the smallest component among its neighbours, and
    then that component's own component, so long chains shrink fast. Both ends
    of a step are aggregated before they are shuffled, so an id with very many
    links is no burden for one task.
    """
    edges = staged(links.union(links.select("b", "a")).distinct())
    found = staged(edges.groupBy(F.col("a").alias("id")).agg(F.least("a", F.min("b")).alias("component")))
    while True:
        near = edges.join(found.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id"))
        lower = found.join(near.agg(F.min("component").alias("near")), "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("step")
        )
        jump = found.select(F.col("id").alias("step"), F.col("component").alias("jump"))
        moved = staged(
            lower.join(jump, "step", "left").select("id", "before", F.least("step", "jump").alias("component"))
        )
        found = moved.select("id", "component")
        if moved.where("component <> before").isEmpty():
            return found
