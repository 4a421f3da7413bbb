"""Groups of rows that links connect, inside a task and over the whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plushmetrics.llm.common import saved


def connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` for all i; ``parent`` names the first row of each row's group."""
    while True:
        roots_a, roots_b = parent[a], parent[b]
        apart = roots_a != roots_b
        if not apart.any():
            return
        a, b, roots_a, roots_b = a[apart], b[apart], roots_a[apart], roots_b[apart]
        np.minimum.at(parent, np.maximum(roots_a, roots_b), np.minimum(roots_a, roots_b))
        while not np.array_equal(parent, above := parent[parent]):
            parent[:] = above


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each id reaches over ``links`` (a, b): columns id and component_id.

    Alternates two steps until nothing changes: every id hands its larger neighbours, then its smaller ones, to the smallest
    id next to it.  This takes about as many rounds as the logarithm of the largest group.
    """
    ordered = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    edges, before = saved(ordered, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id")).union(
                edges.select("a", "a").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        larger = edges.join(least, "a").select(F.col("to").alias("a"), "b").where("a <> b").distinct()
        least = larger.groupBy("b").agg(F.min("a").alias("to"))
        smaller = larger.join(least, "b").select(F.col("to").alias("a"), F.col("a").alias("b")).where("a <> b")
        edges = saved(smaller.union(least.select(F.col("to").alias("a"), "b")).distinct(), "links")
