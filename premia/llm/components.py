"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.files import store

ONE_TASK_LINKS = 200_000


def _join_few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest node that each node is linked to, by union-find over all links of a task."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
    if above:
        yield pa.RecordBatch.from_arrays([pa.array(list(above)), pa.array([top(x) for x in above])], ["a", "into"])


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in ``links`` (columns ``a`` and ``b``, whole numbers).

    Returns ``node`` and ``component``, the component's smallest node. Each round merges
    every node into one of its neighbours and keeps only the links between what remains:
    the smallest neighbour in even rounds, which settles stars at once, and a random one in odd
    rounds, which shortens paths. Once few links are left, one task joins them.
    """
    links = store(links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long")), "links")
    labels = None
    for turn in range(200):
        few = links.count() <= ONE_TASK_LINKS
        both = links.union(links.select("b", "a"))
        if few:
            nearest = links.coalesce(1).mapInArrow(_join_few, "a long, into long")
        elif turn % 2:
            drawn = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("draw"), F.col(c).alias("node"))
            nearest = both.groupBy("a").agg(F.min(drawn("b")).alias("x")).select("a", F.least(drawn("a"), "x")["node"].alias("into"))
        else:
            nearest = both.groupBy("a").agg(F.min("b").alias("x")).select("a", F.least("a", "x").alias("into"))
        nearest = store(nearest, "links")
        if labels is None:
            labels = nearest.toDF("node", "label")
        else:
            labels = store(labels.join(nearest, labels["label"] == nearest["a"], "left").select("node", F.coalesce("into", "label").alias("label")), "links")
        if few:
            break
        links = links.join(nearest.toDF("a", "to_a"), "a").join(nearest.toDF("b", "to_b"), "b").where("to_a <> to_b")
        links = store(links.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    else:
        raise RuntimeError("the components did not settle")
    least = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(least, "label").select("node", "component")
