"""Union-find over a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.common import materialize

TASK_LINKS = 500_000


def _order(column: str, turn: int) -> Column:
    """Rank of a node: by its own value in the first round, at random in later ones."""
    rank = F.xxhash64(F.lit(turn), F.col(column)) if turn else F.lit(0).cast("long")
    return F.struct(rank.alias("rank"), F.col(column).alias("node"))


def link_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (binary columns a, b): rows (node, root).

    While there are more links than one task should hold, every root joins the neighbour that
    comes first and links are rewritten to the new roots. Stars around their smallest node end in
    the first such round; from the second on the order is random, which removes a constant
    share of the roots each time. The links then left fit union-find in one task.
    """
    edges, moves = materialize(links.select("a", "b").filter("a != b").distinct()), []
    while edges.count() > TASK_LINKS:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        turn = len(moves)
        joined = materialize(
            both.groupBy("a").agg(F.min(_order("b", turn)).alias("first"))
            .select(F.col("a").alias("node"), F.least(_order("a", turn), "first")["node"].alias("root")))
        moves.append(joined)
        edges = materialize(
            edges.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b").filter("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    moves.append(edges.coalesce(1).mapInPandas(union_find, "node binary, root binary"))
    roots = moves[0]
    for joined in moves[1:]:
        roots = (roots.join(joined.toDF("root", "to"), "root", "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    return materialize(roots)


def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest connected node of every node in the links of one task."""
    parent: dict[bytes, bytes] = {}

    def find(node: bytes) -> bytes:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent.setdefault(parent[node], parent[node])
        return node

    for links in batches:
        for a, b in zip(links["a"], links["b"]):
            low, high = sorted((find(bytes(a)), find(bytes(b))))
            parent[high] = low
    yield pd.DataFrame({"node": list(parent), "root": [find(node) for node in parent]})
