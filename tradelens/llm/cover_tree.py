"""Exact top-k search by inner product with two cover trees, one over queries and one over data.

Both sides are cut into blocks of bounded size; each pair of blocks is searched in one task
and gives at most k rows per query. Within a pair, a node of the query tree is
compared with nodes of the data tree: if even the best possible score between their balls is
below the worst kth score of all queries in the node, the data node is skipped for all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 32
DATA_BLOCK, QUERY_BLOCK = 4096, 1024
POSITION_BITS = 20
NONE = np.iinfo(np.int64).min


class CoverTree:
    """Nested balls over the rows of ``points``; the children of a node cover it at half its radius.

    Node i has the point ``centre[i]``, the distance ``radius[i]`` to its farthest member, its
    ``members`` and its ``children``. What would be children of very few points go together
    into leaves.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.centre, self.radius, self.members, self.children = [], [], [], []
        self.root = self._node(np.arange(len(points)))
        self.centre = points[self.centre]
        self.norm = np.linalg.norm(self.centre, axis=1)
        self.radius = np.array(self.radius)

    def _node(self, members: np.ndarray) -> int:
        node, away = len(self.centre), self._distance(members[0], members)
        self.centre.append(members[0])
        self.radius.append(away.max())
        self.members.append(members)
        self.children.append(np.zeros(0, dtype=int))
        if len(members) > LEAF and away.max() > 0:
            groups, few, half = [], [], away.max() / 2
            while len(members):
                near = self._distance(members[0], members) <= half
                (groups if near.sum() > LEAF // 4 else few).append(members[near])
                members = members[~near]
            if few:
                few = np.concatenate(few)
                groups += [few[i:i + LEAF] for i in range(0, len(few), LEAF)]
            self.children[node] = np.array([self._node(group) for group in groups])
        return node

    def _distance(self, one: int, many: np.ndarray) -> np.ndarray:
        return np.linalg.norm(self.points[many] - self.points[one], axis=1)


class BlockSearch:
    """The k best data rows for each query; data rows are ordered by id, so ties go to the first."""

    def __init__(self, queries: np.ndarray, data: np.ndarray, own: np.ndarray, k: int):
        self.queries, self.data, self.own = CoverTree(queries), CoverTree(data), own
        self.best = np.full((len(queries), k), NONE)
        self._visit(self.queries.root, np.array([self.data.root]))

    def _promising(self, node: int, others: np.ndarray) -> np.ndarray:
        """Data nodes that may still improve a query in the node, most promising first."""
        q, d = self.queries, self.data
        bound = (d.centre[others] @ q.centre[node] + q.radius[node] * d.norm[others]
                 + d.radius[others] * (q.norm[node] + q.radius[node]))
        worst = self.best[q.members[node], -1].min() >> POSITION_BITS
        keep = bound + 1e-6 * np.abs(bound) + 1 >= worst
        return others[keep][np.argsort(-bound[keep])]

    def _visit(self, node: int, others: np.ndarray) -> None:
        others = self._promising(node, others)
        if len(self.queries.children[node]):
            inner = [self.data.children[o] if len(self.data.children[o]) else [o] for o in others]
            for child in self.queries.children[node]:
                self._visit(child, np.concatenate(inner).astype(int) if inner else others)
            return
        while len(others):
            leaves = [o for o in others if not len(self.data.children[o])]
            for at in range(0, len(leaves), 16):
                some = self._promising(node, np.array(leaves[at:at + 16]))
                if len(some):
                    self._score(self.queries.members[node], np.concatenate([self.data.members[o] for o in some]))
            inner = [self.data.children[o] for o in others if len(self.data.children[o])]
            others = self._promising(node, np.concatenate(inner)) if inner else np.zeros(0, dtype=int)

    def _score(self, rows: np.ndarray, columns: np.ndarray) -> None:
        scores = (self.queries.points[rows] @ self.data.points[columns].T).astype(np.int64)
        marks = (scores << POSITION_BITS) + ((1 << POSITION_BITS) - 1 - columns)
        marks[self.own[rows][:, None] == columns] = NONE
        both, k = np.concatenate([self.best[rows], marks], axis=1), self.best.shape[1]
        self.best[rows] = -np.sort(-np.partition(both, -k, axis=1)[:, -k:], axis=1)


def whole_steps(vector: Column, steps: int) -> Column:
    """Each component as floor(steps * x); null for a vector that is null or has a null or non-finite one."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("double"))
    return F.when(~bad & (F.size(vector) > 0), scaled)


def search_block(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    if not len(queries) or not len(data):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    data = data.sort_values("vec_id", kind="stable")
    ids = data["vec_id"].to_numpy()
    own = np.searchsorted(ids, queries["vec_id"].to_numpy())
    own[(own == len(ids)) | (ids[np.minimum(own, len(ids) - 1)] != queries["vec_id"].to_numpy())] = -1
    best = BlockSearch(np.stack(queries["vector"]), np.stack(data["vector"]), own, k).best
    row, rank = np.nonzero(best != NONE)
    marks = best[row, rank]
    return pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[row],
                         "vec_id": ids[(1 << POSITION_BITS) - 1 - (marks & ((1 << POSITION_BITS) - 1))],
                         "score": marks >> POSITION_BITS})


def one_block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("long")


def each_block(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, steps: int = 256,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows.

    Returns query_id, rank (from 1), vec_id, score. Components are turned into whole numbers,
    floor(steps * x), so scores are exact as long as they stay below 2**43. Ties go to the smaller
    id. A query has fewer rows if there are fewer others. Rows without an id and vectors that
    are null, empty, or hold a null or non-finite component take no part; vectors of
    different lengths aren't compared. A row that repeats an id counts once. An
    empty table gives an empty result.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), whole_steps(F.col(vector_col), steps).alias("vector"),
                           is_query.alias("asks"))
            .filter("vec_id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["vec_id"])
            .withColumn("length", F.size("vector")))
    sizes = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    data_blocks, query_blocks = -(-sizes["rows"] // DATA_BLOCK) or 1, -(-sizes["queries"] // QUERY_BLOCK) or 1
    keys = ["length", "data_block", "query_block"]
    data = (rows.withColumn("data_block", one_block(data_blocks))
            .withColumn("query_block", each_block(query_blocks)).select("vec_id", "vector", *keys))
    asked = (rows.filter("asks").withColumn("query_block", one_block(query_blocks))
             .withColumn("data_block", each_block(data_blocks)).select("vec_id", "vector", *keys))
    found = (asked.groupBy(*keys).cogroup(data.groupBy(*keys))
             .applyInPandas(lambda key, q, d: search_block(q, d, k), "query_id long, vec_id long, score long"))
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
