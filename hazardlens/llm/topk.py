"""Exact inner-product search with ball trees.

Vectors are dealt into shards, each with a ball tree of its own. For a query,
no vector in a ball scores more than (query . centre) + |query| * radius, so a
search opens the balls by that bound and stops at the k-th score found so far.
Each query first searches one shard; its k-th score there is the floor from
which the searches of all other shards start.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazardlens.llm.texts import stored
from hazardlens.session import ship_package

#: Rows of a shard at most, and queries that search it at once; fewer where vectors are so long
#: that they would take over GROUP_BYTES.
SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 4096, 16384, 48
GROUP_BYTES = 1 << 25
SCALE = 1024


def scaled(vectors: pd.Series) -> np.ndarray:
    """floor(1024 * x) of every component: whole numbers, as floats where sums of products stay exact."""
    whole = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * SCALE)
    if whole.size and np.abs(whole).max() ** 2 * whole.shape[1] >= 1 << 52:
        return np.array([[int(x) for x in row] for row in whole], object).reshape(whole.shape)
    return whole


class BallTree:
    """Balls over rows of ``x``; ``order[first[i]:last[i]]`` are the rows of ball i."""

    def __init__(self, x: np.ndarray):
        self.order = np.arange(len(x))
        self.first, self.last, self.children, centres, radii = [], [], [], [], []
        points, todo = x.astype(np.float64), [(0, len(x), None)]
        while todo:
            a, b, parent = todo.pop()
            rows = self.order[a:b]
            own = points[rows]
            centre = own.mean(0)
            away = np.sqrt(((own - centre) ** 2).sum(1))
            if parent is not None:
                self.children[parent].append(len(radii))
            node = len(radii)
            self.first.append(a)
            self.last.append(b)
            self.children.append([])
            centres.append(centre)
            radii.append(away.max())
            if b - a > LEAF_ROWS and away.max() > 0:
                # Halve along the line from the farthest point to the one farthest from it.
                one = own[away.argmax()]
                two = own[((own - one) ** 2).sum(1).argmax()]
                self.order[a:b] = rows[np.argsort(own @ (two - one), kind="stable")]
                todo += [((a + b) // 2, b, node), (a, (a + b) // 2, node)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bounds of the inner products, by ball and query, with room for rounding."""
        q = queries.astype(np.float64)
        sizes = np.sqrt((q ** 2).sum(1))
        top = self.centres @ q.T + np.outer(self.radii, sizes)
        return top + 1 + 1e-9 * np.outer(np.abs(self.centres).sum(1) + self.radii, sizes)


def search(ids: np.ndarray, x: np.ndarray, query_ids, queries: np.ndarray, floors, k: int) -> list[tuple]:
    """(query_id, vec_id, score) of up to ``k`` best rows of one shard for each query, none below its floor."""
    tree, out = BallTree(x), []
    bounds = tree.bounds(queries)
    for c, (query_id, q, floor) in enumerate(zip(query_ids, queries, floors)):
        best: list = []  # a heap of (score, -id): its first is the k-th best
        todo = [(-bounds[0, c], 0)]
        while todo:
            bound, node = heapq.heappop(todo)
            if -bound < floor or len(best) == k and -bound < best[0][0]:
                break
            if tree.children[node]:
                for child in tree.children[node]:
                    heapq.heappush(todo, (-bounds[child, c], child))
                continue
            rows = tree.order[tree.first[node]:tree.last[node]]
            for score, vec_id in zip((x[rows] @ q).tolist(), ids[rows].tolist()):
                found = int(score), -vec_id
                if score < floor or vec_id == query_id or len(best) == k and found <= best[0]:
                    continue
                heapq.heappush(best, found) if len(best) < k else heapq.heapreplace(best, found)
        out += [(query_id, -v, s) for s, v in best]
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, *, vec_id: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of every query row.

    The score is the inner product of the vectors' components, each turned
    into floor(1024 * x); ties go to the smaller id. Fewer rows come back if
    there are fewer candidates. Vectors that are null, empty or hold a null or
    non-finite component take no part, nor do rows without an id; vectors of
    different lengths do not meet. Scores beyond a long are cut to its range.
    """
    ship_package(vectors.sparkSession)
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))
    valid = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                           is_query.alias("asks")) \
        .where("id is not null and size(v) > 0").where(~F.exists("v", bad))
    valid = stored(valid.withColumn("dims", F.size("v")), "vectors")
    n_rows, n_queries, longest = valid.agg(F.count("*"), F.count_if("asks"), F.max("dims")).first()
    fit = max(1, GROUP_BYTES // (8 * (longest or 1)))
    shards, blocks = -(-n_rows // min(SHARD_ROWS, fit)) or 1, -(-n_queries // min(BLOCK_QUERIES, fit)) or 1
    home = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = valid.withColumn("shard", home).withColumn("block", each(blocks))
    queries = valid.where("asks").withColumn("block", block).withColumn("home", home)
    keys = ["dims", "shard", "block"]

    def find(mine: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(mine) and len(asked):
            both = scaled(pd.concat([mine["v"], asked["v"]]))
            found = search(mine["id"].to_numpy(), both[:len(mine)], asked["id"].tolist(), both[len(mine):],
                           asked["floor"].tolist(), k)
        cut = lambda s: max(-(1 << 63), min((1 << 63) - 1, s))
        return pd.DataFrame([(q, v, cut(s)) for q, v, s in found], columns=["query_id", "vec_id", "score"]).astype("int64")

    def searched(asked: DataFrame) -> DataFrame:
        # New column ids: both sides come from one table.
        asked = asked.toDF(*asked.columns)
        return rows.toDF(*rows.columns).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(find, "query_id long, vec_id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = stored(searched(queries.withColumn("shard", F.col("home")).withColumn("floor", F.lit(float("-inf")))), "home-scores")
    floors = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k) \
        .select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
    others = queries.join(floors, "id", "left").fillna(float("-inf"), ["floor"]) \
        .withColumn("shard", each(shards)).where("shard <> home")
    return first.union(searched(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
