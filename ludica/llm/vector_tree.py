"""Nearest neighbours of vectors through a hierarchical k-means tree.

The tree is grown on a bounded sample: k-means splits the vectors of a node among its children until few are
left. Every vector of the table then descends to its leaf. A query walks the tree best bin first: a priority
queue holds all branches not taken yet, by distance to their centres, and each turn opens the nearest one. How
many leaves a query visits is calibrated: some vectors are compared with the whole table, and the visits are
widened until that share of their true neighbours lies in the visited leaves.

Equal vectors are one node, which carries the smallest ids that have it. Leaves and the queries that visit
them are cut into parts of bounded size, so a task never holds more than one part of each.
"""

from __future__ import annotations

import heapq
import itertools
import logging
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludica.llm.common import Stages, read_table
from ludica.operators.salting import salted_join

log = logging.getLogger(__name__)

SAMPLE = 1 << 22  # vector components that the tree is grown on, at most
LEAF = 400  # vectors of a leaf, about; leaves hold more when the table has more than the sample can tell apart
LEAST_SAMPLE = 8  # sampled vectors of a leaf at least
BRANCHES, ROUNDS = 16, 8  # children of a node, and rounds of k-means
CALIBRATED = 200  # vectors that are compared with the whole table
LEAST_RECALL = 0.98
PART = 1 << 21  # vector components on either side of a task, about


@dataclass
class Tree:
    """Node 0 is the root. A node with children has their centres; a leaf has its number."""

    centres: dict[int, np.ndarray]
    children: dict[int, np.ndarray]
    leaves: dict[int, int]

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf to which each row descends, always to the nearest centre."""
        out, stack = np.zeros(len(x), np.int32), [(0, np.arange(len(x)))]
        while stack:
            node, rows = stack.pop()
            if node in self.leaves:
                out[rows] = self.leaves[node]
                continue
            near = _apart(x[rows], self.centres[node]).argmin(1)
            stack += [(child, rows[near == i]) for i, child in enumerate(self.children[node]) if (near == i).any()]
        return out

    def best_first(self, q: np.ndarray):
        """Leaves in the order in which a query visits them."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node not in self.leaves:
                far = _apart(q[None], self.centres[node])[0]
                best = int(far.argmin())
                for i, child in enumerate(self.children[node].tolist()):
                    if i != best:
                        heapq.heappush(queue, (far[i], child))
                node = int(self.children[node][best])
            yield self.leaves[node]


def _apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of x from all rows of y, without the length of x itself."""
    return np.einsum("nd,nd->n", y, y) - 2 * (x @ y.T)


def _split(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The k-means cluster of every row."""
    centres = x[rng.choice(len(x), min(BRANCHES, len(x)), replace=False)]
    for _ in range(ROUNDS):
        near = _apart(x, centres).argmin(1)
        count = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centres)
    return _apart(x, centres).argmin(1)


def grow_tree(x: np.ndarray, leaf: float) -> Tree:
    """A tree whose leaves hold at most about `leaf` rows of the sample `x`."""
    tree, rng = Tree({}, {}, {}), np.random.default_rng(3)
    fresh, stack = itertools.count(1), [(0, np.arange(len(x)))]
    while stack:
        node, rows = stack.pop()
        near = _split(x[rows], rng) if len(rows) > leaf else np.zeros(len(rows), int)
        kept = np.unique(near)
        if len(kept) < 2:
            tree.leaves[node] = len(tree.leaves)
            continue
        groups = [rows[near == k] for k in kept]
        tree.children[node] = np.array([next(fresh) for _ in groups])
        tree.centres[node] = np.stack([x[g].mean(0) for g in groups])
        stack += list(zip(tree.children[node].tolist(), groups))
    return tree


def _matrix(vectors) -> np.ndarray:
    return np.stack(list(vectors)).astype(np.float64)


def _direction(x: np.ndarray) -> np.ndarray:
    """The vectors in the scale the tree works in; very large components would overflow when squared."""
    return np.clip(x, -1e100, 1e100)


def nearest_rows(q: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, row, distance) of the `k` nearest rows of x to each row of q, ties to smaller ids.

    Products preselect; what could be among the nearest within rounding is measured exactly.
    """
    found = []
    length = np.einsum("nd,nd->n", x, x)
    step = max(1, (1 << 22) // max(1, len(x)))
    for at in range(0, len(q), step):
        part = q[at : at + step]
        own = np.einsum("nd,nd->n", part, part)[:, None]
        far = own + length - 2 * (part @ x.T)
        slack = 1e-12 * (own + length.max(initial=0))
        limit = np.partition(far, min(k, len(x)) - 1, axis=1)[:, [min(k, len(x)) - 1]]
        i, j = np.nonzero(far <= limit + 2 * slack)
        exact = np.concatenate([np.sqrt(((part[i[s : s + 50_000]] - x[j[s : s + 50_000]]) ** 2).sum(1)) for s in range(0, len(i), 50_000)])
        order = np.lexsort((ids[j], exact, i))
        i, j, exact = i[order], j[order], exact[order]
        top = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append((i[top] + at, j[top], exact[top]))
    return tuple(np.concatenate(c) for c in zip(*found))


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """(node, size, vector, ids) of each distinct usable vector: a number and the `k` + 1 smallest ids that have it.

    An id that repeats with several vectors belongs to each of them.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(usable).select("vec_id", F.col("embedding").alias("vector"))
    # Only the first ids of a vector leave a partition, however many copies there are.
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    rows = rows.withColumn("nth", first).where(F.col("nth") <= k + 1)
    nodes = rows.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    return nodes.select(F.monotonically_increasing_id().alias("node"), F.size("vector").alias("size"), "vector", "ids")


def grow_trees(nodes: DataFrame) -> dict[int, Tree]:
    """A tree for the vectors of each length, grown on a random sample of at most SAMPLE components."""
    sizes = nodes.groupBy("size").agg(F.count("*").alias("n")).collect()
    total = sum(r["n"] * r["size"] for r in sizes)
    share = min(1.0, SAMPLE / max(total, 1))
    draw = F.pmod(F.xxhash64("vector", F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    sample: dict[int, list] = {}
    for r in nodes.where(draw < share).orderBy(draw, "vector").select("size", "vector").toLocalIterator():
        sample.setdefault(r["size"], []).append(r["vector"])
    return {size: grow_tree(_direction(_matrix(rows)), max(LEAST_SAMPLE, LEAF * share)) for size, rows in sample.items()}


def placed_vectors(nodes: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """Adds the `leaf` of every vector."""

    def place(batches):
        for batch in batches:
            leaf = np.zeros(len(batch), np.int32)
            for size, at in batch.groupby("size").indices.items():
                if size in trees:
                    leaf[at] = trees[size].leaf_of(_direction(_matrix(batch["vector"].iloc[at])))
            yield batch.assign(leaf=leaf)

    kind = nodes.schema["vector"].dataType.simpleString()
    return nodes.mapInPandas(place, f"node long, size int, vector {kind}, ids array<long>, leaf int")


def calibrated_visits(placed: DataFrame, trees: dict[int, Tree], k: int) -> int:
    """Leaves that a query has to visit so that LEAST_RECALL of all true neighbours lie in them."""
    asked = placed.orderBy(F.xxhash64("node", F.lit(5)), "node").limit(CALIBRATED).select("node", "size", "vector").collect()
    queries = {s: [r for r in asked if r["size"] == s] for s in {r["size"] for r in asked}}
    queries = {s: (np.array([r["node"] for r in rows]), _matrix([r["vector"] for r in rows])) for s, rows in queries.items()}

    def compare(batches):
        for batch in batches:
            for size, part in batch.groupby("size"):
                if size in queries:
                    ids, q = queries[size]
                    node = part["node"].to_numpy()
                    i, j, far = nearest_rows(q, _matrix(part["vector"]), node, k + 1)
                    yield pd.DataFrame({"size": size, "query": i, "node": node[j], "self": ids[i], "leaf": part["leaf"].to_numpy()[j], "far": far})

    near = placed.mapInPandas(compare, "size int, query int, node long, self long, leaf int, far double").where("node <> self")
    order = Window.partitionBy("size", "query").orderBy("far", "node")
    near = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k)
    visits = []
    for r in near.groupBy("size", "query").agg(F.collect_list("leaf").alias("leaves")).collect():
        tree = trees.get(r["size"])
        wanted = list(r["leaves"])
        for n, leaf in enumerate(tree.best_first(_direction(queries[r["size"]][1][r["query"]])) if tree else [0], 1):
            visits += [n] * wanted.count(leaf)
            if len([w for w in wanted if w != leaf]) == 0:
                break
            wanted = [w for w in wanted if w != leaf]
    visits.sort()
    widened = visits[min(len(visits) - 1, int(np.ceil(LEAST_RECALL * len(visits))) - 1)] if visits else 1
    log.info("%d leaves hold %.2f of the neighbours of %d vectors", widened, LEAST_RECALL, len(asked))
    return widened


def _visited(queries: DataFrame, trees: dict[int, Tree], visits: int) -> DataFrame:
    """One row for each query and leaf that it visits."""

    def visit(batches):
        for batch in batches:
            leaves = []
            for size, vector in zip(batch["size"], batch["vector"]):
                path = trees[size].best_first(_direction(np.asarray(vector, np.float64))) if size in trees else iter([0])
                leaves.append(list(itertools.islice(path, visits)))
            yield batch.assign(leaves=leaves)

    kind = queries.schema["vector"].dataType.simpleString()
    found = queries.mapInPandas(visit, f"node long, size int, vector {kind}, leaves array<int>")
    return found.select("node", "size", "vector", F.explode("leaves").alias("leaf"))


def _in_parts(rows: DataFrame, others: DataFrame, own: str, other: str) -> DataFrame:
    """Gives every row its part `own` of its leaf and repeats it for each part `other` of the other side."""
    parts = lambda side: side.groupBy("size", "leaf").agg(F.ceil(F.count("*") * F.col("size") / PART).alias("parts"))
    both = parts(rows).withColumnRenamed("parts", "mine").join(parts(others), ["size", "leaf"])
    cut = rows.join(both, ["size", "leaf"]).withColumn(own, F.pmod(F.xxhash64("node"), F.col("mine")))
    return cut.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("mine", "parts")


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the `k` nearest other vectors of each row of (vec_id, embedding) with `asked`.

    Nearness is Euclidean distance on the vectors as stored, ties go to the smaller id. Vectors that are null,
    empty or zero or hold a null or non-finite component take no part, nor do rows without an id; vectors of
    different lengths are never neighbours. Repeated rows count once. An id with several vectors is one
    neighbour, at its nearest, and asks with each of them. With fewer than `k` others all of them are returned.
    """
    stages = Stages(vectors.sparkSession)
    nodes = stages.keep("nodes", distinct_vectors(vectors, k))
    trees = grow_trees(nodes)
    placed = stages.keep("placed", placed_vectors(nodes, trees))
    stages.release("nodes")
    visits = calibrated_visits(placed, trees, k)
    asking = vectors.where(asked).select("vec_id", F.col("embedding").alias("vector")).distinct()
    known = placed.select("node", "size", "vector")
    wanted = asking.select("vector").distinct().join(known, "vector")
    queries = stages.keep("queries", _visited(wanted.select("node", "size", "vector"), trees, visits))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        i, j, far = nearest_rows(_matrix(left["vector"]), _matrix(right["vector"]), right["ids"].str[0].to_numpy(), k + 1)
        return pd.DataFrame({"query": left["node"].to_numpy()[i], "ids": right["ids"].to_numpy()[j], "score": far})

    keys = ["size", "leaf", "row_part", "query_part"]
    left = _in_parts(queries, placed, "query_part", "row_part").groupBy(*keys)
    right = _in_parts(placed, queries, "row_part", "query_part").groupBy(*keys)
    found = left.cogroup(right).applyInPandas(search, "query long, ids array<long>, score double")
    found = found.select("query", F.explode("ids").alias("vec_id"), "score").groupBy("query", "vec_id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    lists = found.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    lists = stages.keep("lists", lists)
    stages.keep_only("lists", "placed")

    ids = asking.join(known, "vector").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    each = salted_join(ids, lists, "query", "query_id").select("query_id", F.explode("near").alias("near")).where("near.vec_id <> query_id")
    each = each.groupBy("query_id", F.col("near.vec_id").alias("vec_id")).agg(F.min("near.score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_hundredth(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours of every embedding whose id is divisible by 100, among all others."""
    return nearest_vectors(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
