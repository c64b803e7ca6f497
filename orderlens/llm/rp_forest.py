"""Nearest vectors by cosine, through a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is indexed in one leaf of each.
A query walks all trees through one shared priority queue, always opening the branch
it lies least far outside of, until the leaves found hold the wanted share of the table.
That share is measured: it is what vectors of the sample need to meet their own nearest
ones, so tables without clusters are searched more widely than clustered ones.
The vectors of those leaves are then compared exactly, leaf by leaf, in blocks of
bounded size, and the best of all leaves are merged.

Vectors that are null, empty, zero or hold null or non-finite parts take no part. Of
equal vectors only the smallest ids can be among the nearest, so only those are searched:
a table full of one vector costs no more than one without it. Ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

TREES = 4
MAX_DEPTH = 7
SAMPLE_ROWS = 20_000
# Leaves smaller than this in the sample are not split further.
SAMPLE_LEAF = 32
# Share of true neighbours that the search is to find, and the vectors of the sample it is measured on.
TARGET_RECALL = 0.95
MEASURED_QUERIES = 500
# Vectors and queries compared by one task at a time.
BLOCK_ROWS = 20_000


@dataclass
class Tree:
    """Splits of one tree as a heap-ordered array; leaves are the nodes past the last split."""

    normals: np.ndarray
    offsets: np.ndarray
    leaf_shares: np.ndarray

    def leaves(self, unit: np.ndarray) -> np.ndarray:
        node = np.zeros(len(unit), np.int64)
        while len(self.offsets) and node[0] < len(self.offsets):
            right = np.einsum("ij,ij->i", unit, self.normals[node]) > self.offsets[node]
            node = 2 * node + 1 + right
        return node - len(self.offsets)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_tree(unit: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Split the sample ``depth`` times at the median along lines between two random groups."""
    n_splits = 2**depth - 1
    normals, offsets = np.zeros((n_splits, unit.shape[1])), np.zeros(n_splits)
    members = [np.arange(len(unit))]
    for node in range(n_splits):
        rows = members[node]
        if len(rows):
            a, b = (unit[rng.choice(rows, 32)].mean(axis=0) for _ in range(2))
            normals[node] = (a - b) / max(np.linalg.norm(a - b), 1e-12)
        along = unit[rows] @ normals[node]
        offsets[node] = np.median(along) if len(rows) else 0.0
        members += [rows[along <= offsets[node]], rows[along > offsets[node]]]
    shares = np.array([len(m) for m in members[n_splits:]]) / max(len(unit), 1)
    return Tree(normals, offsets, shares)


def probed_leaves(margins: list[np.ndarray], forest: list[Tree], share: float) -> list[tuple[int, int]]:
    """``(tree, leaf)`` pairs nearest to a query, given its signed distance to every split."""
    queue = [(-np.inf, t, 0) for t in range(len(forest))]
    found, held = [], 0.0
    while queue and held < share:
        outside, t, node = heapq.heappop(queue)
        n_splits = len(forest[t].offsets)
        if node >= n_splits:
            found.append((t, node - n_splits))
            held += forest[t].leaf_shares[node - n_splits]
            continue
        margin = margins[t][node]
        heapq.heappush(queue, (max(outside, margin), t, 2 * node + 1))
        heapq.heappush(queue, (max(outside, -margin), t, 2 * node + 2))
    return found


def needed_share(unit: np.ndarray, forest: list[Tree], k: int, recall: float, rng: np.random.Generator) -> float:
    """Rows to examine per query, as a share of the table and summed over the trees, to find ``recall`` of the ``k`` nearest.

    Measured on vectors of the sample ``unit``, whose nearest ones within it are found exactly.
    """
    n_nearest = min(k, len(unit) - 1)
    if n_nearest < 1:
        return float(len(forest))
    chosen = rng.permutation(len(unit))[:MEASURED_QUERIES]
    leaves = [tree.leaves(unit) for tree in forest]
    needed = []
    for q in chosen:
        cosines = unit @ unit[q]
        cosines[q] = -np.inf
        opened = probed_leaves([tree.normals @ unit[q] - tree.offsets for tree in forest], forest, np.inf)
        shares = np.cumsum([forest[t].leaf_shares[leaf] for t, leaf in opened])
        held = dict(zip(opened, shares))
        for near in np.argpartition(-cosines, n_nearest - 1)[:n_nearest]:
            needed.append(min(held[t, leaves[t][near]] for t in range(len(forest))))
    return float(np.quantile(needed, recall, method="higher"))


def usable(vector: Column) -> Column:
    """Whether ``vector`` has a direction: finite parts only, not all of them zero."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(parts, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector: str = "embedding",
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query the ``k`` nearest vectors found, itself excluded.

    ``recall`` is the share of true neighbours to find; queries should resemble the vectors searched.
    """
    def rows(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull())

    alike = Window.partitionBy("v").orderBy("id")
    searched = rows(vectors).withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= k + 1).drop("nth")
    searched = tables.materialize(searched, "distinct-vectors")
    total = searched.count()
    sampled = searched.where(F.rand(seed=7) < min(1.0, SAMPLE_ROWS / max(total, 1))).limit(2 * SAMPLE_ROWS).toPandas()
    if sampled.empty:
        return searched.limit(0).selectExpr("id AS query_id", "1 AS rank", "id AS vec_id", "0D AS score")
    unit = unit_rows(np.stack(sampled["v"]))
    depth = min(MAX_DEPTH, max(0, int(np.log2(len(unit) / SAMPLE_LEAF))))
    rng = np.random.default_rng(7)
    forest = [fit_tree(unit, depth, rng) for _ in range(TREES)]
    searched_share = needed_share(unit, forest, k, recall, rng)
    shared = searched.sparkSession.sparkContext.broadcast(forest)

    leaf_rows = total / 2**depth
    vector_blocks = int(-(-leaf_rows // BLOCK_ROWS)) or 1

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = unit_rows(np.stack(batch["v"]))
                for t, tree in enumerate(shared.value):
                    yield batch.assign(tree=t, leaf=tree.leaves(unit))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forest = shared.value
        for batch in batches:
            if len(batch):
                unit = unit_rows(np.stack(batch["v"]))
                margins = [unit @ tree.normals.T - tree.offsets for tree in forest]
                places = [probed_leaves([m[i] for m in margins], forest, searched_share) for i in range(len(batch))]
                repeated = batch.loc[batch.index.repeat([len(p) for p in places])]
                flat = np.array([p for found in places for p in found])
                yield repeated.assign(tree=flat[:, 0], leaf=flat[:, 1])

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        q, v = np.stack(queries["v"]), np.stack(block["v"])
        query_ids, ids = queries["id"].to_numpy(), block["id"].to_numpy()
        unit, v_norms = unit_rows(v), np.linalg.norm(v, axis=1)
        kept = []
        for at in range(0, len(q), 256):
            cosines = unit_rows(q[at : at + 256]) @ unit.T
            cosines[query_ids[at : at + 256, None] == ids[None, :]] = -np.inf
            n = min(k, len(v))
            least = np.partition(cosines, len(v) - n, axis=1)[:, len(v) - n]
            # Ties with the last one stay, as the smaller id decides between them.
            i, j = np.nonzero((cosines >= least[:, None] - 1e-12) & np.isfinite(cosines))
            kept.append((i + at, j))
        i, j = (np.concatenate(x) for x in zip(*kept))
        # Row by row, so that equal vectors get equal scores to the last bit.
        score = np.einsum("ij,ij->i", q[i], v[j]) / (np.linalg.norm(q, axis=1)[i] * v_norms[j])
        return pd.DataFrame({"query_id": query_ids[i], "vec_id": ids[j], "score": score})

    n_queries = queries.count()
    query_blocks = int(-(-(n_queries * searched_share / TREES) // BLOCK_ROWS)) or 1
    row = "id bigint, v array<double>, tree int, leaf int"
    salted = lambda df, own, n_own, other, n_other: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own))).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
    )
    leaves = salted(searched.mapInPandas(index, row), "vb", vector_blocks, "qb", query_blocks)
    probes = salted(rows(queries).mapInPandas(probe, row), "qb", query_blocks, "vb", vector_blocks)
    block = ["tree", "leaf", "vb", "qb"]
    found = probes.groupBy(*block).cogroup(leaves.groupBy(*block)).applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every row whose id is divisible by 50, searched among all rows."""
    vectors = tables.read(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
