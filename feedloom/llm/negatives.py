"""Hard negatives for contrastive training, by inner-product search in cover trees.

Candidates get one more component that brings all of a tree to the same norm,
so they lie on a sphere. Every node of a tree covers its candidates within some
angle of its centre, which bounds their inner products with a query from both
sides. A search passes over nodes whose bounds lie outside the query's window
of scores, opens the remaining leaves best first and computes exact scores there.

Rows are dealt over trees of bounded size. Queries are packed in blocks, and
each block meets each tree once: a blockwise scan for a stated set of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import cut_lineage, ship_package

#: Candidates in a tree, and at most in a leaf; children of a node.
TREE_ROWS, LEAF_ROWS, CHILDREN = 4096, 128, 32
#: Queries in a block.
BLOCK_ROWS = 1024
#: Trees that one task builds.
TREES_A_TASK = 4


@dataclass
class CoverTree:
    """Nodes in order of depth; every node's candidates are neighbours in ``ids``, ``labels`` and ``vectors``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    #: A row for each node: first candidate and one past the last, parent, and whether it is a leaf.
    nodes: np.ndarray
    centres: np.ndarray
    #: The largest angle between a node's centre and its candidates.
    angles: np.ndarray
    #: Norm of all candidates with the added component.
    norm: float


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def build_tree(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A cover tree of all rows.

    A node's centres are found farthest first, until they cover its candidates
    within half its own angle or there are enough of them to fill leaves; each candidate goes to the nearest.
    """
    squares = (vectors**2).sum(1)
    norm = float(np.sqrt(squares.max(initial=0)))
    sphere = np.c_[vectors, np.sqrt(np.maximum(norm**2 - squares, 0))] / (norm or 1)
    order = np.arange(len(ids))
    nodes, centres, angles, at = [[0, len(ids), -1, 0]], [0], [_angle(sphere @ sphere[0]).max(initial=0)], 0
    while at < len(nodes):
        first, end = nodes[at][:2]
        if end - first <= LEAF_ROWS or angles[at] < 1e-6:
            nodes[at][3] = 1
            at += 1
            continue
        own = order[first:end]
        chosen, nearest, away = [centres[at]], np.zeros(len(own), np.int64), _angle(sphere[own] @ sphere[centres[at]])
        most = min(CHILDREN, max(2, len(own) * 3 // (2 * LEAF_ROWS)))
        while len(chosen) < most and (len(chosen) < 2 or away.max() > angles[at] / 2):
            chosen.append(own[away.argmax()])
            new = _angle(sphere[own] @ sphere[chosen[-1]])
            nearest[new < away] = len(chosen) - 1
            away = np.minimum(away, new)
        by_child = np.argsort(nearest, kind="stable")
        order[first:end] = own[by_child]
        bounds = np.searchsorted(nearest[by_child], np.arange(len(chosen) + 1))
        for k, centre in enumerate(chosen):
            if bounds[k] < bounds[k + 1]:
                nodes.append([first + bounds[k], first + bounds[k + 1], at, 0])
                centres.append(centre)
                angles.append(away[nearest == k].max())
        at += 1
    return CoverTree(ids[order], labels[order], vectors[order], np.array(nodes), vectors[centres], np.array(angles), norm)


@dataclass
class Queries:
    keys: np.ndarray  # the query's own row, and a second number that tells queries of one row apart
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray  # least and greatest score asked for
    high: np.ndarray


def search(tree: CoverTree, queries: Queries, same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, candidate row and score of each query's ``k`` best candidates within its window; ties by smaller id."""
    n = len(queries.keys)
    scale = np.linalg.norm(queries.vectors, axis=1)[:, None] * tree.norm
    upper, lower = np.empty((n, len(tree.nodes))), np.empty((n, len(tree.nodes)))
    inside = np.ones((n, len(tree.nodes)), bool)
    depth = np.zeros(len(tree.nodes), int)
    for node in range(1, len(tree.nodes)):
        depth[node] = depth[tree.nodes[node, 2]] + 1
    for level in range(depth.max() + 1):
        at = np.flatnonzero(depth == level)
        if level:
            inside[:, at] = inside[:, tree.nodes[at, 2]]
            at = at[inside[:, at].any(0)]
        angle = _angle(queries.vectors @ tree.centres[at].T / np.maximum(scale, 1e-300))
        slack = 1e-6 * (scale + 1)  # more than what rounding can add
        upper[:, at] = scale * np.cos(np.maximum(angle - tree.angles[at], 0)) + slack
        lower[:, at] = scale * np.cos(np.minimum(angle + tree.angles[at], np.pi)) - slack
        inside[:, at] &= (upper[:, at] >= queries.low[:, None]) & (lower[:, at] <= queries.high[:, None])
    leaves = np.flatnonzero(tree.nodes[:, 3])
    best = np.where(inside[:, leaves], np.minimum(upper[:, leaves], queries.high[:, None]), -np.inf)
    order = np.argsort(-best, axis=1, kind="stable")
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    least, opened, width = np.full(n, -np.inf), 0, 1
    while opened < len(leaves):
        leaf = order[:, opened:opened + width]
        bound = np.take_along_axis(best, leaf, 1)
        query, place = np.nonzero((bound > -np.inf) & (bound >= least[:, None]))
        if not len(query):
            break
        leaf = leaf[query, place]
        by_leaf = np.argsort(leaf, kind="stable")
        query, leaf = query[by_leaf], leaf[by_leaf]
        parts, floor = [found], np.maximum(queries.low, least)
        for a, b in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(np.r_[0, np.flatnonzero(np.diff(leaf)) + 1, len(leaf)])):
            asked, (first, end) = query[a:b], tree.nodes[leaves[leaf[a]], :2]
            scores = queries.vectors[asked] @ tree.vectors[first:end].T
            q, c = np.nonzero(scores >= floor[asked, None])
            score, q, c = scores[q, c], asked[q], first + c
            fits = (score <= queries.high[q]) & ((queries.labels[q] == tree.labels[c]) == same_label) & (queries.keys[q, 0] != tree.ids[c])
            parts.append((q[fits], c[fits], score[fits]))
        found = tuple(np.concatenate(x) for x in zip(*parts))
        ranked = np.lexsort((tree.ids[found[1]], -found[2], found[0]))
        found = tuple(x[ranked] for x in found)
        rank = np.arange(len(ranked)) - np.searchsorted(found[0], found[0])
        last = rank == k - 1
        least[found[0][last]] = found[2][last]
        found = tuple(x[rank < k] for x in found)
        opened, width = opened + width, 2 * width
    return found


# ---- rows of packed trees and blocks ----------------------------------------


def _bytes(*arrays: np.ndarray) -> list[pa.Array]:
    return [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in arrays]


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(size), int(size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            part = batch.slice(0, rows - sum(map(len, held)))
            held, batch = [*held, part], batch.slice(len(part))
            if sum(map(len, held)) == rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


TREE = "tree_ids binary, tree_labels binary, tree_vectors binary, nodes binary, centres binary, angles binary, norm double"
BLOCK = "keys binary, labels binary, vectors binary, low binary, high binary"


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batches, TREE_ROWS):
        tree = build_tree(rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"]))
        data = _bytes(tree.ids, tree.labels, tree.vectors, tree.nodes, tree.centres, tree.angles)
        yield pa.RecordBatch.from_arrays([*data, pa.array([tree.norm])], [x.split()[0] for x in TREE.split(", ")])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _chunks(batches, BLOCK_ROWS):
        keys = np.stack([rows["id"].to_numpy(), rows["other"].to_numpy()], 1)
        data = _bytes(keys, *(rows[x].to_numpy() for x in ("label",)), _matrix(rows["vector"]), rows["low"].to_numpy(), rows["high"].to_numpy())
        yield pa.RecordBatch.from_arrays(data, [x.split()[0] for x in BLOCK.split(", ")])


def _widened(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x


def _searcher(same_label: bool, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(len(batch))):
                x = {name: np.frombuffer(row.column(name)[0].as_py(), np.int64 if name in ("tree_ids", "tree_labels", "nodes", "keys", "labels") else np.float64) for name in row.schema.names if name != "norm"}
                keys, nodes = x["keys"].reshape(-1, 2), x["nodes"].reshape(-1, 4)
                vectors, asked = x["tree_vectors"].reshape(len(x["tree_ids"]), -1), x["vectors"].reshape(len(keys), -1)
                width = max(vectors.shape[1], asked.shape[1])
                tree = CoverTree(x["tree_ids"], x["tree_labels"], _widened(vectors, width), nodes, _widened(x["centres"].reshape(len(nodes), -1), width), x["angles"], row.column("norm")[0].as_py())
                query, found, score = search(tree, Queries(keys, x["labels"], _widened(asked, width), x["low"], x["high"]), same_label, k)
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in (*keys[query].T, tree.ids[found], score.astype(np.int64))], ["id", "other", "found", "score"])

    return run


def _best(trees: DataFrame, queries: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``id``, ``other``, ``found``, ``score`` and ``rank`` (from 1) of each query's ``k`` best candidates in all trees."""
    blocks = queries.coalesce(-(-queries.count() // BLOCK_ROWS) or 1).mapInArrow(_pack, BLOCK)
    # Blocks of the stated queries against trees: a row for each pair of blocks, not of rows.
    met = trees.crossJoin(blocks).mapInArrow(_searcher(same_label, k), "id long, other long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "other").orderBy(F.desc("score"), "found"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label",
    positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """The best-scoring rows of other labels that score well below each of an anchor's positives.

    Scores are inner products of integer vectors, exact while they stay under
    2^53. An anchor's positives are its ``positives`` best other rows of the
    same label. A negative's score lies between ``least_percent`` and
    ``most_percent`` of its positive's. Ties go to the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows whose id, label or vector is
    null or whose vector holds a null take no part; shorter vectors end in
    zeros; of rows that repeat an id, the one with the greatest label, then vector, counts.
    """
    ship_package(rows.sparkSession)
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    kept = rows.where(usable).select(
        F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<bigint>").alias("vector"), is_anchor.alias("asks")).alias("row")
    ).groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*")
    size = -(-rows.count() // (TREE_ROWS * TREES_A_TASK)) or 1
    trees = cut_lineage(kept.select("id", "label", F.col("vector").cast("array<double>").alias("vector")).coalesce(size).mapInArrow(_plant, TREE))
    anchors = cut_lineage(kept.where("asks").select("id", "label", F.col("vector").cast("array<double>").alias("vector")))
    every = anchors.select("*", F.lit(0).cast("long").alias("other"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    best = cut_lineage(_best(trees, every, True, positives).select("id", F.col("found").alias("other"), F.col("score").alias("positive_score")))
    share = {name: F.expr(f"{rounded}(cast(positive_score AS decimal(20, 0)) * {percent} / 100)").cast("double") for name, rounded, percent in (("low", "ceil", least_percent), ("high", "floor", most_percent))}
    windows = best.join(anchors, "id").select("id", "label", "vector", "other", *[v.alias(k) for k, v in share.items()]).where("low <= high")
    mined = _best(trees, windows, False, negatives)
    return mined.join(best, ["id", "other"]).select(
        F.col("id").alias("anchor_id"), F.col("other").alias("positive_id"), "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
