"""Hard negatives against scores of all pairs; all vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.llm import negatives
from feedloom.llm.negatives import Queries, build_tree, hard_negatives, search

KINDS = "vec_id long, label int, vector array<long>, id string, other int, row string"


def plain(ids, labels, vectors, anchors):
    out = set()
    for a in anchors:
        scores = vectors @ vectors[a]
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != ids[a]]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            fits = [k for k in order if labels[k] != labels[a] and 50 * scores[p] <= 100 * scores[k] <= 95 * scores[p]]
            out |= {(int(ids[a]), int(ids[p]), rank, int(ids[k]), int(scores[p]), int(scores[k])) for rank, k in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("shape", ["scattered", "in groups", "copies"])
def test_negatives_of_all_anchors(spark, monkeypatch, shape):
    monkeypatch.setattr(negatives, "TREE_ROWS", 300)
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    rng, n = np.random.default_rng(1), 1000
    vectors = rng.integers(-50, 50, (n, 6))
    if shape == "in groups":
        vectors = vectors[rng.integers(0, 12, n)] * 3 + rng.integers(-4, 5, (n, 6))
    if shape == "copies":
        vectors[: n // 2] = vectors[0]
    ids, labels = rng.permutation(n), rng.integers(0, 4, n)
    rows = [(int(i), int(label), v.tolist(), "x", 1, "y") for i, label, v in zip(ids, labels, vectors)]
    odd = [(n, None, [1] * 6, "x", 1, "y"), (n + 50, 1, None, "x", 1, "y"), (n + 100, 1, [1, None, 3, 4, 5, 6], "x", 1, "y"), rows[7], rows[7]]
    got = hard_negatives(spark.createDataFrame(rows + odd, KINDS), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(plain(ids, labels, vectors, np.flatnonzero(ids % 50 == 0)))


def test_a_search_opens_few_leaves_where_vectors_lie_in_groups():
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.integers(-1000, 1000, (40, 8)), 100, 0)
    vectors = (centres + rng.integers(-3, 4, centres.shape)).astype(float)
    tree = build_tree(np.arange(4000), np.zeros(4000, int), vectors)
    assert sorted(tree.ids) == list(range(4000))
    leaf = tree.nodes[:, 3] == 1
    assert (tree.nodes[leaf, 1] - tree.nodes[leaf, 0]).sum() == 4000

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, rows):
            Counted.read += rows.stop - rows.start
            return np.asarray(self)[rows]

    tree.vectors = tree.vectors.view(Counted)
    asked = Queries(np.array([[0, 0]]), np.zeros(1, int), vectors[:1], np.full(1, -np.inf), np.full(1, np.inf))
    _, found, scores = search(tree, asked, True, 5)
    want = np.lexsort((np.arange(4000), -(vectors @ vectors[0])))
    assert tree.ids[found].tolist() == [k for k in want if k][:5]
    assert Counted.read < 1000


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], KINDS), F.lit(True)).collect() == []
    alone = spark.createDataFrame([(0, 1, [1, 2], "x", 1, "y")], KINDS)
    assert hard_negatives(alone, F.lit(True)).collect() == []
