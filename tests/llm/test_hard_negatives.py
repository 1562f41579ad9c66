"""Hard negatives against a comparison of all rows.  All vectors are made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.llm import hard_negatives


def _brute_force(rows):
    """Results for every fifth id, from the scores of all rows."""
    rows = [(i, label, np.array(v)) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for n, (anchor, label, vector) in enumerate(rows):
        if anchor % 5:
            continue
        scored = sorted((-int(vector[:len(v)] @ v[:len(vector)]), i, other) for m, (i, other, v) in enumerate(rows) if m != n)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(s, i) for s, i, other in scored if other != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            out += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(fitting[:3], start=1)]
    return sorted(out)


def _rows(kind):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8)) * 40
    spread = {"clusters": 4, "scattered": 60, "copies": 0}[kind]
    rows = [(i, int(rng.integers(3)), np.floor(centres[rng.integers(6)] + rng.normal(size=8) * spread).tolist())
            for i in range(400)]
    rows += [(i, i % 3, rows[7][2]) for i in range(400, 600)]
    return rows + [(600, None, [1.0] * 8), (605, 1, None), (610, 1, [None] * 8), (615, 1, [float("nan")] * 8),
                   (620, 2, [float("inf")] * 8), (625, 1, []), (630, 1, [3.0, 50.0]), (635, 0, [0.0] * 8), (640, 9, [5.0] * 8)]


@pytest.mark.parametrize("kind", ["clusters", "scattered", "copies"])
def test_matches_comparison_of_all_rows(spark, kind, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 60)
    rows = _rows(kind)
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, vector array<double>, `row` string")
    got = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == _brute_force(rows)


def test_anchors_and_trees_are_shuffled_not_broadcast(spark):
    trees = spark.range(4).select(F.col("id").alias("block"), F.array(F.lit(1.0)).alias("vector"))
    anchors = spark.range(6).select(F.col("id").alias("row"), F.lit(1).alias("label"), F.array(F.lit(1.0)).alias("vector"),
                                    F.array(F.lit(0)).alias("scores"), (F.col("id") % 2).alias("anchor_block"))
    pairs = hard_negatives._pairs(trees, anchors, 4)
    assert len(pairs.collect()) == 8
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_no_rows(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0


def test_tree_covers_every_row_once():
    x = np.floor(np.random.default_rng(2).normal(size=(700, 5)) * [90, 40, 3, 1, 1])
    order, nodes = hard_negatives.cover_tree(x)
    assert sorted(order) == list(range(700))
    extra = np.sqrt((x * x).sum(axis=1).max() - (x * x).sum(axis=1))
    whole = np.column_stack([x, extra])[order]
    for start, end, radius, child, children in zip(*nodes.values()):
        assert np.linalg.norm(whole[start:end] - whole[start], axis=1).max() <= radius * (1 + 1e-9) + 1e-6
        if children:
            below = slice(child, child + children)
            assert nodes["start"][below].tolist() == [start, *nodes["end"][below][:-1]] and nodes["end"][below][-1] == end
            assert (nodes["radius"][below] <= radius / 2 + 1e-6).all()
