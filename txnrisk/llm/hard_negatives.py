"""Mines hard negatives for anchors: rows of other labels that score a little below one of the anchor's positives.

Candidates are dealt over blocks, and each block gets a cover tree.  An extra component gives all candidates of
a block the same norm, so that inner products bound distances and the reverse.  A node of the tree knows how far
its rows lie from its centre, hence the highest and lowest inner product that an anchor can find below it.  The
search opens the most promising node first, skips nodes outside all windows still open, and scores the rows
of leaves exactly.

Each group of anchors meets each block once, so the work grows with anchors times candidates where vectors have no
clusters.  Results are exact in any case.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import read_table, saved

POSITIVES, NEGATIVES = 5, 3
#: Lowest and highest score of a negative, in percent of the positive's score.
WINDOW = (50, 95)
#: Rows of a tree, and anchors that search it together.
BLOCK_ROWS, ANCHOR_ROWS = 16_384, 16_384
_LEAF_ROWS, _STEP, _SEARCHED_TOGETHER = 16, 256, 256

_TREE = "block long, row array<long>, vec_id array<long>, label array<long>, vector array<double>, " \
        "start array<int>, end array<int>, radius array<double>, child array<int>, children array<int>"


def _cover(x: np.ndarray, norm2: np.ndarray, extra: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Group of each point, and its distance from the group's first point, which lies within ``radius``.

    First points lie farther than ``radius`` from each other.
    """
    group, squares = np.full(len(x), -1), np.zeros(len(x))
    centres = np.zeros(0, np.int64)

    def distances(rows, others):
        return norm2[rows, None] + norm2[others] - 2 * (x[rows] @ x[others].T) + (extra[rows, None] - extra[others]) ** 2

    for at in range(0, len(x), _STEP):
        rows = np.arange(at, min(at + _STEP, len(x)))
        if len(centres):
            to_centres = distances(rows, centres)
            nearest = np.argmin(to_centres, axis=1)
            least = to_centres[np.arange(len(rows)), nearest]
            near = least <= radius ** 2
            group[rows[near]], squares[rows[near]] = nearest[near], least[near]
            rows = rows[~near]
        within, new = distances(rows, rows), []
        for i, row in enumerate(rows):
            if group[row] < 0:
                joined = (group[rows] < 0) & (within[i] <= radius ** 2)
                joined[i] = True
                group[rows[joined]] = len(centres) + len(new)
                squares[rows[joined]] = within[i][joined]
                squares[row] = 0
                new.append(row)
        centres = np.append(centres, new).astype(np.int64)
    return group, np.sqrt(np.maximum(squares, 0))


def cover_tree(x: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """An order of the rows in which every node's rows stand together, its centre first, and the nodes.

    The children of a node cover its rows with at most half its radius.  Leaves hold few rows or equal ones.
    """
    norm2 = (x * x).sum(axis=1)
    extra = np.sqrt(norm2.max() - norm2)
    order = np.arange(len(x))
    to_first = np.sqrt(np.maximum(norm2 + norm2[0] - 2 * (x @ x[0]) + (extra - extra[0]) ** 2, 0))
    to_first[0] = 0
    nodes = [[0, len(x), float(to_first.max()), 0, 0]]
    for node in nodes:  # grows while it is read
        start, end, radius = node[:3]
        if end - start <= _LEAF_ROWS or radius == 0:
            continue
        rows = order[start:end]
        group, distance = _cover(x[rows], norm2[rows], extra[rows], radius / 2)
        by_group = np.argsort(group, kind="stable")
        order[start:end] = rows[by_group]
        starts = np.flatnonzero(np.append(True, np.diff(group[by_group]) != 0))
        farthest = np.maximum.reduceat(distance[by_group], starts)
        node[3:] = len(nodes), len(starts)
        nodes.extend([start + int(s), start + int(e), float(r), 0, 0]
                     for s, e, r in zip(starts, np.append(starts[1:], end - start), farthest))
    columns = list(zip(*nodes))
    return order, {name: np.array(column) for name, column in zip(["start", "end", "radius", "child", "children"], columns)}


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(lengths), max(1, int(lengths.max(initial=0)))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("vec_id", "ascending"), ("row", "ascending")]).combine_chunks()
    x = _matrix(rows["vector"].combine_chunks())
    order, nodes = cover_tree(x)
    columns = {"block": pa.array([rows["block"][0].as_py()], pa.int64())}
    for name in ("row", "vec_id", "label"):
        columns[name] = pa.array([rows[name].to_numpy()[order]], pa.list_(pa.int64()))
    columns["vector"] = pa.array([x[order].ravel()], pa.list_(pa.float64()))
    for name, values in nodes.items():
        kind = pa.float64() if name == "radius" else pa.int32()
        columns[name] = pa.array([values], pa.list_(kind))
    return pa.table(columns)


class Nearest:
    """The best ``k`` candidates of each query: highest score, then smallest id."""

    def __init__(self, owner: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, n_owners: int) -> None:
        self.owner, self.low, self.high, self.k = owner, low, high, k
        self.first = np.searchsorted(owner, np.arange(n_owners + 1))
        self.found = np.zeros((0, 4), np.int64)  # query, score, id, row
        self.last = np.stack([np.nextafter(low, -np.inf), np.full(len(low), np.inf)])  # score and id to beat
        self.highest = np.maximum.reduceat(high, self.first[:-1])

    def least_useful(self) -> np.ndarray:
        """The lowest score that still helps one of each owner's queries."""
        return np.minimum.reduceat(np.maximum(self.last[0], self.low), self.first[:-1])

    def offer(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        each = self.first[owner + 1] - self.first[owner]
        of = np.repeat(np.arange(len(owner)), each)
        query = np.arange(len(of)) - np.repeat(np.cumsum(each) - each, each) + self.first[owner][of]
        score, ids, rows = score[of], ids[of], rows[of]
        last_score, last_id = self.last[:, query]
        better = (score <= self.high[query]) & (score >= self.low[query]) & (
            (score > last_score) | (score == last_score) & (ids <= last_id))
        if not better.any():
            return
        new = np.stack([query, score.astype(np.int64), ids, rows], axis=1)[better]
        found = np.concatenate([self.found, new])
        found = found[np.lexsort((found[:, 3], found[:, 2], -found[:, 1], found[:, 0]))]
        starts = np.searchsorted(found[:, 0], found[:, 0])
        place = np.arange(len(found)) - starts
        full = found[place == self.k - 1]
        self.last[0, full[:, 0]], self.last[1, full[:, 0]] = full[:, 1], full[:, 2]
        self.found = found[place < self.k]


def _search(tree: dict[str, np.ndarray], x: np.ndarray, q: np.ndarray, label: np.ndarray, row: np.ndarray,
            same_label: bool, nearest: Nearest) -> None:
    """Offer every candidate that could belong to a query's best ones."""
    width = min(x.shape[1], q.shape[1])
    x, length = x[:, :width], np.linalg.norm(q, axis=1)
    q = q[:, :width]
    start, end, radius, child, children = (tree[n] for n in ("start", "end", "radius", "child", "children"))
    slack = 1 + 1e-9

    def offer(anchors: np.ndarray, at: np.ndarray, scores: np.ndarray) -> None:
        i, j = np.nonzero(scores >= nearest.least_useful()[anchors, None])
        a, c = anchors[i], at[j]
        fits = ((label[a] == tree["label"][c]) == same_label) & (row[a] != tree["row"][c])
        nearest.offer(a[fits], scores[i[fits], j[fits]], tree["vec_id"][c[fits]], tree["row"][c[fits]])

    everyone = np.arange(len(q))
    heap = [(0.0, 0, everyone, q @ x[0])]
    while heap:
        _, node, anchors, to_centre = heapq.heappop(heap)
        reach = length[anchors] * radius[node] * slack
        open_to = (to_centre + reach >= nearest.least_useful()[anchors]) & (to_centre - reach <= nearest.highest[anchors])
        anchors = anchors[open_to]
        if not len(anchors):
            continue
        if not children[node]:
            for at in range(start[node], end[node], _STEP):
                rows = np.arange(at, min(at + _STEP, end[node]))
                offer(anchors, rows, q[anchors] @ x[rows].T)
            continue
        for at in range(child[node], child[node] + children[node], _STEP * 4):
            below = np.arange(at, min(at + _STEP * 4, child[node] + children[node]))
            scores = q[anchors] @ x[start[below]].T
            single = end[below] - start[below] == 1
            offer(anchors, start[below[single]], scores[:, single])
            for i in np.flatnonzero(~single):
                best = float((scores[:, i] + length[anchors] * radius[below[i]]).max())
                heapq.heappush(heap, (-best, int(below[i]), anchors, scores[:, i]))


def _searcher(same_label: bool, k: int, window: tuple[int, int]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tree = {f: batch[f][i].values.to_numpy() for f in (
                    "row", "vec_id", "label", "start", "end", "radius", "child", "children")}
                x = batch["vector"][i].values.to_numpy().reshape(len(tree["row"]), -1)
                anchors = batch["anchors"][i].values
                scores = anchors.field("scores")
                queries = np.diff(np.asarray(scores.offsets))
                value = scores.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                q, label, row = _matrix(anchors.field("vector")), *(anchors.field(f).to_numpy() for f in ("label", "row"))
                ends = np.cumsum(queries)
                for at in range(0, len(q), _SEARCHED_TOGETHER):
                    part = slice(at, at + _SEARCHED_TOGETHER)
                    mine = value[ends[at] - queries[at]:ends[part][-1]]
                    low, high = (np.full(len(mine), -np.inf), np.full(len(mine), np.inf)) if same_label else \
                        (np.ceil(mine * window[0] / 100), np.floor(mine * window[1] / 100))
                    owner = np.repeat(np.arange(len(q[part])), queries[part])
                    nearest = Nearest(owner, low, high, k, len(q[part]))
                    _search(tree, x, q[part], label[part], row[part], same_label, nearest)
                    query, score, ids, _ = nearest.found.T
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row[part][owner[query]]), pa.array(mine[query].astype(np.int64)), pa.array(ids),
                         pa.array(score)], ["anchor", "for_score", "found_id", "score"])

    return search


def _pairs(trees: DataFrame, anchors: DataFrame, blocks: int) -> DataFrame:
    """Each group of anchors beside each tree.

    The copies of a group grow with the number of trees, so both sides are shuffled and neither is ever broadcast.
    """
    groups = anchors.groupBy("anchor_block").agg(F.collect_list(F.struct("row", "label", "vector", "scores")).alias("anchors"))
    return groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .join(trees.hint("merge"), "block").drop("anchor_block", "block").repartition(blocks)


def _best(trees: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int,
          window: tuple[int, int]) -> DataFrame:
    """``anchor, for_score, found_id, score, rank``: the best ``k`` candidates for each of an anchor's ``scores``."""
    found = _pairs(trees, anchors, blocks).mapInArrow(_searcher(same_label, k, window), "anchor long, for_score long, found_id long, score long")
    order = Window.partitionBy("anchor", "for_score").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: F.Column, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id`` (a whole number), ``label`` and ``vector`` (whole numbers as doubles); ``is_anchor``
    says which rows are anchors.  The score of two rows is their inner product, exact below 2**53.  An anchor's
    positives are the ``positives`` other rows of its label with the highest scores.  For each of them follow the
    best ``negatives`` rows of other labels whose score lies within ``window`` percent of the positive's score.  Ties
    go to the smaller id.

    Rows without a label or a vector, or with a missing or infinite component, take no part.  Where lengths
    differ, missing components count as 0.  Repeated rows are rows of their own.  An anchor without positives, or
    without rows in its windows, has no result.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = saved(spark, vectors.where("label is not null and vector is not null").where(finite).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"),
        F.col("vector").cast("array<double>"), is_anchor.alias("is_anchor")), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks, anchor_blocks = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // ANCHOR_ROWS))
    trees = saved(spark, rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).drop("is_anchor")
                  .groupBy("block").applyInArrow(_build, _TREE), "cover-trees")
    anchors = rows.where("is_anchor").withColumn("anchor_block", F.pmod(F.xxhash64("row"), F.lit(anchor_blocks)))
    near = saved(spark, _best(trees, anchors.withColumn("scores", F.array(F.lit(0))), blocks, True, positives, window)
                 .select("anchor", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")),
                 "positives")
    wanted = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("positive_score").alias("scores"))
    below = _best(trees, anchors.join(wanted, "row"), blocks, False, negatives, window).select(
        "anchor", F.col("for_score").alias("positive_score"), "rank", F.col("found_id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return near.join(below, ["anchor", "positive_score"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, with a seventh of the labels moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)).cast("double"))
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings").select(
        "vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 50 == 0)
