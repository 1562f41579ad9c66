"""Mixes sources to target weights by whole documents, meeting each source's word budget almost exactly.

Documents are counted by source and exact length.  Every length first gives its even share of a source's
budget; a bounded knapsack over the documents left then finds the set of lengths that adds up nearest to
the words still missing.  Only these counts reach the search.  The documents themselves are picked by a
seeded rank among those of their source and length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import read_table, saved
from txnrisk.llm.words import blocks, find_words

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
SHARE = 1.5
#: How often the mix may use a document.
MOST_COPIES = 2
#: Words of a source's budget that are left to the exact search.
SEARCHED_WORDS = 1 << 16


@F.arrow_udf(T.LongType())
def n_words(texts: pa.Array) -> pa.Array:
    """Words of each text, split at ASCII white space; a null text has none."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *(find_words(b).counts for b in blocks(texts))]))


def nearest_sum(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length, ``spare`` at most, add up nearest to ``budget`` words.

    A bounded knapsack: ``spare`` documents of one length enter as bundles of 1, 2, 4... documents.  Each sum
    remembers the bundle that reached it first, so following the bundles back from the best sum uses none twice.
    """
    chosen, bundles = np.zeros(len(lengths), np.int64), []
    by_bundle = np.full(2 * budget + 1, -1, np.int32)
    reached = np.zeros(2 * budget + 1, bool)
    reached[0] = True
    for at in np.flatnonzero((lengths > 0) & (lengths <= 2 * budget)):
        length = int(lengths[at])
        left, size = min(int(spare[at]), 2 * budget // length), 1
        while left > 0 and not reached[budget]:
            size = min(size, left)
            words = size * length
            new = reached[:-words] & ~reached[words:]
            by_bundle[words:][new] = len(bundles)
            reached[words:] |= new
            bundles.append((at, size))
            left, size = left - size, size * 2
    sums = np.flatnonzero(reached)
    best = int(sums[np.argmin(np.abs(sums - budget))])
    while best:
        at, size = bundles[by_bundle[best]]
        chosen[at] += size
        best -= size * int(lengths[at])
    return chosen


def documents_per_length(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to use once, so that their words come nearest to ``budget``."""
    words = float(lengths @ counts)
    used = np.floor(counts * min(1.0, budget / words) * (1 - 1e-12)).astype(np.int64) if words else counts * 0
    left = budget - int(used @ lengths)
    for at in np.argsort(-lengths):
        if left < SEARCHED_WORDS:
            break
        if used[at] < counts[at] and left - lengths[at] >= SEARCHED_WORDS // 2:
            used[at] += 1
            left -= int(lengths[at])
    return used + nearest_sum(lengths, counts - used, left)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_copies: int) -> DataFrame:
    """Add ``target`` to ``source, source_size``: each source's words in the mix.

    All targets are one level times the source's weight, or ``most_copies`` times its size where that is less.
    The level is found by filling up sources in the order in which they reach their limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return sources.withColumn("weight", weight) \
        .withColumn("most", F.col("source_size") * F.lit(float(most_copies))) \
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share))) \
        .withColumn("level", (F.col("total") - full) / F.sum("weight").over(rest)) \
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything))) \
        .select("source", "source_size", "target")


def _plan(lengths: pd.DataFrame) -> pd.DataFrame:
    """Copies that every document of a length gets, and how many of them get one more."""
    lengths = lengths.sort_values("size")
    size, counts = lengths["size"].to_numpy(np.int64), lengths["n"].to_numpy(np.int64)
    total, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
    copies = int(target // total) if total else 0
    more = documents_per_length(size, counts, round(target - copies * total))
    return lengths[["source", "size", "source_size", "target"]].assign(copies=copies, more=more)


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most_copies: int = MOST_COPIES, seed: int = 23) -> DataFrame:
    """All rows and columns of ``docs``, with ``source_size``, ``target`` and ``copies``.

    ``docs`` has a ``source`` and a ``size`` in words.  ``copies`` says how often the mix uses the row, from 0 to
    ``most_copies``.  The mix holds ``share`` times the words of ``docs``, dealt over the sources by weight; a
    source too small for its part is used ``most_copies`` times and the others share what it lacks.

    A null source is a source of its own, the last one; a null size counts as 0, and rows of size 0 come along
    without using any budget.  Equal rows are drawn independently.  The same rows and seed give the same mix in any
    file layout.  Input columns named ``source_size``, ``target`` or ``copies`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "copies")
    rows = saved(spark, docs.select(
        F.struct("source", F.coalesce("size", F.lit(0)).cast("long").alias("size")).alias("length"),
        F.xxhash64(F.lit(seed), *docs.columns).alias("draw"), F.struct(*docs.columns).alias("row")), "sized-rows")
    counts = saved(spark, rows.groupBy("length").agg(F.count("*").alias("n")).select("length.*", "n"), "lengths")
    targets = source_targets(counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")),
                             weights, share, most_copies)
    known = counts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    source_type = counts.schema["source"].dataType.simpleString()
    plan = known.groupBy("source").applyInPandas(
        _plan, f"source {source_type}, size long, source_size long, target double, copies int, more long") \
        .select(F.struct("source", "size").alias("length"), "source_size", "target", "copies", "more")

    # A length that many rows share is ranked in slices.  At most a thousand lengths, or one in a million rows,
    # are that frequent, so their list may be broadcast.
    slice_rows = min(max((counts.agg(F.sum("n")).first()[0] or 0) // 1000, 1000), 1_000_000)
    frequent = counts.where(F.col("n") > slice_rows).select(
        F.struct("source", "size").alias("length"), F.ceil(F.col("n") / slice_rows).alias("slices"))
    sliced = rows.join(F.broadcast(frequent), "length", "left") \
        .withColumn("slice", F.pmod("draw", F.coalesce("slices", F.lit(1)))).drop("slices")
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("more") - F.coalesce(F.sum("n").over(earlier), F.lit(0))
    slices = sliced.groupBy("length", "slice").agg(F.count("*").alias("n")).join(plan, "length").select(
        "length", "slice", "source_size", "target", F.col("copies").alias("each"), room.alias("room"))
    place = F.row_number().over(Window.partitionBy("length", "slice").orderBy("draw"))
    return sliced.join(slices, ["length", "slice"]).withColumn("place", place).select(
        "row.*", "source_size", "target", (F.col("each") + (F.col("place") <= F.col("room")).cast("int")).alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that the mix takes from every document, and the target of its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", n_words("text").alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
