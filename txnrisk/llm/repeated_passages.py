"""Removal of passages of fifty words or more that an earlier document already holds.

Every window of fifty words has a minimiser, the smallest hash of the eight-word runs inside it, and equal
windows have equal minimisers.  Consecutive windows that share one travel as a single packed string.

1. Only the minimisers are gathered first, to find those that two or more documents have.
2. Documents pack the runs of windows under these, and equal strings are merged before they are shuffled.
3. Each bucket sorts the windows of its strings, which puts equal windows side by side: the smallest
   ``doc_id`` owns the window, every other document loses it.
4. Lost windows go back to their documents as word ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import join_texts, read_table, saved
from txnrisk.llm.words import WORD_BASE, RunHash, blocks, find_words, windows

WINDOW_WORDS, MINIMISER_WORDS = 50, 8

_RUN = T.StructType().add("minimiser", "long").add("start", "integer").add("n_windows", "integer") \
    .add("packed", "binary")


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    done = 1
    while 2 * done <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (size - done)], values[size - done:]) if done < size else values


def _minimiser_runs(block: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the minimiser of each run of windows, and the first window of each run and the end."""
    words = find_words(block, fold_case=False)
    _, start, end = windows(words.first, MINIMISER_WORDS, short=False)
    inner = RunHash(words.hashes(), WORD_BASE)(start, end)
    each = np.maximum(words.counts - MINIMISER_WORDS + 1, 0)
    at = np.concatenate(([0], np.cumsum(each)))
    for i, n in enumerate(words.counts):
        if n < WINDOW_WORDS:
            yield np.zeros(0, np.int64), np.zeros(1, np.int64)
            continue
        least = _sliding_min(inner[at[i]:at[i + 1]], WINDOW_WORDS - MINIMISER_WORDS + 1).view(np.int64)
        first = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        yield least[first], np.append(first, len(least))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _minimisers(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(m) for block in blocks(texts) for m, _ in _minimiser_runs(block)],
                    pa.list_(pa.int64()))


@F.arrow_udf(T.ArrayType(_RUN))
def _packed_runs(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """The runs of windows whose minimiser is wanted, as words joined by single spaces."""
    out, row = [], 0
    for block in blocks(texts):
        for text, (minimiser, first) in zip(block, _minimiser_runs(block)):
            asked = wanted[row].values
            row += 1
            chosen = np.flatnonzero(np.isin(minimiser, asked.to_numpy(zero_copy_only=False))) \
                if asked is not None and len(minimiser) else ()
            words = text.as_buffer().to_pybytes().split() if len(chosen) else []
            out.append([{"minimiser": int(minimiser[r]), "start": int(first[r]),
                         "n_windows": int(first[r + 1] - first[r]),
                         "packed": b" ".join(words[first[r]:first[r + 1] + WINDOW_WORDS - 1])} for r in chosen])
    kind = pa.struct([("minimiser", pa.int64()), ("start", pa.int32()), ("n_windows", pa.int32()),
                      ("packed", pa.binary())])
    return pa.array(out, pa.list_(kind))


def _lost_windows(strings: list[tuple[bytes, int]]) -> list[list[int]]:
    """For each packed string, the windows that a smaller document also has."""
    found = []
    for number, (packed, doc) in enumerate(strings):
        at = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
        starts, ends = [0, *(at + 1).tolist()], [*at.tolist(), len(packed)]
        found += [(packed[a:b], doc, number, k)
                  for k, (a, b) in enumerate(zip(starts, ends[WINDOW_WORDS - 1:]))]
    found.sort()
    lost: list[list[int]] = [[] for _ in strings]
    for _, equal in groupby(found, key=lambda w: w[0]):
        _, owner, number, k = next(equal)
        for _, doc, number, k in equal:
            if doc > owner:
                lost[number].append(k)
    return lost


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``minimiser, hash, check, first_doc, lost`` for rows that come sorted by minimiser."""
    rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
    out: list[tuple] = []
    for minimiser, group in groupby(rows, key=lambda r: r[0]):
        held = list(group)
        lost = _lost_windows([(r[1], r[4]) for r in held]) if len(held) > 1 else [[]]
        out += [(minimiser, r[2], r[3], r[4], windows_lost) for r, windows_lost in zip(held, lost)]
        if len(out) >= 10_000:
            yield _bucket_batch(out)
            out = []
    if out:
        yield _bucket_batch(out)


def _bucket_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["minimiser", "hash", "check", "first_doc", "lost"])


@F.arrow_udf(T.StructType().add("n_words", "long").add("n_removed", "long").add("text", "string"))
def _without(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    counts, removed, kept = [], [], []
    for text, cuts in zip(texts.to_pylist(), ranges.to_pylist()):
        words = (text or "").encode().split()
        stays = np.ones(len(words), dtype=bool)
        for cut in cuts or ():
            stays[cut["start"]:cut["end"]] = False
        counts.append(len(words))
        removed.append(len(words) - int(stays.sum()))
        kept.append(b" ".join([words[i] for i in np.flatnonzero(stays)] if removed[-1] else words).decode())
    return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.string())], ["n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every word inside a fifty-word window that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id, n_words, n_removed, text``, where ``text`` holds the words that stay, joined by one
    space.  Windows are judged on the input.  A null text has no words; rows with a null id keep all words
    and own no window; rows that repeat an id and its text are treated alike.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    seen = saved(spark, docs.where("doc_id is not null").select("doc_id", F.explode(_minimisers("text"))
                                                                .alias("minimiser")), "passage-minimisers")
    repeated = seen.groupBy("minimiser").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")) \
        .where("a < b").select("minimiser")
    wanted = seen.join(repeated, "minimiser").groupBy("doc_id").agg(F.collect_set("minimiser").alias("wanted"))
    runs = join_texts(docs, wanted, "doc_id", "inner") \
        .select("doc_id", F.explode(_packed_runs("text", "wanted")).alias("r")).select("doc_id", "r.*") \
        .withColumn("hash", F.xxhash64("packed")).withColumn("check", F.xxhash64(F.lit(1), "packed"))
    runs = saved(spark, runs, "passage-runs")
    strings = runs.groupBy("minimiser", "packed", "hash", "check").agg(F.min("doc_id").alias("first_doc"))
    owners = strings.repartition("minimiser").sortWithinPartitions("minimiser") \
        .mapInArrow(_count_buckets, T.StructType().add("minimiser", "long").add("hash", "long").add("check", "long")
                    .add("first_doc", "long").add("lost", T.ArrayType(T.IntegerType())))
    # A string's first document loses the windows that others own; any later one loses the whole run.
    place = F.col("start")
    cut = F.when(F.col("doc_id") > F.col("first_doc"), F.array(F.struct(
        place.alias("start"), (place + F.col("n_windows") + WINDOW_WORDS - 1).alias("end")))).otherwise(
        F.transform("lost", lambda k: F.struct((place + k).alias("start"), (place + k + WINDOW_WORDS).alias("end"))))
    cuts = runs.join(owners, ["minimiser", "hash", "check"]).select("doc_id", cut.alias("cut")) \
        .where(F.size("cut") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("cut")).alias("cuts"))
    return join_texts(docs, cuts, "doc_id", "left").select("doc_id", _without("text", "cuts").alias("k")) \
        .select("doc_id", "k.*")


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words cut from every document, and the digest of what stays."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
