"""Benchmark passages inside training documents, found with a positional inverted index.

The index is partitioned by document: each task keeps the postings of its own texts, as word positions
sorted by term, and needs no shuffle.  A benchmark item is searched as windows of thirteen words.  For
each window the posting list of its rarest term, moved back by the term's place in the window, gives the
possible starts; the lists of the next rarest terms are intersected with it until the whole phrase is
confirmed.  A close match is no exact phrase, but has three of the window's six rarest terms near their
places, so any word of it may be replaced.  Which terms are rarest is counted once over all documents;
close matches therefore do not depend on the texts that share a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import read_table, saved
from txnrisk.llm.words import ASCII_PUNCTUATION, blocks, find_words, windows

WINDOW_WORDS = 13
#: Words that a close match may stand away from its place in the phrase.
SLOP = 3
#: A close match has so many of the window's rarest terms, out of so many.
CLOSE_TERMS, RAREST_TERMS = 3, 6
#: Benchmark text sent to every task at once; a larger benchmark is searched in several passes.
QUERY_BYTES = 8 << 20

_SPAN = T.StructType().add("item_id", "string").add("start", "long").add("end", "long").add("exact", "boolean")


class Queries(NamedTuple):
    """Phrases as rows of term hashes, padded with zeros; ``item`` points into ``item_ids``.

    ``rarest`` has the places of each phrase's rarest terms in the corpus, rarest first.
    """

    item_ids: list[str]
    item: np.ndarray
    length: np.ndarray
    terms: np.ndarray
    rarest: np.ndarray


def build_queries(items: list[tuple[str, str]]) -> Queries:
    words = find_words(pa.array([text for _, text in items], pa.string()), ASCII_PUNCTUATION)
    item, start, end = windows(words.first, WINDOW_WORDS, short=True)
    places = start[:, None] + np.arange(WINDOW_WORDS)
    hashes = np.append(words.hashes(), np.uint64(0))
    terms = np.where(places < end[:, None], hashes[np.minimum(places, len(hashes) - 1)], np.uint64(0))
    return Queries([i for i, _ in items], item, end - start, terms, np.zeros((len(item), RAREST_TERMS), np.int64))


def rank_terms(docs: DataFrame, queries: Queries) -> Queries:
    """``queries`` with ``rarest`` filled in from the number of times that all ``docs`` hold each term."""
    known, place = np.unique(queries.terms, return_inverse=True)
    if not len(known):
        return queries
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes = find_words(block, ASCII_PUNCTUATION).hashes()
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                total += np.bincount(at[known[at] == hashes], minlength=len(known))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    found = docs.select("text").mapInArrow(counted, "term long, n long") \
        .groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(known), np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    counts[known == 0] = np.iinfo(np.int64).max
    order = np.argsort(counts[place.reshape(queries.terms.shape)], axis=1, kind="stable")
    return queries._replace(rarest=order[:, :RAREST_TERMS])


class Index:
    """Postings of one block of texts: positions count through all its words, sorted by term."""

    def __init__(self, terms: np.ndarray, first: np.ndarray) -> None:
        self.terms, self.first = terms, first
        self.positions = np.argsort(terms, kind="stable")
        self.sorted_terms = terms[self.positions]

    def ranges(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.sorted_terms, terms), np.searchsorted(self.sorted_terms, terms, side="right")

    def near(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether ``term`` stands within ``SLOP`` words of ``place``."""
        found = np.zeros(len(place), dtype=bool)
        for shift in range(-SLOP, SLOP + 1):
            at = place + shift
            inside = (at >= 0) & (at < len(self.terms))
            found |= inside & (self.terms[np.where(inside, at, 0)] == term)
        return found

    def starts(self, queries: Queries, chosen: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Possible starts, inside one text, of the ``chosen`` queries: wherever their term at ``offset`` stands."""
        known, place = np.unique(queries.terms[chosen, offset], return_inverse=True)
        low, high = self.ranges(known)
        each = (high - low)[place]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        query = np.repeat(chosen, each)
        start = self.positions[np.repeat(low[place], each) + within] - np.repeat(offset, each)
        text = np.searchsorted(self.first, np.maximum(start, 0), side="right") - 1
        inside = (start >= 0) & (start + queries.length[query] <= self.first[text + 1])
        return query[inside], start[inside]

    def exact(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """Query number and start position of every whole phrase."""
        known, place = np.unique(queries.terms, return_inverse=True)
        low, high = self.ranges(known)
        counts = np.where(queries.terms == 0, np.iinfo(np.int64).max, (high - low)[place.reshape(queries.terms.shape)])
        rarest = np.argsort(counts, axis=1, kind="stable")
        chosen = np.flatnonzero(counts.min(axis=1) > 0)
        query, start = self.starts(queries, chosen, rarest[chosen, 0])
        for k in range(1, WINDOW_WORDS):
            offset = rarest[query, k]
            term = queries.terms[query, offset]
            same = (term == 0) | (self.terms[np.minimum(start + offset, len(self.terms) - 1)] == term)
            query, start = query[same], start[same]
        return query, start

    def close(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """Query number and start position of every close match."""
        whole = np.flatnonzero(queries.length == WINDOW_WORDS)
        found = []
        # One of these terms is there in any close match, whichever others are missing.
        for anchor in range(RAREST_TERMS - CLOSE_TERMS + 1):
            query, start = self.starts(queries, whole, queries.rarest[whole, anchor])
            held = np.ones(len(query), np.int64)
            others = [k for k in range(RAREST_TERMS) if k != anchor]
            for left, k in zip(range(len(others) - 1, -1, -1), others):
                offset = queries.rarest[query, k]
                held += self.near(queries.terms[query, offset], start + offset)
                likely = held + left >= CLOSE_TERMS
                query, start, held = query[likely], start[likely], held[likely]
            found.append(np.stack([query, start]))
        query, start = np.unique(np.concatenate(found, axis=1), axis=1)
        other = (self.terms[start[:, None] + np.arange(WINDOW_WORDS)] != queries.terms[query]).any(axis=1)
        return query[other], start[other]

    def search(self, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query number, start position and exactness of every match inside one text."""
        exact, close = self.exact(queries), self.close(queries)
        return (*(np.concatenate(pair) for pair in zip(exact, close)),
                np.repeat([True, False], [len(exact[0]), len(close[0])]))


def _spans(index: Index, queries: Queries) -> list[list[dict]]:
    """Matches of each text, with overlapping windows of one item joined to one span."""
    query, start, exact = index.search(queries)
    text = np.searchsorted(index.first, start, side="right") - 1
    out: list[list[dict]] = [[] for _ in range(len(index.first) - 1)]
    for i in np.lexsort((start, exact, queries.item[query], text)):
        spans, at = out[text[i]], int(start[i] - index.first[text[i]])
        end, item = at + int(queries.length[query[i]]), queries.item_ids[queries.item[query[i]]]
        last = spans[-1] if spans else None
        if last and last["item_id"] == item and last["exact"] == bool(exact[i]) and at <= last["end"]:
            last["end"] = max(last["end"], end)
        else:
            spans.append({"item_id": item, "start": at, "end": end, "exact": bool(exact[i])})
    return out


def _query_blocks(benchmark: DataFrame, max_bytes: int) -> Iterator[Queries]:
    held: list[tuple[str, str]] = []
    size = 0
    for item_id, text in benchmark.toLocalIterator():
        if held and size + len(text) > max_bytes:
            yield build_queries(held)
            held, size = [], 0
        held.append((item_id, text))
        size += len(text)
    yield build_queries(held)


def _search(docs: DataFrame, queries: Queries) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(tuple(queries))

    @F.arrow_udf(T.StructType().add("n_words", "long").add("spans", T.ArrayType(_SPAN)))
    def matches(texts: pa.Array) -> pa.Array:
        queries = Queries(*sent.value)
        counts, spans = [], []
        for block in blocks(texts):
            words = find_words(block, ASCII_PUNCTUATION)
            counts += words.counts.tolist()
            spans += _spans(Index(words.hashes(), words.first), queries) if len(words.start) and len(queries.item) \
                else [[] for _ in range(len(block))]
        span = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span))],
                                          ["n_words", "spans"])

    others = [c for c in docs.columns if c != "text"]
    return docs.select(*others, matches("text").alias("m")).select(*others, "m.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """Where each document holds passages of the benchmark: ``doc_id, n_words, n_hit, items, spans, contaminated``.

    ``spans`` lists exact and close matches by word position, ``items`` the ids of exactly matched items
    and ``n_hit`` the words inside exact matches.  A document is contaminated if those are a twentieth of
    its words or more.  Null or wordless texts and items match nothing.  A benchmark larger than
    ``query_bytes`` is searched in blocks, each in its own pass.  Every row gives one row, repeated ids included.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))
    passes = _query_blocks(items, query_bytes)
    queries, more = next(passes), next(passes, None)
    if more is None:
        found = _search(docs, rank_terms(docs, queries))
    else:
        docs, found = saved(spark, docs.withColumn("row", F.monotonically_increasing_id()), "numbered-texts"), None
        for queries in chain([queries, more], passes):
            part = _search(docs, rank_terms(docs, queries))
            found = part if found is None else saved(spark, found.unionByName(part).groupBy("row", "doc_id").agg(
                F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans")), "benchmark-spans")
        found = found.drop("row")
    exact = F.array_sort(F.transform(F.filter("spans", lambda s: s["exact"]),
                                     lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    hit = F.aggregate(exact, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
                      lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                                            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"])))
                                            .alias("n")), lambda a: a["n"])
    return found.withColumn("n_hit", hit).withColumn("items", F.array_sort(F.array_distinct(
        F.transform(F.filter("spans", lambda s: s["exact"]), lambda s: s["item_id"])))) \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
                        F.size(F.filter("spans", lambda s: ~s["exact"])).alias("n_close"))
