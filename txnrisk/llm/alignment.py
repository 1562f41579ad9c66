"""Aligns the tokens of two tokenizers over the same bytes, and counts which tokens of one stand for which of the other.

Every token of a text points to the token that reaches farthest to the right among those overlapping it.
Replacing each pointer by its target's pointer doubles the steps, so after a few rounds every token points to
the last token of its group: the stretch between two places where both tokenizers end a token.

A link is a pair of overlapping tokens, one of each tokenizer.  Links are counted over the corpus in blocks of
documents.  A block lists its distinct pairs once and its documents refer to them by number, so only the short
lists are joined with the corpus-wide counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.byte_pairs import bpe_encoding, token_bytes
from txnrisk.llm.tables import read_table, saved
from txnrisk.llm.words import blocks

RANK_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Text bytes whose links share one list of pairs, and text bytes that are tokenised at once.
BLOCK_BYTES, STEP_BYTES = 4 << 20, 1 << 19
#: A pair of ids is one number: the first id times this, plus the second.
SECOND_IDS = 1 << 24

_codec = pa.Codec("zstd", compression_level=1)


class Side:
    """One tokenizer's token lengths, and its ids as text followed by a separator."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.texts = [b"%d%c" % (i, end) for i in range(len(tokens)) for end in b",|;"]


@lru_cache(maxsize=1)
def _ranks_side(content: bytes) -> Side:
    return Side(token_bytes(content))


@lru_cache(maxsize=1)
def _pieces(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Side]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return model, Side([bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(model.id_to_piece, range(model.vocab_size())))])


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both tokenizers, the number of the last second-side token of its group.

    The tokens of each side follow each other without gaps and both cover the same bytes.
    """
    n_a = len(a_ends)
    a_starts, b_starts = (np.concatenate([[0], ends[:-1]]) for ends in (a_ends, b_ends))
    of_a = np.searchsorted(b_starts, a_ends, "left") - 1 + n_a
    of_b = np.searchsorted(a_starts, b_ends, "left") - 1
    last = a_ends[of_b] <= b_ends
    points_to = np.concatenate([of_a, np.where(last, np.arange(len(b_ends)) + n_a, of_b)])
    while not np.array_equal(farther := points_to[points_to], points_to):
        points_to = farther
    return points_to[:n_a] - n_a, points_to[n_a:] - n_a


def _overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of both tokens of every overlapping pair, in order."""
    a_starts, b_starts = (np.concatenate([[0], ends[:-1]]) for ends in (a_ends, b_ends))
    first = np.searchsorted(b_ends, a_starts, "right")
    each = np.searchsorted(b_starts, a_ends, "left") - first
    a = np.repeat(np.arange(len(a_ends)), each)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(each) - each, each) + first[a]


def _written_groups(a_ids: np.ndarray, b_ids: np.ndarray, a_group: np.ndarray, b_group: np.ndarray,
                    a: Side, b: Side, bounds: np.ndarray) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``bounds`` counts the tokens of both sides before each text."""
    out = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_last, b_last = (np.append(g[1:] != g[:-1], True)[:len(g)] for g in (a_group, b_group))
    out[np.arange(len(a_ids)) + np.searchsorted(b_group, a_group, "left")] = a_ids * 3 + a_last
    out[np.arange(len(b_ids)) + np.searchsorted(a_group, b_group, "right")] = \
        b_ids * 3 + 2 * b_last + len(a.texts)
    texts = a.texts + b.texts
    written = list(map(texts.__getitem__, out.tolist()))
    return [b"".join(written[start:end])[:-1] for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, their low bytes first, which compresses well as most numbers are small."""
    return _codec.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), asbytes=True)


def _unpacked(content: bytes, n: int) -> np.ndarray:
    return np.frombuffer(_codec.decompress(content, n * 4, asbytes=True), np.uint8).reshape(4, n).T.copy() \
        .view("<u4").ravel()


def _align_step(texts: list[str], ranks: bytes, model: bytes, digest: bool):
    """Counts and groups of each text, and the pair number and text of every link."""
    encoding, a = bpe_encoding(ranks), _ranks_side(ranks)
    pieces, b = _pieces(model)
    b_lists = pieces.encode(texts, num_threads=1)
    spaced = [" " + t if t else "" for t in texts]
    b_lists = [ids if b"".join(map(b.tokens.__getitem__, ids)) == text.encode() else []
               for text, ids in zip(spaced, b_lists)]
    # The first tokenizer works on bytes and never changes a text, so only the second one's bytes are compared.
    a_arrays = [encoding.encode_to_numpy(text, disallowed_special=()) if ids else np.zeros(0, np.uint32)
                for text, ids in zip(spaced, b_lists)]
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a_arrays, b_lists))
    a_ids = np.concatenate(a_arrays).astype(np.int64)
    b_ids = np.array([i for ids in b_lists for i in ids], np.int64)
    a_ends, b_ends = np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids])
    n_groups = n_links = np.zeros(len(texts), np.int64)
    groups, pairs, text_of_link = [b""] * len(texts), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(a_ids):
        a_group, b_group = group_ends(a_ends, b_ends)
        text_of_a, text_of_b = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))
        n_groups = np.bincount(text_of_b[b_group == np.arange(len(b_ids))], minlength=len(texts))
        link_a, link_b = _overlaps(a_ends, b_ends)
        pairs, text_of_link = a_ids[link_a] * SECOND_IDS + b_ids[link_b], text_of_a[link_a]
        n_links = np.bincount(text_of_link, minlength=len(texts))
        groups = _written_groups(a_ids, b_ids, a_group, b_group, a, b, np.append(0, np.cumsum(n_a + n_b)))
    if digest:
        groups = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
    else:
        groups = [g.decode() for g in groups]
    return n_a, n_b, n_groups, n_links, groups, pairs, text_of_link


def _number_pairs(pairs: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs, the number of texts that hold each, and each link's place in that list."""
    order = np.argsort(pairs, kind="stable")
    in_order, text = pairs[order], text[order]
    new = np.append(True, in_order[1:] != in_order[:-1])[:len(pairs)]
    new_text = new | np.append(True, text[1:] != text[:-1])[:len(pairs)]
    number = np.empty(len(pairs), np.int64)
    number[order] = np.cumsum(new) - 1
    starts = np.flatnonzero(new)
    texts = np.add.reduceat(new_text.astype(np.int64), starts) if len(starts) else starts
    by_count = np.argsort(-texts, kind="stable")
    place = np.empty(len(texts), np.int64)
    place[by_count] = np.arange(len(texts))
    return in_order[starts][by_count], texts[by_count], place[number]


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def link_tokens(docs: DataFrame, rank_file: str | None = None, piece_file: str | None = None,
                id_column: str = "doc_id", digest: bool = False) -> DataFrame:
    """Tokenise and align every text of ``docs``; see ``align_tokens`` for the columns.

    ``links`` holds each document's links as numbers in the list of pairs that its ``block`` keeps in one row's
    ``pairs`` and ``pair_docs``.  The result is written once, as later steps read it several times.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    context = docs.sparkSession.sparkContext
    ranks = context.broadcast(Path(rank_file or os.path.join(folder, RANK_FILE)).read_bytes())
    model = context.broadcast(Path(piece_file or os.path.join(folder, PIECE_FILE)).read_bytes())
    id_type = docs.schema[id_column].dataType
    schema = T.StructType().add(id_column, id_type)
    for name in _COUNTS:
        schema.add(name, T.LongType())
    schema.add("groups", T.StringType()).add("block", T.LongType()).add("links", T.BinaryType()) \
        .add("pairs", T.ArrayType(T.LongType())).add("pair_docs", T.ArrayType(T.LongType()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in blocks(batch.column(1), BLOCK_BYTES):
                steps = [_align_step(step.to_pylist(), ranks.value, model.value, digest)
                         for step in blocks(texts, STEP_BYTES)]
                counts = [np.concatenate(column) for column in list(zip(*steps))[:4]]
                firsts = np.cumsum([0, *(len(s[0]) for s in steps)])
                pairs, pair_docs, number = _number_pairs(np.concatenate([s[5] for s in steps]), np.concatenate(
                    [s[6] + first for s, first in zip(steps, firsts)]))
                ends = np.cumsum(counts[3])
                links = [_packed(part) for part in np.split(number, ends[:-1])]
                others, kind = [None] * (len(texts) - 1), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *map(pa.array, counts),
                     pa.array([g for s in steps for g in s[4]], pa.string()), pa.array([block] * len(texts), pa.int64()),
                     pa.array(links, pa.binary()), pa.array([pairs, *others], kind), pa.array([pair_docs, *others], kind)],
                    schema.names)
                at, block = at + len(texts), block + 1

    return saved(docs.sparkSession, docs.select(id_column, F.coalesce("text", F.lit("")).alias("text"))
                 .mapInArrow(align, schema), "token-links")


def _block_pairs(linked: DataFrame) -> DataFrame:
    return linked.where("pairs is not null").select(
        "block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("number", "p")) \
        .select("block", "number", F.col("p.pairs").alias("pair"), F.col("p.pair_docs").alias("docs"))


def count_pairs(linked: DataFrame) -> DataFrame:
    """``pair, a, b, docs, best``: how many documents link two tokens, and whether ``a`` has no better partner.

    A token's partners are limited by the other vocabulary, so ranking them in one group is safe.
    """
    a = F.floor(F.col("pair") / SECOND_IDS)
    counted = _block_pairs(linked).groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", a)
    return counted.select("pair", "a", (F.col("pair") % SECOND_IDS).alias("b"), "docs",
                          (F.col("docs") == F.max("docs").over(Window.partitionBy("a"))).alias("best"))


def align_tokens(docs: DataFrame, rank_file: str | None = None, piece_file: str | None = None,
                 id_column: str = "doc_id", digest: bool = False) -> DataFrame:
    """Per document: tokens of both tokenizers, groups and links, and how usual its links are in the corpus.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches after which both tokenizers end a token, and
    ``n_links`` overlapping pairs.  ``n_best`` counts links to a partner that no other partner of the first token
    beats in documents; ``count_sum`` adds up the documents that hold each link.  ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``, or with ``digest`` their SHA-256, which saves most of the space.

    The texts are read with a space in front.  Null and empty texts, and those that the second tokenizer cannot
    reproduce byte by byte, have no tokens.  Every row gives one row, repeated ids included; columns other than the
    id and ``text`` are ignored.
    """
    linked = link_tokens(docs, rank_file, piece_file, id_column, digest)
    known = _block_pairs(linked).select(F.col("block").alias("of_block"), "number", "pair").join(
        count_pairs(linked).select("pair", "docs", "best"), "pair").drop("pair")
    rows = linked.drop("pairs", "pair_docs")
    schema = T.StructType([f for f in rows.schema if f.name not in ("block", "links")]) \
        .add("n_best", T.LongType()).add("count_sum", T.LongType())

    def add_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        number = pairs["number"].to_numpy()
        docs_of, best_of = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        docs_of[number] = pairs["docs"].to_numpy()
        best_of[number] = pairs["best"].to_numpy()
        links = [_unpacked(packed, n) for packed, n in zip(docs["links"].to_pylist(), docs["n_links"].to_pylist())]
        docs = docs.drop_columns(["block", "links"])
        for name, value in (("n_best", best_of), ("count_sum", docs_of)):
            docs = docs.append_column(name, pa.array([int(value[of].sum()) for of in links], pa.int64()))
        return docs

    return rows.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(add_counts, schema)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned tokens of every document, with a digest of the groups."""
    return align_tokens(read_table(spark, data_dir, "documents"), digest=True) \
        .withColumnRenamed("groups", "groups_sha256")
