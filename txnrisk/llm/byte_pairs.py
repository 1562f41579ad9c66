"""Byte-level BPE encoding and decoding with a public rank file, for texts of any length.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.  The split pattern only
looks ahead, so once two neighbouring chunks agree on one boundary in their overlap they agree on all
later ones; the text is cut there and the pieces are encoded in parallel.  Where an overlap has no
common boundary, as inside one very long word, the rest of that text stays one piece, so the ids are
always those of the whole text encoded at once.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import read_table

#: How the rank files split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK, OVERLAP = 32_768, 512
#: Characters after a match that the pattern may have read to decide where the match ends.
_LOOK_AHEAD = 3

_split = regex.compile(SPLIT_PATTERN)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def bpe_encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def token_bytes(content: bytes) -> list[bytes]:
    ranks = _ranks(content)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def _boundaries(chunk_size: int, overlap: int):
    @F.arrow_udf(T.StructType().add("head", T.ArrayType(T.IntegerType())).add("tail", T.ArrayType(T.IntegerType())))
    def boundaries(chunks: pa.Array) -> pa.Array:
        """Pre-token boundaries in the first and in the last overlap of each chunk, counted from its start."""
        heads, tails = [], []
        for chunk in chunks.to_pylist():
            ends = [0, *(m.end() for m in _split.finditer(chunk))]
            heads.append([e for e in ends if e < overlap])
            tails.append([e - chunk_size for e in ends if chunk_size <= e <= len(chunk) - _LOOK_AHEAD])
        kind = pa.list_(pa.int32())
        return pa.StructArray.from_arrays([pa.array(heads, kind), pa.array(tails, kind)], ["head", "tail"])

    return boundaries


def _pieces(long_texts: DataFrame, chunk_size: int, overlap: int) -> DataFrame:
    """``row, piece, text``: each long text, cut only where neighbouring chunks agree on a boundary."""
    # One pass cuts the text; cutting each chunk by its position would count from the start of the text every time.
    parts = long_texts.select("row", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_size}}}+"), F.lit(0)).alias("parts"))
    chunks = parts.select("row", F.posexplode(F.transform("parts", lambda part, i: F.concat(
        part, F.coalesce(F.substring(F.get("parts", i + 1), 1, overlap), F.lit(""))))).alias("chunk", "part"))
    in_order = Window.partitionBy("row").orderBy("chunk")
    cut = chunks.withColumn("b", _boundaries(chunk_size, overlap)("part")) \
        .withColumn("agreed", F.array_min(F.array_intersect("b.tail", F.lead("b.head").over(in_order)))) \
        .withColumn("from", F.coalesce(F.lag("agreed").over(in_order), F.lit(0))) \
        .withColumn("to", F.coalesce("agreed", F.lit(0)) + chunk_size) \
        .withColumn("open", F.min(F.when(F.col("agreed").isNull(), F.col("chunk"))).over(in_order))
    return cut.select("row", F.least("chunk", F.coalesce("open", "chunk")).alias("piece"), "chunk",
                      F.expr("substring(part, from + 1, to - from)").alias("part")) \
        .groupBy("row", "piece").agg(F.array_sort(F.collect_list(F.struct("chunk", "part"))).alias("parts")) \
        .select("row", "piece", F.array_join("parts.part", "").alias("text"))


def encode(docs: DataFrame, rank_file: str | None = None, text_column: str = "text",
           id_column: str = "doc_id", chunk_size: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of each whole text: ``doc_id, n_tokens, ids``.  ``overlap`` is at most ``chunk_size``.

    ``ids`` holds little-endian unsigned 32-bit numbers.  A null text counts as empty and has no ids.
    Every row of the input gives one row, repeated ids included; other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(rank_file or default_rank_file()).read_bytes())

    @F.arrow_udf(T.BinaryType())
    def ids(texts: pa.Array) -> pa.Array:
        encoding = bpe_encoding(ranks.value)
        return pa.array([encoding.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes()
                         for t in texts.to_pylist()], pa.binary())

    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    short = docs.where(F.length("text") <= chunk_size).select("doc_id", ids("text").alias("ids"))
    long_texts = docs.where(F.length("text") > chunk_size) \
        .withColumn("row", F.struct("doc_id", F.monotonically_increasing_id().alias("at")))
    pieces = _pieces(long_texts, chunk_size, overlap).repartition("row", "piece").select("row", "piece", ids("text").alias("ids"))
    joined = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces")) \
        .select("row.doc_id", F.aggregate("pieces", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"]))
                .alias("ids"))
    return short.union(joined).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``decoded``: the bytes of each row's ``ids``, joined without any change."""
    ranks = encoded.sparkSession.sparkContext.broadcast(Path(rank_file or default_rank_file()).read_bytes())

    @F.arrow_udf(T.BinaryType())
    def text_bytes(ids: pa.Array) -> pa.Array:
        token = token_bytes(ranks.value).__getitem__
        return pa.array([None if v is None else b"".join(map(token, np.frombuffer(v, "<u4").tolist()))
                         for v in ids.to_pylist()], pa.binary())

    return encoded.withColumn("decoded", text_bytes("ids"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document, and of the bytes they decode to."""
    return decode(encode(read_table(spark, data_dir, "documents"))).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
