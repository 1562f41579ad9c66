"""Prepares the ``documents`` table for language-model training, one stage after another.

Each stage takes the documents that the one before it kept and returns the same columns; the last returns
the token ids.  ``run`` writes every stage's result as a Parquet table and hands that table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.byte_pairs import decode, encode
from txnrisk.llm.contamination import find_contamination
from txnrisk.llm.near_duplicates import near_duplicates
from txnrisk.llm.quality import judge_quality
from txnrisk.llm.repeated_lines import remove_repeated_lines
from txnrisk.llm.tables import join_texts, read_table, saved

#: Texts that share this much of their shingles say the same to a model in training.
SIMILAR_PERCENT = 80


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column with all others, whose names then clash with none that a stage adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", (F.struct(*others) if others else F.lit(None)).alias("others"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return _unpacked(judge_quality(_packed(docs)).where("quality.kept"), docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that another document keeps."""
    kept = _unpacked(remove_repeated_lines(_packed(docs)), docs.columns)
    return kept.select(*[F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c)
                         for c in docs.columns])


def _one_row_per_text(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row per id and text, and a ``row_id`` that no two rows share.

    It is the ``doc_id``, except for further texts of a repeated id.  Rows without an id all stay.
    """
    repeated = saved(spark, docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), F.min(F.xxhash64("text")).alias("first_text")).where("n > 1").drop("n"),
        "repeated-ids")
    named = docs.withColumn("row_id", F.col("doc_id").cast("long"))
    if repeated.isEmpty():
        return named
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)  # behind usual ids, which are kept first
    several = docs.join(repeated, "doc_id").dropDuplicates(["doc_id", "text"]).withColumn(
        "row_id", F.when(F.xxhash64("text") == F.col("first_text"), F.col("doc_id")).otherwise(further))
    return named.join(repeated, "doc_id", "left_anti").unionByName(several.drop("first_text"))


def _keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``row_id`` is a ``doc_id`` of ``kept``, and those without one."""
    named = join_texts(docs, kept.select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select(*docs.columns)
    return named.union(docs.where("row_id is null")).drop("row_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = _one_row_per_text(spark, _packed(docs))
    kept = near_duplicates(rows, percent=SIMILAR_PERCENT, id_column="row_id").where("kept")
    return _unpacked(_keep_rows(rows, kept), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages."""
    rows = _packed(docs).withColumn("row_id", F.xxhash64("doc_id", "text"))
    found = find_contamination(rows.select(F.col("row_id").alias("doc_id"), "text"),
                               read_table(spark, data_dir, "benchmark"))
    return _unpacked(_keep_rows(rows, found.where("not contaminated")), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the text's own length in bytes."""
    return decode(encode(docs)).select("doc_id", "n_tokens", "ids", F.octet_length("decoded").alias("n_bytes"))


STAGES = [
    ("quality", drop_low_quality),
    ("repeated lines", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
