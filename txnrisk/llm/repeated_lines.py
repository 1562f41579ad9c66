"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents are taken in batches.  Each batch adds one sorted run: for every line key, the number of
documents that hold it and the largest of their ids.  When a level has ``FANOUT`` runs they are compacted
into one run of the next level, so a key is rewritten once per level however many batches come.  Which
document keeps a line is known only after the last batch.  All lines are then anti-joined once with the
runs: a common line stays only in the document that keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import join_texts, read_table, saved

FANOUT = 4
MIN_CHARACTERS, MIN_DOCUMENTS = 20, 3
BATCHES = 4

_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["hash", "check"]


class LineRuns:
    """Runs of ``hash, check, n_docs, last_doc``, by level; each run is a table sorted by key."""

    def __init__(self, spark: SparkSession, fanout: int = FANOUT) -> None:
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, run: DataFrame) -> DataFrame:
        return saved(self.spark, run.sortWithinPartitions(*KEY), "line-run")

    def add(self, lines: DataFrame) -> None:
        """Add the run of a new batch of ``hash, check, doc_id``; no document may come in two batches."""
        self.levels[0].append(self._write(lines.groupBy(*KEY).agg(
            F.countDistinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))))
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.fanout:
                merged = self._write(self._merge(self.levels[level]))
                self.levels[level] = []
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(merged)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        together = runs[0]
        for run in runs[1:]:
            together = together.union(run)
        return together.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def table(self) -> DataFrame:
        """Every key once, over all runs."""
        runs = [run for level in self.levels for run in level]
        return runs[0] if len(runs) == 1 else self._merge(runs)


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, place, hash, check, long_enough`` of every line.

    Lines too short to count get a key of their own, so that they meet no other line.
    """
    lines = docs.select("doc_id", "text_hash", F.posexplode("lines").alias("place", "line"))
    key = F.translate(F.btrim("line", F.lit(_SPACE)), _UPPER, _LOWER)
    lines = lines.select("doc_id", "text_hash", "place", key.alias("key")) \
        .withColumn("long_enough", F.length("key") >= MIN_CHARACTERS)
    own = F.xxhash64("doc_id", "text_hash", "place")
    return lines.select("doc_id", "text_hash", "place", "long_enough",
                        F.when(F.col("long_enough"), F.xxhash64("key")).otherwise(own).alias("hash"),
                        F.when(F.col("long_enough"), F.xxhash64(F.lit(1), "key")).otherwise(F.lit(0)).alias("check"))


def remove_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Drop common lines from ``text`` and add ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z lower-cased.  Keys of at least
    20 characters found in at least three documents stay only in the largest ``doc_id`` that holds them.
    A null or empty text is one empty line.  Rows with a null id keep all lines and count for none; rows
    that repeat an id count as one document.  All other columns and all rows stay; input columns named like
    the two new ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    split = docs.select("doc_id", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"),
                        F.xxhash64("text").alias("text_hash"),
                        F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    lines = saved(spark, _keyed_lines(split.select("doc_id", "text_hash", "lines").where("doc_id is not null")),
                  "document-lines")
    runs = LineRuns(spark)
    counted = lines.where("long_enough")
    for batch in range(batches):
        runs.add(counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch).select(*KEY, "doc_id"))
    common = runs.table().where(F.col("n_docs") >= MIN_DOCUMENTS).select(*KEY, "last_doc")
    stay = lines.alias("l").join(
        common.alias("r"), (F.col("l.hash") == F.col("r.hash")) & (F.col("l.check") == F.col("r.check"))
        & (F.col("l.doc_id") != F.col("r.last_doc")), "left_anti")
    places = stay.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("places"))
    joined = join_texts(split, places, ["doc_id", "text_hash"], "left")
    kept = F.when(F.col("doc_id").isNull(), F.col("lines")).otherwise(
        F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda i: F.get("lines", i)))
    return joined.withColumn("kept", kept).select(
        *[F.array_join("kept", "\n").alias(c) if c == "text" else F.col("row")[c].alias(c)
          for c in docs.columns],
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and the digest of what stays."""
    kept = remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
