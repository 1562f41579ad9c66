"""Reading input tables and writing intermediate ones to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """Write a frame under the checkpoint folder and read it back, which cuts its lineage for good."""
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def join_texts(docs: DataFrame, other: DataFrame, on: str | list[str], how: str) -> DataFrame:
    """Join whole texts with a narrower table: texts are shuffled once and never sorted, at any size."""
    return docs.join(other.hint("shuffle_hash"), on, how)


def bounded_sample(frame: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows, the same for any layout of the table: those whose key hashes lowest."""
    share, parts = min(1.0, rows / max(1, frame.count())), 10 ** 15
    return frame.where(F.pmod(F.xxhash64(F.lit(3), key), F.lit(parts)) < int(share * parts))


def sample_each(frame: DataFrame, key: str, label: str, rows: int, least: int) -> DataFrame:
    """About ``rows`` rows dealt evenly over the labels, but ``least`` of each label or all that it has.

    The sample is the same for any layout of the table.
    """
    counts = frame.groupBy(label).agg(F.count("*").alias("label_rows"))
    sizes = frame.sparkSession.createDataFrame(counts.collect(), counts.schema)
    each, parts = max(least, rows // max(1, sizes.count())), 10 ** 12
    return frame.join(F.broadcast(sizes), label).where(
        F.pmod(F.xxhash64(F.lit(3), key), F.lit(parts)) < F.lit(each * parts) / F.col("label_rows")).drop("label_rows")


def held_out(key: str, folds: int, fold: int) -> F.Column:
    """Whether crc32 of the key's text falls into the fold kept from training; a null key does not."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))
