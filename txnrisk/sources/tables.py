"""Readers for Parquet tables, with an optional row key that does not depend on the table's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW_KEY = "row_key"
#: Rows of one file that are numbered together.
_BLOCK_ROWS = 1_000_000


def row_key_column() -> F.Column:
    """File name plus row position inside the file, for layouts whose row order means something."""
    return F.concat(F.col("_metadata.file_name"), F.lit("#"),
                    F.col("_metadata.row_index").cast("string"))


def _with_content_key(df: DataFrame) -> DataFrame:
    """Add ``row_key``: a 128-bit hash of the row's values, plus a number among equal rows.

    The same rows get the same keys however they are spread over files and folders.  Equal rows are
    numbered within blocks of a file, then shifted by the equal rows of the blocks before, so many copies
    of one row never meet in one task.
    """
    # Hashes skip nulls, so each value goes in with its own null flag.
    values = [v for c in sorted(df.columns) for v in (F.col(c).isNull(), F.col(c))]
    block = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / _BLOCK_ROWS))
    content = ["_hash", "_check"]
    keyed = df.select("*", F.xxhash64(*values).alias("_hash"), F.xxhash64(F.lit(1), *values).alias("_check"),
                      block.alias("_block"))
    before = Window.partitionBy(*content).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    shifts = keyed.groupBy(*content, "_block").count() \
        .select(*content, "_block", F.sum("count").over(before).alias("_shift")).where("_shift > 0")
    number = F.row_number().over(Window.partitionBy(*content, "_block").orderBy("_block"))
    return keyed.withColumn("_number", number).join(shifts, [*content, "_block"], "left").select(
        *df.columns, F.format_string("%016x%016x#%d", "_hash", "_check", F.col("_number") + F.coalesce("_shift", F.lit(0)))
        .alias(ROW_KEY))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 with_row_key: bool = False) -> DataFrame:
    """Read a Parquet table, optionally with a fixed schema and a ``row_key`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return _with_content_key(df) if with_row_key else df
