"""Shuffled shards of a corpus, by a two-pass external shuffle.

The first pass scatters records over buckets that fit in memory, by a seeded hash of each row's place in
the input, so copies spread like any other rows.  The second pass shuffles each bucket (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it.  The buckets, read in order, are the shuffled corpus;
dealing its rows in turn gives shards whose counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.tables import read_table, saved

SHARDS = 8
#: Text bytes a bucket holds on average.
BUCKET_BYTES = 16 << 20
#: Buckets whose start positions may be broadcast: 16 bytes each.
BROADCAST_BUCKETS = 1_000_000


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns in a random order, with ``shard`` and its gapless ``slot`` from 0.

    The same input files and seed give the same order.  Null texts and repeated rows are dealt like any
    others.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = size // bucket_bytes + 1
    scattered = docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*docs.columns).alias("row")) \
        .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets))) \
        .repartition(buckets, "bucket")
    gathered = scattered.groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("place", "row"))).alias("rows"))
    shuffled = saved(spark, gathered.select("bucket", F.posexplode(F.shuffle("rows", seed)).alias("at", "record"))
                     .select("bucket", "at", "record.row"), "shuffled-buckets")
    counts = shuffled.groupBy("bucket").agg(F.count("*").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    if buckets <= BROADCAST_BUCKETS:
        starts = F.broadcast(starts)
    position = F.col("start") + F.col("at")
    return shuffled.join(starts, "bucket").select(
        "row.*", (position % shards).cast("int").alias("shard"), F.floor(position / shards).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
