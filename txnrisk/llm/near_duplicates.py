"""Near-duplicate documents: HyperMinHash signatures, banding, and links confirmed on whole shingle sets.

1. Each text becomes its set of distinct five-word shingles, as 64-bit hashes.
2. A signature of 128 buckets keeps, for the smallest hash of each bucket, the count of leading zeros
   and ten mantissa bits: two bytes a bucket.  An empty bucket borrows from a filled one in a fixed
   random order.
3. Texts with equal sets are one class from the start, so large groups of copies cost one signature.
4. Bands of five registers propose pairs.  A band shared by few classes proposes all their pairs; a
   band shared by many compares every member with the most central ones, so pairs grow linearly.
5. A pair whose estimated similarity, corrected for chance collisions, is far too low is dropped; the
   others are decided by exact intersection of the whole sets.
6. Connected components of the links give each document its smallest reachable ``doc_id``.
7. Members of a crowded band that are still apart may be linked with each other though not with a central
   one.  Their rarest shingles propose these pairs, and none can be missed: sets that are similar enough
   share one of the few shingles that come first in any common order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.components import component_labels
from txnrisk.llm.tables import join_texts, read_table, saved
from txnrisk.llm.words import WORD_BASE, RunHash, blocks, find_words, mix, windows

SHINGLE_WORDS = 5
BUCKET_BITS, MANTISSA_BITS = 7, 10
BUCKETS = 1 << BUCKET_BITS
BAND_ROWS = 5
SMALL_GROUP, CENTRES = 8, 4
#: Standard errors of the register estimate that a pair may lie below the threshold and still be verified.
ESTIMATE_SLACK = 8

_rng = np.random.default_rng(11)
_BORROW = np.argsort(np.argsort(_rng.random((BUCKETS, BUCKETS)), axis=1), axis=1).astype(np.uint8)
_BANDS = _rng.permutation(BUCKETS)[: BUCKETS // BAND_ROWS * BAND_ROWS].reshape(-1, BAND_ROWS)
_BAND_SALT = _rng.integers(1, 2**63, len(_BANDS), dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, one without words has none."""
    out: list[np.ndarray] = []
    for block in blocks(texts):
        words = find_words(block)
        text, start, end = windows(words.first, SHINGLE_WORDS, short=True)
        hashes = RunHash(words.hashes(), WORD_BASE)(start, end)
        cuts = np.searchsorted(text, np.arange(len(block) + 1))
        out += [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def registers(shingles: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa of the smallest hash of each bucket, as 16-bit numbers."""
    low = 64 - BUCKET_BITS
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(low)
    at = np.searchsorted(shingles, edges)
    least = shingles[np.minimum(at, len(shingles) - 1)]
    filled = (at < len(shingles)) & (least >> np.uint64(low) == np.arange(BUCKETS, dtype=np.uint64))
    rank = (least << np.uint64(BUCKET_BITS)) | np.uint64(1 << (BUCKET_BITS - 1))
    exponent = np.frexp(rank.astype(np.float64))[1]
    zeros = (64 - exponent).astype(np.uint64)
    mantissa = (rank << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    values = (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)
    if not filled.all():
        values = values[np.where(filled, np.arange(BUCKETS),
                                 np.where(filled, _BORROW, BUCKETS).argmin(axis=1))]
    return values


@F.arrow_udf(T.StructType().add("n_shingles", "long").add("set_key", "long").add("set_check", "long")
             .add("bands", T.ArrayType(T.LongType())))
def _signature(texts: pa.Array) -> pa.Array:
    sets = shingle_sets(texts)
    keys = np.zeros((2, len(sets)), dtype=np.uint64)
    bands: list[np.ndarray | None] = [None] * len(sets)
    for i, shingles in enumerate(sets):
        if len(shingles):
            keys[:, i] = shingles.sum(), mix(shingles).sum()
            values = registers(shingles).astype(np.uint64)[_BANDS]
            key = _BAND_SALT.copy()
            for column in values.T:
                key = mix(key + column)
            bands[i] = key.view(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array([len(s) for s in sets], pa.int64()), pa.array(keys[0].view(np.int64)),
         pa.array(keys[1].view(np.int64)), pa.array(bands, pa.list_(pa.int64()))],
        ["n_shingles", "set_key", "set_check", "bands"])


@F.arrow_udf(T.BinaryType())
def _shingle_bytes(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for s in shingle_sets(texts)], pa.binary())


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal registers, less the share that chance makes equal (mantissa and leading zeros alike)."""
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return max(0.0, (np.mean(a == b) - chance) / (1 - chance))


def _confirm(percent: int):
    slack = ESTIMATE_SLACK * (percent / 100 * (1 - percent / 100) / BUCKETS) ** 0.5

    @F.arrow_udf(T.BooleanType())
    def confirmed(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            a, b = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            likely = 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) \
                and estimated_similarity(registers(a), registers(b)) >= percent / 100 - slack
            both = len(np.intersect1d(a, b, assume_unique=True)) if likely else 0
            out.append(likely and 100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return confirmed


def _shared_bands(spark: SparkSession, classes: DataFrame) -> DataFrame:
    """``band, member, n`` of every band that ``n`` > 1 classes have."""
    bands = classes.select("member", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return saved(spark, bands.join(shared, "band"), "near-duplicate-bands")


def _candidate_pairs(bands: DataFrame) -> DataFrame:
    """Distinct pairs (a < b) of classes that share a band; in a crowded band, only those with a central class."""
    few = bands.where(F.col("n") <= SMALL_GROUP)
    pairs = few.select("band", F.col("member").alias("a")) \
        .join(few.select("band", F.col("member").alias("b")), "band").where("a < b").select("a", "b")
    many = bands.where(F.col("n") > SMALL_GROUP)
    # A member that shares many bands with many others lies in the middle of its group.
    central = many.join(many.groupBy("member").agg(F.sum("n").alias("weight")), "member") \
        .withColumn("part", F.pmod(F.xxhash64("member"), F.lit(CENTRES)))
    centres = central.groupBy("band", "part").agg(
        F.max(F.struct("weight", (-F.col("member")).alias("least"))).alias("best")) \
        .select("band", (-F.col("best.least")).alias("centre"))
    starred = many.join(centres, "band").where("member <> centre") \
        .select(F.least("member", "centre").alias("a"), F.greatest("member", "centre").alias("b"))
    return pairs.union(starred).distinct()


def _confirmed_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    return pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a") \
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b") \
        .where(_confirm(percent)("left", "right")).drop("left", "right")


@F.arrow_udf(T.ArrayType(T.LongType()))
def _shingle_list(shingles: pa.Array) -> pa.Array:
    return pa.array([np.frombuffer(v.as_buffer(), np.int64) for v in shingles], pa.list_(pa.int64()))


def _pairs_apart(spark: SparkSession, bands: DataFrame, sets: DataFrame, labels: DataFrame,
                 percent: int) -> DataFrame:
    """``a, b, group_a, group_b``: all pairs of different groups in crowded bands that can be similar enough.

    Each set is put in order, rarest shingle first.  If two sets share ``o`` shingles, the first shared one
    has at least ``o - 1`` behind it in both, which bounds its position by the similarity asked for.
    """
    many = bands.where(F.col("n") > SMALL_GROUP).join(labels.withColumnRenamed("node", "member"), "member", "left") \
        .select("band", "member", F.coalesce("component", "member").alias("group"))
    split = many.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
    crowd = many.join(split, "band", "left_semi").select("member", "group").distinct()
    shingles = saved(spark, sets.join(crowd, sets["doc_id"] == crowd["member"]).select(
        "member", "group", (F.octet_length("shingles") / 8).cast("long").alias("size"),
        F.explode(_shingle_list("shingles")).alias("shingle")), "crowded-shingles")
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    # Shingles of one text alone come first, and can be left out once they are counted.
    shared = shingles.join(spread, "shingle").groupBy("member", "group", "size") \
        .agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("shared")) \
        .withColumn("alone", F.col("size") - F.size("shared"))
    longest = F.floor((100 - percent) * F.col("size") / 100) + 1 - F.col("alone")
    heads = shared.select("member", "group", "size", "alone", F.posexplode(
        F.slice("shared", 1, F.greatest(longest, F.lit(0)).cast("int"))).alias("k", "s")) \
        .select("member", "group", "size", (F.col("size") - F.col("alone") - F.col("k")).alias("left"),
                F.col("s.shingle").alias("shingle"))
    # Most texts with a common shingle are in one group already; these are never paired with each other.
    weights = crowd.groupBy("group").agg(F.count("*").alias("weight"))
    heads = saved(spark, heads.join(weights, "group"), "crowded-heads")
    largest = heads.groupBy("shingle").agg(F.max(F.struct("weight", "group"))["group"].alias("largest"))
    heads = heads.join(largest, "shingle").withColumn("main", F.col("group") == F.col("largest"))
    small = heads.where((100 + percent) * F.col("left") >= 2 * percent * F.col("size"))

    def meet(x: DataFrame, y: DataFrame) -> DataFrame:
        return x.alias("x").join(y.alias("y"), "shingle").where(
            (F.col("x.group") != F.col("y.group")) & (F.col("x.size") <= F.col("y.size"))
            & ((100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.size") + F.col("y.size")))) \
            .select(F.col("x.member").alias("a"), F.col("y.member").alias("b"),
                    F.col("x.group").alias("group_a"), F.col("y.group").alias("group_b"))

    return meet(small.where("not main"), heads).union(meet(small.where("main"), heads.where("not main"))).distinct()


def near_duplicates(docs: DataFrame, percent: int = 85, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` per cent or more.

    Returns ``doc_id, n_shingles, component_id, kept``; ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the one document of each group that stays.  Null texts, and texts
    without words, have no shingles and are linked with nothing.  Rows with a null id form no link.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    signed = saved(spark, docs.select("doc_id", _signature("text").alias("s")).select("doc_id", "s.*"),
                   "near-duplicate-signatures")
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "set_check") \
        .agg(F.min("doc_id").alias("member"))
    representatives = signed.select(F.col("doc_id").alias("member"), "bands").join(
        classes.select("member"), "member").dropDuplicates(["member"])
    bands = _shared_bands(spark, representatives)
    pairs = saved(spark, _candidate_pairs(bands), "near-duplicate-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = saved(spark, join_texts(docs, ends, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                 .select("doc_id", _shingle_bytes("text").alias("shingles")), "near-duplicate-sets")
    labels = component_labels(spark, _confirmed_links(pairs, sets, percent).select("a", "b"))
    apart = _confirmed_links(_pairs_apart(spark, bands, sets, labels, percent), sets, percent)
    merged = component_labels(spark, apart.select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct())
    members = classes.join(labels, classes["member"] == labels["node"], "left") \
        .select("set_key", "set_check", F.coalesce("component", "member").alias("first_group")) \
        .join(merged, F.col("first_group") == merged["node"], "left") \
        .select("set_key", "set_check", F.coalesce(merged["component"], "first_group").alias("group_id"))
    return signed.drop("bands").join(members, ["set_key", "set_check"], "left") \
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id"))) \
        .select("doc_id", "n_shingles", "component_id",
                F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def label_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
