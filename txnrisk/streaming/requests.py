"""Structured Streaming jobs over arriving requests, against history frozen at start.

The jobs read Parquet files of raw requests as a stream and process each
micro-batch with ``foreachBatch``.  Every batch writes its own partition
(``batch=<id>``) with overwrite, so a retried batch replaces its output instead
of adding to it; the checkpoint makes a restarted query resume after the last
committed batch.  Requests never join the history: the scoring and invoice-reuse jobs
do not compare new requests with each other, which ``run_concurrent_financing_stream`` does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import schema as S
from txnrisk.operators import features as FE
from txnrisk.operators import profiles as P
from txnrisk.operators.normalize import normalize_requests, split_valid_requests
from txnrisk.sources import audit as A

RAW_REQUEST_SCHEMA = T.StructType(
    [T.StructField("request_id", T.StringType()), T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in S.REQUEST_COLUMNS])


VERDICT_SCHEMA = "request_id string, received_at timestamp, invoice_id string, lender_id string, " \
                 "history_lenders bigint, cross_lender_reuse boolean"


def request_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw requests arriving as Parquet files under ``source`` (a folder or a file)."""
    reader = spark.readStream.schema(RAW_REQUEST_SCHEMA)
    if os.path.isfile(source):
        # A single local file: watch its folder, restricted to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, through the session's Hadoop file system (runs on the driver)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_batch(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write rows into the partitions that they name; a retried batch replaces its first attempt."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*(partitions or ["batch"])).parquet(path)


def first_deliveries(requests: DataFrame) -> DataFrame:
    """Deliveries of a request stream that are the earliest of their request so far.

    State is kept per request: its earliest delivery, and time, batch and invoice of each different one.  ``batch``
    numbers the batch, by its start in microseconds, and stays the same when it is retried.  If a delivery takes the
    place of a later one that arrived before it, ``replaced_batch`` and ``replaced_invoice_id`` describe that one.
    """
    now = F.unix_micros(F.current_timestamp())
    numbered = requests.withColumn("batch", now)
    others = [c for c in numbered.columns if c not in ("request_id", "received_at", "batch")]
    known = numbered.groupBy("request_id").agg(
        F.min(F.struct("received_at", "batch", *others)).alias("first"),
        F.collect_set(F.struct("received_at", "batch", "invoice_id")).alias("seen"))
    replaced = F.array_min(F.filter("seen", lambda d: d["batch"] < F.col("first.batch")))
    return known.where(F.col("first.batch") == now).select(
        *["request_id" if c == "request_id" else F.col(f"first.{c}").alias(c) for c in numbered.columns],
        replaced["batch"].alias("replaced_batch"), replaced["invoice_id"].alias("replaced_invoice_id"))


def run_invoice_reuse_stream(spark: SparkSession, source: str, history: DataFrame, output: str,
                             checkpoint: str, files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Judge whether another lender financed each delivery's invoice in the frozen history.

    Every delivery is written with its verdict; ``invoice_reuse_view`` lets the
    earliest delivery of each request decide.
    """
    invoices = P.invoice_profile(history).persist()
    lenders = P.invoice_lenders(history).persist()

    def process(batch: DataFrame, batch_id: int) -> None:
        deliveries = normalize_requests(batch.dropDuplicates(["request_id", "received_at"]))
        flagged = (FE.with_cross_lender_reuse(deliveries, invoices, lenders)
                   .select("request_id", "received_at", "invoice_id", "lender_id", "history_lenders",
                           "cross_lender_reuse")
                   .withColumn("history_lenders", F.col("history_lenders").cast("long")))
        (flagged.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(output))

    writer = request_stream(spark, source, files_per_trigger).writeStream.foreachBatch(process) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def invoice_reuse_view(spark: SparkSession, output: str) -> DataFrame:
    """One row per request whose earliest delivery is flagged, whatever the arrival order."""
    rows = spark.read.schema(VERDICT_SCHEMA).parquet(output)
    first = F.min_by(F.struct("invoice_id", "lender_id", "history_lenders", "cross_lender_reuse"),
                     F.col("received_at"))
    return (rows.groupBy("request_id")
            .agg(F.min("received_at").alias("first_received_at"), first.alias("f")).where("f.cross_lender_reuse")
            .select("request_id", "first_received_at", "f.invoice_id", "f.lender_id",
                    F.col("f.history_lenders").cast("long").alias("history_lenders")))


def run_scoring_stream(spark: SparkSession, source: str, model, output: str, checkpoint: str,
                       prediction_log: str, quarantine: str, files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Validate, score and log requests against a model fitted before the stream.

    The earliest delivery of a request decides, in whatever order they arrive.  If it comes after a later
    one, it is judged anew and the older verdict leaves the log.  ``output`` keeps every verdict and
    ``output``-withdrawn says which ones were replaced, so a log partition can be rebuilt at any time.
    """
    withdrawn = f"{output}-withdrawn"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        replaced = [r[0] for r in batch.select("replaced_batch").distinct().collect() if r[0] is not None]
        number = batch.select("batch").first()
        if number is not None:
            number = number[0]
            accepted, rejected = split_valid_requests(batch)
            write_batch(rejected.drop("replaced_batch", "replaced_invoice_id"), quarantine)
            scored = model.score(normalize_requests(accepted), with_matches=False)
            write_batch(A.stamp_events(scored).withColumn("batch", F.lit(number)), output)
            write_batch(batch.where("replaced_batch is not null").select(
                "request_id", F.col("replaced_batch").alias("batch"), F.col("batch").alias("replaced_by")),
                withdrawn, "batch", "replaced_by")
            log_standing_predictions(spark, output, withdrawn, prediction_log, [number, *replaced])
        batch.unpersist()

    writer = first_deliveries(request_stream(spark, source, files_per_trigger)).writeStream \
        .outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def log_standing_predictions(spark: SparkSession, output: str, withdrawn: str, prediction_log: str,
                             batches: list[int]) -> None:
    """Write the log partitions of ``batches`` anew, without verdicts that a later batch replaced."""
    if not path_exists(spark, output):
        return
    standing = spark.read.parquet(output).where(F.col("batch").isin(batches))
    if path_exists(spark, withdrawn):
        gone = spark.read.schema("request_id string, batch long, replaced_by long").parquet(withdrawn)
        standing = standing.join(gone.where(F.col("batch").isin(batches)), ["request_id", "batch"], "left_anti")
    A.replace_predictions(standing, prediction_log, S.REQUEST_COLUMNS, batches)


def scoring_view(spark: SparkSession, output: str, quarantine: str) -> DataFrame:
    """The score of each request whose earliest delivery was accepted."""
    scores = ["final_score", "risk_band", "duplicate_score", "graph_score"]
    kinds = "final_score double, risk_band string, duplicate_score double, graph_score double"
    scored = spark.read.schema(f"request_id string, received_at timestamp, {kinds}").parquet(output)
    rejected = spark.read.schema("request_id string, received_at timestamp").parquet(quarantine)
    both = scored.unionByName(rejected, allowMissingColumns=True)
    return both.groupBy("request_id").agg(F.min_by(F.struct(*scores), "received_at").alias("s")) \
        .select("request_id", "s.*").where("final_score is not null")


#: Folders over which the requests of an intake are spread by invoice.
INVOICE_BUCKETS = 64
_CLAIM = "request_id string, received_at timestamp, lender_id string, stands boolean, invoice_id string, bucket int, batch long"
_FLAG = "request_id string, received_at timestamp, invoice_id string, lender_id string, first_request_id string, " \
        "other_lenders long, hours_since_first double, batch long"


def flag_concurrent_requests(requests: DataFrame, since: DataFrame | None = None) -> DataFrame:
    """Requests with what other lenders were asked before them to finance for the same invoice.

    ``requests`` has one row per ``request_id``.  ``other_lenders`` counts those lenders, and is 0 if there are none.
    A lender's first request for an invoice says all that later requests need to know, so each request meets only one
    row per lender.  With ``since`` (``invoice_id, since``), requests before that time are left out of the result.
    """
    order = F.struct("received_at", "request_id")
    firsts = requests.groupBy("invoice_id", F.col("lender_id").alias("other")).agg(F.min(order).alias("first"))
    lenders = firsts.groupBy("invoice_id").agg(F.collect_list(F.struct("first", "other")).alias("lenders"))
    judged = requests if since is None else requests.join(since, "invoice_id").where(F.col("received_at") >= F.col("since"))
    earlier = F.filter("lenders", lambda x: (x["other"] != F.col("lender_id")) & (x["first"] < order))
    first = F.array_min("earlier")["first"]
    return judged.join(lenders, "invoice_id").withColumn("earlier", earlier).select(
        "request_id", "received_at", "invoice_id", "lender_id", first["request_id"].alias("first_request_id"),
        F.size("earlier").cast("long").alias("other_lenders"),
        ((F.unix_micros("received_at") - F.unix_micros(first["received_at"])) / 3.6e9).alias("hours_since_first"))


def run_concurrent_financing_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                                    files_per_trigger: int | None = None, available_now: bool = True):
    """Flag requests whose invoice another lender was asked to finance earlier in the same intake.

    ``output``-requests keeps the standing requests, spread over folders by invoice.  A batch reads those folders that
    its invoices lie in, and judges its own requests and, where one of them arrives late, the requests after it.
    ``output`` keeps every verdict; ``concurrent_financing_view`` reports the latest of each request.
    """
    claims = f"{output}-requests"
    lender = F.coalesce("lender_id", F.lit(S.TEXT_DEFAULTS["lender_id"]))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        number = batch.select("batch").first()
        if number is not None:
            moved = ~F.col("replaced_invoice_id").eqNullSafe(F.col("invoice_id"))
            left = batch.where(F.col("replaced_invoice_id").isNotNull() & moved).select(
                "request_id", "received_at", lender.alias("lender_id"), F.lit(False).alias("stands"),
                F.col("replaced_invoice_id").alias("invoice_id"), "batch")
            asked = batch.where("invoice_id is not null").select(
                "request_id", "received_at", lender.alias("lender_id"), F.lit(True).alias("stands"), "invoice_id", "batch")
            changes = asked.union(left).withColumn("bucket", F.pmod(F.hash("invoice_id"), F.lit(INVOICE_BUCKETS)))
            write_batch(changes, claims, "bucket", "batch")
            buckets = [r[0] for r in changes.select("bucket").distinct().collect()]
            touched = changes.groupBy("invoice_id").agg(F.min(F.when(F.col("stands"), F.col("received_at"))).alias("asked"),
                                                        F.max(~F.col("stands")).alias("lost"))
            # A request that left an invoice may have come before any other one there.
            since = touched.select("invoice_id", F.when(F.col("lost"), F.lit("0001-01-01").cast("timestamp"))
                                   .otherwise(F.col("asked")).alias("since"))
            known = spark.read.schema(_CLAIM).parquet(claims).where(F.col("bucket").isin(buckets)) \
                .join(touched.select("invoice_id"), "invoice_id", "left_semi")
            standing = known.groupBy("invoice_id", "request_id").agg(
                F.min_by(F.struct("received_at", "lender_id", "stands"), "received_at").alias("r")) \
                .select("invoice_id", "request_id", "r.*").where("stands").drop("stands")
            gone = batch.where("invoice_id is null and replaced_invoice_id is not null").select(
                "request_id", "received_at", "invoice_id", lender.alias("lender_id"), F.lit(None).cast("string").alias("f"),
                F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("h"))
            write_batch(flag_concurrent_requests(standing, since).union(gone).withColumn("batch", F.lit(number[0])), output)
        batch.unpersist()

    asked = request_stream(spark, source, files_per_trigger).select("request_id", "received_at", "invoice_id", "lender_id")
    writer = first_deliveries(asked).writeStream \
        .outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def concurrent_financing_view(spark: SparkSession, output: str) -> DataFrame:
    """The latest verdict of every request, where it is flagged."""
    rows = spark.read.schema(_FLAG).parquet(output)
    columns = [c for c in rows.columns if c not in ("request_id", "batch")]
    return rows.groupBy("request_id").agg(F.max_by(F.struct(*columns), "batch").alias("v")) \
        .select("request_id", "v.*").where("other_lenders > 0")
