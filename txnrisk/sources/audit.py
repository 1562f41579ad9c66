"""Append-only audit tables of training runs, predictions and dataset imports.

Each log is a Parquet table partitioned by batch.  Appends are idempotent per
``batch_key``: a retried write replaces its own partition instead of adding a
second copy, and events carry (created_at, batch key, ordinal) in place of an
auto-increment id.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.operators.ranking import running_totals
from txnrisk.schema import REQUEST_COLUMNS

TRAINING_RUNS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("source_name", T.StringType()), T.StructField("model_path", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("fraud_rows", T.LongType()),
    T.StructField("metrics_json", T.StringType())])
DATASET_IMPORTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("source_name", T.StringType()), T.StructField("input_paths_json", T.StringType()),
    T.StructField("output_path", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("label_summary_json", T.StringType()), T.StructField("notes", T.StringType())])

REQUEST_SCHEMA = ("struct<transaction_id:string,invoice_id:string,buyer_id:string,lender_id:string,"
                  "invoice_amount:double,loan_amount:double>")
RESPONSE_SCHEMA = "struct<transaction_id:string,final_score:double,risk_band:string,explanations:array<string>>"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _event_id(created: datetime) -> int:
    return int(created.timestamp() * 1_000_000)


def _append_partition(df: DataFrame, table_path: str, batch_key: str) -> None:
    """Write rows under a batch= folder; a rerun of the same batch, on any day, overwrites only itself."""
    (df.withColumn("batch", F.lit(batch_key))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(table_path))


def log_training_run(spark: SparkSession, table_path: str, source_name: str, model_path: str,
                     rows: int, fraud_rows: int, metrics: dict, batch_key: str | None = None) -> DataFrame:
    """Append one training run with its metrics as a JSON object."""
    created = _now()
    row = [(_event_id(created), created, source_name, model_path, int(rows), int(fraud_rows),
            json.dumps(metrics))]
    df = spark.createDataFrame(row, TRAINING_RUNS)
    _append_partition(df, table_path, batch_key or f"run-{_event_id(created)}")
    return df


def log_dataset_import(spark: SparkSession, table_path: str, source_name: str, input_paths: list[str],
                       output_path: str | None, row_count: int, label_summary: dict,
                       notes: str | None = None, batch_key: str | None = None) -> DataFrame:
    """Append one dataset import with its input paths and label counts as JSON."""
    created = _now()
    row = [(_event_id(created), created, source_name, json.dumps(list(input_paths)), output_path,
            int(row_count), json.dumps({str(k): int(v) for k, v in label_summary.items()}), notes)]
    df = spark.createDataFrame(row, DATASET_IMPORTS)
    _append_partition(df, table_path, batch_key or f"import-{_event_id(created)}")
    return df


RESPONSE_COLUMNS = ["transaction_id", "invoice_id", "classifier_score", "anomaly_score", "duplicate_score",
                    "graph_score", "final_score", "risk_band", "explanations", "duplicate_matches"]


def stamp_events(scored: DataFrame) -> DataFrame:
    """Add the ``event_id`` and ``logged_at`` under which scored rows enter the log."""
    created = _now()
    return scored.withColumns({"event_id": F.lit(_event_id(created)) * F.lit(1000) + F.monotonically_increasing_id(),
                               "logged_at": F.lit(created).cast("timestamp")})


def prediction_events(scored: DataFrame, request_cols: list[str], *others: str) -> DataFrame:
    """Prediction log rows of stamped rows: ids, score, band, and request and response payloads as JSON."""
    request = F.to_json(F.struct(*[F.col(c) for c in request_cols]))
    response = F.to_json(F.struct(*[F.col(c) for c in RESPONSE_COLUMNS if c in scored.columns]))
    return scored.select(F.col("event_id").alias("id"), F.col("logged_at").alias("created_at"), "transaction_id",
                         "invoice_id", "final_score", "risk_band", request.alias("request_json"),
                         response.alias("response_json"), *others)


def log_predictions(scored: DataFrame, table_path: str, request_cols: list[str], batch_key: str) -> None:
    """Append every scored row with its request and response; idempotent per batch key."""
    _append_partition(prediction_events(stamp_events(scored), request_cols), table_path, batch_key)


def replace_predictions(stamped: DataFrame, table_path: str, request_cols: list[str], batches: list[int]) -> None:
    """Make the log partitions of ``batches`` hold exactly ``stamped``, whose ``batch`` says where a row belongs.

    A partition that keeps no row is overwritten with an empty file.
    """
    events = prediction_events(stamped, request_cols, F.concat(F.lit("stream-"), "batch").alias("batch")).persist()
    events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table_path)
    filled = {r[0] for r in events.select("batch").distinct().collect()}
    for batch in sorted({f"stream-{b}" for b in batches} - filled):
        events.where("false").drop("batch").write.mode("overwrite").parquet(f"{table_path}/batch={batch}")
    events.unpersist()


def _newest(df: DataFrame, n: int) -> DataFrame:
    return df.orderBy(F.desc("created_at"), F.desc("id")).limit(n)


def recent_training_runs(runs: DataFrame, n: int = 10) -> DataFrame:
    """Newest n runs with metrics parsed to a map (JSON null values stay null)."""
    return _newest(runs, n).select(
        "id", "created_at", "source_name", "model_path", "rows", "fraud_rows",
        F.from_json("metrics_json", "map<string,double>").alias("metrics"))


def _record(payload: str, schema) -> F.Column:
    """The parsed payload; text that is no JSON gives null, not a record of nulls."""
    return F.when(F.try_parse_json(payload).isNotNull(), F.from_json(payload, schema))


def recent_predictions(events: DataFrame, n: int = 25) -> DataFrame:
    """Newest n predictions with request and response payloads parsed (missing fields null)."""
    return _newest(events, n).select(
        "id", "created_at", "transaction_id", "invoice_id", "final_score", "risk_band",
        _record("request_json", REQUEST_SCHEMA).alias("request"),
        _record("response_json", RESPONSE_SCHEMA).alias("response"))


def recent_dataset_imports(imports: DataFrame, n: int = 10) -> DataFrame:
    """Newest n imports with input paths and label counts parsed."""
    return _newest(imports, n).select(
        "id", "created_at", "source_name",
        F.from_json("input_paths_json", "array<string>").alias("input_paths"),
        "output_path", "row_count",
        F.from_json("label_summary_json", "map<string,bigint>").alias("label_summary"), "notes")


def training_quality_by_source(runs: DataFrame) -> DataFrame:
    """Per source: runs, runs with a numeric ROC AUC, its mean and best, latest run id, rows."""
    auc = F.from_json("metrics_json", "roc_auc double")["roc_auc"]
    return runs.withColumn("_auc", auc).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("_auc").alias("auc_runs"),
        F.avg("_auc").alias("mean_roc_auc"),
        F.max("_auc").alias("best_roc_auc"),
        F.max_by("id", F.struct("created_at", "id")).alias("latest_run_id"),
        F.sum("rows").alias("total_rows"))


def daily_band_counts(events: DataFrame) -> DataFrame:
    """Predictions and mean final score per UTC day and risk band."""
    # Whole days since the epoch of the instant: the UTC date whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int"))
    return events.groupBy(day.alias("day"), "risk_band").agg(
        F.count(F.lit(1)).alias("predictions"), F.avg("final_score").alias("mean_final_score"))


def score_drift_by_source(predictions: DataFrame) -> DataFrame:
    """Daily share of critical and high predictions per lender and channel, and its change since their last day.

    Both come from the logged request; ``unknown`` stands for a missing one and for a payload that is no JSON.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(86_400_000_000)).cast("int"))
    is_json = F.try_parse_json("request_json").isNotNull()
    source = {c: F.coalesce(F.when(is_json, F.get_json_object("request_json", f"$.{c}")), F.lit("unknown"))
              for c in ("lender_id", "channel")}
    shares = predictions.withColumns({"day": day, **source}).groupBy("day", *source).agg(
        F.count(F.lit(1)).alias("predictions"),
        *[(F.count_if(F.col("risk_band") == band) / F.count(F.lit(1))).alias(f"{band}_share")
          for band in ("critical", "high")])
    alerts = F.col("critical_share") + F.col("high_share")
    return shares.withColumn("alert_share_change", alerts - F.lag(alerts).over(Window.partitionBy(*source).orderBy("day")))


def tag_model_versions(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add to each prediction the training run whose model was in force when it was made, and the model's age.

    Runs are numbered in time; the number of runs up to a moment is the number of the run in force then.  So
    predictions and runs meet by number, whatever the length of either log.  Predictions made before the first
    run get nulls.
    """
    numbered = running_totals(runs.withColumn("one", F.lit(1)), ["created_at", "id"], {"number": "one"}).select(
        "number", F.col("created_at").alias("trained_at"), F.col("id").alias("run_id"), "source_name", "model_path")
    moments = predictions.select("created_at", F.lit(0).alias("n")).union(runs.select("created_at", F.lit(1))) \
        .groupBy("created_at").agg(F.sum("n").alias("n"))
    in_force = running_totals(moments, ["created_at"], {"number": "n"}).join(numbered, "number")
    age = (F.unix_micros("created_at") - F.unix_micros("trained_at")) / F.lit(3_600_000_000)
    return predictions.join(in_force.select(
        "created_at", "run_id", "source_name", "model_path", age.alias("model_age_hours")), "created_at", "left")


def logged_requests(predictions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The requests behind logged predictions, as raw text fields, and the log rows whose payload is no JSON object.

    Each log row is a request of its own, with the log's ``id`` as ``request_id``.
    """
    parsed = predictions.withColumn("is_object", F.coalesce(
        F.schema_of_variant(F.try_parse_json("request_json")).startswith("OBJECT"), F.lit(False)))
    fields = F.from_json("request_json", ", ".join(f"{c} string" for c in REQUEST_COLUMNS))
    requests = parsed.where("is_object").select(
        F.col("id").cast("string").alias("request_id"), F.col("created_at").alias("received_at"), fields.alias("r")) \
        .select("request_id", "received_at", "r.*")
    return requests, parsed.where("not is_object").drop("is_object")
