"""Queries over the audit logs: run, prediction and import history views and monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources import audit as A
from txnrisk.plans.inputs import read_table
from txnrisk.session import scratch_path


def recent_training_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.recent_training_runs(read_table(spark, data_dir, "training_runs"))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.recent_predictions(read_table(spark, data_dir, "prediction_events"))


def recent_dataset_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.recent_dataset_imports(read_table(spark, data_dir, "dataset_imports"))


def training_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.training_quality_by_source(read_table(spark, data_dir, "training_runs"))


def daily_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_band_counts(read_table(spark, data_dir, "prediction_events"))


def score_drift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.score_drift_by_source(read_table(spark, data_dir, "prediction_log"))


def tag_model_versions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Job: write the prediction log with the training run behind each row, and return the tags."""
    path = output_path or scratch_path(spark, "tagged_predictions")
    A.tag_model_versions(read_table(spark, data_dir, "prediction_log"), read_table(spark, data_dir, "training_runs")) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id", "created_at", "run_id", "source_name", "model_path", "model_age_hours")


TAG_MODEL_VERSIONS_SQL = """
WITH r AS (SELECT created_at, max(id) AS id FROM training_runs GROUP BY created_at)
SELECT p.id, p.created_at, t.id AS run_id, t.source_name, t.model_path,
  (epoch_us(p.created_at) - epoch_us(t.created_at)) / 3600000000 AS model_age_hours
FROM prediction_log p ASOF LEFT JOIN r ON p.created_at >= r.created_at LEFT JOIN training_runs t ON t.id = r.id"""

SCORE_DRIFT_BY_SOURCE_SQL = """
WITH p AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, risk_band,
  CASE WHEN json_valid(request_json) THEN request_json END AS payload FROM prediction_log)
, s AS (SELECT day, coalesce(payload ->> '$.lender_id', 'unknown') AS lender_id,
  coalesce(payload ->> '$.channel', 'unknown') AS channel, count(*) AS predictions,
  count(*) FILTER (WHERE risk_band = 'critical') / count(*) AS critical_share,
  count(*) FILTER (WHERE risk_band = 'high') / count(*) AS high_share
  FROM p GROUP BY ALL)
SELECT *, critical_share + high_share
  - lag(critical_share + high_share) OVER (PARTITION BY lender_id, channel ORDER BY day) AS alert_share_change
FROM s"""

TRAINING_QUALITY_BY_SOURCE_SQL = """
WITH r AS (SELECT *, TRY_CAST(json_extract(metrics_json, '$.roc_auc') AS DOUBLE) AS auc FROM training_runs)
SELECT source_name, count(*) AS runs, count(auc) AS auc_runs, avg(auc) AS mean_roc_auc, max(auc) AS best_roc_auc,
  arg_max(id, (created_at, id)) AS latest_run_id, sum(rows) AS total_rows
FROM r GROUP BY source_name"""

DAILY_BAND_COUNTS_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, risk_band, count(*) AS predictions,
  avg(final_score) AS mean_final_score
FROM prediction_events GROUP BY 1, 2"""

RECENT_TRAINING_RUNS_SQL = """
SELECT id, created_at, source_name, model_path, rows, fraud_rows,
  TRY_CAST(metrics_json AS MAP(VARCHAR, DOUBLE)) AS metrics
FROM training_runs ORDER BY created_at DESC, id DESC LIMIT 10"""
