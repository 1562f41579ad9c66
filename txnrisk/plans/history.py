"""Queries over the labelled history: the canonical table, profiles and summaries.

Each query takes (spark, data_dir).  ``*_SQL`` constants state the same results
in DuckDB SQL over the raw tables (registered as views under their names); the
tests compare the Spark output with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import profiles as P
from txnrisk.operators.classifier import class_weights as _class_weights
from txnrisk.operators.classifier import feature_vocabulary as _feature_vocabulary
from txnrisk.operators.point_in_time import point_in_time_features as _point_in_time_features
from txnrisk.plans.inputs import load_history
from txnrisk.session import scratch_path

# The canonical history in DuckDB SQL: defaults, derived amounts, due date from the
# unfloored term, then the term floored at 1.
CONFORM_HISTORY_SQL = """
WITH r AS (
  SELECT *,
    coalesce(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END, 1.0) AS q_f,
    coalesce(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END, 1.0) AS p_f,
    coalesce(payment_term_days, 30) AS term_u,
    coalesce(invoice_date, TIMESTAMP '2025-01-01 00:00:00') AS inv_f
  FROM financing_requests
), a AS (
  SELECT *, coalesce(CASE WHEN isnan(invoice_amount) THEN NULL ELSE invoice_amount END, q_f * p_f) AS amt_f
  FROM r
)
SELECT
  coalesce(transaction_id, 'txn_unknown') AS transaction_id,
  coalesce(invoice_id, 'inv_unknown') AS invoice_id,
  coalesce(buyer_id, 'BUY_UNKNOWN') AS buyer_id,
  coalesce(supplier_id, 'SUP_UNKNOWN') AS supplier_id,
  coalesce(lender_id, 'LEND_UNKNOWN') AS lender_id,
  coalesce(product_id, 'PROD_UNKNOWN') AS product_id,
  q_f AS quantity,
  p_f AS unit_price,
  amt_f AS invoice_amount,
  coalesce(CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END, amt_f * 0.82) AS loan_amount,
  inv_f AS invoice_date,
  coalesce(due_date, inv_f + to_days(term_u)) AS due_date,
  CAST(greatest(term_u, 1) AS INTEGER) AS payment_term_days,
  coalesce(CASE WHEN isnan(shipment_distance_km) THEN NULL ELSE shipment_distance_km END, 0.0) AS shipment_distance_km,
  coalesce(CASE WHEN isnan(buyer_risk_rating) THEN NULL ELSE buyer_risk_rating END, 0.15) AS buyer_risk_rating,
  coalesce(CASE WHEN isnan(supplier_risk_rating) THEN NULL ELSE supplier_risk_rating END, 0.15) AS supplier_risk_rating,
  CAST(coalesce(historic_late_payments, 0) AS INTEGER) AS historic_late_payments,
  CAST(coalesce(prior_financing_count, 0) AS INTEGER) AS prior_financing_count,
  coalesce(channel, 'portal') AS channel,
  coalesce(currency, 'USD') AS currency,
  CAST(coalesce(is_fraud, 0) AS INTEGER) AS is_fraud,
  coalesce(fraud_type, 'unknown') AS fraud_type
FROM a
"""


def with_history(body: str) -> str:
    """Prefix a statement with the canonical history as CTE ``history``."""
    return f"WITH history AS ({CONFORM_HISTORY_SQL})\n{body}"


GLOBAL_PROFILE_SQL = with_history("""
SELECT avg(invoice_amount) AS mean_amount, avg(unit_price) AS mean_price,
       max(invoice_date) AS reference_date, count(*) AS row_count FROM history""")
BUYER_PROFILE_SQL = with_history("""
SELECT buyer_id, avg(invoice_amount) AS buyer_amount_mean, count(*) AS buyer_transaction_count
FROM history GROUP BY buyer_id""")
SUPPLIER_PROFILE_SQL = with_history("""
SELECT supplier_id, avg(invoice_amount) AS supplier_amount_mean, avg(unit_price) AS supplier_price_mean,
       count(*) AS supplier_transaction_count FROM history GROUP BY supplier_id""")
PRODUCT_PROFILE_SQL = with_history("""
SELECT product_id, avg(unit_price) AS product_price_mean FROM history GROUP BY product_id""")
PAIR_PROFILE_SQL = with_history("""
SELECT buyer_id || '::' || supplier_id AS buyer_supplier_pair, avg(invoice_amount) AS pair_amount_mean,
       count(*) AS pair_transaction_count, count(DISTINCT lender_id) AS pair_lender_count
FROM history GROUP BY 1""")
INVOICE_PROFILE_SQL = with_history("""
SELECT invoice_id, count(*) AS invoice_count, count(DISTINCT lender_id) AS invoice_lender_count
FROM history GROUP BY invoice_id""")
LABEL_SUMMARY_SQL = with_history("""
SELECT is_fraud, count(*) AS label_rows,
       (SELECT count(*) FROM history) AS total_rows,
       (SELECT count(*) FROM history WHERE is_fraud = 1) AS fraud_rows
FROM history GROUP BY is_fraud""")
FRAUD_TYPE_BREAKDOWN_SQL = with_history("""
SELECT is_fraud, fraud_type, count(*) AS row_count FROM history
GROUP BY is_fraud, fraud_type ORDER BY row_count DESC, is_fraud, fraud_type""")
DUPLICATE_INVOICE_GROUPS_SQL = with_history("""
SELECT invoice_id, list_sort(list(DISTINCT lender_id)) AS lenders, count(*) AS financing_rows,
       sum(loan_amount) AS total_loan, count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows
FROM history GROUP BY invoice_id HAVING count(DISTINCT lender_id) >= 2""")
FEATURE_VOCABULARY_SQL = with_history("""
SELECT feature, value, count(*) AS rows FROM (
  SELECT 'buyer_id' AS feature, buyer_id AS value FROM history
  UNION ALL SELECT 'supplier_id', supplier_id FROM history
  UNION ALL SELECT 'lender_id', lender_id FROM history
  UNION ALL SELECT 'product_id', product_id FROM history
  UNION ALL SELECT 'channel', channel FROM history
  UNION ALL SELECT 'currency', currency FROM history
  UNION ALL SELECT 'buyer_supplier_pair', buyer_id || '::' || supplier_id FROM history
) GROUP BY feature, value""")
CLASS_WEIGHTS_SQL = with_history("""
SELECT n, positives, negatives, greatest(negatives / positives, 1.0) AS fraud_weight FROM (
  SELECT count(*) AS n, greatest(sum(is_fraud), 1) AS positives,
         greatest(count(*) - greatest(sum(is_fraud), 1), 1) AS negatives FROM history)""")

_EARLIER = "ORDER BY invoice_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING"
POINT_IN_TIME_FEATURES_SQL = with_history(f"""
, f AS (SELECT *,
  count(*) OVER (PARTITION BY buyer_id {_EARLIER}) AS prior_buyer_rows,
  count(*) OVER (PARTITION BY supplier_id {_EARLIER}) AS prior_supplier_rows,
  count(*) OVER (PARTITION BY buyer_id, supplier_id {_EARLIER}) AS prior_pair_rows,
  count(DISTINCT lender_id) OVER (PARTITION BY buyer_id, supplier_id {_EARLIER}) AS prior_pair_lenders,
  count(*) OVER (PARTITION BY invoice_id {_EARLIER}) AS prior_invoice_rows,
  count(DISTINCT lender_id) OVER (PARTITION BY invoice_id {_EARLIER}) AS prior_invoice_lenders,
  count(*) OVER (PARTITION BY invoice_id, lender_id {_EARLIER}) AS here,
  coalesce(avg(invoice_amount) OVER (PARTITION BY buyer_id {_EARLIER}), avg(invoice_amount) OVER ({_EARLIER})) AS m
  FROM history)
SELECT transaction_id, invoice_id, lender_id, invoice_date, is_fraud, prior_buyer_rows, prior_supplier_rows,
  prior_pair_rows, prior_pair_lenders, prior_invoice_rows, prior_invoice_lenders,
  prior_invoice_rows > 0 AND here = 0 AS new_lender_for_invoice,
  coalesce(CASE WHEN m <> 0 THEN invoice_amount / m END, 1.0) AS buyer_amount_ratio
FROM f""")


def conform_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history with the fixed schema, conform it and write the canonical table."""
    out = scratch_path(spark, "canonical_history")
    load_history(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def global_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.global_profile(load_history(spark, data_dir))


def buyer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.buyer_profile(load_history(spark, data_dir))


def supplier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.supplier_profile(load_history(spark, data_dir))


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.product_profile(load_history(spark, data_dir))


def pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_profile(load_history(spark, data_dir))


def invoice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.invoice_profile(load_history(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_summary(load_history(spark, data_dir))


def fraud_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fraud_type_breakdown(load_history(spark, data_dir))


def duplicate_invoice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_invoice_groups(load_history(spark, data_dir))


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_vocabulary(load_history(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _class_weights(load_history(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write training features that see only what was known before each row."""
    out = scratch_path(spark, "point_in_time_features")
    _point_in_time_features(load_history(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)
