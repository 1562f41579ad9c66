"""Ingest jobs and queries over the raw source layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.ranking import dense_rank_bucket, quantile_bucket, robust_scale
from txnrisk.plans.inputs import load_history, read_table, table_path
from txnrisk.session import scratch_path
from txnrisk.sources import adapters as AD
from txnrisk.sources import audit as A
from txnrisk.sources.io import label_summary_counts, read_raw_source, write_transactions


def prepare_dataset(spark: SparkSession, source_key: str, input_paths: list[str], output_path: str,
                    imports_log: str | None = None, notes: str | None = "prepared") -> dict:
    """Scan a raw layout, adapt it, write the canonical table, summarise labels, log the import."""
    frames = read_raw_source(spark, source_key, input_paths)
    key = source_key.strip().lower()
    if key == "creditcardfraud":
        out = AD.adapt_card(frames[0])
    elif key == "paysim":
        out = AD.adapt_mobile_money(frames[0])
    elif key == "ieee_cis":
        out = AD.adapt_ecommerce(frames[0], frames[1] if len(frames) > 1 else None)
    elif key == "dataco":
        out = AD.adapt_supply_orders(frames[0])
    else:
        if len(frames) < 2:
            raise ValueError("ellipticplusplus needs a features and a classes input")
        out = AD.adapt_crypto(frames[0], frames[1])
    write_transactions(out, output_path)
    summary = label_summary_counts(spark.read.parquet(output_path))
    if imports_log:
        A.log_dataset_import(spark, imports_log, key, input_paths, output_path, summary["row_count"],
                             summary["labels"], notes)
    return summary


def _prepare(spark: SparkSession, data_dir: str, key: str, tables: list[str]) -> DataFrame:
    base = scratch_path(spark, f"prepare_{key}")
    prepare_dataset(spark, key, [table_path(data_dir, t) for t in tables], f"{base}/canonical",
                    f"{base}/dataset_imports")
    return spark.read.parquet(f"{base}/canonical")


def prepare_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare(spark, data_dir, "creditcardfraud", ["card_payments"])


def prepare_wallet_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare(spark, data_dir, "paysim", ["wallet_transfers"])


def prepare_ecommerce_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare(spark, data_dir, "ieee_cis", ["ecommerce_payments", "ecommerce_identity"])


def prepare_supply_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare(spark, data_dir, "dataco", ["supply_orders"])


def prepare_chain_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepare(spark, data_dir, "ellipticplusplus", ["chain_tx_features", "chain_tx_classes"])


def attach_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with at most one identity row, and its channel."""
    pay = read_table(spark, data_dir, "ecommerce_payments")
    ident = read_table(spark, data_dir, "ecommerce_identity")
    joined = AD.attach_identity(pay, ident)
    return joined.select("TransactionID", "isFraud", "TransactionAmt", "id_01", "DeviceType", "DeviceInfo",
                         F.lower(F.coalesce(F.col("DeviceType"), F.lit("web"))).alias("channel"))


def attach_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = AD.attach_classes(read_table(spark, data_dir, "chain_tx_features"),
                               read_table(spark, data_dir, "chain_tx_classes"))
    return merged.select("txId", "time_step", "class", "is_illicit")


def _wallet_risk(spark: SparkSession, data_dir: str, approx: bool) -> DataFrame:
    w = read_table(spark, data_dir, "wallet_transfers")
    z = lambda c: F.coalesce(F.when(~F.isnan(F.col(c)), F.col(c)), F.lit(0.0))
    m = F.greatest(z("amount"), F.lit(1.0))
    df = w.withColumns({"_xb": F.abs(z("oldbalanceOrg") - z("newbalanceOrig")) + m,
                        "_xs": F.abs(z("newbalanceDest") - z("oldbalanceDest")) + m})
    df = robust_scale(df, "_xb", "buyer_risk_rating", approx=approx)
    df = robust_scale(df, "_xs", "supplier_risk_rating", approx=approx)
    return df.select("step", "nameOrig", "nameDest", "amount", "buyer_risk_rating", "supplier_risk_rating")


def robust_scale_wallet_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer and supplier risk of wallet transfers by exact p05/p95 robust scaling."""
    return _wallet_risk(spark, data_dir, approx=False)


def approx_robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same scaling from approximate percentiles (no global sort)."""
    return _wallet_risk(spark, data_dir, approx=True)


def card_amount_rank_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of max(Amount, 1) modulo 12."""
    cards = read_table(spark, data_dir, "card_payments")
    m = F.greatest(F.coalesce(F.when(~F.isnan("Amount"), F.col("Amount")), F.lit(0.0)), F.lit(1.0))
    out = dense_rank_bucket(cards.withColumn("m", m), "m", 12, "bucket")
    return out.select("Time", "Amount", "m", "bucket")


def chain_amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-frequency decile of |txId| + sum of |features| (0 becomes 1), ties by txId."""
    feats = read_table(spark, data_dir, "chain_tx_features")
    numeric = AD.crypto_numeric_columns(feats)
    with_proxy = AD.with_amount_proxy(feats, numeric)
    return quantile_bucket(with_proxy, "amount_proxy", 10, "decile", [F.col("txId")]) \
        .select("txId", "amount_proxy", "decile")


def source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per (source, label) across the five labelled sources, with source totals."""
    hybrid = load_history(spark, data_dir).select(F.lit("hybrid").alias("source_name"),
                                                  F.col("is_fraud").cast("int").alias("is_fraud"))
    card = read_table(spark, data_dir, "card_payments").select(
        F.lit("card").alias("source_name"), F.col("Class").cast("int").alias("is_fraud"))
    mobile = read_table(spark, data_dir, "wallet_transfers").select(
        F.lit("mobile_money").alias("source_name"), F.col("isFraud").cast("int").alias("is_fraud"))
    ecommerce = read_table(spark, data_dir, "ecommerce_payments").select(
        F.lit("ecommerce").alias("source_name"), F.col("isFraud").cast("int").alias("is_fraud"))
    crypto = AD.attach_classes(read_table(spark, data_dir, "chain_tx_features"),
                               read_table(spark, data_dir, "chain_tx_classes")).select(
        F.lit("crypto").alias("source_name"), F.col("is_illicit").cast("int").alias("is_fraud"))
    allrows = hybrid.unionByName(card).unionByName(mobile).unionByName(ecommerce).unionByName(crypto)
    counts = allrows.groupBy("source_name", "is_fraud").agg(F.count(F.lit(1)).alias("row_count"))
    totals = counts.groupBy("source_name").agg(F.sum("row_count").alias("source_total"))
    return counts.join(totals, "source_name").orderBy("source_name", "is_fraud")


ATTACH_IDENTITY_SQL = """
SELECT p.TransactionID, p.isFraud, p.TransactionAmt, i.id_01, i.DeviceType, i.DeviceInfo,
  lower(coalesce(i.DeviceType, 'web')) AS channel
FROM ecommerce_payments p LEFT JOIN (SELECT DISTINCT * FROM ecommerce_identity) i USING (TransactionID)"""
ATTACH_CLASSES_SQL = """
SELECT f.txId, f.time_step, c.class,
  CASE WHEN lower(c.class) IN ('1', 'illicit') THEN 1 ELSE 0 END AS is_illicit
FROM chain_tx_features f LEFT JOIN chain_tx_classes c USING (txId)"""
_WALLET = """
WITH w AS (SELECT *, greatest(coalesce(CASE WHEN isnan(amount) THEN NULL ELSE amount END, 0), 1) AS m FROM wallet_transfers)
, x AS (SELECT *, abs(coalesce(oldbalanceOrg, 0) - coalesce(newbalanceOrig, 0)) + m AS xb,
          abs(coalesce(newbalanceDest, 0) - coalesce(oldbalanceDest, 0)) + m AS xs FROM w)
, q AS (SELECT quantile_cont(xb, 0.05) AS blo, greatest(quantile_cont(xb, 0.95), quantile_cont(xb, 0.05) + 1e-6) AS bhi,
               quantile_cont(xs, 0.05) AS slo, greatest(quantile_cont(xs, 0.95), quantile_cont(xs, 0.05) + 1e-6) AS shi FROM x)
"""
ROBUST_SCALE_WALLET_RISK_SQL = _WALLET + """
SELECT step, nameOrig, nameDest, amount,
  least(greatest((xb - blo) / (bhi - blo), 0), 1) AS buyer_risk_rating,
  least(greatest((xs - slo) / (shi - slo), 0), 1) AS supplier_risk_rating
FROM x, q"""
CARD_AMOUNT_RANK_BUCKET_SQL = """
WITH c AS (SELECT Time, Amount, greatest(coalesce(CASE WHEN isnan(Amount) THEN NULL ELSE Amount END, 0), 1) AS m FROM card_payments)
SELECT Time, Amount, m, CAST(dense_rank() OVER (ORDER BY m) % 12 AS INTEGER) AS bucket FROM c"""
CHAIN_AMOUNT_DECILES_SQL = """
WITH f AS (SELECT txId, abs(txId) + abs(Local_feature_1) + abs(Local_feature_2) + abs(Local_feature_3)
  + abs(Local_feature_4) + abs(Local_feature_5) + abs(Local_feature_6) + abs(Local_feature_7) + abs(Local_feature_8)
  + abs(Local_feature_9) + abs(Local_feature_10) + abs(Local_feature_11) + abs(Local_feature_12)
  + abs(Local_feature_13) + abs(Local_feature_14) + abs(Local_feature_15) + abs(Local_feature_16)
  + abs(Aggregate_feature_1) + abs(Aggregate_feature_2) + abs(Aggregate_feature_3) + abs(Aggregate_feature_4)
  + abs(Aggregate_feature_5) + abs(Aggregate_feature_6) + abs(Aggregate_feature_7) + abs(Aggregate_feature_8) AS s
  FROM chain_tx_features)
, p AS (SELECT txId, CASE WHEN s = 0 THEN 1.0 ELSE s END AS amount_proxy FROM f)
, r AS (SELECT *, row_number() OVER (ORDER BY amount_proxy, txId) AS r, count(*) OVER () AS n FROM p)
SELECT txId, amount_proxy,
  CAST(CASE WHEN n = 1 THEN 0 ELSE greatest(CAST(ceil((r - 1) * 10.0 / (n - 1)) AS BIGINT) - 1, 0) END AS INTEGER) AS decile
FROM r"""
SOURCE_BREAKDOWN_SQL = """
WITH a AS (
  SELECT 'hybrid' AS source_name, CAST(coalesce(is_fraud, 0) AS INTEGER) AS is_fraud FROM financing_requests
  UNION ALL SELECT 'card', CAST(Class AS INTEGER) FROM card_payments
  UNION ALL SELECT 'mobile_money', CAST(isFraud AS INTEGER) FROM wallet_transfers
  UNION ALL SELECT 'ecommerce', CAST(isFraud AS INTEGER) FROM ecommerce_payments
  UNION ALL SELECT 'crypto', CASE WHEN lower(c.class) IN ('1', 'illicit') THEN 1 ELSE 0 END
    FROM chain_tx_features f LEFT JOIN chain_tx_classes c USING (txId))
, g AS (SELECT source_name, is_fraud, count(*) AS row_count FROM a GROUP BY 1, 2)
SELECT source_name, is_fraud, row_count, sum(row_count) OVER (PARTITION BY source_name) AS source_total
FROM g ORDER BY source_name, is_fraud"""
