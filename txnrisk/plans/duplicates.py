"""Duplicate-financing queries: trade neighbours, match lists and the duplicate score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import duplicates as D
from txnrisk.operators import features as FE
from txnrisk.operators import profiles as P
from txnrisk.plans.inputs import load_history, load_requests


def nearest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's three most similar history trades by exact cosine similarity."""
    return D.nearest_trades(load_requests(spark, data_dir), load_history(spark, data_dir))


def approx_nearest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-best trades: looks half as far around each request as the exact search."""
    out = D.nearest_trades(load_requests(spark, data_dir), load_history(spark, data_dir), reach=0.5)
    return out.select("request_id", "rank", "transaction_id", "invoice_id", "lender_id", "similarity")


def duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.duplicate_matches(nearest_trades(spark, data_dir))


def duplicate_score(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = load_history(spark, data_dir)
    req = load_requests(spark, data_dir)
    neighbours = D.nearest_trades(req, hist)
    flagged = FE.with_cross_lender_reuse(req, P.invoice_profile(hist), P.invoice_lenders(hist))
    scored = D.with_duplicate_score(flagged, neighbours)
    return scored.select("request_id", "duplicate_score", F.col("duplicate_reasons").alias("reasons"))
