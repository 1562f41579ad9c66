"""Streaming jobs as queries: run over the whole request table, then read the result view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans.inputs import load_history, table_path
from txnrisk.plans.model import fit_model
from txnrisk.plans.requests import with_requests
from txnrisk.session import scratch_path
from txnrisk.streaming import requests as ST


def invoice_reuse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests read as a stream, flagged when another lender financed their invoice in history."""
    base = scratch_path(spark, "invoice_reuse_stream")
    history = load_history(spark, data_dir)
    q = ST.run_invoice_reuse_stream(spark, table_path(data_dir, "incoming_requests"), history,
                                    f"{base}/flagged", f"{base}/checkpoint")
    q.awaitTermination()
    return ST.invoice_reuse_view(spark, f"{base}/flagged")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests read as a stream, validated, scored once each and logged, against a frozen model."""
    base = scratch_path(spark, "score_request_stream")
    model = fit_model(load_history(spark, data_dir, with_row_key=True), spark)
    q = ST.run_scoring_stream(spark, table_path(data_dir, "incoming_requests"), model, f"{base}/predictions",
                              f"{base}/checkpoint", f"{base}/prediction_events", f"{base}/quarantine")
    q.awaitTermination()
    return ST.scoring_view(spark, f"{base}/predictions", f"{base}/quarantine")


def concurrent_financing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests read as a stream, flagged when another lender was asked to finance their invoice before."""
    base = scratch_path(spark, "concurrent_financing_stream")
    q = ST.run_concurrent_financing_stream(spark, table_path(data_dir, "incoming_requests"), f"{base}/flagged",
                                           f"{base}/checkpoint")
    q.awaitTermination()
    return ST.concurrent_financing_view(spark, f"{base}/flagged")


CONCURRENT_FINANCING_SQL = """
WITH r AS (
  SELECT request_id, min(received_at) AS received_at, arg_min(struct_pack(i := invoice_id, l := lender_id), received_at) AS p
  FROM incoming_requests GROUP BY 1),
q AS (SELECT request_id, received_at, p.i AS invoice_id, coalesce(p.l, 'LEND_UNKNOWN') AS lender_id FROM r WHERE p.i IS NOT NULL)
SELECT b.request_id, b.received_at, b.invoice_id, b.lender_id,
       arg_min(a.request_id, struct_pack(t := a.received_at, r := a.request_id)) AS first_request_id,
       count(DISTINCT a.lender_id) AS other_lenders,
       (epoch_us(b.received_at) - epoch_us(min(a.received_at))) / 3.6e9 AS hours_since_first
FROM q b JOIN q a ON a.invoice_id = b.invoice_id AND a.lender_id <> b.lender_id
  AND (a.received_at < b.received_at OR a.received_at = b.received_at AND a.request_id < b.request_id)
GROUP BY b.request_id, b.received_at, b.invoice_id, b.lender_id"""


INVOICE_REUSE_STREAM_SQL = with_requests("""
, i AS (SELECT invoice_id, count(DISTINCT lender_id) AS l FROM history GROUP BY 1)
, il AS (SELECT DISTINCT invoice_id, lender_id FROM history)
SELECT r.request_id, r.received_at AS first_received_at, r.invoice_id, r.lender_id, i.l AS history_lenders
FROM requests r JOIN i ON r.invoice_id = i.invoice_id
LEFT JOIN il ON il.invoice_id = r.invoice_id AND il.lender_id = r.lender_id
WHERE il.invoice_id IS NULL""")
