"""History profiles: the per-entity means and counts that feature joins look up.

Each profile is one ``groupBy().agg()``; Spark computes partial aggregates on the
map side, so a hot buyer or supplier only costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.scalar import pair_key


def global_profile(history: DataFrame) -> DataFrame:
    """One row: mean invoice amount, mean unit price, latest invoice date and row count."""
    return history.agg(
        F.avg("invoice_amount").alias("mean_amount"),
        F.avg("unit_price").alias("mean_price"),
        F.max("invoice_date").alias("reference_date"),
        F.count(F.lit(1)).alias("row_count"),
    )


def global_scalars(history: DataFrame) -> dict:
    """The global profile as driver-side scalars (a single aggregated row)."""
    row = global_profile(history).first()
    return {
        "mean_amount": row["mean_amount"] if row["mean_amount"] is not None else 1.0,
        "mean_price": row["mean_price"] if row["mean_price"] is not None else 1.0,
        "reference_date": row["reference_date"],
        "row_count": row["row_count"],
    }


def buyer_profile(history: DataFrame) -> DataFrame:
    return history.groupBy("buyer_id").agg(
        F.avg("invoice_amount").alias("buyer_amount_mean"),
        F.count(F.lit(1)).alias("buyer_transaction_count"))


def supplier_profile(history: DataFrame) -> DataFrame:
    return history.groupBy("supplier_id").agg(
        F.avg("invoice_amount").alias("supplier_amount_mean"),
        F.avg("unit_price").alias("supplier_price_mean"),
        F.count(F.lit(1)).alias("supplier_transaction_count"))


def product_profile(history: DataFrame) -> DataFrame:
    return history.groupBy("product_id").agg(F.avg("unit_price").alias("product_price_mean"))


def pair_profile(history: DataFrame) -> DataFrame:
    """Mean amount, rows and distinct lenders per buyer-supplier pair."""
    return (history.select(pair_key().alias("buyer_supplier_pair"), "invoice_amount", "lender_id")
            .groupBy("buyer_supplier_pair").agg(
                F.avg("invoice_amount").alias("pair_amount_mean"),
                F.count(F.lit(1)).alias("pair_transaction_count"),
                F.count_distinct("lender_id").alias("pair_lender_count")))


def invoice_profile(history: DataFrame) -> DataFrame:
    """Rows and distinct lenders per invoice."""
    return history.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_distinct("lender_id").alias("invoice_lender_count"))


def invoice_lenders(history: DataFrame) -> DataFrame:
    """Distinct (invoice, lender) pairs of the history."""
    return history.select("invoice_id", "lender_id").distinct()


def label_summary(history: DataFrame) -> DataFrame:
    """Rows per label, with the table's total and fraud rows repeated on each row."""
    labelled = history.select(F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("is_fraud"))
    counts = labelled.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("label_rows"))
    totals = labelled.agg(F.count(F.lit(1)).alias("total_rows"),
                          F.count_if(F.col("is_fraud") == 1).alias("fraud_rows")).first()
    return counts.select("is_fraud", "label_rows",
                         F.lit(totals["total_rows"]).cast("long").alias("total_rows"),
                         F.lit(totals["fraud_rows"]).cast("long").alias("fraud_rows"))


def fraud_type_breakdown(history: DataFrame, top: int | None = None) -> DataFrame:
    """Rows per (label, fraud type), largest first; ``top`` keeps only the first groups."""
    out = (history.select(F.coalesce(F.col("is_fraud"), F.lit(0)).cast("int").alias("is_fraud"),
                          F.coalesce(F.col("fraud_type"), F.lit("unknown")).alias("fraud_type"))
           .groupBy("is_fraud", "fraud_type").agg(F.count(F.lit(1)).alias("row_count"))
           .orderBy(F.desc("row_count"), "is_fraud", "fraud_type"))
    return out.limit(top) if top else out


def duplicate_invoice_groups(history: DataFrame) -> DataFrame:
    """Invoices financed by at least two distinct lenders, with lenders, rows and total loan.

    Rows are aggregated per (invoice, lender) first, so a hot invoice collapses to
    one row per lender before the invoice-level grouping.
    """
    per_lender = history.groupBy("invoice_id", "lender_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("loan_amount").alias("loan"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud"))
    return (per_lender.groupBy("invoice_id").agg(
        F.array_sort(F.collect_list("lender_id")).alias("lenders"),
        F.sum("rows").alias("financing_rows"),
        F.sum("loan").alias("total_loan"),
        F.sum("fraud").alias("fraud_rows"))
        .where(F.size("lenders") >= 2))
