"""Request features looked up from fitted history state.

Every ``with_*`` function adds feature columns to a normalized request table.
Lookups are left equi-joins against profile tables that grow with the history,
so Spark (with AQE) picks broadcast or shuffle joins from runtime sizes; the
global means and reference date are scalars folded into the projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.scalar import (clip, floor_days, ntz_literal, pair_key, safe_ratio)

CLAMPED_MEASURES = {
    "quantity": (0.0, None),
    "unit_price": (0.0, None),
    "invoice_amount": (0.0, None),
    "loan_amount": (0.0, None),
    "payment_term_days": (1.0, None),
    "shipment_distance_km": (0.0, None),
    "buyer_risk_rating": (0.0, 1.0),
    "supplier_risk_rating": (0.0, 1.0),
    "historic_late_payments": (0.0, None),
    "prior_financing_count": (0.0, None),
}


#: A buyer, a supplier and the key of the two.
RELATION = ["buyer_id", "supplier_id", "buyer_supplier_pair"]


def with_relation_lookups(rows: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Join lookup tables of buyers, suppliers and their pairs, each named by its key.

    The tables first meet the distinct relations of the rows, so whole rows are shuffled once and not for each table.
    """
    relations = rows.select(*RELATION).distinct()
    for key, table in lookups.items():
        relations = relations.join(table, key, "left")
    named = relations.withColumnsRenamed({c: f"_{c}" for c in RELATION})
    same = F.col("buyer_id").eqNullSafe(F.col("_buyer_id")) & F.col("supplier_id").eqNullSafe(F.col("_supplier_id"))
    return rows.join(named, same, "left").drop(*[f"_{c}" for c in RELATION])


def clamped_columns(prefix: str = "") -> list:
    """The ten measures clamped to their valid ranges, as doubles (null stays null)."""
    return [clip(F.col(c), lo, hi).alias(prefix + c) for c, (lo, hi) in CLAMPED_MEASURES.items()]


def with_financing_features(req: DataFrame) -> DataFrame:
    """Loan share, late-payment pressure and the manual-channel flag (unclamped inputs)."""
    return req.withColumns({
        "loan_to_invoice_ratio": safe_ratio("loan_amount", "invoice_amount", 0.0),
        "historic_pressure": safe_ratio(F.col("historic_late_payments"),
                                        F.col("prior_financing_count") + F.lit(1), 0.0),
        "manual_channel_flag": F.when(F.lower("channel") == "manual", 1.0).otherwise(0.0),
    })


def with_pair_key(req: DataFrame) -> DataFrame:
    if "buyer_supplier_pair" in req.columns:
        return req
    return req.withColumn("buyer_supplier_pair", pair_key())


def amount_deviation_columns(mean_amount: float) -> dict:
    """Amount over the mean of the buyer, supplier and pair, which the rows carry."""
    g = F.lit(float(mean_amount))
    return {f"{of}_amount_ratio": safe_ratio("invoice_amount", F.coalesce(f"{of}_amount_mean", g), 1.0)
            for of in ("buyer", "supplier", "pair")}


def price_inflation_column(mean_price: float) -> F.Column:
    """0.65 x price / product mean + 0.35 x price / supplier mean, which the rows carry."""
    g = F.lit(float(mean_price))
    return (F.lit(0.65) * safe_ratio("unit_price", F.coalesce("product_price_mean", g), 1.0)
            + F.lit(0.35) * safe_ratio("unit_price", F.coalesce("supplier_price_mean", g), 1.0))


def _count(name: str) -> F.Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


def activity_count_columns() -> dict:
    """History rows of the buyer, supplier and pair, and the pair's lenders; 0 where unseen."""
    return {c: _count(c) for c in ("buyer_transaction_count", "supplier_transaction_count",
                                   "pair_transaction_count", "pair_lender_count")}


def invoice_reuse_columns() -> dict:
    """Reuse features of rows that carry their invoice's counts."""
    return {"known_invoice_count": _count("invoice_count"), "invoice_lender_count": _count("invoice_lender_count"),
            "duplicate_invoice_hint": F.when(F.col("invoice_lender_count") > 1, 1.0).otherwise(0.0)}


def with_amount_deviation(req: DataFrame, buyers: DataFrame, suppliers: DataFrame,
                          pairs: DataFrame, mean_amount: float) -> DataFrame:
    """Amount over the buyer's, supplier's and pair's history mean (global mean if unseen)."""
    req = with_pair_key(req)
    joined = (req
              .join(buyers.select("buyer_id", "buyer_amount_mean"), "buyer_id", "left")
              .join(suppliers.select("supplier_id", "supplier_amount_mean"), "supplier_id", "left")
              .join(pairs.select("buyer_supplier_pair", "pair_amount_mean"), "buyer_supplier_pair", "left"))
    return joined.withColumns(amount_deviation_columns(mean_amount)).drop("buyer_amount_mean", "supplier_amount_mean", "pair_amount_mean")


def with_price_inflation(req: DataFrame, products: DataFrame, suppliers: DataFrame,
                         mean_price: float) -> DataFrame:
    """0.65 x price / product mean + 0.35 x price / supplier price mean."""
    joined = (req
              .join(products.select("product_id", "product_price_mean"), "product_id", "left")
              .join(suppliers.select("supplier_id", "supplier_price_mean"), "supplier_id", "left"))
    return joined.withColumn("product_price_ratio", price_inflation_column(mean_price)) \
        .drop("product_price_mean", "supplier_price_mean")


def with_activity_counts(req: DataFrame, buyers: DataFrame, suppliers: DataFrame,
                         pairs: DataFrame) -> DataFrame:
    """History rows of the buyer, supplier and pair, and distinct lenders of the pair."""
    req = with_pair_key(req)
    joined = (req
              .join(buyers.select("buyer_id", "buyer_transaction_count"), "buyer_id", "left")
              .join(suppliers.select("supplier_id", "supplier_transaction_count"), "supplier_id", "left")
              .join(pairs.select("buyer_supplier_pair", "pair_transaction_count", "pair_lender_count"),
                    "buyer_supplier_pair", "left"))
    return joined.withColumns(activity_count_columns())


def with_invoice_reuse(req: DataFrame, invoices: DataFrame) -> DataFrame:
    """How often the invoice was financed in history, by how many lenders, and the hint."""
    joined = req.join(invoices.select("invoice_id", "invoice_count", "invoice_lender_count"), "invoice_id", "left")
    return joined.withColumns(invoice_reuse_columns()).drop("invoice_count")


def with_calendar_features(req: DataFrame, reference_date) -> DataFrame:
    """Days to due (floored, at least 0), days from the reference date, month and weekday."""
    ref = ntz_literal(reference_date) if reference_date is not None else F.col("invoice_date")
    return req.withColumns({
        "days_to_due": F.greatest(floor_days("invoice_date", "due_date"), F.lit(0)).cast("double"),
        "days_from_reference": F.abs(floor_days("invoice_date", ref)).cast("double"),
        "invoice_month": F.month("invoice_date").cast("double"),
        "invoice_weekday": F.weekday("invoice_date").cast("double"),
    })


def with_cross_lender_reuse(req: DataFrame, invoices: DataFrame, invoice_lender_pairs: DataFrame) -> DataFrame:
    """True when the invoice is in history and this lender never financed it there.

    Equivalent to a semi join on the invoice and an anti join on (invoice, lender);
    both lookups are keyed joins, so a hot invoice never fans out.
    """
    seen = invoices.select("invoice_id", F.col("invoice_lender_count").alias("_hist_lenders"))
    pairs = invoice_lender_pairs.select("invoice_id", "lender_id", F.lit(True).alias("_same_lender"))
    joined = (req.join(seen, "invoice_id", "left")
              .join(pairs, ["invoice_id", "lender_id"], "left"))
    flag = F.col("_hist_lenders").isNotNull() & F.col("_same_lender").isNull()
    return joined.withColumn("cross_lender_reuse", flag) \
        .withColumn("history_lenders", F.coalesce(F.col("_hist_lenders"), F.lit(0)).cast("long")) \
        .drop("_hist_lenders", "_same_lender")
