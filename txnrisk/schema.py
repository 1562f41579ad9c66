"""The canonical transaction table: column order, types and fill defaults."""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical column order and Spark types of a transaction row.
CANONICAL_FIELDS = [
    ("transaction_id", T.StringType()),
    ("invoice_id", T.StringType()),
    ("buyer_id", T.StringType()),
    ("supplier_id", T.StringType()),
    ("lender_id", T.StringType()),
    ("product_id", T.StringType()),
    ("quantity", T.DoubleType()),
    ("unit_price", T.DoubleType()),
    ("invoice_amount", T.DoubleType()),
    ("loan_amount", T.DoubleType()),
    ("invoice_date", T.TimestampNTZType()),
    ("due_date", T.TimestampNTZType()),
    ("payment_term_days", T.IntegerType()),
    ("shipment_distance_km", T.DoubleType()),
    ("buyer_risk_rating", T.DoubleType()),
    ("supplier_risk_rating", T.DoubleType()),
    ("historic_late_payments", T.IntegerType()),
    ("prior_financing_count", T.IntegerType()),
    ("channel", T.StringType()),
    ("currency", T.StringType()),
    ("is_fraud", T.IntegerType()),
    ("fraud_type", T.StringType()),
]
CANONICAL_COLUMNS = [name for name, _ in CANONICAL_FIELDS]
CANONICAL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CANONICAL_FIELDS])

# The request fields: canonical columns without the two labels.
REQUEST_COLUMNS = CANONICAL_COLUMNS[:-2]
LABEL_COLUMNS = ["is_fraud", "fraud_type"]

# Fill values for missing text and numbers (dates and derived amounts are handled separately).
TEXT_DEFAULTS = {
    "transaction_id": "txn_unknown",
    "invoice_id": "inv_unknown",
    "buyer_id": "BUY_UNKNOWN",
    "supplier_id": "SUP_UNKNOWN",
    "lender_id": "LEND_UNKNOWN",
    "product_id": "PROD_UNKNOWN",
    "channel": "portal",
    "currency": "USD",
    "fraud_type": "unknown",
}
NUMBER_DEFAULTS = {
    "quantity": 1.0,
    "unit_price": 1.0,
    "shipment_distance_km": 0.0,
    "buyer_risk_rating": 0.15,
    "supplier_risk_rating": 0.15,
    "historic_late_payments": 0,
    "prior_financing_count": 0,
    "is_fraud": 0,
}
DEFAULT_TERM_DAYS = 30
DEFAULT_INVOICE_DATE = "2025-01-01 00:00:00"
DEFAULT_LOAN_SHARE = 0.82

TEXT_COLUMNS = [c for c, t in CANONICAL_FIELDS if isinstance(t, T.StringType)]
DOUBLE_COLUMNS = [c for c, t in CANONICAL_FIELDS if isinstance(t, T.DoubleType)]
INT_COLUMNS = [c for c, t in CANONICAL_FIELDS if isinstance(t, T.IntegerType)]

# The seven categorical model features, in feature-table order.
CATEGORICAL_FEATURES = [
    "buyer_id", "supplier_id", "lender_id", "product_id", "channel", "currency",
    "buyer_supplier_pair",
]
# The 28 numeric model features, in feature-table order.
NUMERIC_FEATURES = [
    "quantity", "unit_price", "invoice_amount", "loan_amount", "payment_term_days",
    "shipment_distance_km", "buyer_risk_rating", "supplier_risk_rating",
    "historic_late_payments", "prior_financing_count", "loan_to_invoice_ratio",
    "buyer_amount_ratio", "supplier_amount_ratio", "product_price_ratio", "pair_amount_ratio",
    "buyer_transaction_count", "supplier_transaction_count", "pair_transaction_count",
    "pair_lender_count", "known_invoice_count", "invoice_lender_count",
    "duplicate_invoice_hint", "days_to_due", "days_from_reference", "invoice_month",
    "invoice_weekday", "historic_pressure", "manual_channel_flag",
]
# The 11 graph features, in feature-table order.
GRAPH_FEATURES = [
    "buyer_degree", "supplier_degree", "lender_degree", "buyer_pagerank",
    "supplier_pagerank", "supplier_clustering", "pair_txn_count", "pair_total_amount",
    "pair_unique_lenders", "pair_unique_products", "graph_rule_score",
]
MODEL_NUMERIC_FEATURES = NUMERIC_FEATURES + GRAPH_FEATURES
FEATURE_COLUMNS = CATEGORICAL_FEATURES + MODEL_NUMERIC_FEATURES
