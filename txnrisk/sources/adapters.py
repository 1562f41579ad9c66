"""Adapters from five public fraud-dataset layouts to canonical transactions.

Each adapter is a projection plus a few distributed ranks: equal-frequency
buckets (``quantile_bucket``), dense-rank buckets, robust percentile scaling and
gap-free sequence ids.  Input order (file, then row position) breaks rank ties
and numbers the rows.  Every adapter ends with the canonical normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.scalar import add_days, ntz_literal, parse_timestamp, round_half_even
from txnrisk.operators.normalize import conform_schema
from txnrisk.operators.ranking import dense_rank_bucket, quantile_bucket, robust_scale, sequence_ids
from txnrisk.sources.tables import ROW_KEY

# The origin of the synthetic business calendar of the payment layouts.
BASE_DATE = "2024-01-01 00:00:00"
# Source keys accepted by ``adapt_source``.
SOURCE_KEYS = ["creditcardfraud", "paysim", "ieee_cis", "dataco", "ellipticplusplus"]
_FILE = "_src_file"
_POS = "_src_pos"


def with_input_order(df: DataFrame) -> DataFrame:
    """Expose (file, row position) of a ``row_key`` as sortable columns."""
    return df.withColumns({
        _FILE: F.substring_index(F.col(ROW_KEY), "#", 1),
        _POS: F.substring_index(F.col(ROW_KEY), "#", -1).cast("long"),
    })


def input_order() -> list[Column]:
    return [F.col(_FILE), F.col(_POS)]


def num(df: DataFrame, name: str, default: float | None = 0.0) -> Column:
    """A numeric source column (text is parsed, junk is missing) with a default for missing."""
    if name not in df.columns:
        return F.lit(default).cast("double")
    c = F.col(name)
    c = F.trim(c).try_cast("double") if dict(df.dtypes)[name] == "string" else c.cast("double")
    c = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
    return F.coalesce(c, F.lit(default).cast("double")) if default is not None else c


def text(df: DataFrame, name: str, default: str | None) -> Column:
    """A source column as text; whole doubles print without '.0'; missing takes the default."""
    if name not in df.columns:
        return F.lit(default)
    dtype = dict(df.dtypes)[name]
    c = F.col(name)
    if dtype in ("double", "float"):
        c = F.when(c == F.floor(c), c.cast("long").cast("string")).otherwise(c.cast("string"))
    else:
        c = c.cast("string")
    return F.coalesce(c, F.lit(default)) if default is not None else c


def _require(df: DataFrame, columns: list[str], layout: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{layout} input lacks required columns: {', '.join(missing)}")


def _finish(df: DataFrame) -> DataFrame:
    return conform_schema(df.drop(_FILE, _POS))


def _label_type(label: Column, fraud_name: str) -> Column:
    return F.when(label == 1, F.lit(fraud_name)).otherwise(F.lit("legit"))


def adapt_card(raw: DataFrame) -> DataFrame:
    """Card payments (Time, V1..V28, Amount, Class) to canonical transactions."""
    _require(raw, ["Time", "Amount", "V1", "V2", "V14", "V17", "Class"], "card payment")
    df = with_input_order(raw)
    m = F.greatest(num(df, "Amount"), F.lit(1.0))
    secs = num(df, "Time")
    df = df.withColumns({
        "_m": m, "_secs": secs, "_v1": num(df, "V1"), "_v2": num(df, "V2"),
        "_xb": F.abs(num(df, "V14")) + F.abs(num(df, "V17")),
        "_xs": F.abs(num(df, "V2")) + F.abs(num(df, "V1")),
        "_label": num(df, "Class").cast("int"),
    })
    df = quantile_bucket(df, "_v1", 32, "_q_buyer", input_order())
    df = quantile_bucket(df, "_v2", 32, "_q_supplier", input_order())
    df = dense_rank_bucket(df, "_m", 12, "_prior")
    df = robust_scale(df, "_xb", "_rb")
    df = robust_scale(df, "_xs", "_rs")
    df = sequence_ids(df, input_order(), "", "_seq")
    inv = F.timestamp_add("SECOND", F.col("_secs").cast("long"), ntz_literal(BASE_DATE))
    out = df.select(
        F.concat(F.lit("cc_txn_"), "_seq").alias("transaction_id"),
        F.concat(F.lit("cc_inv_"), "_seq").alias("invoice_id"),
        F.concat(F.lit("CARD_"), F.col("_q_buyer").cast("string")).alias("buyer_id"),
        F.concat(F.lit("MERCHANT_"), F.col("_q_supplier").cast("string")).alias("supplier_id"),
        F.lit("CARD_NETWORK_001").alias("lender_id"), F.lit("CC_TXN").alias("product_id"),
        F.lit(1.0).alias("quantity"), F.col("_m").alias("unit_price"), F.col("_m").alias("invoice_amount"),
        round_half_even(F.col("_m") * 0.94, 2).alias("loan_amount"),
        inv.alias("invoice_date"), add_days(inv, F.lit(30)).alias("due_date"),
        F.lit(30).alias("payment_term_days"), F.lit(0.0).alias("shipment_distance_km"),
        F.col("_rb").alias("buyer_risk_rating"), F.col("_rs").alias("supplier_risk_rating"),
        F.pmod(F.floor(F.col("_secs") / 18000), F.lit(6)).cast("int").alias("historic_late_payments"),
        F.col("_prior").alias("prior_financing_count"),
        F.lit("card_network").alias("channel"), F.lit("USD").alias("currency"),
        F.col("_label").alias("is_fraud"), _label_type(F.col("_label"), "card_payment_fraud").alias("fraud_type"),
        *input_order())
    return _finish(out)


def adapt_mobile_money(raw: DataFrame) -> DataFrame:
    """Wallet transfers (step, type, amount, names, balances, isFraud) to canonical transactions."""
    _require(raw, ["step", "amount", "isFraud"], "mobile-money")
    df = with_input_order(raw)
    m = F.greatest(num(df, "amount"), F.lit(1.0))
    df = df.withColumns({
        "_m": m, "_step": num(df, "step").cast("long"), "_label": num(df, "isFraud").cast("int"),
        "_xb": F.abs(num(df, "oldbalanceOrg") - num(df, "newbalanceOrig")) + m,
        "_xs": F.abs(num(df, "newbalanceDest") - num(df, "oldbalanceDest")) + m,
        "_type": text(df, "type", "UNKNOWN"),
    })
    df = robust_scale(df, "_xb", "_rb")
    df = robust_scale(df, "_xs", "_rs")
    df = quantile_bucket(df, "_m", 10, "_prior", input_order())
    df = sequence_ids(df, input_order(), "", "_seq")
    inv = F.timestamp_add("HOUR", F.col("_step"), ntz_literal(BASE_DATE))
    out = df.select(
        F.concat(F.lit("ps_txn_"), "_seq").alias("transaction_id"),
        F.concat(F.lit("ps_inv_"), "_seq").alias("invoice_id"),
        text(df, "nameOrig", "ORIG_UNKNOWN").alias("buyer_id"),
        text(df, "nameDest", "DEST_UNKNOWN").alias("supplier_id"),
        F.concat(F.lit("PAYSIM_"), "_type").alias("lender_id"), F.col("_type").alias("product_id"),
        F.lit(1.0).alias("quantity"), F.col("_m").alias("unit_price"), F.col("_m").alias("invoice_amount"),
        round_half_even(F.col("_m") * 0.9, 2).alias("loan_amount"),
        inv.alias("invoice_date"), add_days(inv, F.lit(1)).alias("due_date"),
        F.lit(1).alias("payment_term_days"), F.lit(0.0).alias("shipment_distance_km"),
        F.col("_rb").alias("buyer_risk_rating"), F.col("_rs").alias("supplier_risk_rating"),
        F.pmod(F.col("_step"), F.lit(8)).cast("int").alias("historic_late_payments"),
        F.col("_prior").alias("prior_financing_count"),
        F.lit("mobile_money").alias("channel"), F.lit("USD").alias("currency"),
        F.col("_label").alias("is_fraud"), _label_type(F.col("_label"), "mobile_money_fraud").alias("fraud_type"),
        *input_order())
    return _finish(out)


def attach_identity(payments: DataFrame, identity: DataFrame | None) -> DataFrame:
    """Left-join one identity row per TransactionID; clashing names get ``_identity``."""
    if identity is None or "TransactionID" not in identity.columns:
        return payments
    one = identity.dropDuplicates(["TransactionID"])
    clash = [c for c in one.columns if c != "TransactionID" and c in payments.columns]
    one = one.withColumnsRenamed({c: f"{c}_identity" for c in clash})
    return payments.join(one, "TransactionID", "left")


def adapt_ecommerce(payments: DataFrame, identity: DataFrame | None = None) -> DataFrame:
    """Card-not-present payments (and identity rows) to canonical transactions."""
    _require(payments, ["TransactionAmt", "isFraud"], "e-commerce")
    df = with_input_order(attach_identity(payments, identity))
    m = F.greatest(num(df, "TransactionAmt"), F.lit(1.0))
    d1, d2 = num(df, "dist1"), num(df, "dist2")
    df = df.withColumns({
        "_m": m, "_label": num(df, "isFraud").cast("int"),
        "_xb": F.abs(num(df, "D1")) + F.abs(num(df, "D4")), "_xs": F.abs(d1) + F.abs(d2),
    })
    df = robust_scale(df, "_xb", "_rb")
    df = robust_scale(df, "_xs", "_rs")
    if "TransactionID" in df.columns:
        tid = text(df, "TransactionID", None)
    else:
        df = sequence_ids(df, input_order(), "", "_seq", width=1)
        tid = F.col("_seq")
    inv = F.timestamp_add("SECOND", num(df, "TransactionDT").cast("long"), ntz_literal(BASE_DATE))
    device = text(df, "DeviceType", "web")
    out = df.select(
        F.concat(F.lit("ieee_"), tid).alias("transaction_id"),
        F.concat(F.lit("ieee_inv_"), tid).alias("invoice_id"),
        F.concat(F.lit("CARD_"), text(df, "card1", "0000"), F.lit("_"), text(df, "card2", "00")).alias("buyer_id"),
        F.concat(F.lit("ADDR_"), text(df, "addr1", "000"), F.lit("_"), text(df, "ProductCD", "UNK"))
        .alias("supplier_id"),
        F.concat(F.lit("CARD6_"), text(df, "card6", "unknown")).alias("lender_id"),
        text(df, "ProductCD", "UNKNOWN").alias("product_id"),
        F.lit(1.0).alias("quantity"), F.col("_m").alias("unit_price"), F.col("_m").alias("invoice_amount"),
        round_half_even(F.col("_m") * 0.92, 2).alias("loan_amount"),
        inv.alias("invoice_date"), add_days(inv, F.lit(21)).alias("due_date"),
        F.lit(21).alias("payment_term_days"),
        F.greatest(d1 + d2, F.lit(0.0)).alias("shipment_distance_km"),
        F.col("_rb").alias("buyer_risk_rating"), F.col("_rs").alias("supplier_risk_rating"),
        F.greatest(num(df, "D15"), F.lit(0.0)).cast("int").alias("historic_late_payments"),
        F.pmod(F.greatest(num(df, "card3"), F.lit(0.0)).cast("int"), F.lit(15)).alias("prior_financing_count"),
        F.lower(device).alias("channel"), F.lit("USD").alias("currency"),
        F.col("_label").alias("is_fraud"),
        _label_type(F.col("_label"), "transaction_identity_fraud").alias("fraud_type"),
        *input_order())
    return _finish(out)


# Column-name aliases of the order-line layout: original headers and lower snake case.
SUPPLY_ORDER_ALIASES = {
    "order_item_id": ["Order Item Id", "order_item_id"],
    "order_id": ["Order Id", "order_id"],
    "customer_id": ["Customer Id", "customer_id"],
    "order_customer_id": ["Order Customer Id", "order_customer_id"],
    "department_id": ["Department Id", "department_id"],
    "category_id": ["Category Id", "category_id"],
    "product_card_id": ["Product Card Id", "product_card_id"],
    "type": ["Type", "type"],
    "shipping_mode": ["Shipping Mode", "shipping_mode"],
    "order_date": ["order date (DateOrders)", "order_date"],
    "shipping_date": ["shipping date (DateOrders)", "shipping_date"],
    "days_for_shipment_scheduled": ["Days for shipment (scheduled)", "days_for_shipment_scheduled"],
    "order_item_quantity": ["Order Item Quantity", "order_item_quantity"],
    "order_item_product_price": ["Order Item Product Price", "order_item_product_price"],
    "product_price": ["Product Price", "product_price"],
    "order_item_total": ["Order Item Total", "order_item_total"],
    "sales": ["Sales", "sales"],
    "late_delivery_risk": ["Late_delivery_risk", "late_delivery_risk"],
    "order_profit_per_order": ["Order Profit Per Order", "order_profit_per_order"],
    "benefit_per_order": ["Benefit per order", "benefit_per_order"],
}


def _canonical_supply_columns(raw: DataFrame) -> DataFrame:
    renames = {}
    for target, names in SUPPLY_ORDER_ALIASES.items():
        for n in names:
            if n in raw.columns and target not in raw.columns:
                renames[n] = target
                break
    return raw.withColumnsRenamed(renames)


def adapt_supply_orders(raw: DataFrame) -> DataFrame:
    """Unlabelled order lines to canonical transactions, with column fallbacks and parsed dates."""
    df = with_input_order(_canonical_supply_columns(raw))
    qty = F.greatest(num(df, "order_item_quantity", 1.0), F.lit(1.0))
    price = F.coalesce(num(df, "order_item_product_price", None), num(df, "product_price", 1.0))
    total = F.coalesce(num(df, "order_item_total", None), num(df, "sales", None), qty * price)
    late = num(df, "late_delivery_risk")
    profit = num(df, "order_profit_per_order")
    df = df.withColumns({
        "_qty": qty, "_price": price, "_total": F.abs(total), "_late": late,
        "_xb": late + F.when(profit < 0, 1.0).otherwise(0.0),
        "_xs": F.abs(num(df, "benefit_per_order")),
    })
    df = robust_scale(df, "_xb", "_rb")
    df = robust_scale(df, "_xs", "_rs")
    df = quantile_bucket(df, "_total", 10, "_prior", input_order())
    if "order_item_id" not in df.columns or "order_id" not in df.columns:
        df = sequence_ids(df, input_order(), "", "_seq", width=1)
    item = text(df, "order_item_id", None) if "order_item_id" in df.columns else F.col("_seq")
    order = text(df, "order_id", None) if "order_id" in df.columns else F.col("_seq")
    buyer = F.coalesce(text(df, "customer_id", None), text(df, "order_customer_id", None), F.lit("unknown"))
    out = df.select(
        F.concat(F.lit("dataco_"), item).alias("transaction_id"),
        F.concat(F.lit("dataco_inv_"), order).alias("invoice_id"),
        F.concat(F.lit("CUSTOMER_"), buyer).alias("buyer_id"),
        F.concat(F.lit("SUPPLY_"), text(df, "department_id", "0"), F.lit("_"), text(df, "category_id", "0"))
        .alias("supplier_id"),
        F.concat(F.lit("PAYMENT_"), text(df, "type", "unknown")).alias("lender_id"),
        F.concat(F.lit("PRODUCT_"), text(df, "product_card_id", "0")).alias("product_id"),
        F.col("_qty").alias("quantity"), F.col("_price").alias("unit_price"),
        F.col("_total").alias("invoice_amount"), round_half_even(F.col("_total") * 0.82, 2).alias("loan_amount"),
        parse_timestamp(text(df, "order_date", None)).alias("invoice_date"),
        parse_timestamp(text(df, "shipping_date", None)).alias("due_date"),
        F.greatest(num(df, "days_for_shipment_scheduled", 7.0), F.lit(1.0)).cast("int").alias("payment_term_days"),
        F.lit(0.0).alias("shipment_distance_km"),
        F.col("_rb").alias("buyer_risk_rating"), F.col("_rs").alias("supplier_risk_rating"),
        F.col("_late").cast("int").alias("historic_late_payments"),
        F.col("_prior").alias("prior_financing_count"),
        F.lower(text(df, "shipping_mode", "standard")).alias("channel"), F.lit("USD").alias("currency"),
        F.lit(0).alias("is_fraud"), F.lit("supply_chain_activity").alias("fraud_type"),
        *input_order())
    return _finish(out)


def attach_classes(features: DataFrame, classes: DataFrame) -> DataFrame:
    """Left-join class rows on txId (repeats kept) and derive ``is_illicit``.

    Headerless inputs (no ``txId``) are named by position.
    """
    if "txId" not in features.columns:
        cols = features.columns
        features = features.toDF("txId", "time_step", *[f"feature_{i:03d}" for i in range(1, len(cols) - 1)])
    if "txId" not in classes.columns:
        classes = classes.toDF("txId", "class")
    merged = features.join(classes.select("txId", "class"), "txId", "left")
    illicit = F.lower(F.col("class").cast("string")).isin("1", "illicit")
    return merged.withColumn("is_illicit", F.when(illicit, 1).otherwise(0))


def crypto_numeric_columns(df: DataFrame, exclude: tuple = ("time_step", "Time step")) -> list[str]:
    """Numeric columns of the merged crypto table, in order, except the time step."""
    numeric = ("double", "float", "int", "bigint", "smallint", "tinyint", "decimal")
    skip = set(exclude) | {"is_illicit", ROW_KEY, _FILE, _POS}
    return [c for c, t in df.dtypes if t.split("(")[0] in numeric and c not in skip]


def with_amount_proxy(df: DataFrame, numeric: list[str], out: str = "amount_proxy") -> DataFrame:
    """Row-wise sum of absolute numeric values; 0 becomes 1."""
    total = sum((F.coalesce(F.abs(F.col(c).cast("double")), F.lit(0.0)) for c in numeric), F.lit(0.0))
    return df.withColumn(out, F.when(total == 0, F.lit(1.0)).otherwise(total))


def adapt_crypto(features: DataFrame, classes: DataFrame, feature_columns: list[str] | None = None) -> DataFrame:
    """Blockchain features and classes to canonical transactions (amount is a magnitude proxy)."""
    merged = with_input_order(attach_classes(features, classes))
    numeric = feature_columns or crypto_numeric_columns(merged)
    if "time_step" in merged.columns:
        step = num(merged, "time_step")
    elif "Time step" in merged.columns:
        step = num(merged, "Time step")
    else:
        step = F.lit(0.0)
    first = numeric[0] if numeric else None
    second = numeric[1] if len(numeric) > 1 else first
    df = with_amount_proxy(merged, numeric, "_m").withColumns({
        "_step": step.cast("long"),
        "_f1": F.col(first).cast("double") if first else F.lit(0.0),
        "_f2": F.col(second).cast("double") if second else F.lit(0.0),
    }).withColumn("_xs", F.abs(F.col("_f2")))
    df = quantile_bucket(df, "_f1", 32, "_q_buyer", input_order())
    df = quantile_bucket(df, "_f2", 32, "_q_supplier", input_order())
    df = quantile_bucket(df, "_m", 10, "_prior", input_order())
    df = robust_scale(df, "_m", "_rb")
    df = robust_scale(df, "_xs", "_rs")
    inv = add_days(ntz_literal(BASE_DATE), F.col("_step"))
    tx = text(df, "txId", None)
    out = df.select(
        F.concat(F.lit("elliptic_"), tx).alias("transaction_id"),
        F.concat(F.lit("elliptic_inv_"), tx).alias("invoice_id"),
        F.concat(F.lit("WALLET_"), F.col("_q_buyer").cast("string")).alias("buyer_id"),
        F.concat(F.lit("COUNTERPARTY_"), F.col("_q_supplier").cast("string")).alias("supplier_id"),
        F.concat(F.lit("BLOCKCHAIN_"), F.pmod(F.col("_step"), F.lit(12)).cast("string")).alias("lender_id"),
        F.lit("BTC_TRANSFER").alias("product_id"),
        F.lit(1.0).alias("quantity"), F.col("_m").alias("unit_price"), F.col("_m").alias("invoice_amount"),
        F.col("_m").alias("loan_amount"),
        inv.alias("invoice_date"), add_days(inv, F.lit(1)).alias("due_date"),
        F.lit(1).alias("payment_term_days"), F.lit(0.0).alias("shipment_distance_km"),
        F.col("_rb").alias("buyer_risk_rating"), F.col("_rs").alias("supplier_risk_rating"),
        F.pmod(F.col("_step"), F.lit(5)).cast("int").alias("historic_late_payments"),
        F.col("_prior").alias("prior_financing_count"),
        F.lit("blockchain").alias("channel"), F.lit("BTC").alias("currency"),
        F.col("is_illicit").alias("is_fraud"),
        _label_type(F.col("is_illicit"), "crypto_illicit_flow").alias("fraud_type"),
        *input_order())
    return _finish(out)
