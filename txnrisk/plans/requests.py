"""Queries over incoming requests: parsing, validation and history-based features.

Requests are the earliest delivery of each request id, normalized from text.
History state comes from the canonical history of the same data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scalar import round_exact_tenth, round_to_tens, safe_ratio
from txnrisk.operators import features as FE
from txnrisk.operators import profiles as P
from txnrisk.operators.normalize import normalize_requests as _normalize_requests
from txnrisk.operators.normalize import split_valid_requests
from txnrisk.operators.normalize import validate_requests as _validate_requests
from txnrisk.plans.history import with_history
from txnrisk.plans.inputs import load_history, load_raw_requests, load_requests
from txnrisk.session import scratch_path


def normalize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery parsed into typed canonical request fields."""
    return _normalize_requests(load_raw_requests(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct delivery; write accepted rows and a quarantine of rejected rows."""
    raw = load_raw_requests(spark, data_dir)
    accepted, rejected = split_valid_requests(raw)
    base = scratch_path(spark, "request_validation")
    accepted.write.mode("overwrite").parquet(f"{base}/accepted")
    rejected.write.mode("overwrite").parquet(f"{base}/quarantine")
    return _validate_requests(raw)


def clamp_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    req = load_requests(spark, data_dir)
    return req.select("request_id", *FE.clamped_columns())


def financing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    req = FE.with_financing_features(load_requests(spark, data_dir))
    return req.select("request_id", "loan_to_invoice_ratio", "historic_pressure", "manual_channel_flag")


def amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = load_history(spark, data_dir)
    g = P.global_scalars(hist)
    req = FE.with_amount_deviation(load_requests(spark, data_dir), P.buyer_profile(hist),
                                   P.supplier_profile(hist), P.pair_profile(hist), g["mean_amount"])
    return req.select("request_id", "buyer_amount_ratio", "supplier_amount_ratio", "pair_amount_ratio")


def price_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = load_history(spark, data_dir)
    g = P.global_scalars(hist)
    req = FE.with_price_inflation(load_requests(spark, data_dir), P.product_profile(hist),
                                  P.supplier_profile(hist), g["mean_price"])
    return req.select("request_id", "product_price_ratio")


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = load_history(spark, data_dir)
    req = FE.with_activity_counts(load_requests(spark, data_dir), P.buyer_profile(hist),
                                  P.supplier_profile(hist), P.pair_profile(hist))
    return req.select("request_id", "buyer_transaction_count", "supplier_transaction_count",
                      "pair_transaction_count", "pair_lender_count")


def invoice_reuse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = load_history(spark, data_dir)
    req = FE.with_invoice_reuse(load_requests(spark, data_dir), P.invoice_profile(hist))
    return req.select("request_id", "known_invoice_count", "invoice_lender_count", "duplicate_invoice_hint")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = load_history(spark, data_dir)
    g = P.global_scalars(hist)
    req = FE.with_calendar_features(load_requests(spark, data_dir), g["reference_date"])
    return req.select("request_id", "days_to_due", "days_from_reference", "invoice_month", "invoice_weekday")


def cross_lender_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = load_history(spark, data_dir)
    req = FE.with_cross_lender_reuse(load_requests(spark, data_dir), P.invoice_profile(hist),
                                     P.invoice_lenders(hist))
    return req.select("request_id", "invoice_id", "lender_id", "cross_lender_reuse")


def screen_invoice_reuse_frames(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that reuse an invoice another lender financed, with the buyer amount ratio.

    Semi join on the invoice (it is in history) and anti join on (invoice, lender)
    (this lender never financed it), then the buyer mean lookup.
    """
    g = P.global_scalars(history)
    invoices = P.invoice_profile(history)
    flagged = FE.with_cross_lender_reuse(requests, invoices, P.invoice_lenders(history)) \
        .where("cross_lender_reuse")
    buyers = P.buyer_profile(history).select("buyer_id", "buyer_amount_mean")
    out = flagged.join(buyers, "buyer_id", "left").withColumn(
        "buyer_amount_ratio",
        safe_ratio("invoice_amount", F.coalesce("buyer_amount_mean", F.lit(float(g["mean_amount"]))), 1.0))
    return (out.select("request_id", "transaction_id", "invoice_id", "buyer_id", "lender_id", "loan_amount",
                       "history_lenders", "buyer_amount_ratio")
            .orderBy(F.desc_nulls_last("loan_amount"), "request_id"))


def screen_invoice_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming requests whose invoice another lender already financed in history."""
    return screen_invoice_reuse_frames(load_history(spark, data_dir), load_requests(spark, data_dir))


def trade_identity_columns() -> list:
    """Seven text fields and five rounded numbers of a trade, as the duplicate detector sees it."""
    return [
        "buyer_id", "supplier_id", "lender_id", "product_id", "invoice_id", "channel", "currency",
        round_exact_tenth("quantity").alias("rounded_quantity"),
        round_exact_tenth("unit_price").alias("rounded_unit_price"),
        round_to_tens("invoice_amount").alias("rounded_invoice_amount"),
        round_to_tens("loan_amount").alias("rounded_loan_amount"),
        F.col("payment_term_days").cast("int").alias("payment_term_days"),
    ]


def trade_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    req = load_requests(spark, data_dir)
    return req.select("request_id", *trade_identity_columns())


# Requests in DuckDB SQL: earliest delivery per request id, parsed from text.
_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim({c}) AS DOUBLE) END"
_WHOLE = "CASE WHEN ({n}) = floor({n}) THEN CAST({n} AS INTEGER) END"
_TS = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
       "THEN try_strptime(replace(trim({c}), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) "
       "WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}') "
       "THEN try_strptime(trim({c}), '%m/%d/%Y %H:%M') END")


def _num(c: str, default: str | None) -> str:
    parsed = _NUM.format(c=c)
    return parsed if default is None else f"CASE WHEN {c} IS NULL THEN {default} ELSE {parsed} END"


def _whole(c: str, default: str | None) -> str:
    parsed = _WHOLE.format(n=_NUM.format(c=c))
    return parsed if default is None else f"CASE WHEN {c} IS NULL THEN {default} ELSE {parsed} END"


NORMALIZE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT request_id, received_at,
    coalesce(transaction_id, 'txn_unknown') AS transaction_id,
    coalesce(invoice_id, 'inv_unknown') AS invoice_id,
    coalesce(buyer_id, 'BUY_UNKNOWN') AS buyer_id,
    coalesce(supplier_id, 'SUP_UNKNOWN') AS supplier_id,
    coalesce(lender_id, 'LEND_UNKNOWN') AS lender_id,
    coalesce(product_id, 'PROD_UNKNOWN') AS product_id,
    {_num('quantity', '1.0')} AS q_f,
    {_num('unit_price', '1.0')} AS p_f,
    {_num('invoice_amount', None)} AS amt_raw,
    {_num('loan_amount', None)} AS loan_raw,
    coalesce({_whole('payment_term_days', None)}, 30) AS term_u,
    coalesce(CAST({_TS.format(c='invoice_date')} AS TIMESTAMP), TIMESTAMP '2025-01-01 00:00:00') AS inv_f,
    CAST({_TS.format(c='due_date')} AS TIMESTAMP) AS due_raw,
    {_num('shipment_distance_km', '0.0')} AS shipment_distance_km,
    {_num('buyer_risk_rating', '0.15')} AS buyer_risk_rating,
    {_num('supplier_risk_rating', '0.15')} AS supplier_risk_rating,
    {_whole('historic_late_payments', '0')} AS historic_late_payments,
    {_whole('prior_financing_count', '0')} AS prior_financing_count,
    coalesce(channel, 'portal') AS channel,
    coalesce(currency, 'USD') AS currency
  FROM incoming_requests
), a AS (SELECT *, coalesce(amt_raw, q_f * p_f) AS amt_f FROM r)
SELECT request_id, received_at, transaction_id, invoice_id, buyer_id, supplier_id, lender_id, product_id,
  q_f AS quantity, p_f AS unit_price, amt_f AS invoice_amount,
  coalesce(loan_raw, amt_f * 0.82) AS loan_amount,
  inv_f AS invoice_date, coalesce(due_raw, inv_f + to_days(term_u)) AS due_date,
  CAST(greatest(term_u, 1) AS INTEGER) AS payment_term_days,
  shipment_distance_km, buyer_risk_rating, supplier_risk_rating,
  CAST(historic_late_payments AS INTEGER) AS historic_late_payments,
  CAST(prior_financing_count AS INTEGER) AS prior_financing_count, channel, currency
FROM a
"""


def with_requests(body: str) -> str:
    """Prefix a statement with CTEs ``history`` and ``requests`` (earliest delivery, normalized)."""
    req = f"""SELECT * FROM ({NORMALIZE_REQUESTS_SQL}) n
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1"""
    return with_history(f", requests AS ({req})\n{body}")


CLAMP_MEASURES_SQL = with_requests("""
SELECT request_id,
  CASE WHEN quantity < 0 THEN 0.0 ELSE quantity END AS quantity,
  CASE WHEN unit_price < 0 THEN 0.0 ELSE unit_price END AS unit_price,
  CASE WHEN invoice_amount < 0 THEN 0.0 ELSE invoice_amount END AS invoice_amount,
  CASE WHEN loan_amount < 0 THEN 0.0 ELSE loan_amount END AS loan_amount,
  CAST(CASE WHEN payment_term_days < 1 THEN 1 ELSE payment_term_days END AS DOUBLE) AS payment_term_days,
  CASE WHEN shipment_distance_km < 0 THEN 0.0 ELSE shipment_distance_km END AS shipment_distance_km,
  CASE WHEN buyer_risk_rating < 0 THEN 0.0 WHEN buyer_risk_rating > 1 THEN 1.0 ELSE buyer_risk_rating END
    AS buyer_risk_rating,
  CASE WHEN supplier_risk_rating < 0 THEN 0.0 WHEN supplier_risk_rating > 1 THEN 1.0
    ELSE supplier_risk_rating END AS supplier_risk_rating,
  CAST(CASE WHEN historic_late_payments < 0 THEN 0 ELSE historic_late_payments END AS DOUBLE)
    AS historic_late_payments,
  CAST(CASE WHEN prior_financing_count < 0 THEN 0 ELSE prior_financing_count END AS DOUBLE)
    AS prior_financing_count
FROM requests""")

_SAFE = ("coalesce(CASE WHEN ({d}) = 0 OR isnan(({n}) / ({d})) OR isinf(({n}) / ({d})) THEN NULL "
         "ELSE ({n}) / ({d}) END, {default})")


def _safe(n: str, d: str, default: str) -> str:
    return _SAFE.format(n=n, d=d, default=default)


FINANCING_FEATURES_SQL = with_requests(f"""
SELECT request_id,
  {_safe('loan_amount', 'invoice_amount', '0.0')} AS loan_to_invoice_ratio,
  {_safe('CAST(historic_late_payments AS DOUBLE)', '(prior_financing_count + 1.0)', '0.0')} AS historic_pressure,
  CASE WHEN lower(channel) = 'manual' THEN 1.0 ELSE 0.0 END AS manual_channel_flag
FROM requests""")

AMOUNT_DEVIATION_SQL = with_requests(f"""
, g AS (SELECT avg(invoice_amount) AS m FROM history)
, b AS (SELECT buyer_id, avg(invoice_amount) AS m FROM history GROUP BY 1)
, s AS (SELECT supplier_id, avg(invoice_amount) AS m FROM history GROUP BY 1)
, p AS (SELECT buyer_id || '::' || supplier_id AS k, avg(invoice_amount) AS m FROM history GROUP BY 1)
SELECT r.request_id,
  {_safe('r.invoice_amount', 'coalesce(b.m, g.m)', '1.0')} AS buyer_amount_ratio,
  {_safe('r.invoice_amount', 'coalesce(s.m, g.m)', '1.0')} AS supplier_amount_ratio,
  {_safe('r.invoice_amount', 'coalesce(p.m, g.m)', '1.0')} AS pair_amount_ratio
FROM requests r CROSS JOIN g
LEFT JOIN b ON r.buyer_id = b.buyer_id LEFT JOIN s ON r.supplier_id = s.supplier_id
LEFT JOIN p ON r.buyer_id || '::' || r.supplier_id = p.k""")

PRICE_INFLATION_SQL = with_requests(f"""
, g AS (SELECT avg(unit_price) AS m FROM history)
, pr AS (SELECT product_id, avg(unit_price) AS m FROM history GROUP BY 1)
, s AS (SELECT supplier_id, avg(unit_price) AS m FROM history GROUP BY 1)
SELECT r.request_id,
  0.65 * {_safe('r.unit_price', 'coalesce(pr.m, g.m)', '1.0')}
  + 0.35 * {_safe('r.unit_price', 'coalesce(s.m, g.m)', '1.0')} AS product_price_ratio
FROM requests r CROSS JOIN g
LEFT JOIN pr ON r.product_id = pr.product_id LEFT JOIN s ON r.supplier_id = s.supplier_id""")

ACTIVITY_COUNTS_SQL = with_requests("""
, b AS (SELECT buyer_id, count(*) AS c FROM history GROUP BY 1)
, s AS (SELECT supplier_id, count(*) AS c FROM history GROUP BY 1)
, p AS (SELECT buyer_id || '::' || supplier_id AS k, count(*) AS c, count(DISTINCT lender_id) AS l
        FROM history GROUP BY 1)
SELECT r.request_id,
  CAST(coalesce(b.c, 0) AS DOUBLE) AS buyer_transaction_count,
  CAST(coalesce(s.c, 0) AS DOUBLE) AS supplier_transaction_count,
  CAST(coalesce(p.c, 0) AS DOUBLE) AS pair_transaction_count,
  CAST(coalesce(p.l, 0) AS DOUBLE) AS pair_lender_count
FROM requests r LEFT JOIN b ON r.buyer_id = b.buyer_id LEFT JOIN s ON r.supplier_id = s.supplier_id
LEFT JOIN p ON r.buyer_id || '::' || r.supplier_id = p.k""")

INVOICE_REUSE_FEATURES_SQL = with_requests("""
, i AS (SELECT invoice_id, count(*) AS c, count(DISTINCT lender_id) AS l FROM history GROUP BY 1)
SELECT r.request_id, CAST(coalesce(i.c, 0) AS DOUBLE) AS known_invoice_count,
  CAST(coalesce(i.l, 0) AS DOUBLE) AS invoice_lender_count,
  CASE WHEN coalesce(i.l, 0) > 1 THEN 1.0 ELSE 0.0 END AS duplicate_invoice_hint
FROM requests r LEFT JOIN i ON r.invoice_id = i.invoice_id""")

CALENDAR_FEATURES_SQL = with_requests("""
, g AS (SELECT max(invoice_date) AS ref FROM history)
SELECT r.request_id,
  CAST(greatest(floor(epoch_us(r.due_date - r.invoice_date) / 86400000000.0), 0) AS DOUBLE) AS days_to_due,
  CAST(abs(floor(epoch_us(g.ref - r.invoice_date) / 86400000000.0)) AS DOUBLE) AS days_from_reference,
  CAST(month(r.invoice_date) AS DOUBLE) AS invoice_month,
  CAST(isodow(r.invoice_date) - 1 AS DOUBLE) AS invoice_weekday
FROM requests r CROSS JOIN g""")

CROSS_LENDER_REUSE_SQL = with_requests("""
SELECT r.request_id, r.invoice_id, r.lender_id,
  (EXISTS (SELECT 1 FROM history h WHERE h.invoice_id = r.invoice_id)
   AND NOT EXISTS (SELECT 1 FROM history h WHERE h.invoice_id = r.invoice_id AND h.lender_id = r.lender_id))
  AS cross_lender_reuse
FROM requests r""")

SCREEN_INVOICE_REUSE_SQL = with_requests("""
, i AS (SELECT invoice_id, count(DISTINCT lender_id) AS l FROM history GROUP BY 1)
, il AS (SELECT DISTINCT invoice_id, lender_id FROM history)
, b AS (SELECT buyer_id, avg(invoice_amount) AS m FROM history GROUP BY 1)
, g AS (SELECT avg(invoice_amount) AS m FROM history)
SELECT r.request_id, r.transaction_id, r.invoice_id, r.buyer_id, r.lender_id, r.loan_amount,
  i.l AS history_lenders,
  """ + _safe('r.invoice_amount', 'coalesce(b.m, g.m)', '1.0') + """ AS buyer_amount_ratio
FROM requests r JOIN i ON r.invoice_id = i.invoice_id CROSS JOIN g
LEFT JOIN il ON il.invoice_id = r.invoice_id AND il.lender_id = r.lender_id
LEFT JOIN b ON r.buyer_id = b.buyer_id
WHERE il.invoice_id IS NULL
ORDER BY r.loan_amount DESC NULLS LAST, r.request_id""")


def _fails(field: str, rule: str) -> str:
    n = _NUM.format(c=field)
    if rule in ("term", "count"):
        n = f"(CASE WHEN ({n}) = floor({n}) AND abs({n}) < 2147483648 THEN ({n}) END)"
    cond = {"positive": f"{n} IS NULL OR {n} <= 0", "non_negative": f"{n} IS NULL OR {n} < 0",
            "unit": f"{n} IS NULL OR {n} < 0 OR {n} > 1", "term": f"{n} IS NULL OR {n} < 1 OR {n} > 365",
            "count": f"{n} IS NULL OR {n} < 0"}[rule]
    return f"CASE WHEN {field} IS NOT NULL AND ({cond}) THEN '{field}' END"


def _date_fails(field: str) -> str:
    return f"CASE WHEN {field} IS NOT NULL AND ({_TS.format(c=field)}) IS NULL THEN '{field}' END"


# The request rules in DuckDB SQL, fields in canonical order.
_CHECKS = ", ".join([_fails("quantity", "positive"), _fails("unit_price", "positive"),
                     _fails("invoice_amount", "positive"), _fails("loan_amount", "positive"),
                     _date_fails("invoice_date"), _date_fails("due_date"), _fails("payment_term_days", "term"),
                     _fails("shipment_distance_km", "non_negative"), _fails("buyer_risk_rating", "unit"),
                     _fails("supplier_risk_rating", "unit"), _fails("historic_late_payments", "count"),
                     _fails("prior_financing_count", "count")])
VALIDATE_REQUESTS_SQL = f"""
WITH d AS (SELECT * FROM incoming_requests QUALIFY row_number() OVER (PARTITION BY request_id, received_at) = 1)
, f AS (SELECT request_id, received_at, list_filter([{_CHECKS}], lambda x: x IS NOT NULL) AS failed_fields FROM d)
SELECT request_id, received_at, len(failed_fields) = 0 AS is_valid, failed_fields FROM f"""


def _tenth(c: str) -> str:
    """Round to 0.1 on the exact binary value, half to even (two-sum error of x*8 + x*2)."""
    a, b = f"({c} * 8.0)", f"({c} * 2.0)"
    sm = f"({a} + {b})"
    bb = f"({sm} - {a})"
    err = f"(({a} - ({sm} - {bb})) + ({b} - {bb}))"
    fl = f"floor({sm})"
    return (f"(CASE WHEN {sm} - {fl} = 0.5 AND {err} > 0 THEN {fl} + 1 "
            f"WHEN {sm} - {fl} = 0.5 AND {err} < 0 THEN {fl} ELSE round_even({sm}, 0) END) / 10.0")


TRADE_IDENTITY_SQL = with_requests(f"""
SELECT request_id, buyer_id, supplier_id, lender_id, product_id, invoice_id, channel, currency,
  {_tenth('quantity')} AS rounded_quantity, {_tenth('unit_price')} AS rounded_unit_price,
  round_even(invoice_amount / 10.0, 0) * 10.0 AS rounded_invoice_amount,
  round_even(loan_amount / 10.0, 0) * 10.0 AS rounded_loan_amount,
  payment_term_days
FROM requests""")
