"""Normalization of transaction tables and raw text requests.

``normalize_transactions`` fills defaults, derives amounts and the due date and
fixes types of a typed table; ``normalize_requests`` does the same from text as
it arrives.  ``validate_requests`` applies the request rules and names the
failing fields.  All of it is one projection, so it pipelines into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import schema as S
from txnrisk.functions.scalar import (add_days, nan_to_null, ntz_literal, parse_decimal,
                                      parse_timestamp, parse_whole)

# Numeric request fields in canonical order, with the rule each present value must meet.
NUMERIC_REQUEST_RULES = [
    ("quantity", "positive"),
    ("unit_price", "positive"),
    ("invoice_amount", "positive"),
    ("loan_amount", "positive"),
    ("payment_term_days", "term"),
    ("shipment_distance_km", "non_negative"),
    ("buyer_risk_rating", "unit"),
    ("supplier_risk_rating", "unit"),
    ("historic_late_payments", "count"),
    ("prior_financing_count", "count"),
]
DATE_FIELDS = ["invoice_date", "due_date"]


def _finish(text: dict[str, Column], quantity: Column, unit_price: Column,
            invoice_amount: Column, loan_amount: Column, term_raw: Column,
            invoice_date: Column, due_date: Column, others: dict[str, Column]) -> dict[str, Column]:
    """Apply the shared derivation order: amounts, due date from the unfloored term, term floor."""
    amount = F.coalesce(invoice_amount, quantity * unit_price)
    loan = F.coalesce(loan_amount, amount * F.lit(S.DEFAULT_LOAN_SHARE))
    term_unfloored = F.coalesce(term_raw, F.lit(S.DEFAULT_TERM_DAYS))
    inv_date = F.coalesce(invoice_date, ntz_literal(S.DEFAULT_INVOICE_DATE))
    due = F.coalesce(due_date, add_days(inv_date, term_unfloored))
    term = F.greatest(term_unfloored, F.lit(1)).cast("int")
    out = dict(text)
    out.update(others)
    out.update({
        "quantity": quantity, "unit_price": unit_price, "invoice_amount": amount,
        "loan_amount": loan, "payment_term_days": term, "invoice_date": inv_date,
        "due_date": due,
    })
    return out


def normalize_transactions(df: DataFrame, keep_extra: bool = True) -> DataFrame:
    """Fill defaults, coerce types and derive amounts and due dates of a transaction table.

    Missing columns are added; null and NaN are missing.  Text is kept verbatim.
    ``invoice_amount`` defaults to quantity x unit_price, ``loan_amount`` to 0.82 x
    amount, the due date to invoice date + term (before the term is floored at 1).
    """
    present = set(df.columns)

    def raw(name: str, dtype: str) -> Column:
        if name not in present:
            return F.lit(None).cast(dtype)
        c = F.col(name)
        if dtype == "double":
            return nan_to_null(c.cast("double")) if dict(df.dtypes)[name] != "string" \
                else parse_decimal(c)
        if dtype == "int":
            if dict(df.dtypes)[name] == "string":
                return parse_whole(c)
            return nan_to_null(c.cast("double")).cast("int")
        if dtype == "timestamp_ntz":
            if dict(df.dtypes)[name] == "string":
                return parse_timestamp(c)
            return c.cast("timestamp_ntz")
        return c.cast(dtype)

    def filled(name: str, dtype: str) -> Column:
        """Null takes the default; present text that does not parse stays missing."""
        default = F.lit(S.NUMBER_DEFAULTS[name]).cast(dtype)
        if name in present:
            return F.when(F.col(name).isNull() | (
                F.isnan(F.col(name)) if dict(df.dtypes)[name] in ("double", "float") else F.lit(False)),
                default).otherwise(raw(name, dtype))
        return default

    text = {c: F.coalesce(raw(c, "string"), F.lit(S.TEXT_DEFAULTS[c])) for c in S.TEXT_COLUMNS}
    others = {
        "shipment_distance_km": filled("shipment_distance_km", "double"),
        "buyer_risk_rating": filled("buyer_risk_rating", "double"),
        "supplier_risk_rating": filled("supplier_risk_rating", "double"),
        "historic_late_payments": filled("historic_late_payments", "int"),
        "prior_financing_count": filled("prior_financing_count", "int"),
        "is_fraud": filled("is_fraud", "int"),
    }
    cols = _finish(
        text,
        quantity=filled("quantity", "double"),
        unit_price=filled("unit_price", "double"),
        invoice_amount=raw("invoice_amount", "double"),
        loan_amount=raw("loan_amount", "double"),
        term_raw=raw("payment_term_days", "int"),
        invoice_date=raw("invoice_date", "timestamp_ntz"),
        due_date=raw("due_date", "timestamp_ntz"),
        others=others,
    )
    typed = [cols[name].cast(dt.simpleString()).alias(name) for name, dt in S.CANONICAL_FIELDS]
    extra = [F.col(c) for c in df.columns if c not in cols] if keep_extra else []
    return df.select(*typed, *extra)


def conform_schema(df: DataFrame) -> DataFrame:
    """Normalize, then keep exactly the 22 canonical columns in order."""
    return normalize_transactions(df, keep_extra=False)


def normalize_requests(raw: DataFrame) -> DataFrame:
    """Parse raw text requests into typed canonical request fields (no labels added).

    Keeps ``request_id`` and ``received_at``; any other non-request column is dropped.
    """
    keep = [c for c in ("request_id", "received_at") if c in raw.columns]
    norm = normalize_transactions(raw.select(*keep, *[c for c in S.REQUEST_COLUMNS if c in raw.columns]))
    return norm.select(*keep, *S.REQUEST_COLUMNS)


def earliest_delivery(raw: DataFrame, key: str = "request_id", ts: str = "received_at") -> DataFrame:
    """One row per request id: its earliest delivery.

    ``min_by`` aggregates partially before the shuffle, so a request id that is
    redelivered many times never gathers all its copies in one task.
    """
    others = [c for c in raw.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (raw.groupBy(key)
            .agg(F.min_by(packed, F.col(ts)).alias("_first"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in others]))


def _rule_fails(value: Column, rule: str) -> Column:
    if rule == "positive":
        return value.isNull() | (value <= 0)
    if rule == "non_negative":
        return value.isNull() | (value < 0)
    if rule == "unit":
        return value.isNull() | (value < 0) | (value > 1)
    if rule == "term":
        return value.isNull() | (value < 1) | (value > 365)
    if rule == "count":
        return value.isNull() | (value < 0)
    raise ValueError(rule)


def failed_request_fields(raw: DataFrame) -> Column:
    """Names of present request fields that break the request rules, in canonical order.

    A null field passes (it takes a default later); empty text fails.
    """
    checks: dict[str, Column] = {}
    for name, rule in NUMERIC_REQUEST_RULES:
        c = F.col(name)
        parsed = parse_whole(c) if rule in ("term", "count") else parse_decimal(c)
        checks[name] = c.isNotNull() & _rule_fails(parsed, rule)
    for name in DATE_FIELDS:
        c = F.col(name)
        checks[name] = c.isNotNull() & parse_timestamp(c).isNull()
    ordered = [n for n in S.REQUEST_COLUMNS if n in checks]
    return F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in ordered]))


def validate_requests(raw: DataFrame) -> DataFrame:
    """One row per distinct (request_id, received_at) with ``is_valid`` and ``failed_fields``.

    Rows equal in (request_id, received_at) are redelivered copies, so they collapse.
    """
    distinct = raw.dropDuplicates(["request_id", "received_at"])
    failed = failed_request_fields(distinct)
    return distinct.select("request_id", "received_at",
                           (F.size(failed) == 0).alias("is_valid"),
                           failed.alias("failed_fields"))


def split_valid_requests(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw deliveries into (accepted raw rows, rejected raw rows with failed_fields)."""
    tagged = raw.dropDuplicates(["request_id", "received_at"]).withColumn(
        "failed_fields", failed_request_fields(raw))
    accepted = tagged.where(F.size("failed_fields") == 0).drop("failed_fields")
    rejected = tagged.where(F.size("failed_fields") > 0)
    return accepted, rejected
