"""Source adapters, audit logs, decisions and metrics on small made-up inputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import decision as X
from txnrisk.sources import adapters as AD
from txnrisk.sources import audit as A
from txnrisk.sources.tables import ROW_KEY


def test_mobile_money_adapter(spark):
    # Transfers made up for the test.
    amounts, steps = [62.4, 9000.0, 0.0, 333.3], [19, 40, 77, 702]
    rows = [(step, kind, amount, f"payer-{step}", 5000.0, 5000.0 - amount, "shop-8", 0.0, amount, step % 2)
            for step, kind, amount in zip(steps, ["PAYMENT", "CASH_IN", "DEBIT", "PAYMENT"], amounts)]
    df = spark.createDataFrame(rows, "step int, type string, amount double, nameOrig string, oldbalanceOrg double, "
                                     "newbalanceOrig double, nameDest string, oldbalanceDest double, "
                                     "newbalanceDest double, isFraud int")
    df = df.withColumn(ROW_KEY, F.format_string("part#%04d", "step"))
    out = AD.adapt_mobile_money(df).orderBy("invoice_date").collect()
    assert [r.invoice_amount for r in out] == [62.4, 9000.0, 1.0, 333.3]  # at least 1
    assert [r.loan_amount for r in out] == [56.16, 8100.0, 0.9, 299.97]  # nine tenths
    assert [r.historic_late_payments for r in out] == [3, 0, 5, 6]  # the hour modulo 8
    assert [r.is_fraud for r in out] == [1, 0, 1, 0]
    assert [r.lender_id for r in out] == ["PAYSIM_PAYMENT", "PAYSIM_CASH_IN", "PAYSIM_DEBIT", "PAYSIM_PAYMENT"]
    by_amount = sorted(out, key=lambda r: r.invoice_amount)
    for field in ("buyer_risk_rating", "supplier_risk_rating", "prior_financing_count"):
        values = [r[field] for r in by_amount]
        assert values == sorted(values) and values[0] < values[-1], field


def test_missing_raw_columns_are_named(spark):
    df = spark.createDataFrame([(1.0,)], "Time double").withColumn(ROW_KEY, F.lit("f#0"))
    with pytest.raises(ValueError, match="Amount"):
        AD.adapt_card(df)


def test_prepare_jobs_write_canonical_tables(spark, sf001):
    from txnrisk.plans import sources as SR
    for fn in (SR.prepare_card_payments, SR.prepare_wallet_transfers, SR.prepare_ecommerce_payments,
               SR.prepare_supply_orders, SR.prepare_chain_transactions):
        out = fn(spark, sf001)
        assert len(out.columns) == 22
        assert out.where(F.col("buyer_risk_rating").isNull() | (F.col("buyer_risk_rating") < 0)
                         | (F.col("buyer_risk_rating") > 1)).count() == 0
        assert out.count() > 0


def test_unparseable_payload_and_mixed_metrics(spark):
    # Log rows made up for the test; the first payload is cut off on purpose.
    events = spark.createDataFrame([(1, '{"buyer_id": "x'), (2, '{"buyer_id": "y"}')], "id long, request_json string") \
        .selectExpr("id", "current_timestamp() created_at", "'t' transaction_id", "'i' invoice_id", "0.5D final_score",
                    "'low' risk_band", "request_json", "'{}' response_json")
    got = {r.id: r.request for r in A.recent_predictions(events).collect()}
    assert got[1] is None and got[2].buyer_id == "y"
    runs = spark.createDataFrame([(1, '{"roc_auc": 0.75, "note": "text"}')], "id long, metrics_json string") \
        .selectExpr("id", "current_timestamp() created_at", "'s' source_name", "10L rows", "metrics_json")
    assert A.training_quality_by_source(runs).first().mean_roc_auc == 0.75


def test_risk_band_boundaries(spark):
    df = spark.createDataFrame([(0.40,), (0.65,), (0.85,), (0.84996,), (0.39999,), (1.0,)], "s double")
    got = [r.b for r in df.select(X.risk_band(F.col("s")).alias("b")).collect()]
    assert got == ["medium", "high", "critical", "high", "low", "critical"]


def test_reasons_capped_at_six(spark):
    df = spark.createDataFrame([(["a", "b", "c", "d"], ["cross_lender_reuse", "near_identical_trade"], 0.7, 0.9)],
                               "m array<string>, d array<string>, g double, a double")
    got = df.select(X.assemble_reasons(F.col("m"), F.col("d"), F.col("g"), F.col("a")).alias("r")).first().r
    assert got == ["model: a", "model: b", "model: c", "model: d",
                   "duplicate: cross_lender_reuse; near_identical_trade", X.GRAPH_NOTE]


def test_rule_signals_order_and_ties(spark):
    df = spark.createDataFrame([(0.82, 0.0, 0.0, 0.0), (0.5, 2.0, 1.0, 0.3)], "r double, p double, h double, g double")
    got = [r.s for r in df.select(X.rule_signals(F.col("r"), F.col("p"), F.col("h"), F.col("g")).alias("s"))
           .collect()]
    assert got[0] == X.RULE_SIGNALS
    assert got[1] == ["pair_transaction_count", "duplicate_invoice_hint", "loan_to_invoice_ratio", "graph_rule_score"]
