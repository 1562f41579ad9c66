"""Sampling sizes and determinism, stratified quotas, blends and the hybrid builder."""

import math

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import augment as AG
from txnrisk.operators.normalize import normalize_transactions
from txnrisk.plans import training_sets as TS
from txnrisk.plans.inputs import load_history
from txnrisk.sources.tables import ROW_KEY


def _keys(df):
    return sorted(r[ROW_KEY] for r in df.select(ROW_KEY).collect())


def test_samples_do_not_depend_on_files(spark, sf0001, tmp_path):
    """One file, five files and a partitioned folder give the same rows; repeated rows keep apart."""
    rows = spark.read.parquet(f"{sf0001}/financing_requests.parquet")
    rows = rows.union(rows.limit(30)).union(rows.limit(30))
    layouts = {"one": rows.coalesce(1).write, "five": rows.repartition(5).write,
               "folders": rows.repartition(3).write.partitionBy("is_fraud")}
    found = []
    for name, writer in layouts.items():
        writer.parquet(f"{tmp_path}/{name}/financing_requests.parquet")
        hist = load_history(spark, f"{tmp_path}/{name}", with_row_key=True)
        split = TS.stratified_split(spark, f"{tmp_path}/{name}")
        assert hist.select(ROW_KEY).distinct().count() == hist.count() == split.count() == rows.count()
        found.append([sorted(map(str, frame.collect())) for frame in (
            hist, split, TS.sample_exact(spark, f"{tmp_path}/{name}"), TS.shuffle_limit(spark, f"{tmp_path}/{name}"))])
    assert found[0] == found[1] == found[2]


def test_hybrid_report(spark):
    rows = spark.createDataFrame([(0, "legit"), (1, "odd"), (0, "legit")], "is_fraud int, fraud_type string")
    assert [tuple(r) for r in TS.hybrid_report(rows).collect()] == [(0, "legit", 2), (1, "odd", 1)]


def test_shuffle_limit_positions(spark, sf0001):
    out = TS.shuffle_limit(spark, sf0001).toPandas()
    assert sorted(out.position) == list(range(1, len(out) + 1))


def test_oversample_keeps_originals(spark, sf001, sf0001):
    cards = spark.read.parquet(f"{sf0001}/card_payments.parquet")
    if cards.where("Class = 1").count() == 0:
        with pytest.raises(ValueError):
            TS.oversample_to_quota(spark, sf0001)
    out = TS.oversample_to_quota(spark, sf001).toPandas()
    cards = spark.read.parquet(f"{sf001}/card_payments.parquet").where("Class = 1").toPandas()
    assert len(out) == max(4 * len(cards), 10) and (out.Class == 1).all()
    for t in cards.Time:
        assert (out.Time == t).sum() >= (cards.Time == t).sum()


def _invoices(spark, region, clean, flagged):
    """Rows made up for the tests: the last ``flagged`` invoices of a region are labelled as fraud."""
    raw = spark.range(clean + flagged).select(
        F.format_string(f"{region}-%05d", "id").alias("transaction_id"),
        F.format_string(f"{region}-bill-%d", F.col("id") * 7).alias("invoice_id"),
        F.concat(F.lit(f"{region}-shop-"), F.col("id") % 11).alias("buyer_id"),
        F.concat(F.lit(f"{region}-mill-"), F.col("id") % 5).alias("supplier_id"),
        F.element_at(F.array(F.lit("bank-x"), F.lit("bank-y")), (F.col("id") % 2 + 1).cast("int")).alias("lender_id"),
        F.lit("cloth").alias("product_id"), (F.col("id") % 4 + 1.0).alias("quantity"), F.lit(35.5).alias("unit_price"),
        ((F.col("id") % 4 + 1) * 35.5).alias("invoice_amount"), ((F.col("id") % 4 + 1) * 24.0).alias("loan_amount"),
        (F.col("id") >= clean).cast("int").alias("is_fraud"),
        F.when(F.col("id") >= clean, "buyer_supplier_collusion").otherwise("legit").alias("fraud_type"))
    return normalize_transactions(raw).withColumn(ROW_KEY, F.col("transaction_id"))


def test_blend_counts(spark):
    sources = {"north": _invoices(spark, "north", 31, 3), "south": _invoices(spark, "south", 5, 9)}
    out = TS.blend_sources(sources, {"north": 30, "south": 10}, {"north": 0.2, "south": 0.3}, seed=71).toPandas()
    got = out.groupby(["source_name", "is_fraud"]).size().to_dict()
    assert got == {("north", 0): 24, ("north", 1): 6, ("south", 0): 7, ("south", 1): 3}


def test_hybrid_counts(spark):
    out = AG.build_hybrid(_invoices(spark, "west", 95, 0), 120, 0.25, seed=314).toPandas()
    # A quarter of 120 rows is fraud: 45 and 30 per cent of those, rounded down, and the rest.
    assert out.fraud_type.value_counts().to_dict() == {"legit": 90, "duplicate_financing": 13,
                                                       "buyer_supplier_collusion": 9, "rapid_network_expansion": 8}
    assert ((out.is_fraud == 1) == (out.fraud_type != "legit")).all()


def test_hybrid_published_sizes():
    s = AG.hybrid_sizes(60000, 0.14, 10 ** 6)
    assert (s["legit"], s["duplicate_financing"], s["buyer_supplier_collusion"],
            s["rapid_network_expansion"]) == (51600, 3780, 2520, 2100)


def test_blend_allocation_matches_published_plan():
    assert TS.allocate_rows(32000, TS.BLEND_PLAN) == {"hybrid": 8000, "crypto": 9600, "card": 5600,
                                                      "mobile_money": 8800}


def test_injected_patterns(spark, sf0001):
    dup = TS.inject_duplicate_financing(spark, sf0001).toPandas()
    assert dup.lender_id.str.endswith("_ALT").all() and (dup.fraud_type == "duplicate_financing").all()
    assert dup.transaction_id.is_unique
    col = TS.inject_collusion(spark, sf0001).toPandas()
    assert col.payment_term_days.isin([7, 10, 14, 15]).all()
    assert (col.loan_amount <= col.invoice_amount * 0.99 + 0.01).all()
    exp = TS.inject_rapid_expansion(spark, sf0001).toPandas()
    assert exp.supplier_id.str.match(r"^RAPID_SUP_0[0-4][0-9]$").all()
    assert exp.payment_term_days.isin([5, 7, 9, 12]).all()
