"""Fitting, scoring, saving and reloading the model; streams equal batches across restarts."""

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.features import with_relation_lookups
from txnrisk.operators.normalize import earliest_delivery, normalize_requests, split_valid_requests
from txnrisk.plans import requests as R
from txnrisk.plans.inputs import load_history, load_raw_requests, table_path
from txnrisk.plans.model import Classifier, HistoryState, RiskModel
from txnrisk.streaming import requests as ST


@pytest.fixture(scope="module")
def fitted(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    model = RiskModel.fit(load_history(spark, sf0001, with_row_key=True), path, trees=30, forest_trees=50)
    return model


def test_scores_are_valid(spark, sf0001, fitted):
    raw = load_raw_requests(spark, sf0001)
    accepted, _ = split_valid_requests(earliest_delivery(raw))
    out = fitted.score(normalize_requests(accepted)).toPandas()
    assert out.request_id.is_unique and len(out) == accepted.count()
    for c in ["classifier_score", "anomaly_score", "duplicate_score", "graph_score", "final_score"]:
        assert out[c].between(0, 1).all(), c
    weighted = (0.58 * out.classifier_score + 0.17 * out.anomaly_score + 0.15 * out.duplicate_score
                + 0.10 * out.graph_score).clip(0, 1)
    assert (weighted - out.final_score).abs().max() < 1e-3
    assert out.risk_band.isin(["low", "medium", "high", "critical"]).all()
    assert out.explanations.map(len).between(5, 6).all()
    assert out.duplicate_matches.map(len).eq(3).all()


def test_loading_from_empty_location_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        RiskModel.load(spark, str(tmp_path / "nothing"))


def _split_files(spark, data_dir, folder, parts=4):
    raw = spark.read.parquet(table_path(data_dir, "incoming_requests"))
    # Later arrivals first in some files: the earliest delivery must still win.
    raw = raw.withColumn("_part", F.pmod(F.hash("request_id", "received_at"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        raw.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_invoice_reuse_stream_survives_restart(spark, sf0001, tmp_path):
    staged = _split_files(spark, sf0001, str(tmp_path / "staged"))
    source = tmp_path / "incoming"
    source.mkdir()
    history = load_history(spark, sf0001)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def deliver(paths):
        for p in paths:
            for f in os.listdir(p):
                if f.endswith(".parquet"):
                    shutil.copy(os.path.join(p, f), source / f"{os.path.basename(p)}-{f}")

    deliver(staged[:2])
    ST.run_invoice_reuse_stream(spark, str(source), history, out, ckpt, files_per_trigger=1).awaitTermination()
    deliver(staged[2:])
    ST.run_invoice_reuse_stream(spark, str(source), history, out, ckpt, files_per_trigger=1).awaitTermination()
    got = ST.invoice_reuse_view(spark, out).toPandas().set_index("request_id").sort_index()
    want = R.screen_invoice_reuse(spark, sf0001).toPandas().set_index("request_id").sort_index()
    assert list(got.index) == list(want.index)
    assert (got.invoice_id == want.invoice_id).all() and (got.history_lenders == want.history_lenders).all()
    first = (spark.read.parquet(table_path(sf0001, "incoming_requests")).groupBy("request_id")
             .agg(F.min("received_at").alias("t")).toPandas().set_index("request_id"))
    assert (got.first_received_at == first.loc[got.index, "t"]).all()


def test_scoring_stream_equals_batch_after_restart(spark, sf0001, fitted, tmp_path):
    staged = _split_files(spark, sf0001, str(tmp_path / "staged"), parts=3)
    source = tmp_path / "incoming"
    source.mkdir()
    out, ckpt = str(tmp_path / "pred"), str(tmp_path / "ckpt")
    log, quarantine = str(tmp_path / "log"), str(tmp_path / "quarantine")
    for i, p in enumerate(staged):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), source / f"{i}-{f}")
        ST.run_scoring_stream(spark, str(source), fitted, out, ckpt, log, quarantine,
                              files_per_trigger=1).awaitTermination()
    got = ST.scoring_view(spark, out, quarantine).toPandas().sort_values("request_id").reset_index(drop=True)
    raw = load_raw_requests(spark, sf0001)
    accepted, _ = split_valid_requests(earliest_delivery(raw))
    want = (fitted.score(normalize_requests(accepted), with_matches=False).toPandas()
            .sort_values("request_id").reset_index(drop=True))
    assert got.request_id.is_unique
    assert list(got.request_id) == list(want.request_id)
    assert (got.final_score == want.final_score).all() and (got.risk_band == want.risk_band).all()
    assert spark.read.parquet(log).count() == len(got)


def test_late_earlier_delivery_replaces_the_logged_verdict(spark, sf0001, fitted, tmp_path):
    """Later deliveries come first and differ from the earliest one; amounts are made up for the test."""
    raw = spark.read.parquet(table_path(sf0001, "incoming_requests"))
    accepted = split_valid_requests(earliest_delivery(raw))[0].where(
        "loan_amount is not null and transaction_id is not null").orderBy("request_id").limit(3)
    a, b, c = [r.asDict() for r in accepted.collect()]
    hour = pd.Timedelta(hours=1)

    def later(row, n, **changes):
        return row | {"received_at": row["received_at"] + n * hour} | changes

    deliveries = [[later(a, 2, loan_amount="1"), b], [later(a, 1, loan_amount="2"), later(b, 5), later(c, 1)],
                  [a, a, c | {"quantity": "-4"}], [later(a, 9)]]
    source = tmp_path / "incoming"
    paths = [str(tmp_path / name) for name in ("pred", "ckpt", "log", "quarantine")]
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, ST.RAW_REQUEST_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"d{i}"))
        source.mkdir(exist_ok=True)
        for f in (tmp_path / f"d{i}").glob("*.parquet"):
            shutil.copy(f, source / f"{i}.parquet")
        ST.run_scoring_stream(spark, str(source), fitted, paths[0], paths[1], paths[2], paths[3]).awaitTermination()
        log = spark.read.parquet(paths[2])
        assert log.count() == log.select("transaction_id").distinct().count() == (2, 3, 2, 2)[i]
    loans = {r.transaction_id: float(r.loan) for r in log.selectExpr(
        "transaction_id", "get_json_object(request_json, '$.loan_amount') loan").collect()}
    assert loans == {r["transaction_id"]: float(r["loan_amount"]) for r in (a, b)}
    view = ST.scoring_view(spark, paths[0], paths[3])
    assert {r.request_id for r in view.collect()} == {a["request_id"], b["request_id"]}


def test_value_rates_leave_out_the_own_fold(spark):
    from txnrisk.operators import classifier as C
    from txnrisk.schema import CATEGORICAL_FEATURES
    # One invoice, made up for the test: no other fold knows its values, so training sees only the overall rate.
    row = spark.range(1).select(F.lit("inv").alias("invoice_id"), F.lit(1).alias("is_fraud"),
                                *[F.lit(c).alias(c) for c in CATEGORICAL_FEATURES])
    rates = C.value_rates(row)
    seen = C.with_value_rates(row, rates, 1.0, training=True).first()
    later = C.with_value_rates(row, rates, 1.0).first()
    assert [seen[f"{c}_rows"] for c in CATEGORICAL_FEATURES] == [0.0] * 7
    assert [later[f"{c}_rows"] for c in CATEGORICAL_FEATURES] == [1.0] * 7


def test_only_sampled_rows_get_features_for_the_trees(spark, sf0001, tmp_path):
    state = HistoryState.fit(load_history(spark, sf0001, with_row_key=True), str(tmp_path / "state"))
    asked = []
    features = state.features
    state.features = lambda rows: asked.append(rows.count()) or features(rows)
    Classifier.fit(state, str(tmp_path / "classifier"), most_rows=200, trees=2)
    assert len(asked) == 1 and 100 < asked[0] < 300


def test_relations_are_joined_once_and_missing_names_keep_their_row(spark):
    rows = spark.createDataFrame([(1, "b", "s"), (2, "b", "s"), (3, None, "s"), (4, "b", None)], "id int, buyer_id string, supplier_id string") \
        .withColumn("buyer_supplier_pair", F.concat_ws("::", "buyer_id", "supplier_id"))
    buyers = spark.createDataFrame([("b", 10)], "buyer_id string, of_buyer int")
    suppliers = spark.createDataFrame([("s", 20)], "supplier_id string, of_supplier int")
    got = with_relation_lookups(rows, {"buyer_id": buyers, "supplier_id": suppliers}).select("id", "of_buyer", "of_supplier")
    assert sorted(map(tuple, got.collect())) == [(1, 10, 20), (2, 10, 20), (3, None, 20), (4, 10, None)]
