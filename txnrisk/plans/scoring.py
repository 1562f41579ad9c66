"""Model queries and jobs: feature table, explanations, classifiers, anomaly scores,
model fitting, reloading, batch scoring and train-and-validate."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema as S
from txnrisk.functions.scalar import round_half_even
from txnrisk.operators import anomaly as AN
from txnrisk.operators import decision as X
from txnrisk.operators import duplicates as D
from txnrisk.operators import features as FE
from txnrisk.operators import metrics as M
from txnrisk.operators.classifier import ENCODED
from txnrisk.operators.explain import shapley_values, strongest_features
from txnrisk.operators.normalize import earliest_delivery, normalize_requests, split_valid_requests
from txnrisk.operators.sampling import stratified_split
from txnrisk.plans.inputs import load_history, load_raw_requests, load_requests
from txnrisk.plans.model import (MODEL_INPUTS, NUMERIC, PREDICTION_COLUMNS, Classifier, HistoryState, RiskModel,
                                 _write, fit_model)
from txnrisk.session import scratch_path
from txnrisk.sources import audit as A


def _state(spark: SparkSession, history: DataFrame, name: str = "history_state") -> HistoryState:
    return HistoryState.fit(history, scratch_path(spark, name))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 46 model features per request: 7 categoricals, 28 numbers, 11 graph features."""
    state = _state(spark, load_history(spark, data_dir))
    return state.features(load_requests(spark, data_dir)).select("request_id", *S.FEATURE_COLUMNS)


def explain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule fallback explanation: the four signals ordered by how unusual they are."""
    state = _state(spark, load_history(spark, data_dir))
    feats = state.features(load_requests(spark, data_dir))
    return feats.select("request_id", X.rule_signals(
        F.col("loan_to_invoice_ratio"), F.col("pair_transaction_count"), F.col("duplicate_invoice_hint"),
        F.col("graph_rule_score")).alias("signals"))


def rule_reason_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: rule signals, duplicate reasons, graph rule score and the raw request fields."""
    state = _state(spark, load_history(spark, data_dir))
    req = load_requests(spark, data_dir)
    feats = state.features(req)
    neighbours = D.nearest_trades(req, state.history)
    flagged = FE.with_cross_lender_reuse(feats, state.invoices, state.invoice_lenders)
    scored = D.with_duplicate_score(flagged, neighbours)
    return scored.withColumn("signals", X.rule_signals(
        F.col("loan_to_invoice_ratio"), F.col("pair_transaction_count"), F.col("duplicate_invoice_hint"),
        F.col("graph_rule_score")))


def split_rows(rows: DataFrame, seed: int = 42) -> DataFrame:
    """Write keyed, labelled rows with the ``split`` that each belongs to: 80 % ``train`` and 20 % ``test``."""
    folder = scratch_path(rows.sparkSession, "split")
    return _write(stratified_split(_write(rows, f"{folder}/keyed"), "is_fraud", seed=seed), f"{folder}/split")


def _split_history(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return split_rows(load_history(spark, data_dir, with_row_key=True), seed)


def _fit_classifier_on_split(spark: SparkSession, data_dir: str, kind: str, **kwargs) -> DataFrame:
    split = _split_history(spark, data_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    folder = scratch_path(spark, f"{kind}_classifier")
    state = HistoryState.fit(train, f"{folder}/state")
    scored = Classifier.fit(state, f"{folder}/classifier", kind, **kwargs).probability(state.features(test))
    return scored.select("transaction_id", F.col("is_fraud").cast("int").alias("is_fraud"),
                         F.col("classifier_raw").alias("classifier_score"))


def fit_forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest on the 80 % split; held-out fraud probabilities of the test rows."""
    return _fit_classifier_on_split(spark, data_dir, "forest")


def fit_boosted_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (320 rounds, depth 6, rate 0.05) on the 80 % split; held-out probabilities."""
    return _fit_classifier_on_split(spark, data_dir, "boosted")


def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud probability of each request from the forest fitted on the whole history."""
    folder = scratch_path(spark, "classifier")
    state = HistoryState.fit(load_history(spark, data_dir, with_row_key=True), f"{folder}/state")
    scored = Classifier.fit(state, f"{folder}/classifier").probability(state.features(load_requests(spark, data_dir)))
    return scored.select("request_id", round_half_even("classifier_raw", 4).alias("classifier_score"))


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's classifier score, split exactly over the 46 model features."""
    folder = scratch_path(spark, "explained_classifier")
    state = HistoryState.fit(load_history(spark, data_dir, with_row_key=True), f"{folder}/state")
    fitted = Classifier.fit(state, f"{folder}/classifier")
    owner = [S.FEATURE_COLUMNS.index(c.removesuffix("_fraud_rate").removesuffix("_rows")) if c in ENCODED
             else S.FEATURE_COLUMNS.index(c) for c in MODEL_INPUTS]
    return shapley_values(fitted.inputs(state.features(load_requests(spark, data_dir))), fitted.ensemble, owner,
                          S.FEATURE_COLUMNS)


def explain_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four features that moved each request's classifier score most, with their direction."""
    return strongest_features(shapley_attributions(spark, data_dir))


def _forest(spark: SparkSession, data_dir: str):
    folder = scratch_path(spark, "isolation_forest")
    state = HistoryState.fit(load_history(spark, data_dir, with_row_key=True), f"{folder}/state")
    train = _write(state.training_features().drop(*S.CATEGORICAL_FEATURES), f"{folder}/train_features")
    legit = train.where(F.col("is_fraud") == 0)
    rows = legit if legit.count() >= 20 else train
    nodes, psi = AN.fit_isolation_forest(rows, NUMERIC)
    nodes = _write(nodes, f"{folder}/nodes")
    return state, rows, nodes, psi


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 250 isolation trees over legit history rows, as a node table."""
    _, _, nodes, psi = _forest(spark, data_dir)
    names = F.element_at(F.array(*[F.lit(c) for c in NUMERIC]), F.col("feature") + 1)
    return nodes.select("tree", "node", F.when(F.col("feature") >= 0, names).alias("feature"), "threshold",
                        "left", "right", F.col("path").alias("leaf_path_length"), F.lit(psi).alias("sample_size"))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest rarity of each request, calibrated on the training rows to [0, 1]."""
    state, rows, nodes, psi = _forest(spark, data_dir)
    node_pdf = nodes.toPandas()
    raw_train = AN.raw_anomaly_scores(rows.select(*NUMERIC), node_pdf, psi, NUMERIC)
    lo, hi, _ = AN.calibration_bounds(raw_train, "anomaly_raw")
    feats = state.features(load_requests(spark, data_dir)).select("request_id", *NUMERIC)
    raw = AN.raw_anomaly_scores(feats, node_pdf, psi, NUMERIC)
    return raw.select("request_id", round_half_even(AN.calibrated(F.col("anomaly_raw"), lo, hi), 4)
                      .alias("anomaly_score"))


def fit_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the whole model; one row describing what was saved."""
    model = fit_model(load_history(spark, data_dir, with_row_key=True), spark)
    return _model_summary(spark, model)


def _model_summary(spark: SparkSession, model: RiskModel) -> DataFrame:
    m = model.meta
    return spark.createDataFrame(
        [(model.path, int(m["rows"]), m["classifier"], int(m["psi"]), float(m["lo"]), float(m["hi"]),
          int(model.state.nodes.count()), int(model.state.pairs.count()))],
        "model_path string, rows bigint, classifier string, anomaly_sample_size int, anomaly_lo double, "
        "anomaly_hi double, graph_nodes bigint, pairs bigint")


def reload_fitted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a fresh session and score; scores equal the original model's."""
    model = fit_model(load_history(spark, data_dir, with_row_key=True), spark)
    model.record_metrics(model.training_metrics())
    other = spark.newSession()
    reloaded = RiskModel.load(other, model.path)
    req = load_requests(other, data_dir)
    return reloaded.score(req, with_matches=False).select("request_id", "final_score", "risk_band")


def score_request_batch(spark: SparkSession, model: RiskModel, raw: DataFrame, log_path: str | None = None,
                        quarantine_path: str | None = None, batch_key: str = "batch") -> DataFrame:
    """Validate the earliest delivery of each request, quarantine rejects, score the rest, log them."""
    first = earliest_delivery(raw)
    accepted, rejected = split_valid_requests(first)
    if quarantine_path:
        rejected.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_key}")
    req = normalize_requests(accepted)
    scored = model.score(req)
    if log_path:
        folder = scratch_path(spark, "scored_batch")
        scored = _write(scored, folder)
        A.log_predictions(scored, log_path, S.REQUEST_COLUMNS, batch_key)
    return scored.select(*PREDICTION_COLUMNS)


def score_requests(spark: SparkSession, data_dir: str, log_path: str | None = None,
                   quarantine_path: str | None = None, batch_key: str | None = None) -> DataFrame:
    """Batch job: fit on the history, validate and score incoming requests, log predictions.

    Name ``log_path`` and ``quarantine_path`` to keep one log over many runs; without them each run writes
    its own.  A run that repeats a ``batch_key`` replaces that batch; by default every run is a new batch.
    """
    model = fit_model(load_history(spark, data_dir, with_row_key=True), spark)
    out = scratch_path(spark, "score_requests")
    return score_request_batch(spark, model, load_raw_requests(spark, data_dir),
                               log_path or f"{out}/prediction_events", quarantine_path or f"{out}/quarantine",
                               batch_key or uuid.uuid4().hex)


def labelled_requests(rows: DataFrame) -> DataFrame:
    """Labelled history rows as requests to score, each under its row key."""
    return rows.withColumn("request_id", F.col("row_key"))


def fit_on_split(split: DataFrame) -> tuple[RiskModel, DataFrame]:
    """A model fitted on the ``train`` rows, and the ``test`` rows as requests for it."""
    part = {name: split.where(F.col("split") == name).drop("split") for name in ("train", "test")}
    return fit_model(part["train"].select(*S.CANONICAL_COLUMNS, "row_key"), split.sparkSession, "validation_model"), \
        labelled_requests(part["test"])


def refit_and_log(split: DataFrame, metrics: dict, log_path: str | None, source_name: str) -> tuple[RiskModel, int]:
    """Fit and save the final model on all rows, log the run, and return the model with its number of fraud rows."""
    spark = split.sparkSession
    final = fit_model(split.select(*S.CANONICAL_COLUMNS, "row_key"), spark, "risk_model")
    final.record_metrics(metrics)
    fraud_rows = split.where("is_fraud = 1").count()
    A.log_training_run(spark, log_path or scratch_path(spark, "training_runs"), source_name, final.path,
                       final.meta["rows"], fraud_rows, metrics)
    return final, fraud_rows


def train_and_validate(spark: SparkSession, data_dir: str, seed: int = 42, log_path: str | None = None,
                       source_name: str = "hybrid") -> DataFrame:
    """Split 80/20, fit, score the holdout, measure, refit on everything, save and log the run.

    Runs that name the same ``log_path`` append to one log, each under its ``source_name``.
    """
    split = _split_history(spark, data_dir, seed)
    model, test = fit_on_split(split)
    metrics = M.validation_metrics(model.score(test, with_matches=False), "final_score", "is_fraud")
    final, fraud_rows = refit_and_log(split, metrics, log_path, source_name)
    cols = ["roc_auc", "average_precision", "precision_at_top_10pct", "recall_at_top_10pct", "fraud_rate"]
    return spark.createDataFrame([(int(final.meta["rows"]), fraud_rows, *[float(metrics[c]) for c in cols])],
                                 "rows bigint, fraud_rows bigint, " + ", ".join(f"{c} double" for c in cols))
