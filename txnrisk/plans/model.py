"""The fitted risk model: history state, classifier, isolation forest and duplicate index.

``RiskModel.fit`` turns one canonical history table into saved tables (profiles,
graph node metrics, pair statistics, the history itself), the classifier's trees and
an isolation-forest node table.  ``score`` produces one prediction per request:
four component scores, the fused score and band, reasons and duplicate matches.
``save``/``load`` round-trip everything through a folder.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema as S
from txnrisk.functions.scalar import clip, pair_key, round_half_even
from txnrisk.operators import anomaly as AN
from txnrisk.operators import classifier as C
from txnrisk.operators import decision as X
from txnrisk.operators import duplicates as D
from txnrisk.operators import features as FE
from txnrisk.operators import graph as G
from txnrisk.operators import metrics as M
from txnrisk.operators import profiles as P
from txnrisk.operators import trees as TR
from txnrisk.session import scratch_path


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class HistoryState:
    """Lookup tables and scalars fitted from a history, stored under one folder."""
    path: str
    history: DataFrame
    buyers: DataFrame
    suppliers: DataFrame
    products: DataFrame
    pairs: DataFrame
    invoices: DataFrame
    invoice_lenders: DataFrame
    nodes: DataFrame
    scalars: dict = field(default_factory=dict)

    TABLES = ["history", "buyers", "suppliers", "products", "pairs", "invoices", "invoice_lenders", "nodes"]

    @classmethod
    def fit(cls, history: DataFrame, path: str) -> "HistoryState":
        """Materialize the history and every lookup table under ``path``."""
        hist = _write(history, f"{path}/history")
        g = P.global_scalars(hist)
        buyers = _write(P.buyer_profile(hist), f"{path}/buyers")
        suppliers = _write(P.supplier_profile(hist), f"{path}/suppliers")
        products = _write(P.product_profile(hist), f"{path}/products")
        pairs = _write(G.pair_statistics(hist), f"{path}/pairs")
        invoices = _write(P.invoice_profile(hist), f"{path}/invoices")
        inv_lenders = _write(P.invoice_lenders(hist), f"{path}/invoice_lenders")
        edges = _write(G.entity_edges(hist), f"{path}/edges")
        degree = _write(G.degree_centrality(edges), f"{path}/degree")
        pagerank = _write(G.weighted_pagerank(edges), f"{path}/pagerank")
        clustering = _write(G.weighted_clustering(edges), f"{path}/clustering")
        nodes = _write(G.node_metrics(degree, pagerank, clustering), f"{path}/nodes")
        scales = G.graph_scales(pairs, degree, pagerank)
        ref = g["reference_date"]
        scalars = {"mean_amount": g["mean_amount"], "mean_price": g["mean_price"],
                   "reference_date": ref.isoformat(sep=" ") if ref is not None else None,
                   "row_count": g["row_count"], "scales": scales}
        return cls(path, hist, buyers, suppliers, products, pairs, invoices, inv_lenders, nodes, scalars)

    @classmethod
    def load(cls, spark: SparkSession, path: str, scalars: dict) -> "HistoryState":
        t = {name: spark.read.parquet(f"{path}/{name}") for name in cls.TABLES}
        return cls(path, t["history"], t["buyers"], t["suppliers"], t["products"], t["pairs"], t["invoices"],
                   t["invoice_lenders"], t["nodes"], scalars)

    def features(self, req: DataFrame) -> DataFrame:
        """All 46 model features, plus the request's own columns."""
        s = self.scalars
        pairs = self.pairs.withColumns({"pair_transaction_count": F.col("pair_txn_count"),
                                        "pair_lender_count": F.col("pair_unique_lenders")})
        relations = {
            "buyer_id": self.buyers.join(G.node_lookup(self.nodes, "buyer"), "buyer_id", "left"),
            "supplier_id": self.suppliers.join(G.node_lookup(self.nodes, "supplier"), "supplier_id", "left"),
            "buyer_supplier_pair": pairs,
        }
        lookups = {"lender_id": G.node_lookup(self.nodes, "lender"), "product_id": self.products,
                   "invoice_id": self.invoices}
        out = req.withColumn("buyer_supplier_pair", pair_key())
        kept = out.columns
        out = FE.with_relation_lookups(out, relations)
        for key, table in lookups.items():
            out = out.join(table, key, "left")
        out = out.withColumns({**FE.amount_deviation_columns(s["mean_amount"]),
                               "product_price_ratio": FE.price_inflation_column(s["mean_price"]),
                               **FE.activity_count_columns(), **FE.invoice_reuse_columns(),
                               **G.graph_feature_columns()})
        out = FE.with_calendar_features(FE.with_financing_features(out), s["reference_date"])
        out = out.withColumn("graph_rule_score", G.graph_rule_score_column(s["scales"]))
        clamped = {c: clip(F.col(c), lo, hi) for c, (lo, hi) in FE.CLAMPED_MEASURES.items()}
        return out.withColumns(clamped).select(*kept, *[c for c in S.FEATURE_COLUMNS if c not in kept])

    def training_features(self) -> DataFrame:
        """Key, label and the 46 model features of every history row."""
        return self.features(self.history).select("row_key", "is_fraud", *S.FEATURE_COLUMNS)


NUMERIC = S.MODEL_NUMERIC_FEATURES


MODEL_INPUTS = [*C.ENCODED, *NUMERIC]
#: The unrounded classifier, anomaly, duplicate and graph score, in the order in which they are fused.
COMPONENTS = ["classifier_raw", "anomaly_raw_score", "duplicate_score_raw", "graph_rule_score"]


class Classifier:
    """A fitted tree classifier together with the value rates that encode its categoricals."""

    def __init__(self, nodes: DataFrame, rates: DataFrame, path: str, boosted: bool):
        self.nodes, self.rates, self.path, self.boosted = nodes, rates, path, boosted
        first = rates.select("overall").first()
        self.overall = float(first[0]) if first else 0.0

    @classmethod
    def fit(cls, state: HistoryState, path: str, kind: str = "forest", most_rows: int = TR.FITTED_ROWS,
            **settings) -> "Classifier":
        """Fit a ``forest`` or ``boosted`` trees on the labelled history of ``state`` and save them under ``path``.

        Value rates and class weights come from all rows.  The learners read a bounded sample (``most_rows``), which
        also bounds the size of the model, so only the sampled rows get features.
        """
        if kind not in ("forest", "boosted"):
            raise ValueError(f"unknown classifier kind {kind!r}")
        rates = _write(C.value_rates(state.history), f"{path}/value_rates")
        encoder = cls(None, rates, path, kind == "boosted")
        labelled = state.history.withColumn("label", F.coalesce("is_fraud", F.lit(0)).cast("int"))
        sample = _write(TR.bounded_rows(labelled, most_rows, chosen_by=("row_key",)), f"{path}/sample")
        rows = _write(encoder.inputs(state.features(sample), training=True).select("x", "label", "weight"),
                      f"{path}/training_inputs")
        if kind == "boosted":
            settings["fraud_weight"] = C.class_weights(state.history).first()["fraud_weight"]
        fit = TR.fit_boosted if kind == "boosted" else TR.fit_forest
        fit(rows, len(MODEL_INPUTS), most_rows=most_rows, **settings).write.mode("overwrite").parquet(f"{path}/{kind}_trees")
        return cls.load(rows.sparkSession, path, kind)

    @classmethod
    def load(cls, spark: SparkSession, path: str, kind: str = "forest") -> "Classifier":
        return cls(spark.read.parquet(f"{path}/{kind}_trees"), spark.read.parquet(f"{path}/value_rates"), path,
                   kind == "boosted")

    @cached_property
    def ensemble(self) -> dict:
        """The trees as plain arrays; the bounded training sample limits their number of nodes."""
        return vars(TR.Ensemble(self.nodes.toPandas(), self.boosted))

    def inputs(self, features: DataFrame, training: bool = False) -> DataFrame:
        """Add ``x``, the numbers that the trees read; missing ones count as 0."""
        encoded = C.with_value_rates(features, self.rates, self.overall, training)
        number = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0)) for c in MODEL_INPUTS]
        return encoded.withColumn("x", F.array(*number)).drop(*C.ENCODED)

    def probability(self, features: DataFrame, out: str = "classifier_raw") -> DataFrame:
        trees = features.sparkSession.sparkContext.broadcast(self.ensemble)
        return self.inputs(features).withColumn(out, TR.probability_udf(trees)("x")).drop("x")


class RiskModel:
    """Everything needed to score requests, fitted from one history table."""

    def __init__(self, path: str, state: HistoryState, classifier: Classifier, forest_nodes,
                 psi: int, lo: float, hi: float, meta: dict):
        self.path, self.state, self.classifier = path, state, classifier
        self.forest_nodes, self.psi, self.lo, self.hi, self.meta = forest_nodes, psi, lo, hi, meta

    @classmethod
    def fit(cls, history: DataFrame, path: str, classifier: str = "forest", seed: int = 42,
            forest_trees: int = 250, **settings) -> "RiskModel":
        """Fit state, classifier and isolation forest; ``history`` needs a ``row_key``."""
        spark = history.sparkSession
        state = HistoryState.fit(history, f"{path}/state")
        train = _write(state.training_features(), f"{path}/train_features")
        clf = Classifier.fit(state, f"{path}/classifier", classifier, seed=seed, **settings)
        legit = train.where(F.col("is_fraud") == 0)
        forest_rows = legit if legit.count() >= 20 else train
        nodes, psi = AN.fit_isolation_forest(forest_rows, NUMERIC, trees=forest_trees, seed=seed)
        nodes = _write(nodes, f"{path}/isolation_forest")
        node_pdf = nodes.toPandas()
        raw = AN.raw_anomaly_scores(forest_rows.select(*NUMERIC), node_pdf, psi, NUMERIC)
        lo, hi, n_train = AN.calibration_bounds(raw, "anomaly_raw")
        meta = {"scalars": state.scalars, "psi": psi, "lo": lo, "hi": hi, "classifier": classifier,
                "anomaly_training_rows": n_train, "rows": state.scalars["row_count"], "metrics": {}}
        model = cls(path, state, clf, node_pdf, psi, lo, hi, meta)
        model.save_meta()
        return model

    def save_meta(self) -> None:
        spark = self.state.history.sparkSession
        spark.createDataFrame([(json.dumps(self.meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{self.path}/meta")

    def training_metrics(self) -> dict:
        """How well the classifier ranks the labelled rows that it was fitted on."""
        rows = self.state.history.sparkSession.read.parquet(f"{self.path}/train_features")
        return M.validation_metrics(self.classifier.probability(rows), "classifier_raw", "is_fraud")

    def record_metrics(self, metrics: dict) -> None:
        self.meta["metrics"] = dict(metrics)
        self.save_meta()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModel":
        try:
            meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        except Exception as exc:
            raise FileNotFoundError(f"no fitted risk model at {path}") from exc
        state = HistoryState.load(spark, f"{path}/state", meta["scalars"])
        nodes = spark.read.parquet(f"{path}/isolation_forest").toPandas()
        return cls(path, state, Classifier.load(spark, f"{path}/classifier", meta["classifier"]), nodes, meta["psi"], meta["lo"],
                   meta["hi"], meta)

    def components(self, requests: DataFrame, neighbours: DataFrame) -> DataFrame:
        """Add the features and the four component scores, unrounded, named as in ``COMPONENTS``.

        ``neighbours`` holds the most similar past trades of the requests.
        """
        scored = self.classifier.probability(self.state.features(requests))
        scored = AN.raw_anomaly_scores(scored, self.forest_nodes, self.psi, NUMERIC)
        scored = scored.withColumn("anomaly_raw_score", AN.calibrated(F.col("anomaly_raw"), self.lo, self.hi))
        scored = FE.with_cross_lender_reuse(scored, self.state.invoices, self.state.invoice_lenders)
        return D.with_duplicate_score(scored, neighbours)

    def score(self, requests: DataFrame, with_matches: bool = True) -> DataFrame:
        """One prediction per request (``requests`` has one row per ``request_id``)."""
        neighbours = D.nearest_trades(requests, self.state.history)
        scored = self.components(requests, neighbours).withColumn(
            "_fused", X.fused_score(*[F.col(c) for c in COMPONENTS]))
        fused = F.col("_fused")
        signals = X.rule_signals(F.col("loan_to_invoice_ratio"), F.col("pair_transaction_count"),
                                 F.col("duplicate_invoice_hint"), F.col("graph_rule_score"))
        out = scored.select(
            "request_id", "transaction_id", "invoice_id",
            round_half_even("classifier_raw", 4).alias("classifier_score"),
            round_half_even("anomaly_raw_score", 4).alias("anomaly_score"),
            F.col("duplicate_score"),
            round_half_even("graph_rule_score", 4).alias("graph_score"),
            X.final_score(fused).alias("final_score"), X.risk_band(fused).alias("risk_band"),
            X.assemble_reasons(signals, F.col("duplicate_reasons"), F.col("graph_rule_score"),
                               F.col("anomaly_raw_score")).alias("explanations"),
            *[c for c in requests.columns if c not in ("request_id", "transaction_id", "invoice_id")])
        if with_matches:
            out = out.join(D.duplicate_matches(neighbours).withColumnRenamed("matches", "duplicate_matches"),
                           "request_id", "left")
        return out


PREDICTION_COLUMNS = ["request_id", "transaction_id", "invoice_id", "classifier_score", "anomaly_score",
                      "duplicate_score", "graph_score", "final_score", "risk_band", "explanations",
                      "duplicate_matches"]


def fit_model(history: DataFrame, spark: SparkSession, name: str = "risk_model", **kwargs) -> RiskModel:
    """Fit a model into a fresh folder under the session's checkpoint root."""
    return RiskModel.fit(history, scratch_path(spark, name), **kwargs)
