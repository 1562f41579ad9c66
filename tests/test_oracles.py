"""Every query with a DuckDB statement of its result matches it, on the small and the odd tables."""

import pytest

from table_checks import assert_same
from txnrisk.plans import audit, graph, history, monitoring, requests, sources, streams

CASES = {
    "conform_history": (history.conform_history, history.CONFORM_HISTORY_SQL),
    "global_profile": (history.global_profile, history.GLOBAL_PROFILE_SQL),
    "buyer_profile": (history.buyer_profile, history.BUYER_PROFILE_SQL),
    "supplier_profile": (history.supplier_profile, history.SUPPLIER_PROFILE_SQL),
    "product_profile": (history.product_profile, history.PRODUCT_PROFILE_SQL),
    "pair_profile": (history.pair_profile, history.PAIR_PROFILE_SQL),
    "invoice_profile": (history.invoice_profile, history.INVOICE_PROFILE_SQL),
    "label_summary": (history.label_summary, history.LABEL_SUMMARY_SQL),
    "fraud_type_breakdown": (history.fraud_type_breakdown, history.FRAUD_TYPE_BREAKDOWN_SQL),
    "duplicate_invoice_groups": (history.duplicate_invoice_groups, history.DUPLICATE_INVOICE_GROUPS_SQL),
    "feature_vocabulary": (history.feature_vocabulary, history.FEATURE_VOCABULARY_SQL),
    "class_weights": (history.class_weights, history.CLASS_WEIGHTS_SQL),
    "point_in_time_features": (history.point_in_time_features, history.POINT_IN_TIME_FEATURES_SQL),
    "score_drift_by_source": (audit.score_drift_by_source, audit.SCORE_DRIFT_BY_SOURCE_SQL),
    "normalize_requests": (requests.normalize_requests, requests.NORMALIZE_REQUESTS_SQL),
    "validate_requests": (requests.validate_requests, requests.VALIDATE_REQUESTS_SQL),
    "clamp_measures": (requests.clamp_measures, requests.CLAMP_MEASURES_SQL),
    "financing_features": (requests.financing_features, requests.FINANCING_FEATURES_SQL),
    "amount_deviation": (requests.amount_deviation, requests.AMOUNT_DEVIATION_SQL),
    "price_inflation": (requests.price_inflation, requests.PRICE_INFLATION_SQL),
    "activity_counts": (requests.activity_counts, requests.ACTIVITY_COUNTS_SQL),
    "invoice_reuse_features": (requests.invoice_reuse_features, requests.INVOICE_REUSE_FEATURES_SQL),
    "calendar_features": (requests.calendar_features, requests.CALENDAR_FEATURES_SQL),
    "cross_lender_reuse": (requests.cross_lender_reuse, requests.CROSS_LENDER_REUSE_SQL),
    "screen_invoice_reuse": (requests.screen_invoice_reuse, requests.SCREEN_INVOICE_REUSE_SQL),
    "trade_identity": (requests.trade_identity, requests.TRADE_IDENTITY_SQL),
    "invoice_reuse_stream": (streams.invoice_reuse_stream, streams.INVOICE_REUSE_STREAM_SQL),
    "concurrent_financing_stream": (streams.concurrent_financing_stream, streams.CONCURRENT_FINANCING_SQL),
    "intake_drift": (monitoring.intake_drift, monitoring.INTAKE_DRIFT_SQL),
    "entity_edges": (graph.entity_edges, graph.ENTITY_EDGES_SQL),
    "degree_centrality": (graph.degree_centrality, graph.DEGREE_CENTRALITY_SQL),
    "weighted_clustering": (graph.weighted_clustering, graph.WEIGHTED_CLUSTERING_SQL),
    "collusion_rings": (graph.collusion_rings, graph.COLLUSION_RINGS_SQL),
    "network_expansion": (graph.network_expansion, graph.NETWORK_EXPANSION_SQL),
    "tag_model_versions": (audit.tag_model_versions, audit.TAG_MODEL_VERSIONS_SQL),
    "pair_density": (graph.pair_density, graph.PAIR_DENSITY_SQL),
    "attach_identity": (sources.attach_identity, sources.ATTACH_IDENTITY_SQL),
    "attach_classes": (sources.attach_classes, sources.ATTACH_CLASSES_SQL),
    "robust_scale_wallet_risk": (sources.robust_scale_wallet_risk, sources.ROBUST_SCALE_WALLET_RISK_SQL),
    "card_amount_rank_bucket": (sources.card_amount_rank_bucket, sources.CARD_AMOUNT_RANK_BUCKET_SQL),
    "chain_amount_deciles": (sources.chain_amount_deciles, sources.CHAIN_AMOUNT_DECILES_SQL),
    "source_breakdown": (sources.source_breakdown, sources.SOURCE_BREAKDOWN_SQL),
    "training_quality_by_source": (audit.training_quality_by_source, audit.TRAINING_QUALITY_BY_SOURCE_SQL),
    "daily_band_counts": (audit.daily_band_counts, audit.DAILY_BAND_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_small(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf0001), sql, sf0001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle_odd(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_dir), sql, odd_dir)
