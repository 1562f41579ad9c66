"""Graph metrics on hand-built histories and against a NumPy power iteration."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import duckdb_frame
from txnrisk.operators import graph as G
from txnrisk.operators.normalize import normalize_transactions
from txnrisk.plans import graph as GP


def _history(spark, rows):
    df = spark.createDataFrame(rows, "buyer_id string, supplier_id string, lender_id string, product_id string, "
                                     "invoice_amount double, loan_amount double")
    return normalize_transactions(df)


def test_single_transaction_graph(spark):
    hist = _history(spark, [("B", "S", "L", "P", 100.0, 80.0)])
    edges = G.entity_edges(hist)
    w = {(r.node_a, r.node_b): r.weight for r in edges.collect()}
    assert w == {("buyer::B", "supplier::S"): 100.0, ("lender::L", "supplier::S"): 80.0,
                 ("buyer::B", "lender::L"): 16.0}
    deg = {r.node: r.degree_centrality for r in G.degree_centrality(edges).collect()}
    assert deg == {"buyer::B": 1.0, "supplier::S": 1.0, "lender::L": 1.0}
    clus = {r.node: r.clustering for r in G.weighted_clustering(edges).collect()}
    assert all(abs(v - 0.128 ** (1 / 3)) < 1e-12 for v in clus.values())
    assert abs(clus["buyer::B"] - 0.5040) < 1e-4


def test_triangle_from_three_transactions(spark):
    # Each edge of the buyer-supplier-lender triangle comes from a different row.
    hist = _history(spark, [("B", "S", "L1", "P", 50.0, 10.0), ("B", "S2", "L", "P", 10.0, 40.0),
                            ("B2", "S", "L", "P", 10.0, 30.0)])
    clus = {r.node: r.clustering for r in G.weighted_clustering(G.entity_edges(hist)).collect()}
    assert clus["buyer::B"] > 0 and clus["supplier::S"] > 0 and clus["lender::L"] > 0


def test_pagerank_matches_power_iteration(spark, sf0001):
    pr = {r.node: r.pagerank for r in GP.weighted_pagerank(spark, sf0001).collect()}
    e = duckdb_frame(GP.ENTITY_EDGES_SQL, sf0001)
    nodes = sorted(set(e.node_a) | set(e.node_b))
    idx = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for u, v, w in zip(e.node_a, e.node_b, e.weight):
        a[idx[u], idx[v]] += w
        a[idx[v], idx[u]] += w
    s = a.sum(1)
    q = a * np.where(s != 0, 1 / np.where(s != 0, s, 1), 0)[:, None]
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(100):
        prev = x
        x = 0.85 * (x @ q + x[s == 0].sum() / len(nodes)) + 0.15 / len(nodes)
        if np.abs(x - prev).sum() < len(nodes) * 1e-6:
            break
    assert abs(sum(pr.values()) - 1) < 1e-9
    assert max(abs(pr[n] - x[idx[n]]) / x[idx[n]] for n in nodes) < 1e-3


def test_graph_rule_score_in_unit_interval(spark, sf0001):
    out = GP.graph_rule_score(spark, sf0001)
    row = out.agg(F.min("graph_rule_score").alias("lo"), F.max("graph_rule_score").alias("hi"),
                  F.count(F.lit(1)).alias("n"), F.count_distinct("request_id").alias("d")).first()
    assert 0.0 <= row.lo <= row.hi <= 1.0 and row.n == row.d


def test_pagerank_does_not_depend_on_slices(spark):
    # One buyer and one lender on most rows.
    hist = _history(spark, [("B", f"S{i}", "L", "P", 10.0 + i, 8.0) for i in range(30)] + [("B2", "S1", "L2", "P", 5.0, 4.0)])
    edges = G.entity_edges(hist)
    whole = {r.node: r.pagerank for r in G.weighted_pagerank(edges).collect()}
    sliced = {r.node: r.pagerank for r in G.weighted_pagerank(edges, slice_edges=4).collect()}
    assert whole.keys() == sliced.keys() and all(abs(whole[n] - sliced[n]) < 1e-12 for n in whole)


def test_feature_table_equals_single_features(spark, sf0001):
    """The joint lookup gives each feature the value of the query that computes it alone."""
    from txnrisk.plans import requests, scoring
    table = scoring.feature_table(spark, sf0001).toPandas().set_index("request_id").sort_index()
    for query in (requests.clamp_measures, requests.financing_features, requests.amount_deviation,
                  requests.price_inflation, requests.activity_counts, requests.invoice_reuse_features,
                  requests.calendar_features, GP.graph_features, GP.graph_rule_score):
        alone = query(spark, sf0001).toPandas().set_index("request_id").sort_index()
        assert list(alone.index) == list(table.index)
        for c in alone.columns:
            assert np.allclose(alone[c].astype(float), table[c].astype(float), rtol=1e-6, equal_nan=True), c


def test_long_chain_is_one_ring(spark):
    from txnrisk.operators.rings import smallest_reachable
    links = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("x", "y")], "a string, b string")
    labels = {r.node: r.label for r in smallest_reachable(links).collect()}
    assert labels == {**{f"n{i:02d}": "n00" for i in range(21)}, "x": "x", "y": "x"}



def test_clustering_of_a_hub(spark):
    """A made-up buyer trades with every supplier, each of them through two of eight lenders."""
    rows = [(f"buyer::{b}", f"supplier::{s}", 1.0) for b in range(3) for s in range(300) if b == 0 or s % 50 == b]
    rows += [(f"lender::{n}", f"supplier::{s}", 2.0) for s in range(300) for n in {s % 8, (s + 3) % 8}]
    rows += [(f"buyer::{b}", f"lender::{n}", 0.5 + n) for b in range(3) for n in range(8 - b)]
    weight = {frozenset(r[:2]): r[2] / 7.5 for r in rows}
    near = {}
    for a, b, _ in rows:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want = {}
    for v, others in near.items():
        total = sum((weight[frozenset((v, a))] * weight[frozenset((v, b))] * weight[frozenset((a, b))]) ** (1 / 3)
                    for a in others for b in near[a] & others if a < b)
        want[v] = 2 * total / (len(others) * (len(others) - 1)) if len(others) > 1 else 0.0
    got = G.weighted_clustering(spark.createDataFrame(rows, "node_a string, node_b string, weight double"))
    assert {r.node: r.clustering for r in got.collect()} == pytest.approx(want)


def test_neighbours_of_one_role_are_paired_only_where_edges_join_them(spark):
    """A graph made up for the test: a buyer with six suppliers and two lenders."""
    ends = [(0, i, "supplier", 1.0) for i in range(1, 7)] + [(0, i, "lender", 1.0) for i in (7, 8)]
    out = spark.createDataFrame(ends, "low long, high long, role string, w double")
    assert G._paired_neighbours(out, within_roles=False).count() == 6 * 2
    assert G._paired_neighbours(out, within_roles=True).count() == 8 * 7 // 2
