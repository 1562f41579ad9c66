"""Graph queries: edges, node metrics, pair density, scales and request graph features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.sql import functions as F

from txnrisk.operators import graph as G
from txnrisk.operators import rings as R
from txnrisk.operators.expansion import network_expansion as expansion
from txnrisk.operators.normalize import normalize_transactions
from txnrisk.plans.history import CONFORM_HISTORY_SQL, with_history
from txnrisk.plans.inputs import load_history, load_requests, read_table, table_path
from txnrisk.schema import CANONICAL_SCHEMA
from txnrisk.sources.tables import read_parquet


@dataclass
class GraphState:
    """Fitted graph of a history: persisted edges, node metrics, pair statistics and scales."""
    edges: DataFrame
    degree: DataFrame
    pagerank: DataFrame
    clustering: DataFrame
    pairs: DataFrame
    nodes: DataFrame
    scales: dict

    @classmethod
    def fit(cls, history: DataFrame) -> "GraphState":
        edges = G.entity_edges(history).persist(StorageLevel.MEMORY_AND_DISK)
        degree = G.degree_centrality(edges).persist(StorageLevel.MEMORY_AND_DISK)
        pagerank = G.weighted_pagerank(edges)
        clustering = G.weighted_clustering(edges).persist(StorageLevel.MEMORY_AND_DISK)
        pairs = G.pair_statistics(history).persist(StorageLevel.MEMORY_AND_DISK)
        scales = G.graph_scales(pairs, degree, pagerank)
        nodes = G.node_metrics(degree, pagerank, clustering)
        return cls(edges, degree, pagerank, clustering, pairs, nodes, scales)


def entity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.entity_edges(load_history(spark, data_dir))


def degree_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.degree_centrality(G.entity_edges(load_history(spark, data_dir))) \
        .select("node", "role", "entity_id", "degree_centrality")


def weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.weighted_pagerank(G.entity_edges(load_history(spark, data_dir)))


def weighted_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.weighted_clustering(G.entity_edges(load_history(spark, data_dir)))


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.pair_density(load_history(spark, data_dir))


def graph_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    state = GraphState.fit(load_history(spark, data_dir))
    cols = ["pair_txn_count_scale", "pair_total_amount_scale", "pair_unique_lenders_scale",
            "buyer_degree_scale", "supplier_pagerank_scale"]
    return spark.createDataFrame([tuple(float(state.scales[c]) for c in cols)],
                                 ", ".join(f"{c} double" for c in cols))


GRAPH_FEATURE_COLUMNS = ["buyer_degree", "supplier_degree", "lender_degree", "buyer_pagerank",
                         "supplier_pagerank", "supplier_clustering", "pair_txn_count", "pair_total_amount",
                         "pair_unique_lenders", "pair_unique_products"]


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    state = GraphState.fit(load_history(spark, data_dir))
    req = G.with_graph_features(load_requests(spark, data_dir), state.nodes, state.pairs, state.scales)
    return req.select("request_id", *GRAPH_FEATURE_COLUMNS)


def graph_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    state = GraphState.fit(load_history(spark, data_dir))
    req = G.with_graph_features(load_requests(spark, data_dir), state.nodes, state.pairs, state.scales)
    return req.select("request_id", "graph_rule_score")


def collusion_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and suppliers grouped into rings by the history's collusion rows."""
    named = read_parquet(spark, table_path(data_dir, "financing_requests"), schema=CANONICAL_SCHEMA) \
        .where("buyer_id is not null and supplier_id is not null")
    return R.collusion_rings(normalize_transactions(named))


def network_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """New partners of both sides around the opening of every buyer-supplier relation."""
    return expansion(read_table(spark, data_dir, "financing_requests"))


_RECENT = "o.opened_at > r.opened_at - INTERVAL 14 DAY AND o.opened_at <= r.opened_at"
_EARLIER = "o.opened_at <= r.opened_at - INTERVAL 14 DAY"
NETWORK_EXPANSION_SQL = f"""
WITH r AS (SELECT buyer_id, supplier_id, min(invoice_date) AS opened_at FROM financing_requests
  WHERE buyer_id IS NOT NULL AND supplier_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2)
, s AS (SELECT r.buyer_id, r.supplier_id, count(*) FILTER (WHERE {_RECENT}) AS new, count(*) FILTER (WHERE {_EARLIER}) AS prior
  FROM r JOIN r o USING (supplier_id) GROUP BY 1, 2)
, b AS (SELECT r.buyer_id, r.supplier_id, count(*) FILTER (WHERE {_RECENT}) AS new, count(*) FILTER (WHERE {_EARLIER}) AS prior
  FROM r JOIN r o USING (buyer_id) GROUP BY 1, 2)
SELECT buyer_id, supplier_id, opened_at, s.new AS supplier_new_buyers, s.prior AS supplier_prior_buyers,
  b.new AS buyer_new_suppliers, b.prior AS buyer_prior_suppliers
FROM r JOIN s USING (buyer_id, supplier_id) JOIN b USING (buyer_id, supplier_id)"""


_NAMED_HISTORY_SQL = CONFORM_HISTORY_SQL.replace(
    "FROM financing_requests", "FROM financing_requests WHERE buyer_id IS NOT NULL AND supplier_id IS NOT NULL")
COLLUSION_RINGS_SQL = f"""
WITH RECURSIVE history AS ({_NAMED_HISTORY_SQL})
, c AS (SELECT 'buyer::' || buyer_id AS a, 'supplier::' || supplier_id AS b, lender_id, loan_amount
        FROM history WHERE fraud_type = 'buyer_supplier_collusion')
, l AS (SELECT a, b FROM c UNION SELECT b, a FROM c)
, r AS (SELECT a AS party, a AS reached FROM l UNION SELECT r.party, l.b FROM r JOIN l ON r.reached = l.a)
, p AS (SELECT party, min(reached) AS ring_id FROM r GROUP BY party)
, m AS (SELECT ring_id, count(*) FILTER (WHERE party LIKE 'buyer::%') AS ring_buyers,
        count(*) FILTER (WHERE party LIKE 'supplier::%') AS ring_suppliers FROM p GROUP BY ring_id)
, s AS (SELECT ring_id, count(*) AS ring_rows, count(DISTINCT lender_id) AS ring_lenders,
        sum(loan_amount) AS ring_loans FROM c JOIN p ON c.a = p.party GROUP BY ring_id)
SELECT party, ring_id, ring_buyers, ring_suppliers, ring_rows, ring_lenders, ring_loans
FROM p JOIN m USING (ring_id) JOIN s USING (ring_id)"""

_EDGES_SQL = """
, e AS (
  SELECT 'buyer::' || buyer_id AS u, 'supplier::' || supplier_id AS v, invoice_amount AS w FROM history
  UNION ALL SELECT 'supplier::' || supplier_id, 'lender::' || lender_id, loan_amount FROM history
  UNION ALL SELECT 'buyer::' || buyer_id, 'lender::' || lender_id, loan_amount * 0.2 FROM history)
, edges AS (
  SELECT least(u, v) AS node_a, greatest(u, v) AS node_b, sum(w) AS weight, count(*) AS edge_count
  FROM e GROUP BY 1, 2)
, dir AS (SELECT node_a AS src, node_b AS dst, weight FROM edges
          UNION ALL SELECT node_b, node_a, weight FROM edges)
"""
ENTITY_EDGES_SQL = with_history(_EDGES_SQL + "SELECT * FROM edges")
DEGREE_CENTRALITY_SQL = with_history(_EDGES_SQL + """
, deg AS (SELECT src AS node, count(*) AS d FROM dir GROUP BY 1)
SELECT node, split_part(node, '::', 1) AS role, substr(node, strpos(node, '::') + 2) AS entity_id,
  CASE WHEN (SELECT count(*) FROM deg) > 1 THEN d / ((SELECT count(*) FROM deg) - 1.0) ELSE 1.0 END
    AS degree_centrality
FROM deg""")
WEIGHTED_CLUSTERING_SQL = with_history(_EDGES_SQL + """
, mx AS (SELECT max(weight) AS m FROM edges)
, bs AS (SELECT node_a AS b, node_b AS s, weight / (SELECT m FROM mx) AS w FROM edges
         WHERE node_a LIKE 'buyer::%' AND node_b LIKE 'supplier::%')
, bl AS (SELECT node_a AS b, node_b AS l, weight / (SELECT m FROM mx) AS w FROM edges
         WHERE node_a LIKE 'buyer::%' AND node_b LIKE 'lender::%')
, ls AS (SELECT node_a AS l, node_b AS s, weight / (SELECT m FROM mx) AS w FROM edges
         WHERE node_a LIKE 'lender::%' AND node_b LIKE 'supplier::%')
, tri AS (SELECT bs.b, bs.s, bl.l, cbrt(bs.w * bl.w * ls.w) AS t
          FROM bs JOIN bl ON bs.b = bl.b JOIN ls ON ls.s = bs.s AND ls.l = bl.l)
, pn AS (SELECT node, sum(t) AS t FROM (SELECT b AS node, t FROM tri UNION ALL SELECT s, t FROM tri
                                       UNION ALL SELECT l, t FROM tri) GROUP BY 1)
, deg AS (SELECT src AS node, count(*) AS d FROM dir GROUP BY 1)
SELECT deg.node, CASE WHEN d < 2 OR pn.t IS NULL OR pn.t = 0 THEN 0.0 ELSE 2.0 * pn.t / (d * (d - 1.0)) END
  AS clustering
FROM deg LEFT JOIN pn ON deg.node = pn.node""")
PAIR_DENSITY_SQL = with_history("""
SELECT buyer_id || '::' || supplier_id AS buyer_supplier_pair, count(*) AS pair_txn_count,
  sum(invoice_amount) AS pair_total_amount, count(DISTINCT lender_id) AS pair_unique_lenders,
  count(DISTINCT product_id) AS pair_unique_products
FROM history GROUP BY 1""")
