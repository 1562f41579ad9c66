"""The buyer-supplier-lender graph of the history and its node and pair metrics.

Edges are aggregated with one ``groupBy``; degree is a count over both edge
directions; PageRank iterates joins and sums with lineage cut by checkpoints;
weighted clustering enumerates triangles by joining buyer-supplier edges to
buyer-lender edges on the buyer and closing on (supplier, lender), never
expanding from the lender hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel
from pyspark.sql import Observation

from txnrisk.functions.scalar import pair_key
from txnrisk.operators.ranking import exact_quantiles
from txnrisk.session import scratch_path


def _node(role: str, col: str) -> F.Column:
    return F.concat(F.lit(f"{role}::"), F.col(col))


def entity_edges(history: DataFrame) -> DataFrame:
    """Undirected weighted edges: buyer-supplier (amount), supplier-lender (loan),
    buyer-lender (0.2 x loan), summed per node pair with the number of contributions."""
    b, s, l = _node("buyer", "buyer_id"), _node("supplier", "supplier_id"), _node("lender", "lender_id")
    three = F.array(
        F.struct(b.alias("u"), s.alias("v"), F.col("invoice_amount").cast("double").alias("w")),
        F.struct(s.alias("u"), l.alias("v"), F.col("loan_amount").cast("double").alias("w")),
        F.struct(b.alias("u"), l.alias("v"), (F.col("loan_amount") * F.lit(0.2)).alias("w")),
    )
    e = history.select(F.explode(three).alias("e"))
    return (e.select(F.least("e.u", "e.v").alias("node_a"), F.greatest("e.u", "e.v").alias("node_b"),
                     F.col("e.w").alias("w"))
            .groupBy("node_a", "node_b")
            .agg(F.sum("w").alias("weight"), F.count(F.lit(1)).alias("edge_count")))


def directed_edges(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge as (src, dst, weight)."""
    return (edges.select(F.col("node_a").alias("src"), F.col("node_b").alias("dst"), "weight")
            .unionByName(edges.select(F.col("node_b").alias("src"), F.col("node_a").alias("dst"), "weight")))


def split_node(df: DataFrame, node_col: str = "node") -> DataFrame:
    """Add ``role`` and ``entity_id`` from a ``role::id`` node name."""
    sep = F.instr(F.col(node_col), "::")
    return df.withColumns({
        "role": F.substring(F.col(node_col), F.lit(1), sep - 1),
        "entity_id": F.substring(F.col(node_col), sep + 2, F.length(F.col(node_col))),
    })


def degree_centrality(edges: DataFrame) -> DataFrame:
    """Distinct neighbours / (N - 1) for every node; N counts nodes of all roles."""
    deg = directed_edges(edges).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("_d"))
    n = deg.count()
    denom = float(n - 1) if n > 1 else None
    value = (F.col("_d") / F.lit(denom)) if denom else F.lit(1.0)
    return split_node(deg.select("node", value.cast("double").alias("degree_centrality")))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
                      max_rounds: int = 100, fixed_rounds: int | None = None,
                      slice_edges: int = 100_000) -> DataFrame:
    """Weighted PageRank of the undirected graph (power iteration on the row-normalized
    weight matrix; the rank held by nodes whose weights sum to 0 is spread uniformly).

    Stops when the L1 change is below N x tol (``fixed_rounds`` runs exactly that
    many rounds).  The edges of a node with more than ``slice_edges`` neighbours are spread
    over slices, so that a lender linked with most nodes is no single task.  Rounds shuffle numbers of nodes, not
    their names.  Each round is one job: contributions and the previous ranks are
    summed in a single aggregation, written as a table under the checkpoint folder
    (cutting lineage), and the round's error and dangling mass are observed metrics
    of that write.
    """
    spark = edges.sparkSession
    folder = scratch_path(spark, "pagerank")
    adj = directed_edges(edges)
    sums = adj.groupBy("src").agg(
        F.sum("weight").alias("s"), F.ceil(F.count(F.lit(1)) / F.lit(slice_edges)).cast("int").alias("slices"))
    nodes_path = f"{folder}/nodes"
    sums.select(F.monotonically_increasing_id().alias("id"), F.col("src").alias("node"), "s", (F.col("s") == 0).alias("dangling"),
                "slices").write.mode("overwrite").parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)
    stats = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if("dangling").alias("d")).first()
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "node string, pagerank double")
    # Row-normalized transitions; rows of zero-sum nodes carry no mass (it is spread instead).
    trans = (adj.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("from"), "s", "slices"), "src")
             .where(F.col("s") != 0).join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("to")), "dst")
             .select(F.col("from").alias("src"), F.pmod(F.hash("to"), "slices").alias("slice"), F.col("to").alias("dst"),
                     (F.col("weight") / F.col("s")).alias("p"))
             .repartition("src", "slice").persist(StorageLevel.MEMORY_AND_DISK))
    ranks = nodes.select("id", "dangling", "slices", F.lit(1.0 / n).alias("x"))
    dang = stats["d"] / n
    base = (1.0 - damping) / n
    rounds = 0
    while True:
        rounds += 1
        sent = ranks.select(F.col("id").alias("src"), "x",
                            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
        flow = (sent.join(trans, ["src", "slice"])
                .select(F.col("dst").alias("id"), F.lit(None).cast("boolean").alias("dangling"),
                        F.lit(None).cast("int").alias("slices"),
                        F.lit(0.0).alias("x_old"), (F.col("x") * F.col("p")).alias("c")))
        own = ranks.select("id", "dangling", "slices", F.col("x").alias("x_old"), F.lit(0.0).alias("c"))
        summed = own.unionByName(flow).groupBy("id").agg(
            F.max("dangling").alias("dangling"), F.max("slices").alias("slices"), F.sum("x_old").alias("x_old"), F.sum("c").alias("c"))
        new = summed.select("id", "dangling", "slices", "x_old",
                            (F.lit(base) + F.lit(damping) * (F.col("c") + F.lit(dang / n))).alias("x"))
        obs = Observation(f"pagerank_{rounds}")
        new = new.observe(obs, F.sum(F.abs(F.col("x") - F.col("x_old"))).alias("e"),
                          F.sum(F.when(F.col("dangling"), F.col("x")).otherwise(F.lit(0.0))).alias("d"))
        path = f"{folder}/round_{rounds}"
        new.select("id", "dangling", "slices", "x").write.mode("overwrite").parquet(path)
        metrics = obs.get
        err, dang = metrics["e"], metrics["d"] or 0.0
        ranks = spark.read.parquet(path)
        if fixed_rounds is not None:
            if rounds >= fixed_rounds:
                break
            continue
        if err < n * tol:
            break
        if rounds >= max_rounds:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    trans.unpersist()
    return ranks.join(nodes.select("id", "node"), "id").select("node", F.col("x").alias("pagerank"))


def _paired_neighbours(out: DataFrame, within_roles: bool) -> DataFrame:
    """``low, mid, high, w, w_mid``: every two edges that start in ``low`` and may have their ends joined by a third.

    Ends of one role are paired only if edges ``within_roles`` exist.
    """
    mid = out.select("low", F.col("high").alias("mid"), F.col("role").alias("mid_role"), F.col("w").alias("w_mid"))
    may_close = F.lit(True) if within_roles else F.col("role") != F.col("mid_role")
    return out.join(mid, "low").where((F.col("mid") < F.col("high")) & may_close).drop("role", "mid_role")


def weighted_clustering(edges: DataFrame) -> DataFrame:
    """Geometric-mean weighted clustering coefficient of every node.

    c(v) = 2 x sum over triangles at v of cbrt(w1 w2 w3 / max_w^3) / (d (d - 1)).

    Edges point from the node with fewer neighbours to the other one, so no node has more than about
    sqrt(2 x edges) outgoing ones.  Each triangle is found once, from its least connected node: a buyer that
    trades with everyone ends edges but starts few, and never becomes one long task.  Where no edge joins two nodes
    of one role, two neighbours of one role close no triangle and are not paired.
    """
    role_a, role_b = (F.substring_index(end, "::", 1) for end in ("node_a", "node_b"))
    found = edges.agg(F.max("weight").alias("m"), F.max(role_a == role_b).alias("within_roles")).first()
    max_w = found["m"] or 1.0
    spark = edges.sparkSession
    path = scratch_path(spark, "node_numbers")
    # Numbered from the least connected node on: candidates of triangles carry three numbers and no names.
    directed_edges(edges).groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("d")).orderBy("d", "node") \
        .withColumn("id", F.monotonically_increasing_id()).write.parquet(path)
    deg = spark.read.parquet(path)
    a, b = (deg.select(F.col("node").alias(end), F.col("id").alias(side)) for end, side in (("node_a", "a"), ("node_b", "b")))
    out = edges.join(a, "node_a").join(b, "node_b").select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"), F.when(F.col("a") > F.col("b"), role_a).otherwise(role_b)
        .alias("role"), (F.col("weight") / F.lit(float(max_w))).alias("w"))
    closing = out.select(F.col("low").alias("mid"), "high", F.col("w").alias("w_closing"))
    tri = _paired_neighbours(out, found["within_roles"]).join(closing, ["mid", "high"]).select(
        F.array("low", "mid", "high").alias("nodes"), F.cbrt(F.col("w") * F.col("w_mid") * F.col("w_closing")).alias("t"))
    per_node = tri.select(F.explode("nodes").alias("id"), "t").groupBy("id").agg(F.sum("t").alias("t"))
    out = deg.join(per_node, "id", "left")
    c = F.when((F.col("d") < 2) | F.col("t").isNull() | (F.col("t") == 0), F.lit(0.0)) \
        .otherwise(F.lit(2.0) * F.col("t") / (F.col("d") * (F.col("d") - 1)))
    return out.select("node", c.cast("double").alias("clustering"))


def pair_density(history: DataFrame) -> DataFrame:
    """Rows, summed amount, distinct lenders and distinct products per buyer-supplier pair."""
    return (history.select(pair_key().alias("buyer_supplier_pair"), "invoice_amount", "lender_id", "product_id")
            .groupBy("buyer_supplier_pair").agg(
                F.count(F.lit(1)).alias("pair_txn_count"),
                F.sum("invoice_amount").alias("pair_total_amount"),
                F.count_distinct("lender_id").alias("pair_unique_lenders"),
                F.count_distinct("product_id").alias("pair_unique_products")))


def pair_statistics(history: DataFrame) -> DataFrame:
    """Pair profile and pair density in one aggregation (they share the key)."""
    return (history.select(pair_key().alias("buyer_supplier_pair"), "invoice_amount", "lender_id", "product_id")
            .groupBy("buyer_supplier_pair").agg(
                F.avg("invoice_amount").alias("pair_amount_mean"),
                F.count(F.lit(1)).alias("pair_txn_count"),
                F.sum("invoice_amount").alias("pair_total_amount"),
                F.count_distinct("lender_id").alias("pair_unique_lenders"),
                F.count_distinct("product_id").alias("pair_unique_products")))


def graph_scales(pairs: DataFrame, degree: DataFrame, pagerank: DataFrame) -> dict:
    """max(p95, 1) of pair count, amount and lenders; max degree and PageRank over all nodes."""
    p = exact_quantiles(pairs, "pair_txn_count", [0.95])[0]
    a = exact_quantiles(pairs, "pair_total_amount", [0.95])[0]
    lnd = exact_quantiles(pairs, "pair_unique_lenders", [0.95])[0]
    max_deg = degree.agg(F.max("degree_centrality")).first()[0]
    max_pr = pagerank.agg(F.max("pagerank")).first()[0]
    return {
        "pair_txn_count_scale": max(p if p is not None else 1.0, 1.0),
        "pair_total_amount_scale": max(a if a is not None else 1.0, 1.0),
        "pair_unique_lenders_scale": max(lnd if lnd is not None else 1.0, 1.0),
        "buyer_degree_scale": float(max_deg) if max_deg is not None else 1.0,
        "supplier_pagerank_scale": float(max_pr) if max_pr is not None else 1.0,
    }


def node_metrics(degree: DataFrame, pagerank: DataFrame, clustering: DataFrame) -> DataFrame:
    """One row per node: degree centrality, PageRank and clustering."""
    return (degree.select("node", "degree_centrality")
            .join(pagerank, "node", "full")
            .join(clustering, "node", "full"))


#: Node metrics that a request takes from its buyer, supplier and lender.
NODE_FEATURES = {
    "buyer": {"degree_centrality": "buyer_degree", "pagerank": "buyer_pagerank"},
    "supplier": {"degree_centrality": "supplier_degree", "pagerank": "supplier_pagerank",
                 "clustering": "supplier_clustering"},
    "lender": {"degree_centrality": "lender_degree"},
}
PAIR_FEATURES = ["pair_txn_count", "pair_total_amount", "pair_unique_lenders", "pair_unique_products"]


def node_lookup(nodes: DataFrame, role: str) -> DataFrame:
    """Metrics of the nodes of one role, keyed by ``<role>_id``."""
    return nodes.where(F.col("node").startswith(f"{role}::")).select(
        F.expr(f"substring(node, {len(role) + 3})").alias(f"{role}_id"),
        *[F.col(metric).alias(name) for metric, name in NODE_FEATURES[role].items()])


def graph_feature_columns() -> dict:
    """Graph features of rows that carry their node and pair metrics; a missing one is 0."""
    names = [name for metrics in NODE_FEATURES.values() for name in metrics.values()]
    return {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names + PAIR_FEATURES}


def with_graph_features(req: DataFrame, nodes: DataFrame, pairs: DataFrame, scales: dict) -> DataFrame:
    """Attach node metrics of the request's buyer, supplier and lender, its pair's density
    statistics and the graph rule score; anything absent from history gives 0."""
    req = req if "buyer_supplier_pair" in req.columns else req.withColumn("buyer_supplier_pair", pair_key())
    for role in NODE_FEATURES:
        req = req.join(node_lookup(nodes, role), f"{role}_id", "left")
    req = req.join(pairs.select("buyer_supplier_pair", *PAIR_FEATURES), "buyer_supplier_pair", "left")
    return req.withColumns(graph_feature_columns()).withColumn("graph_rule_score", graph_rule_score_column(scales))


def graph_rule_score_column(scales: dict) -> F.Column:
    """clip(0.28 count + 0.24 amount + 0.22 lenders + 0.16 buyer degree + 0.10 supplier PageRank)."""
    raw = (F.lit(0.28) * F.col("pair_txn_count") / F.lit(scales["pair_txn_count_scale"])
           + F.lit(0.24) * F.col("pair_total_amount") / F.lit(scales["pair_total_amount_scale"])
           + F.lit(0.22) * F.col("pair_unique_lenders") / F.lit(scales["pair_unique_lenders_scale"])
           + F.lit(0.16) * F.try_divide(F.col("buyer_degree"), F.lit(scales["buyer_degree_scale"]))
           + F.lit(0.10) * F.try_divide(F.col("supplier_pagerank"), F.lit(scales["supplier_pagerank_scale"])))
    return F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0))
