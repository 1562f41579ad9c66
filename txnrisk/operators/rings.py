"""Rings of buyers and suppliers that known collusion links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import scratch_path


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b), the smallest node connected with it over any number of steps.

    Each round takes the smallest label among a node's neighbours, then that label's own label, which
    shortens long chains.  Rounds are written as tables, so lineage stays short.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "rings")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")) \
        .select("node", F.least("node", "label").alias("label"))
    labels.write.parquet(f"{folder}/round_0")
    rounds, changed = 0, True
    while changed:
        labels = spark.read.parquet(f"{folder}/round_{rounds}")
        heard = both.join(labels, both["a"] == labels["node"]).groupBy(F.col("b").alias("node")) \
            .agg(F.min("label").alias("heard"))
        lower = labels.join(heard, "node").select("node", F.col("label").alias("old"),
                                                  F.least("label", "heard").alias("via"))
        above = labels.select(F.col("node").alias("via"), F.col("label").alias("top"))
        rounds += 1
        lower.join(above, "via").select("node", F.least("via", "top").alias("label"), "old") \
            .write.parquet(f"{folder}/round_{rounds}")
        changed = not spark.read.parquet(f"{folder}/round_{rounds}").where("label <> old").isEmpty()
    return spark.read.parquet(f"{folder}/round_{rounds}").select("node", "label")


def collusion_rings(history: DataFrame) -> DataFrame:
    """One row per party of a collusion row, with the size, rows, lenders and loans of its ring.

    ``history`` must not hold rows without a buyer or supplier: their placeholder would link strangers.
    """
    rows = history.where("fraud_type = 'buyer_supplier_collusion'").select(
        F.concat(F.lit("buyer::"), "buyer_id").alias("a"), F.concat(F.lit("supplier::"), "supplier_id").alias("b"),
        "lender_id", "loan_amount")
    parties = smallest_reachable(rows).select(F.col("node").alias("party"), F.col("label").alias("ring_id"))
    members = parties.groupBy("ring_id").agg(
        F.count_if(F.col("party").startswith("buyer::")).alias("ring_buyers"),
        F.count_if(F.col("party").startswith("supplier::")).alias("ring_suppliers"))
    loans = rows.join(parties, rows["a"] == parties["party"]).groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_rows"), F.count_distinct("lender_id").alias("ring_lenders"),
        F.sum("loan_amount").alias("ring_loans"))
    return parties.join(members, "ring_id").join(loans, "ring_id").select(
        "party", "ring_id", "ring_buyers", "ring_suppliers", "ring_rows", "ring_lenders", "ring_loans")
