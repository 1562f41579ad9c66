"""Connected components of a link table, by repeated minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.tables import saved


def component_labels(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (columns ``a``, ``b``): the smallest node reachable.

    Each round gives every node the smallest label among its own and its neighbours', then replaces
    that label by the label's own label, so the rounds grow with the logarithm of a chain's length.
    """
    links = saved(spark, links, "component-links")
    both = links.union(links.select("b", "a")).toDF("node", "other")
    labels = saved(spark, both.groupBy("node").agg(F.min("other").alias("other"))
                   .select("node", F.least("node", "other").alias("component")), "component-labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "component"), "other") \
            .groupBy("node").agg(F.min("component").alias("least"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "least").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("component").alias("beyond"))
        after = saved(spark, lower.join(jump, "least", "left")
                      .select("node", F.coalesce(F.least("least", "beyond"), "least").alias("component"),
                              F.col("component").alias("was")), "component-labels")
        labels = after.select("node", "component")
        if after.where("component <> was").isEmpty():
            return labels
