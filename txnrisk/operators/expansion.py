"""How fast buyers and suppliers gain new partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ranking import running_totals

#: Openings within this time before a relation's own count as recent.
RECENT = "INTERVAL 14 DAYS"


def opened_relations(history: DataFrame) -> DataFrame:
    """Each pair of buyer and supplier with the date of its first invoice; rows that lack one of the three are left out."""
    return history.dropna(subset=["buyer_id", "supplier_id", "invoice_date"]).groupBy("buyer_id", "supplier_id") \
        .agg(F.min("invoice_date").alias("opened_at"))


def partner_counts(relations: DataFrame, party: str, new: str, prior: str) -> DataFrame:
    """Per party and opening date: partners gained within ``RECENT`` up to that date, and those gained before.

    Both come from one running count over all parties, read at the date and at the start of its recent time, so a
    party may have more partners than a task can hold.
    """
    recent = F.expr(RECENT)
    readings = relations.select(party, F.explode(F.array(
        F.struct(F.col("opened_at").alias("at"), F.lit(1).alias("n")),
        F.struct((F.col("opened_at") - recent).alias("at"), F.lit(0).alias("n")))).alias("e")).select(party, "e.*")
    moments = readings.groupBy(party, "at").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 0).alias("starts"))
    counted = running_totals(moments, [party, "at"], {"upto": "n"})
    others = counted.groupBy(party).agg(F.min(F.col("upto") - F.col("n")).alias("others"))
    dates = F.array_compact(F.array(
        F.when(F.col("n") > 0, F.struct(F.col("at").alias("opened_at"), F.lit(True).alias("now"))),
        F.when(F.col("starts") > 0, F.struct((F.col("at") + recent).alias("opened_at"), F.lit(False).alias("now")))))
    known = counted.select(party, "upto", F.explode(dates).alias("d")).groupBy(party, "d.opened_at").agg(
        F.max(F.when(F.col("d.now"), F.col("upto"))).alias("now"),
        F.max(F.when(~F.col("d.now"), F.col("upto"))).alias("before"))
    return known.join(others, party).select(party, "opened_at", (F.col("now") - F.col("before")).alias(new),
                                            (F.col("before") - F.col("others")).alias(prior))


def network_expansion(history: DataFrame) -> DataFrame:
    """Per relation, the partners that its supplier and its buyer gained within two weeks, and those they had before."""
    relations = opened_relations(history)
    suppliers = partner_counts(relations, "supplier_id", "supplier_new_buyers", "supplier_prior_buyers")
    buyers = partner_counts(relations, "buyer_id", "buyer_new_suppliers", "buyer_prior_suppliers")
    return relations.join(suppliers, ["supplier_id", "opened_at"]).join(buyers, ["buyer_id", "opened_at"]).select(
        "buyer_id", "supplier_id", "opened_at", "supplier_new_buyers", "supplier_prior_buyers", "buyer_new_suppliers",
        "buyer_prior_suppliers")
