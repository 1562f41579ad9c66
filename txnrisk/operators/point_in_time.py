"""What was known about a buyer, pair or invoice before each history row.

Running totals go by moment, not by row: rows of one key and moment are aggregated first,
then summed over earlier days and over earlier moments of the day.  No window holds more
than one day of a key, or one row per day of it, so a buyer with a large part of the
history stays spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.scalar import safe_ratio

MOMENT = "invoice_date"


def earlier_totals(history: DataFrame, keys: list[str], prefix: str, lenders: bool = False) -> DataFrame:
    """Per key and moment: rows and summed amount of strictly earlier rows, and their distinct lenders."""
    counted = history.groupBy(*keys, MOMENT).agg(F.count(F.lit(1)).alias("rows"),
                                                 F.sum("invoice_amount").alias("amount"))
    totals = ["rows", "amount"]
    if lenders:
        # A lender counts from the moment after its first row.
        first = history.groupBy(*keys, "lender_id").agg(F.min(MOMENT).alias(MOMENT))
        counted = counted.join(first.groupBy(*keys, MOMENT).agg(F.count(F.lit(1)).alias("lenders")),
                               [*keys, MOMENT], "left").fillna(0, subset=["lenders"])
        totals.append("lenders")
    moments = counted.withColumn("day", F.to_date(MOMENT))
    before = (Window.unboundedPreceding, -1)
    in_day = Window.partitionBy(*keys, "day").orderBy(MOMENT).rowsBetween(*before)
    by_day = Window.partitionBy(*keys).orderBy("day").rowsBetween(*before)
    days = moments.groupBy(*keys, "day").agg(*[F.sum(t).alias(t) for t in totals]) \
        .select(*keys, "day", *[F.coalesce(F.sum(t).over(by_day), F.lit(0)).alias(f"days_{t}") for t in totals])
    return moments.withColumns({f"day_{t}": F.coalesce(F.sum(t).over(in_day), F.lit(0)) for t in totals}) \
        .join(days, [*keys, "day"]) \
        .select(*keys, MOMENT, *[(F.col(f"days_{t}") + F.col(f"day_{t}")).alias(f"prior_{prefix}_{t}") for t in totals])


def point_in_time_features(history: DataFrame) -> DataFrame:
    """Training features of every history row from strictly earlier rows only; repeated rows are kept."""
    out = history
    for keys, prefix, lenders in [(["buyer_id"], "buyer", False), (["supplier_id"], "supplier", False),
                                  (["buyer_id", "supplier_id"], "pair", True), (["invoice_id"], "invoice", True),
                                  ([], "all", False)]:
        out = out.join(earlier_totals(history, keys, prefix, lenders), [*keys, MOMENT])
    first_here = history.groupBy("invoice_id", "lender_id").agg(F.min(MOMENT).alias("first_here"))
    out = out.join(first_here, ["invoice_id", "lender_id"])
    mean = F.when(F.col("prior_buyer_rows") > 0, F.try_divide("prior_buyer_amount", "prior_buyer_rows")) \
        .otherwise(F.try_divide("prior_all_amount", "prior_all_rows"))
    return out.select(
        "transaction_id", "invoice_id", "lender_id", MOMENT, "is_fraud", "prior_buyer_rows", "prior_supplier_rows",
        "prior_pair_rows", "prior_pair_lenders", "prior_invoice_rows", "prior_invoice_lenders",
        ((F.col("prior_invoice_rows") > 0) & (F.col("first_here") >= F.col(MOMENT))).alias("new_lender_for_invoice"),
        safe_ratio("invoice_amount", mean, 1.0).alias("buyer_amount_ratio"))
