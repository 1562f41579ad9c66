"""How far one table has moved from another, feature by feature (population stability index).

All features are compared at once: every table is counted per feature and distinct value, and only these counts
are ranked, cut into bins and compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.features import CLAMPED_MEASURES, clamped_columns
from txnrisk.operators.ranking import running_totals

TEXT_FEATURES = ["lender_id", "channel", "currency"]
#: Bins that a measure of the history is cut into, and the least share of rows that a bin counts with.
BINS, LEAST_SHARE = 10, 0.0001


def _value_counts(rows: DataFrame, *by: str) -> DataFrame:
    """``feature, number, text, n``: rows per distinct value of each feature; a missing value has neither."""
    measured = rows.select(*by, *TEXT_FEATURES, *clamped_columns("m_"))
    none = F.lit(None)
    values = [F.struct(F.lit(c).alias("feature"), F.col(f"m_{c}").alias("number"), none.cast("string").alias("text"))
              for c in CLAMPED_MEASURES]
    values += [F.struct(F.lit(c).alias("feature"), none.cast("double").alias("number"), F.col(c).alias("text"))
               for c in TEXT_FEATURES]
    return measured.select(*by, F.explode(F.array(*values)).alias("v")).groupBy(*by, "v.feature", "v.number", "v.text") \
        .agg(F.count("*").alias("n"))


def cut_points(counts: DataFrame) -> DataFrame:
    """``feature, cuts``: the smallest values up to which at least one, two... tenths of the known values lie."""
    ranked = running_totals(counts.where("number is not null").select("feature", "number", "n"), ["feature", "number"],
                            {"upto": "n"})
    sizes = ranked.groupBy("feature").agg(F.sum("n").alias("known"), F.min(F.col("upto") - F.col("n")).alias("first"))
    upto = F.col("upto") - F.col("first")
    tenths = F.sequence(F.lit(1), F.lit(BINS - 1))
    cut = F.exists(tenths, lambda k: (upto * BINS >= k * F.col("known")) & ((upto - F.col("n")) * BINS < k * F.col("known")))
    return ranked.join(F.broadcast(sizes), "feature").where(cut).groupBy("feature").agg(
        F.collect_set("number").alias("cuts"))


def _bins(counts: DataFrame, cuts: DataFrame, *by: str) -> DataFrame:
    """Rows per bin: a text itself, or the number of cut points below a number."""
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda c: c < F.col("number")))
    bin_ = F.when(F.col("number").isNotNull(), below.cast("string")).otherwise(F.col("text"))
    return counts.join(F.broadcast(cuts), "feature", "left").withColumn("bin", bin_) \
        .groupBy(*by, "feature", F.col("bin").isNull().alias("missing"), F.coalesce("bin", F.lit("")).alias("bin")) \
        .agg(F.sum("n").alias("n"))


def monthly_drift(history: DataFrame, intake: DataFrame) -> DataFrame:
    """``month, feature, requests, missing_share, psi`` of the months of ``intake.received_at`` against the history.

    Missing values are a bin of their own.  A month or history that lacks a bin counts with ``LEAST_SHARE`` there.
    """
    known = _value_counts(history).persist()
    cuts = cut_points(known).persist()
    old = _bins(known, cuts).withColumnRenamed("n", "old")
    dated = intake.withColumn("month", F.date_format("received_at", "yyyy-MM"))
    new = _bins(_value_counts(dated, "month"), cuts, "month").persist()
    months = new.where(F.col("feature") == TEXT_FEATURES[0]).groupBy("month").agg(F.sum("n").alias("requests"))
    rows = old.where(F.col("feature") == TEXT_FEATURES[0]).agg(F.sum("old").alias("rows"))
    # Months are few, and so are bins; both sides of this product are counts.
    expected = old.join(F.broadcast(months.select("month")), how="cross")
    share = F.greatest(F.coalesce("n", F.lit(0)) / F.col("requests"), F.lit(LEAST_SHARE))
    before = F.greatest(F.coalesce(F.coalesce("old", F.lit(0)) / F.col("rows"), F.lit(0.0)), F.lit(LEAST_SHARE))
    missing = F.sum(F.when(F.col("missing"), F.coalesce("n", F.lit(0))).otherwise(0))
    return expected.join(new, ["month", "feature", "missing", "bin"], "full").join(F.broadcast(months), "month") \
        .join(F.broadcast(rows), how="cross").groupBy("month", "feature", "requests").agg(
            (missing / F.col("requests")).alias("missing_share"),
            F.sum((share - before) * F.log(share / before)).alias("psi"))
