"""Encoding of categorical values and class weights for the tree classifiers.

A categorical value enters the classifiers as two numbers: how many history rows
have it, and their fraud rate, smoothed towards the overall rate.  Every value of
any history counts, and the feature vector keeps its width.  Training rows are
encoded from the other folds, so no row sees its own label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk import schema as S
from txnrisk.functions.scalar import pair_key
from txnrisk.operators.features import RELATION, with_relation_lookups


def categorical_tokens(df: DataFrame) -> F.Column:
    """An array of struct(feature, value) for the seven categorical features."""
    values = {c: F.col(c) for c in S.CATEGORICAL_FEATURES if c != "buyer_supplier_pair"}
    values["buyer_supplier_pair"] = (F.col("buyer_supplier_pair") if "buyer_supplier_pair" in df.columns
                                     else pair_key())
    return F.array(*[F.struct(F.lit(c).alias("feature"), values[c].alias("value"))
                     for c in S.CATEGORICAL_FEATURES])


def feature_vocabulary(history: DataFrame) -> DataFrame:
    """One row per distinct (feature, value) of the seven categoricals, with its row count."""
    return (history.select(F.explode(categorical_tokens(history)).alias("t"))
            .groupBy(F.col("t.feature").alias("feature"), F.col("t.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


def class_weights(history: DataFrame) -> DataFrame:
    """n, positives = max(frauds, 1), negatives = max(n - positives, 1), fraud weight >= 1."""
    base = history.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.coalesce(F.col("is_fraud"), F.lit(0))).alias("frauds"))
    pos = F.greatest(F.coalesce(F.col("frauds"), F.lit(0)), F.lit(1)).cast("long")
    neg = F.greatest(F.col("n") - pos, F.lit(1)).cast("long")
    return base.select("n", pos.alias("positives"), neg.alias("negatives"),
                       F.greatest(neg / pos, F.lit(1.0)).alias("fraud_weight"))


FOLDS, SMOOTHING_ROWS = 5, 20.0
ENCODED = [f"{c}_{what}" for c in S.CATEGORICAL_FEATURES for what in ("rows", "fraud_rate")]


def training_fold() -> F.Column:
    """Rows of one invoice share a fold, so copies of a row never vouch for each other."""
    return F.pmod(F.xxhash64("invoice_id"), F.lit(FOLDS)).cast("int")


def value_rates(history: DataFrame) -> DataFrame:
    """``feature, value, fold, rows, fraud_rate, overall`` of every categorical value.

    ``fold`` is the fold left out; -1 leaves none out and serves rows outside the training set.
    Counts without a fold are scaled up to the size of the whole history.
    """
    labelled = history.select(F.explode(categorical_tokens(history)).alias("t"), training_fold().alias("own"),
                              F.coalesce(F.col("is_fraud"), F.lit(0)).alias("fraud"))
    overall = history.agg(F.coalesce(F.avg(F.coalesce(F.col("is_fraud"), F.lit(0))), F.lit(0.0)).alias("overall"))
    folds = range(FOLDS)
    by_value = labelled.groupBy("t.feature", "t.value").agg(
        F.array(*[F.count_if(F.col("own") == i) for i in folds]).alias("n"),
        F.array(*[F.sum(F.when(F.col("own") == i, F.col("fraud")).otherwise(0)) for i in folds]).alias("f"))
    left_out = F.array(*[F.struct(F.lit(fold).alias("fold"), *[
        sum((F.col(c)[i] for i in folds if i != fold), F.lit(0)).alias(c) for c in ("n", "f")]) for fold in range(-1, FOLDS)])
    return by_value.select("feature", "value", F.explode(left_out).alias("t")).select("feature", "value", "t.*") \
        .crossJoin(F.broadcast(overall)).select(
        "feature", "value", "fold",
        (F.col("n") * F.when(F.col("fold") < 0, 1.0).otherwise(FOLDS / (FOLDS - 1))).alias("rows"),
        ((F.col("f") + SMOOTHING_ROWS * F.col("overall")) / (F.col("n") + SMOOTHING_ROWS)).alias("fraud_rate"),
        "overall")


def with_value_rates(features: DataFrame, rates: DataFrame, overall: float, training: bool = False) -> DataFrame:
    """Add the ``ENCODED`` numbers; unseen and null values get no rows and the ``overall`` rate."""
    known = {c: rates.where(F.col("feature") == c).select(
        F.col("value").alias(c), F.col("fold").alias("_fold"), F.col("rows").alias(f"{c}_rows"),
        F.col("fraud_rate").alias(f"{c}_fraud_rate")) for c in S.CATEGORICAL_FEATURES}
    if training:
        out = features.withColumn("_fold", training_fold())
        for c, table in known.items():
            out = out.join(table, [c, "_fold"], "left")
        out = out.drop("_fold")
    else:
        known = {c: table.where("_fold = -1").drop("_fold") for c, table in known.items()}
        out = with_relation_lookups(features, {c: known.pop(c) for c in RELATION})
        for c, table in known.items():
            out = out.join(table, c, "left")
    return out.fillna({n: overall if n.endswith("fraud_rate") else 0.0 for n in ENCODED})
