"""Labelled fraud patterns injected into legit transactions, and the hybrid training set.

Each pattern copies seeded draws of legit rows and changes a few fields with
seeded uniforms keyed by the draw number, so every draw is reproducible and
independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk import schema as S
from txnrisk.functions.scalar import add_days, clip, round_half_even, seeded_uniform
from txnrisk.operators.normalize import normalize_transactions
from txnrisk.operators.ranking import global_row_number
from txnrisk.operators.sampling import (sample_with_replacement, sample_without_replacement, shuffle_limit)
from txnrisk.session import scratch_path
from txnrisk.sources.tables import ROW_KEY

# Pattern sizes as shares of the injected fraud rows, and their seed offsets.
PATTERN_SHARES = {"duplicate_financing": 0.45, "buyer_supplier_collusion": 0.30}
PATTERN_SEEDS = {"duplicate_financing": 11, "buyer_supplier_collusion": 19, "rapid_network_expansion": 29}
# Short terms of collusive and rapid-expansion copies.
COLLUSION_TERMS = [7, 10, 14, 15]
EXPANSION_TERMS = [5, 7, 9, 12]
EXPANSION_SUPPLIERS = 44


def draw_rows(base: DataFrame, count: int, seed: int, key: str = ROW_KEY) -> DataFrame:
    """``count`` numbered draws (``draw`` = 0..count-1): without replacement, or with
    replacement when the base has fewer rows."""
    have = base.count()
    if have == 0:
        raise ValueError("cannot inject patterns into an empty base")
    if have >= count:
        drawn = sample_without_replacement(base.withColumn("_u2", seeded_uniform(seed, "order", key)),
                                           count, seed, key, "inject")
        return global_row_number(drawn, ["_u2", key], "_d").withColumn("draw", F.col("_d") - 1).drop("_d", "_u2")
    return sample_with_replacement(base, count, seed, key, "inject").withColumnRenamed("_draw", "draw")


def _u(seed: int, tag: str) -> Column:
    return seeded_uniform(seed, tag, F.col("draw"))


def _uniform(seed: int, tag: str, lo: float, hi: float) -> Column:
    return F.lit(lo) + F.lit(hi - lo) * _u(seed, tag)


def _int_between(seed: int, tag: str, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.floor(_u(seed, tag) * F.lit(hi - lo + 1))).cast("int")


def _choice(seed: int, tag: str, values: list) -> Column:
    idx = F.floor(_u(seed, tag) * F.lit(len(values))).cast("int") + F.lit(1)
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def _draw_id(prefix: str, width: int = 6) -> Column:
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col("draw")))


def inject_duplicate_financing(drawn: DataFrame, seed: int) -> DataFrame:
    """The same invoice re-financed at an alternate lender (``<lender>_ALT``)."""
    inv = add_days(F.col("invoice_date"), _int_between(seed, "dup_days", 0, 2))
    return drawn.withColumns({
        "transaction_id": _draw_id("hyb_dup_"),
        "lender_id": F.concat(F.col("lender_id"), F.lit("_ALT")),
        "loan_amount": round_half_even(F.col("loan_amount") * _uniform(seed, "dup_loan", 0.96, 1.04), 2),
        "invoice_date": inv,
        "due_date": add_days(inv, F.col("payment_term_days")),
        "buyer_risk_rating": clip(F.col("buyer_risk_rating") + _uniform(seed, "dup_br", 0.08, 0.22), 0.0, 1.0),
        "supplier_risk_rating": clip(F.col("supplier_risk_rating") + _uniform(seed, "dup_sr", 0.07, 0.2), 0.0, 1.0),
        "historic_late_payments": F.col("historic_late_payments") + _int_between(seed, "dup_late", 2, 5),
        "prior_financing_count": F.col("prior_financing_count") + _int_between(seed, "dup_prior", 1, 3),
        "channel": F.lit("manual"), "is_fraud": F.lit(1), "fraud_type": F.lit("duplicate_financing"),
    })


def inject_collusion(drawn: DataFrame, seed: int) -> DataFrame:
    """Inflated amounts, high loan shares, short terms and short distances between one pair."""
    amount = round_half_even(F.col("invoice_amount") * _uniform(seed, "col_amt", 1.22, 1.7), 2)
    term = _choice(seed, "col_term", COLLUSION_TERMS)
    out = drawn.withColumns({
        "transaction_id": _draw_id("hyb_col_"),
        "invoice_id": F.concat(F.lit("collusive_"), F.col("buyer_id"), F.lit("_"), F.col("supplier_id"),
                               F.lit("_"), F.format_string("%05d", F.col("draw"))),
        "invoice_amount": amount,
        "shipment_distance_km": round_half_even(
            F.col("shipment_distance_km") * _uniform(seed, "col_dist", 0.15, 0.55), 2),
        "payment_term_days": term,
        "buyer_risk_rating": clip(F.col("buyer_risk_rating") + _uniform(seed, "col_br", 0.18, 0.32), 0.0, 1.0),
        "supplier_risk_rating": clip(F.col("supplier_risk_rating") + _uniform(seed, "col_sr", 0.18, 0.34), 0.0, 1.0),
        "historic_late_payments": F.col("historic_late_payments") + _int_between(seed, "col_late", 4, 9),
        "prior_financing_count": F.col("prior_financing_count") + _int_between(seed, "col_prior", 5, 13),
        "channel": F.lit("manual"), "is_fraud": F.lit(1), "fraud_type": F.lit("buyer_supplier_collusion"),
    })
    return out.withColumns({
        "loan_amount": round_half_even(F.col("invoice_amount") * _uniform(seed, "col_loan", 0.9, 0.99), 2),
        "due_date": add_days(F.col("invoice_date"), F.col("payment_term_days")),
    })


def inject_rapid_expansion(drawn: DataFrame, seed: int) -> DataFrame:
    """Copies moved onto a small set of new suppliers with short terms."""
    inv = add_days(F.col("invoice_date"), _int_between(seed, "exp_days", 0, 13))
    term = _choice(seed, "exp_term", EXPANSION_TERMS)
    return drawn.withColumns({
        "transaction_id": _draw_id("hyb_exp_"),
        "invoice_id": _draw_id("rapid_growth_"),
        "supplier_id": F.concat(F.lit("RAPID_SUP_"), F.format_string(
            "%03d", _int_between(seed, "exp_sup", 1, EXPANSION_SUPPLIERS))),
        "payment_term_days": term,
        "invoice_date": inv,
        "due_date": add_days(inv, term),
        "loan_amount": round_half_even(F.col("invoice_amount") * _uniform(seed, "exp_loan", 0.92, 1.0), 2),
        "buyer_risk_rating": clip(F.col("buyer_risk_rating") + _uniform(seed, "exp_br", 0.1, 0.24), 0.0, 1.0),
        "supplier_risk_rating": clip(F.col("supplier_risk_rating") + _uniform(seed, "exp_sr", 0.2, 0.38), 0.0, 1.0),
        "historic_late_payments": F.col("historic_late_payments") + _int_between(seed, "exp_late", 2, 6),
        "channel": F.when(_u(seed, "exp_channel") < 0.75, F.lit("manual")).otherwise(F.lit("portal")),
        "is_fraud": F.lit(1), "fraud_type": F.lit("rapid_network_expansion"),
    })


def hybrid_sizes(rows: int, fraud_ratio: float, base_rows: int) -> dict:
    """legit = min(max(round(rows (1 - ratio)), 1), base); F = max(rows - legit, 1); 45/30/rest split."""
    legit = min(max(int(round(rows * (1.0 - fraud_ratio))), 1), base_rows)
    fraud = max(rows - legit, 1)
    dup = max(int(PATTERN_SHARES["duplicate_financing"] * fraud), 1)
    col = max(int(PATTERN_SHARES["buyer_supplier_collusion"] * fraud), 1)
    exp = max(fraud - dup - col, 1)
    return {"legit": legit, "duplicate_financing": dup, "buyer_supplier_collusion": col,
            "rapid_network_expansion": exp, "short_base": base_rows < int(round(rows * (1.0 - fraud_ratio)))}


def build_hybrid(base: DataFrame, rows: int, fraud_ratio: float = 0.14, seed: int = 42) -> DataFrame:
    """Relabel ``base`` as legit, sample it, add the three patterns, shuffle, keep ``rows``, normalize.

    ``base`` is a canonical table with a ``row_key``.
    """
    base = base.withColumns({"is_fraud": F.lit(0), "fraud_type": F.lit("legit")})
    n_base = base.count()
    sizes = hybrid_sizes(rows, fraud_ratio, n_base)
    if sizes["short_base"]:
        legit = sample_with_replacement(base, n_base, seed, ROW_KEY, "hybrid_legit").drop("_draw")
    else:
        legit = sample_without_replacement(base, sizes["legit"], seed, ROW_KEY, "hybrid_legit")
    spark = base.sparkSession
    legit_path = scratch_path(spark, "hybrid_legit")
    # Copies share the base row key; number the sampled rows so every row has its own key.
    legit = global_row_number(legit.withColumn("_lk", F.col(ROW_KEY)), [ROW_KEY, "_lk"], "_n") \
        if sizes["short_base"] else legit
    if sizes["short_base"]:
        legit = legit.withColumn(ROW_KEY, F.concat(F.col(ROW_KEY), F.lit("/"), F.col("_n").cast("string"))) \
            .drop("_n", "_lk")
    legit.write.mode("overwrite").parquet(legit_path)
    legit = spark.read.parquet(legit_path)
    n_legit = legit.count()
    makers = {"duplicate_financing": inject_duplicate_financing, "buyer_supplier_collusion": inject_collusion,
              "rapid_network_expansion": inject_rapid_expansion}
    parts = [legit]
    for name, make in makers.items():
        s = seed + PATTERN_SEEDS[name]
        drawn = draw_rows(legit, min(sizes[name], n_legit), s)
        injected = make(drawn, s)
        parts.append(injected.withColumn(ROW_KEY, F.concat(F.lit(name + "/"), F.col("draw").cast("string")))
                     .drop("draw"))
    cols = S.CANONICAL_COLUMNS + [ROW_KEY]
    union = parts[0].select(*cols)
    for p in parts[1:]:
        union = union.unionByName(p.select(*cols))
    shuffled = shuffle_limit(union, rows, seed)
    return normalize_transactions(shuffled, keep_extra=True)
