"""Score fusion, risk bands and rule-based explanations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.scalar import clip, round_half_even

# Weights of the four component scores in the final fraud score.
FUSION_WEIGHTS = {"classifier": 0.58, "anomaly": 0.17, "duplicate": 0.15, "graph": 0.10}
# Lower bounds of the risk bands, highest first; a score on a bound takes the higher band.
RISK_BANDS = [("critical", 0.85), ("high", 0.65), ("medium", 0.40)]
# The four rule signals of the fallback explanation, in tie order.
RULE_SIGNALS = ["loan_to_invoice_ratio", "pair_transaction_count", "duplicate_invoice_hint", "graph_rule_score"]
# The loan share treated as usual by the loan-share signal.
USUAL_LOAN_SHARE = 0.82
GRAPH_NOTE = "graph: dense or lender-diverse relationship"
ANOMALY_NOTE = "behaviour: statistically rare"
MAX_REASONS = 6


def fused_score(classifier: Column, anomaly: Column, duplicate: Column, graph: Column,
                weights: dict[str, float | Column] | None = None) -> Column:
    """clip(0.58 classifier + 0.17 anomaly + 0.15 duplicate + 0.10 graph, 0, 1), unrounded, or with other weights."""
    w = weights or FUSION_WEIGHTS
    raw = (F.lit(w["classifier"]) * classifier + F.lit(w["anomaly"]) * anomaly
           + F.lit(w["duplicate"]) * duplicate + F.lit(w["graph"]) * graph)
    return clip(raw, 0.0, 1.0)


def risk_band(score: Column) -> Column:
    """'critical' >= 0.85, 'high' >= 0.65, 'medium' >= 0.40, else 'low' (on the unrounded score)."""
    out = None
    for name, bound in RISK_BANDS:
        out = F.when(score >= F.lit(bound), F.lit(name)) if out is None else \
            out.when(score >= F.lit(bound), F.lit(name))
    return out.otherwise(F.lit("low"))


def final_score(fused: Column) -> Column:
    return round_half_even(fused, 4)


def rule_signals(loan_ratio: Column, pair_count: Column, dup_hint: Column, graph_score: Column) -> Column:
    """The four signal names ordered by absolute value descending; equal values keep tie order."""
    values = [F.abs(loan_ratio - F.lit(USUAL_LOAN_SHARE)), pair_count, dup_hint, graph_score]
    items = [F.struct((-F.abs(v.cast("double"))).alias("k"), F.lit(i).alias("i"), F.lit(n).alias("n"))
             for i, (v, n) in enumerate(zip(values, RULE_SIGNALS))]
    return F.transform(F.array_sort(F.array(*items)), lambda x: x["n"])


def assemble_reasons(model_reasons: Column, duplicate_reasons: Column, graph_score: Column,
                     anomaly_score: Column, limit: int = MAX_REASONS) -> Column:
    """Model reasons, the duplicate reasons, then graph and anomaly notes; first ``limit`` kept."""
    model = F.transform(model_reasons, lambda n: F.concat(F.lit("model: "), n))
    dup = F.array(F.concat(F.lit("duplicate: "), F.array_join(duplicate_reasons, "; ")))
    notes = F.array_compact(F.array(
        F.when(graph_score > 0.6, F.lit(GRAPH_NOTE)),
        F.when(anomaly_score > 0.6, F.lit(ANOMALY_NOTE))))
    return F.slice(F.concat(model, dup, notes), 1, limit)
