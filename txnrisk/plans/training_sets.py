"""Training-set builders: exact samples, label quotas, oversampling, shuffles, splits,
injected fraud patterns, the hybrid set and the weighted multi-source blend."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema as S
from txnrisk.operators import augment as AG
from txnrisk.operators import sampling as SA
from txnrisk.operators.normalize import normalize_transactions
from txnrisk.plans.inputs import load_history, read_table, table_path
from txnrisk.plans.model import _write
from txnrisk.plans.sources import prepare_dataset
from txnrisk.session import scratch_path
from txnrisk.sources.tables import ROW_KEY, read_parquet

DEFAULT_SEED = 42


def _keyed(rows: DataFrame) -> DataFrame:
    """Write rows with their keys once: sampling reads a table several times, and keys cost a shuffle."""
    return _write(rows, scratch_path(rows.sparkSession, "keyed_rows"))


def _keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed(load_history(spark, data_dir, with_row_key=True))


def sample_exact(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, replace: bool = False) -> DataFrame:
    """ceil(rows / 10) seeded rows of the canonical history."""
    hist = _keyed_history(spark, data_dir)
    n = math.ceil(hist.count() / 10)
    out = SA.sample_exact(hist, n, seed, replace)
    return out.select("transaction_id", "invoice_id", "lender_id", "loan_amount", "is_fraud")


def sample_by_label(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Quota floor(rows / 4) of wallet transfers at fraud ratio 0.18, drawn per label."""
    w = _keyed(read_table(spark, data_dir, "wallet_transfers", with_row_key=True))
    quota = w.count() // 4
    out = SA.sample_by_label(w, "isFraud", quota, 0.18, seed)
    return out.select("step", "type", "amount", "nameOrig", "nameDest", "isFraud")


def oversample_to_quota(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Card fraud rows topped up with replacement to max(4 x fraud rows, 10)."""
    fraud = read_table(spark, data_dir, "card_payments", with_row_key=True).where(F.col("Class") == 1)
    quota = max(4 * fraud.count(), 10)
    return SA.oversample_to_quota(fraud, quota, seed).select("Time", "Amount", "Class")


def shuffle_limit(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A seeded permutation of the history, first floor(rows / 2) rows with positions."""
    hist = _keyed_history(spark, data_dir)
    out = SA.shuffle_limit(hist, hist.count() // 2, seed)
    return out.select("position", "transaction_id", "invoice_id", "is_fraud")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 split of the history keeping each label's share."""
    out = SA.stratified_split(_keyed_history(spark, data_dir), "is_fraud", seed)
    return out.select("transaction_id", "invoice_id", "is_fraud", "split")


def _legit_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return _keyed_history(spark, data_dir).where(F.col("is_fraud") == 0)


def _inject(spark: SparkSession, data_dir: str, divisor: int, maker, seed: int) -> DataFrame:
    base = _legit_base(spark, data_dir)
    count = max(base.count() // divisor, 1)
    return maker(AG.draw_rows(base, count, seed), seed)


def inject_duplicate_financing(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    out = _inject(spark, data_dir, 20, AG.inject_duplicate_financing, seed)
    return out.select("transaction_id", "invoice_id", "buyer_id", "lender_id", "loan_amount", "invoice_date",
                      "due_date", "channel", "is_fraud", "fraud_type")


def inject_collusion(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    out = _inject(spark, data_dir, 30, AG.inject_collusion, seed)
    return out.select("transaction_id", "invoice_id", "invoice_amount", "loan_amount", "payment_term_days",
                      "due_date", "channel", "is_fraud", "fraud_type")


def inject_rapid_expansion(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    out = _inject(spark, data_dir, 40, AG.inject_rapid_expansion, seed)
    return out.select("transaction_id", "invoice_id", "supplier_id", "payment_term_days", "loan_amount", "channel",
                      "is_fraud", "fraud_type")


def build_hybrid_training_set(spark: SparkSession, data_dir: str, rows: int | None = None,
                              fraud_ratio: float = 0.14, seed: int = DEFAULT_SEED) -> DataFrame:
    """Job: relabel the history as legit, inject the three patterns, shuffle, truncate, write.

    The rows per fraud type are written beside the table, as ``report``.
    """
    base = _keyed_history(spark, data_dir)
    rows = rows if rows is not None else base.count() // 2
    out = scratch_path(spark, "hybrid_training_set")
    hybrid = _write(AG.build_hybrid(base, rows, fraud_ratio, seed), f"{out}/rows")
    _write(hybrid_report(hybrid), f"{out}/report")
    return hybrid.select("transaction_id", "invoice_id", "lender_id", "supplier_id", "loan_amount", "is_fraud",
                         "fraud_type")


def hybrid_report(table: DataFrame) -> DataFrame:
    """Rows per fraud type of a training table."""
    return table.groupBy("is_fraud", "fraud_type").count().orderBy(F.desc("count"))


# The default blend plan: source, weight and fraud ratio, in allocation order.
BLEND_PLAN = [("hybrid", 1.0, 0.22), ("crypto", 1.2, 0.28), ("card", 0.7, 0.16), ("mobile_money", 1.1, 0.18)]


def allocate_rows(total: int, plan: list) -> dict:
    """round(total x w / sum w) per source; the last source takes the remainder."""
    weight = sum(w for _, w, _ in plan)
    out, used = {}, 0
    for i, (name, w, _) in enumerate(plan):
        n = total - used if i == len(plan) - 1 else int(round(total * w / weight))
        out[name] = n
        used += n
    return out


def blend_sources(sources: dict, quotas: dict, ratios: dict, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per source: label quotas, oversampled when short; tagged, unioned, shuffled, normalized.

    ``sources`` maps name to a canonical table with ``row_key``; zero-row quotas are skipped.
    """
    if not sources:
        raise ValueError("blend needs at least one source")
    parts = []
    for i, (name, df) in enumerate(sources.items()):
        quota = quotas.get(name, 0)
        if quota <= 0:
            continue
        s = seed + 97 * i
        k_fraud, k_legit = SA.label_quotas(quota, ratios[name])
        labelled = df.withColumn("is_fraud", F.coalesce(F.col("is_fraud"), F.lit(0)))
        for label, k in ((1, k_fraud), (0, k_legit)):
            if k <= 0:
                continue
            rows = labelled.where(F.col("is_fraud") == label)
            have = rows.count()
            taken = SA.oversample_to_quota(rows, k, s + label) if have < k else \
                SA.sample_without_replacement(rows, k, s, ROW_KEY, f"blend_{label}")
            parts.append(taken.select(*S.CANONICAL_COLUMNS, F.concat(F.lit(f"{name}/"), F.col(ROW_KEY))
                                      .alias(ROW_KEY)).withColumn("source_name", F.lit(name)))
    if not parts:
        raise ValueError("blend produced no rows")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    total = sum(q for q in quotas.values() if q > 0)
    return normalize_transactions(SA.shuffle_limit(union, total, seed), keep_extra=True) \
        .drop(ROW_KEY, "position")


def prepare_open_sources(spark: SparkSession, data_dir: str, work: str) -> dict[str, DataFrame]:
    """The crypto, card and mobile-money layouts as canonical tables with row keys, written below ``work``."""
    for key, tables, name in [("ellipticplusplus", ["chain_tx_features", "chain_tx_classes"], "crypto"),
                              ("creditcardfraud", ["card_payments"], "card"),
                              ("paysim", ["wallet_transfers"], "mobile_money")]:
        prepare_dataset(spark, key, [table_path(data_dir, t) for t in tables], f"{work}/{name}",
                        f"{work}/dataset_imports")
    return {name: _keyed(read_parquet(spark, f"{work}/{name}", with_row_key=True))
            for name in ("crypto", "card", "mobile_money")}


def blend_training_sources(spark: SparkSession, data_dir: str, total_rows: int | None = None,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Job: prepare crypto, card and mobile-money layouts, blend them with the labelled history
    by weighted quotas and fraud ratios, tag sources, shuffle and write."""
    work = scratch_path(spark, "blend")
    sources = {"hybrid": _keyed_history(spark, data_dir), **prepare_open_sources(spark, data_dir, work)}
    total = total_rows if total_rows is not None else sources["hybrid"].count()
    quotas = allocate_rows(total, BLEND_PLAN)
    ratios = {n: r for n, _, r in BLEND_PLAN}
    blended = blend_sources(sources, quotas, ratios, seed)
    return _write(blended, f"{work}/blended")


def blend_open_sources(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Blend the open data sets alone, without any financing history, into as many rows as they hold together.

    Supply orders carry no labels; they take the hybrid set's place with the three fraud patterns injected.
    """
    work = scratch_path(spark, "open_blend")
    prepare_dataset(spark, "dataco", [table_path(data_dir, "supply_orders")], f"{work}/orders", f"{work}/dataset_imports")
    orders = _keyed(read_parquet(spark, f"{work}/orders", with_row_key=True))
    total = sum(read_table(spark, data_dir, t).count()
                for t in ("supply_orders", "chain_tx_features", "card_payments", "wallet_transfers"))
    hybrid = _write(AG.build_hybrid(orders, max(orders.count() // 2, 1), seed=seed).drop("position"), f"{work}/hybrid")
    sources = {"hybrid": hybrid, **prepare_open_sources(spark, data_dir, work)}
    blended = blend_sources(sources, allocate_rows(total, BLEND_PLAN), {n: r for n, _, r in BLEND_PLAN}, seed)
    blended.write.parquet(f"{work}/blended")
    return _keyed(read_parquet(spark, f"{work}/blended", with_row_key=True))
