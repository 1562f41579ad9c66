"""Global ranks, exact quantiles and the rank-based buckets of the source adapters.

None of these uses an unpartitioned window.  A global row number range-partitions
the rows on the sort key, numbers rows inside each partition, and adds the
partition's offset (a table with one row per partition).  Exact quantiles narrow
a value bracket with approximate percentiles until the bracket is small, then
pick the order statistic from it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.session import scratch_path

_PID = "_rank_pid"
_LOCAL = "_rank_local"


def global_row_number(df: DataFrame, order_cols: list, name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order_cols`` order without a single-partition window.

    ``order_cols`` must define a total order (append a unique key for ties), so
    recomputation after a lost executor assigns the same numbers.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_parts, *order_cols)
               .sortWithinPartitions(*order_cols)
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_LOCAL, F.monotonically_increasing_id()))
    # The id is (partition << 33) + position inside the partition after the sort.
    ordered = ordered.withColumn(_LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PID).cast("long"), 33))
    ordered = ordered.persist()
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a window over it and a broadcast are safe.
    offsets = counts.select(
        _PID, (F.sum("_n").over(Window.orderBy(_PID)) - F.col("_n")).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col("_offset") + F.col(_LOCAL) + F.lit(1))
            .drop(_PID, _LOCAL, "_offset"))


def running_totals(df: DataFrame, order_cols: list[str], totals: dict[str, str]) -> DataFrame:
    """Add the sums of columns up to and including each row, in ``order_cols`` order, which has no ties.

    ``totals`` maps a new column to the one that it sums.  No task holds more than a range of the order, and the
    ranges are written once, so that a lost executor cannot shift them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "running_totals")
    df.repartitionByRange(*order_cols).withColumn(_PID, F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.schema(df.withColumn(_PID, F.lit(0)).schema).parquet(path)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(_PID).agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    offsets = sums.select(_PID, *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in totals])
    inside = Window.partitionBy(_PID).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(F.broadcast(offsets), _PID).withColumns(
        {name: F.col(f"_{name}") + F.sum(c).over(inside) for name, c in totals.items()}) \
        .drop(_PID, *[f"_{name}" for name in totals])


def grouped_row_number(df: DataFrame, group_cols: list, order_cols: list,
                       name: str = "rank") -> DataFrame:
    """1-based row number within each group, safe when one group holds most rows.

    Numbers all rows globally in (group, order) order, then subtracts each group's
    first number.  Large groups are spread over many range partitions.
    """
    numbered = global_row_number(df, [*group_cols, *order_cols], "_global")
    starts = numbered.groupBy(*group_cols).agg(F.min("_global").alias("_start"))
    return (numbered.join(starts, group_cols)
            .withColumn(name, F.col("_global") - F.col("_start") + F.lit(1))
            .drop("_global", "_start"))


def _order_statistic(values: DataFrame, k: int, collect_limit: int, accuracy: int) -> float:
    """The k-th smallest (0-based) non-null value of single column ``x``."""
    lo, hi = None, None
    below = 0
    sub = values
    m = values.count()
    while True:
        if lo is not None:
            sub = values.where((F.col("x") >= F.lit(lo)) & (F.col("x") <= F.lit(hi)))
        if m <= collect_limit:
            # A bounded bracket: sort it inside one aggregate and pick the element.
            row = sub.agg(F.element_at(F.array_sort(F.collect_list("x")), F.lit(k - below + 1))
                          .alias("v")).first()
            return float(row["v"])
        if lo is not None and lo == hi:
            return float(lo)
        eps = 1.0 / accuracy
        r = (k - below) / max(m - 1, 1)
        qa, qb = max(0.0, r - 3 * eps), min(1.0, r + 3 * eps)
        bounds = sub.agg(F.percentile_approx("x", [qa, qb], accuracy).alias("b")).first()["b"]
        a, b = float(bounds[0]), float(bounds[1])
        stats = sub.agg(F.count_if(F.col("x") < F.lit(a)).alias("lt"),
                        F.count_if((F.col("x") >= F.lit(a)) & (F.col("x") <= F.lit(b))).alias("inside")).first()
        lt, inside = stats["lt"], stats["inside"]
        if below + lt <= k < below + lt + inside and inside < m:
            lo, hi, below, m = a, b, below + lt, inside
        elif below + lt <= k < below + lt + inside:
            # No progress (heavy ties): the bracket [a, b] already holds the answer.
            if a == b:
                return a
            accuracy *= 10
            lo, hi, below, m = a, b, below + lt, inside
        else:
            accuracy *= 10
            if accuracy > 10_000_000:
                raise RuntimeError("exact quantile search did not converge")


def exact_quantiles(df: DataFrame, column: str | Column, probs: list[float],
                    collect_limit: int = 200_000, accuracy: int = 100_000) -> list[float | None]:
    """Linearly interpolated quantiles (NumPy's default) of the non-null values.

    Equals ``percentile`` exactly, but never gathers more than ``collect_limit``
    values in one task: larger inputs are narrowed by approximate brackets first.
    """
    c = F.col(column) if isinstance(column, str) else column
    # One reference to the value in the filter, so pushing it below the projection stays small.
    values = df.select(c.cast("double").alias("x")).where(F.nanvl("x", F.lit(None).cast("double")).isNotNull())
    values = values.persist()
    n = values.count()
    if n == 0:
        values.unpersist()
        return [None for _ in probs]
    targets = sorted({k for p in probs for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    if n <= collect_limit:
        arr = F.array_sort(F.collect_list("x"))
        row = values.agg(*[F.element_at(arr, F.lit(k + 1)).alias(f"k{k}") for k in targets]).first()
        stats = {k: float(row[f"k{k}"]) for k in targets}
    else:
        stats = {k: _order_statistic(values, k, collect_limit, accuracy) for k in targets}
    values.unpersist()
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo_k, hi_k = math.floor(pos), math.ceil(pos)
        frac = pos - lo_k
        out.append(stats[lo_k] + (stats[hi_k] - stats[lo_k]) * frac)
    return out


def robust_scale(df: DataFrame, column: str, out: str, approx: bool = False,
                 accuracy: int = 100_000) -> DataFrame:
    """Missing becomes 0; lo = p05, hi = max(p95, lo + 1e-6); clip((x - lo) / (hi - lo), 0, 1)."""
    x = F.coalesce(F.when(~F.isnan(F.col(column)), F.col(column)), F.lit(0.0))
    base = df.withColumn("_rs_x", x)
    if approx:
        b = base.agg(F.percentile_approx("_rs_x", [0.05, 0.95], accuracy).alias("b")).first()["b"]
        lo, p95 = float(b[0]), float(b[1])
    else:
        lo, p95 = exact_quantiles(base, "_rs_x", [0.05, 0.95])
    hi = max(p95, lo + 1e-6)
    scaled = (F.col("_rs_x") - F.lit(lo)) / F.lit(hi - lo)
    return base.withColumn(out, F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))).drop("_rs_x")


def quantile_bucket(df: DataFrame, value: str, q: int, out: str, tie_cols: list) -> DataFrame:
    """Equal-frequency bucket 0..q-1 of the rank by (value, ties in ``tie_cols`` order).

    For 1-based rank r of n rows: max(ceil((r - 1) q / (n - 1)) - 1, 0); 0 when n = 1.
    """
    ranked = global_row_number(df, [F.col(value).asc_nulls_first(), *tie_cols], "_qb_rank")
    n = df.count()
    if n <= 1:
        return ranked.withColumn(out, F.lit(0)).drop("_qb_rank")
    r = F.col("_qb_rank")
    # Integer ceiling of (r - 1) * q / (n - 1).
    ceil_ = F.floor(((r - 1) * F.lit(q) + F.lit(n - 2)) / F.lit(n - 1))
    return ranked.withColumn(out, F.greatest(ceil_ - 1, F.lit(0)).cast("int")).drop("_qb_rank")


def dense_rank_bucket(df: DataFrame, value: str, modulo: int, out: str) -> DataFrame:
    """1-based dense rank of ``value`` modulo ``modulo``.

    Only the distinct values are ranked, then joined back on the value.
    """
    distinct = df.select(F.col(value).alias("_dv")).distinct()
    ranked = global_row_number(distinct, [F.col("_dv").asc_nulls_first()], "_dr")
    joined = df.join(ranked, df[value].eqNullSafe(ranked["_dv"]), "left")
    return joined.withColumn(out, F.pmod(F.col("_dr"), F.lit(modulo)).cast("int")).drop("_dv", "_dr")


def sequence_ids(df: DataFrame, order_cols: list, prefix: str, out: str, width: int = 7) -> DataFrame:
    """Gap-free, zero-padded ids ``prefix`` + 0-based position in ``order_cols`` order."""
    ranked = global_row_number(df, order_cols, "_seq_rank")
    return ranked.withColumn(out, F.concat(F.lit(prefix), F.format_string(f"%0{width}d", F.col("_seq_rank") - 1))) \
        .drop("_seq_rank")
