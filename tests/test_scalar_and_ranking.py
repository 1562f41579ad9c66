"""Scalar helpers, distributed ranks and exact quantiles against small hand-checked cases."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from txnrisk.functions.scalar import (clip, floor_days, parse_decimal, parse_timestamp, parse_whole,
                                      round_exact_tenth, round_to_tens, safe_ratio, seeded_uniform)
from txnrisk.operators.ranking import (dense_rank_bucket, exact_quantiles, global_row_number,
                                       grouped_row_number, quantile_bucket)


def test_parsers(spark):
    rows = [(" 12.5 ", "3", "2025-10-03"), ("abc", "3.0", "2025-10-03T08:15:00"), ("", "3.5", "10/3/2025 8:15"),
            (None, "-2", "2025-10-03 08:15:00"), ("1e3", "x", "31/31/2025"), ("-0.5", None, "soon")]
    df = spark.createDataFrame(rows, "n string, w string, d string")
    got = df.select(parse_decimal("n").alias("n"), parse_whole("w").alias("w"),
                    parse_timestamp("d").cast("string").alias("d")).collect()
    assert [r.n for r in got] == [12.5, None, None, None, None, -0.5]
    assert [r.w for r in got] == [3, 3, None, -2, None, None]
    assert [r.d for r in got] == ["2025-10-03 00:00:00", "2025-10-03 08:15:00", "2025-10-03 08:15:00",
                                  "2025-10-03 08:15:00", None, None]


def test_clip_safe_ratio_and_rounding(spark):
    df = spark.createDataFrame([(float("nan"), 1.0, 0.15, 1235.0), (None, 0.0, 0.25, 1225.0),
                                (2.0, 4.0, 0.35, 1234.9999999999998), (-1.0, -2.0, 2.675, 5.0)],
                               "x double, d double, t double, a double")
    got = df.select(clip("x", 0.0, 1.0).alias("c"), safe_ratio("x", "d", 9.0).alias("r"),
                    round_exact_tenth("t").alias("t"), round_to_tens("a").alias("a")).collect()
    assert [r.c for r in got] == [None, None, 1.0, 0.0]
    assert [r.r for r in got] == [9.0, 9.0, 0.5, 0.5]
    # Python rounds the exact binary value: round(0.15, 1) == 0.1, round(0.25, 1) == 0.2.
    assert [r.t for r in got] == [round(0.15, 1), round(0.25, 1), round(0.35, 1), round(2.675, 1)]
    assert [r.a for r in got] == [round(1235.0, -1), round(1225.0, -1), round(1234.9999999999998, -1), 0.0]


def test_floor_days(spark):
    df = spark.createDataFrame([("2025-01-01 00:00:00", "2024-12-31 23:00:00"),
                                ("2025-01-01 00:00:00", "2025-01-02 23:00:00")], "a string, b string")
    got = df.select(floor_days(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("d"))
    assert [r.d for r in got.collect()] == [-1, 1]


def test_seeded_uniform_is_stable_and_uniform(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    u1 = [r.u for r in df.select(seeded_uniform(7, "t", "k").alias("u")).orderBy("k").collect()]
    u2 = [r.u for r in df.repartition(13).select("k", seeded_uniform(7, "t", "k").alias("u")).orderBy("k").collect()]
    assert u1 == u2
    assert 0.48 < np.mean(u1) < 0.52 and min(u1) >= 0 and max(u1) < 1


def test_global_row_number_independent_of_partitioning(spark):
    random.seed(3)
    vals = [(random.randint(0, 50), f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(vals, "v int, k string")
    a = {r.k: r.rank for r in global_row_number(df, ["v", "k"], "rank", partitions=7).collect()}
    b = {r.k: r.rank for r in global_row_number(df.repartition(3), ["v", "k"], "rank", partitions=11).collect()}
    assert a == b
    expected = {k: i + 1 for i, (v, k) in enumerate(sorted(vals))}
    assert a == expected


def test_grouped_row_number_with_a_hot_group(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = grouped_row_number(df, ["g"], ["v"]).collect()
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for r in got:
        assert sorted(by_group[r.g]).index(r.v) + 1 == r.rank


def test_exact_quantiles_match_numpy_on_both_paths(spark):
    rng = np.random.default_rng(5)
    # Heavy ties and a skewed tail exercise the bracket narrowing.
    x = np.concatenate([rng.normal(size=4000), np.full(3000, 1.5), rng.exponential(size=2000) * 50])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    probs = [0.05, 0.5, 0.9, 0.95]
    want = np.quantile(x, probs)
    assert np.allclose(exact_quantiles(df, "x", probs), want, rtol=0, atol=1e-12)
    assert np.allclose(exact_quantiles(df, "x", probs, collect_limit=500, accuracy=100), want, rtol=0, atol=1e-12)


def test_quantile_bucket_formula(spark):
    two = spark.createDataFrame([(1.0, 1), (2.0, 2)], "v double, o int")
    assert sorted(r.b for r in quantile_bucket(two, "v", 10, "b", [F.col("o")]).collect()) == [0, 9]
    n, q = 37, 10
    df = spark.createDataFrame([(float(i % 5), i) for i in range(n)], "v double, o int")
    got = {r.o: r.b for r in quantile_bucket(df, "v", q, "b", [F.col("o")]).collect()}
    order = sorted(range(n), key=lambda i: (i % 5, i))
    for r, o in enumerate(order, start=1):
        assert got[o] == max(math.ceil((r - 1) * q / (n - 1)) - 1, 0)


def test_dense_rank_bucket(spark):
    df = spark.createDataFrame([(v,) for v in [5.0, 1.0, 5.0, 3.0, 20.0]], "m double")
    got = sorted((r.m, r.b) for r in dense_rank_bucket(df, "m", 2, "b").collect())
    assert got == [(1.0, 1), (3.0, 0), (5.0, 1), (5.0, 1), (20.0, 0)]
