"""Queries that watch how the incoming requests differ from the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators.drift import TEXT_FEATURES, monthly_drift
from txnrisk.operators.features import CLAMPED_MEASURES
from txnrisk.plans.inputs import load_history, load_requests
from txnrisk.plans.requests import with_requests


def intake_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and feature, how far the incoming requests have moved from the history."""
    return monthly_drift(load_history(spark, data_dir), load_requests(spark, data_dir))


def _long_form(table: str, columns: str) -> str:
    """A statement with one row per row of ``table`` and feature."""
    parts = []
    for name, (low, high) in CLAMPED_MEASURES.items():
        value = f"CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL ELSE greatest(CAST({name} AS DOUBLE), {low}) END"
        value = value if high is None else f"CASE WHEN {name} > {high} THEN {high} ELSE {value} END"
        parts.append(f"SELECT {columns} '{name}' AS feature, CASE WHEN {name} IS NOT NULL THEN {value} END AS x, NULL AS t FROM {table}")
    parts += [f"SELECT {columns} '{name}', NULL, {name} FROM {table}" for name in TEXT_FEATURES]
    return "\nUNION ALL ".join(parts)


INTAKE_DRIFT_SQL = with_requests(f"""
, h AS ({_long_form("history", "")})
, q AS ({_long_form("requests", "strftime(received_at, '%Y-%m') AS month,")})
, c AS (SELECT DISTINCT feature, unnest(cuts) AS cut FROM (
  SELECT feature, quantile_disc(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS cuts FROM h WHERE x IS NOT NULL GROUP BY feature))
, hb AS (SELECT feature, coalesce(t, CASE WHEN x IS NULL THEN '?' ELSE CAST((SELECT count(*) FROM c WHERE c.feature = h.feature AND cut < x) AS VARCHAR) END) AS bin FROM h)
, qb AS (SELECT month, feature, x IS NULL AND t IS NULL AS missing, coalesce(t, CASE WHEN x IS NULL THEN '?' ELSE CAST((SELECT count(*) FROM c WHERE c.feature = q.feature AND cut < x) AS VARCHAR) END) AS bin FROM q)
, hs AS (SELECT feature, bin, count(*) / (SELECT count(*) FROM history) AS s FROM hb GROUP BY 1, 2)
, ms AS (SELECT month, feature, count(*) AS requests, avg(CAST(missing AS INT)) AS missing_share FROM qb GROUP BY 1, 2)
, qs AS (SELECT month, feature, bin, count(*) / any_value(requests) AS s FROM qb JOIN ms USING (month, feature) GROUP BY 1, 2, 3)
, b AS (SELECT month, feature, bin FROM ms JOIN hs USING (feature) UNION SELECT month, feature, bin FROM qs)
, p AS (SELECT month, feature, greatest(coalesce(hs.s, 0), 0.0001) AS h, greatest(coalesce(qs.s, 0), 0.0001) AS m
  FROM b LEFT JOIN hs USING (feature, bin) LEFT JOIN qs USING (month, feature, bin))
SELECT month, feature, any_value(requests) AS requests, any_value(missing_share) AS missing_share, sum((m - h) * ln(m / h)) AS psi
FROM p JOIN ms USING (month, feature) GROUP BY month, feature""")
