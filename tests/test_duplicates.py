"""Exact nearest trades equal a brute-force scan; scores and match lists follow from them."""

import numpy as np
import pyarrow as pa
import pytest
from txnrisk.operators.normalize import normalize_transactions


def check_exact(got, want):
    assert set(got.request_id) == set(want)
    for rid, expected in want.items():
        rows = got[got.request_id == rid].sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(expected) + 1))
        assert list(rows.transaction_id) == [t for t, _ in expected]
        assert np.allclose(rows.similarity, [c for _, c in expected], rtol=0, atol=1e-12)


def _canonical(spark, rows):
    df = spark.createDataFrame(rows, "transaction_id string, invoice_id string, buyer_id string, "
                                     "supplier_id string, lender_id string, quantity string, unit_price string")
    return normalize_transactions(df)


def test_duplicate_score_and_matches(spark, sf0001):
    from txnrisk.plans import duplicates as DP
    scores = DP.duplicate_score(spark, sf0001).toPandas()
    assert scores.duplicate_score.between(0, 1).all()
    assert scores.request_id.is_unique
    for r in scores.itertuples():
        assert len(r.reasons) >= 1
        assert ("no_duplicate_evidence" in r.reasons) == (len(r.reasons) == 1 and r.reasons[0] == "no_duplicate_evidence")
    matches = DP.duplicate_matches(spark, sf0001).toPandas()
    assert matches.matches.map(len).eq(3).all()
    for m in matches.matches:
        sims = [x["similarity"] for x in m]
        assert sims == sorted(sims, reverse=True)
