"""Concurrent financing over a stream with late, repeated and changed deliveries.  All requests are made up for the tests."""

import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from table_checks import assert_same
from txnrisk.plans.streams import CONCURRENT_FINANCING_SQL
from txnrisk.streaming import requests as ST


def _deliveries(seed):
    """Four arrivals in random order; half of the rows ask for one invoice, and some requests change theirs."""
    rng = random.Random(seed)
    start = datetime(2025, 10, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(120):
        invoice = rng.choice(["hot", "hot", "hot", "inv1", "inv2", " Inv1", None])
        lender = rng.choice(["a", "b", "A", None])
        for _ in range(rng.choice([1, 1, 2, 3])):
            at = start + timedelta(minutes=rng.randrange(300))
            rows += [(f"r{i}", at, invoice, lender)] * rng.choice([1, 1, 2])
            invoice = rng.choice([invoice, invoice, "inv3", None])
    by_key = {(r[0], r[1]): r for r in rows}  # deliveries of one request at one time are copies
    rows = [by_key[r[0], r[1]] for r in rows]
    rng.shuffle(rows)
    return [rows[i::4] for i in range(4)]


def _write(rows, path):
    names = ["request_id", "received_at", "invoice_id", "lender_id"]
    kinds = [pa.string(), pa.timestamp("us", "UTC"), pa.string(), pa.string()]
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names), path)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_arrival_order_gives_the_result_of_the_whole_table(spark, tmp_path, seed):
    source, arrived = tmp_path / "incoming", []
    source.mkdir()
    for i, rows in enumerate(_deliveries(seed)):
        arrived += rows
        _write(rows, source / f"{i}.parquet")
        ST.run_concurrent_financing_stream(spark, str(source), str(tmp_path / "out"), str(tmp_path / "checkpoint"),
                                           files_per_trigger=1).awaitTermination()
        whole = tmp_path / f"whole{i}"
        whole.mkdir()
        _write(arrived, whole / "incoming_requests.parquet")
        assert_same(ST.concurrent_financing_view(spark, str(tmp_path / "out")), CONCURRENT_FINANCING_SQL, str(whole))


def test_requests_are_remembered_without_a_python_call_each(spark, tmp_path):
    stream = ST.first_deliveries(ST.request_stream(spark, str(tmp_path)))
    assert "InPandas" not in stream._jdf.queryExecution().toString()
