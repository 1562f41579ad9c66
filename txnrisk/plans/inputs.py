"""Loading the project's tables from a data folder into canonical shapes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from txnrisk import schema as S
from txnrisk.operators.normalize import earliest_delivery, normalize_requests, normalize_transactions
from txnrisk.sources.tables import read_parquet


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, with_row_key: bool = False) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), with_row_key=with_row_key)


def load_history(spark: SparkSession, data_dir: str, with_row_key: bool = False,
                 table: str = "financing_requests") -> DataFrame:
    """The labelled history, read with the canonical schema and normalized."""
    raw = read_parquet(spark, table_path(data_dir, table), schema=S.CANONICAL_SCHEMA,
                       with_row_key=with_row_key)
    return normalize_transactions(raw, keep_extra=with_row_key)


def load_raw_requests(spark: SparkSession, data_dir: str, table: str = "incoming_requests") -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table))


def load_requests(spark: SparkSession, data_dir: str, table: str = "incoming_requests") -> DataFrame:
    """Incoming requests: earliest delivery per request id, normalized."""
    return normalize_requests(earliest_delivery(load_raw_requests(spark, data_dir, table)))
