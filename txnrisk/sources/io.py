"""Scans and sinks: canonical transaction files and raw source layouts (CSV or Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk import schema as S
from txnrisk.operators.normalize import normalize_transactions
from txnrisk.sources.tables import ROW_KEY, row_key_column

# Raw layouts by source key: the tables each one reads, in order, and its text encoding.
RAW_LAYOUTS = {
    "creditcardfraud": {"tables": ["transactions"], "encoding": "UTF-8"},
    "paysim": {"tables": ["transactions"], "encoding": "UTF-8"},
    "ieee_cis": {"tables": ["transactions", "identity"], "encoding": "UTF-8"},
    "dataco": {"tables": ["orders"], "encoding": "ISO-8859-1"},
    "ellipticplusplus": {"tables": ["features", "classes"], "encoding": "UTF-8"},
}


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.lower().endswith(".csv") else "parquet"


def read_transactions(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Scan a canonical transaction file; CSV is read as text and typed by column name."""
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raw = spark.read.parquet(path)
    return normalize_transactions(raw, keep_extra=False)


def read_raw_source(spark: SparkSession, source_key: str, paths: list[str], fmt: str | None = None,
                    with_row_key: bool = True) -> list[DataFrame]:
    """Scan the one or two raw tables of a source layout (key is trimmed and lower-cased)."""
    key = source_key.strip().lower()
    if key not in RAW_LAYOUTS:
        raise ValueError(f"unknown source {source_key!r}; expected one of {sorted(RAW_LAYOUTS)}")
    layout = RAW_LAYOUTS[key]
    if not 1 <= len(paths) <= len(layout["tables"]):
        raise ValueError(f"source {key} takes {len(layout['tables'])} input path(s), got {len(paths)}")
    frames = []
    for i, path in enumerate(paths):
        f = _format_of(path, fmt)
        if f == "csv":
            df = (spark.read.option("header", True).option("inferSchema", True)
                  .option("encoding", layout["encoding"]).csv(path))
        else:
            df = spark.read.parquet(path)
        if with_row_key and i == 0:
            df = df.select("*", row_key_column().alias(ROW_KEY))
        frames.append(df)
    return frames


def write_transactions(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a canonical table (the 22 columns in order) as Parquet or headered CSV."""
    out = df.select(*S.CANONICAL_COLUMNS)
    if fmt == "csv":
        out.write.mode("overwrite").option("header", True).csv(path)
    else:
        out.write.mode("overwrite").parquet(path)


def label_summary_counts(df: DataFrame) -> dict:
    """Row count, fraud rows and rows per label (a handful of labels)."""
    rows = (df.groupBy(F.coalesce(F.col("is_fraud"), F.lit(0)).alias("label")).count()
            .orderBy("label").collect())
    per = {str(r["label"]): int(r["count"]) for r in rows}
    return {"row_count": sum(per.values()), "fraud_rows": per.get("1", 0), "labels": per}
