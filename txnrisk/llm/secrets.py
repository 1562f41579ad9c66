"""Secrets in documents, with live-looking credentials told apart from copied examples by their owners.

Every text is searched for credential patterns and for other random-looking strings.  The hashes of the
values are then looked up over the whole corpus: a value that several owners hold is an example that people
copy, one that a single owner holds looks like a real credential of that owner, however often it is copied.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import read_table, saved

#: Kind, pattern, group that holds the value, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
#: A string of letters and digits long enough to be random.  It may be no secret at all, so it is kept apart
#: from the matches of the patterns.
OPAQUE = ("opaque", re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{24,}"), 0, 24)
KINDS = [p[0] for p in PATTERNS]
#: Words that mark a value as a placeholder.
PLACEHOLDERS = re.compile(r"example|sample|dummy|changeme|placeholder|your|xxxx|1234567", re.IGNORECASE)
LEAST_BITS = 2.8

_FOUND = T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long")
                     .add("value", "long").add("random", "boolean"))


def looks_random(value: str) -> bool:
    """Many different characters, some of them digits, and no placeholder word."""
    if PLACEHOLDERS.search(value) or not any(c.isdigit() for c in value):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= LEAST_BITS


def find_candidates(text: str) -> list[tuple[str, int, int, int, bool]]:
    """Kind, span in code points, value hash and randomness of each match, leftmost first within a kind."""
    out = []
    for kind, pattern, group, least in (*PATTERNS, OPAQUE):
        for match in pattern.finditer(text):
            value = match.group(group)
            if len(value) >= least:
                out.append((kind, match.start(), match.end(), xxhash.xxh64_intdigest(value) - 2**63,
                            looks_random(value)))
    return out


@F.arrow_udf(_FOUND)
def _candidates(texts: pa.Array) -> pa.Array:
    names = _FOUND.elementType.names
    kind = pa.struct(list(zip(names, [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()])))
    return pa.array([[dict(zip(names, c)) for c in find_candidates(t or "")] for t in texts.to_pylist()],
                    pa.list_(kind))


def scan_secrets(docs: DataFrame, owner: str = "source") -> DataFrame:
    """``doc_id, found, live, copied``: pattern matches of each text, and spans of random-looking strings.

    A match is ``live`` if its value looks random and the whole corpus has it under one owner only, in
    however many documents.  ``copied`` has the random-looking strings that several owners hold and that
    match no pattern.  Null owners count as one.  A null text has no matches.  Every input row gives one
    row; other columns are ignored.
    """
    spark = docs.sparkSession
    found = saved(spark, docs.select(
        "doc_id", F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        _candidates("text").alias("found"), F.monotonically_increasing_id().alias("row")), "secret-candidates")
    each = found.select("row", "owner", F.explode("found").alias("c")).where("c.random")
    held = each.groupBy("c.value").agg((F.min("owner") == F.max("owner")).alias("own"))
    span = F.struct("start", "end")
    spans = each.select("row", "c.kind", "c.start", "c.end", "c.value").join(held, "value").groupBy("row").agg(
        F.array_sort(F.collect_set(F.when(F.col("own"), span))).alias("live"),
        F.array_sort(F.collect_set(F.when(~F.col("own") & (F.col("kind") == OPAQUE[0]), span))).alias("opaque"))
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    patterns = F.filter("found", lambda c: c["kind"] != OPAQUE[0])
    inside = lambda s: F.exists(patterns, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
    return found.join(spans, "row", "left").select(
        "doc_id", patterns.alias("found"), F.coalesce("live", none).alias("live"),
        F.filter(F.coalesce("opaque", none), lambda s: ~inside(s)).alias("copied"))


def _listed(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, by start and then by kind in the order of the patterns, then others."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, [*KINDS, "live", OPAQUE[0]])), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["end"], s["kind"])
                                       .cast("struct<start: bigint, rank: bigint, end: bigint, kind: string>")))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and where they, live-looking and copied credentials stand."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    plain = F.transform("found", lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"),
                                                    c["end"].alias("end")))

    def spans(column: str, kind: str) -> F.Column:
        return F.transform(column, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"),
                                                      s["end"].alias("end")))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda c: c["kind"] == kind)).cast("long").alias(f"n_{kind}")

    listed = F.concat(plain, spans("live", "live"), spans("copied", OPAQUE[0]))
    return scanned.select("doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"),
                          _listed(listed).alias("spans"), F.size("live").alias("n_live"))
