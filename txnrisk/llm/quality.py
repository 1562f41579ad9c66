"""Quality rules for documents, run as a short-circuit cascade.

Counts that every report needs are taken from each whole text.  A text that passes the base rule then
meets the further rules one by one until one rejects it.  Their order is set beforehand: each rule's
cost and rejections are measured on a bounded sample, and the rules with the most rejections per
second come first.  The order changes the time taken and which rule is named, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import read_table
from txnrisk.llm.words import ASCII_SPACE, WORD_BASE, RunHash, blocks, find_words, windows

SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: Rows measured to order the rules; they are drawn from as few files as give so many.
SAMPLE_ROWS, SAMPLE_SHARE = 500, 0.05


class Counts(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


class Rule(NamedTuple):
    """``rejects`` gets a text as bytes and its counts."""

    name: str
    rejects: Callable[[bytes, Counts], bool]


def _share_kept(text: bytes, dropped: bytes) -> float:
    return len(text.translate(None, dropped)) / max(1, len(text))


def _shouts(text: bytes, _: Counts) -> bool:
    letters = text.translate(None, bytes(range(65)) + bytes(range(91, 97)) + bytes(range(123, 256)))
    return len(letters) > 0 and _share_kept(letters, bytes(range(97, 123))) > 0.6


def _few_distinct_words(text: bytes, counts: Counts) -> bool:
    return len(set(text.split())) < 0.1 * min(counts.n_words, 500)


RULES = (
    Rule("symbols", lambda text, c: c.n_symbols > 0.3 * c.n_words),
    Rule("repeated_lines", lambda text, c: c.n_dup_lines > 0.5 * (text.count(b"\n") + 1)),
    Rule("word_length", lambda text, c: not 2 * c.n_words <= c.word_chars <= 25 * c.n_words),
    Rule("capitals", _shouts),
    Rule("few_distinct_words", _few_distinct_words),
    Rule("control_characters", lambda text, c: _share_kept(text, bytes(range(9)) + bytes(range(14, 32))) < 0.99),
)


def base_rejects(c: Counts) -> bool:
    return c.n_words < MIN_WORDS or 100 * c.n_repeat_words > MAX_REPEAT_PERCENT * c.n_words


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(ASCII_SPACE)]
    return len(lines) - len(set(lines))


def _repeated_words(trigrams: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more."""
    if len(trigrams) < 2:
        return 0
    order = np.argsort(trigrams)
    same = trigrams[order[1:]] == trigrams[order[:-1]]
    starts = np.zeros(len(trigrams) + 2, dtype=bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    return int(np.count_nonzero(starts | np.roll(starts, 1) | np.roll(starts, 2)))


def count_texts(texts: pa.Array) -> list[tuple[bytes, Counts]]:
    """Each text as bytes, with its counts; a null text counts as empty."""
    out = []
    for block in blocks(texts):
        words = find_words(block, fold_case=False)
        text, start, end = windows(words.first, 3, short=False)
        trigrams = RunHash(words.hashes(), WORD_BASE)(start, end)
        cuts = np.searchsorted(text, np.arange(len(block) + 1))
        for i, value in enumerate(block.to_pylist()):
            raw = value.encode()
            out.append((raw, Counts(
                int(words.counts[i]), len(value) - len(raw) + len(raw.translate(None, ASCII_SPACE)),
                len(raw) - len(raw.translate(None, SYMBOLS)), _repeated_lines(raw),
                _repeated_words(trigrams[cuts[i]:cuts[i + 1]]))))
    return out


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> list[Rule]:
    """The rules by rejections per second on a sample, most first."""
    rows = docs.select(text_column).sample(SAMPLE_SHARE, seed=5).limit(SAMPLE_ROWS).collect()
    sample = [x for x in count_texts(pa.array([r[0] for r in rows], pa.string())) if not base_rejects(x[1])]
    worth = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(*x) for x in sample)
        worth[rule.name] = (rejected + 0.5) / (time.perf_counter() - began + 1e-9)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def judge_quality(docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text") -> DataFrame:
    """Add ``quality``: the five counts, ``base_failed``, ``failed_rule`` and ``kept``.

    A null or empty text has no words and fails the base rule.  ``failed_rule`` names the first further
    rule that rejected the text, or is null.  All columns and rows of the input stay.
    """
    ordered = order_rules(docs, rules, text_column)
    kind = T.StructType()
    for name in Counts._fields:
        kind.add(name, "long")
    kind = kind.add("base_failed", "boolean").add("failed_rule", "string").add("kept", "boolean")

    @F.arrow_udf(kind)
    def judged(texts: pa.Array) -> pa.Array:
        rows = []
        for text, counts in count_texts(texts):
            base = base_rejects(counts)
            failed = None if base else next((r.name for r in ordered if r.rejects(text, counts)), None)
            rows.append((*counts, base, failed, not base and failed is None))
        kinds = [pa.int64()] * len(Counts._fields) + [pa.bool_(), pa.string(), pa.bool_()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], kind.names)

    return docs.withColumn("quality", judged(text_column))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text")) \
        .select("doc_id", "quality.*")
