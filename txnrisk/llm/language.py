"""Language identification with a small convolutional network over bytes, trained in numpy.

Filters of several widths slide over windows of fixed length; the largest response of each filter feeds a
softmax over the languages of the training rows.  Every text is cut into such windows from start to end,
and its windows' log-probabilities are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import held_out, read_table, sample_each
from txnrisk.llm.words import blocks, offsets

WINDOW_BYTES = 256
WIDTHS, FILTERS = (2, 3, 4), 8
#: The network is fitted on about this many labelled texts, however large the table is, and on so many of each
#: language at least, so that rare ones are learned too.
TRAINING_TEXTS, LEAST_TEXTS = 3_000, 30
STEPS, BATCH, RATE = 800, 64, 0.02
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of lower-cased bytes, padded with zeros; the text of each window; its bytes of text."""
    bounds = offsets(texts).astype(np.int64)
    data = _FOLD[np.frombuffer(texts.buffers()[2] or b"\0", np.uint8)]
    each = -(-np.diff(bounds) // WINDOW_BYTES)
    text = np.repeat(np.arange(len(each)), each)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * WINDOW_BYTES + bounds[text]
    place = start[:, None] + np.arange(WINDOW_BYTES)
    inside = place < bounds[text + 1][:, None]
    return np.where(inside, data[np.minimum(place, len(data) - 1)], 0), text, inside.sum(axis=1)


@dataclass
class ByteConvolution:
    """``filters[k]`` gives, for each filter of width ``WIDTHS[k]``, the response of every byte at every place."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of each filter with a constant 1 behind them, and all responses by filter."""
        responses, codes = [], windows.astype(np.intp)
        for places in (p for table in self.filters for p in table):
            steps = codes.shape[1] - len(places) + 1
            response = np.take(places[0], codes)[:, :steps]
            for j in range(1, len(places)):
                response += np.take(places[j], codes)[:, j:j + steps]
            responses.append(response)
        return np.stack([*(r.max(axis=1) for r in responses), np.ones(len(codes), np.float32)], axis=1), responses

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = np.maximum(self.pooled(windows)[0], 0) @ self.dense
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text and its probability."""
        windows, text, weight = text_windows(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for a in range(0, len(windows), 256):
            part = slice(a, a + 256)
            np.add.at(total, text[part], self.log_probabilities(windows[part]) * weight[part, None])
        total /= np.maximum(np.bincount(text, weight, len(texts)), 1)[:, None]
        likely = np.exp(total - total.max(axis=1, keepdims=True))
        likely /= likely.sum(axis=1, keepdims=True)
        return likely.argmax(axis=1), likely.max(axis=1)


def fit(texts: list[str], languages: list[str], seed: int = 1) -> ByteConvolution:
    """Fit the network with Adam on random batches of windows, each language drawn equally often.

    Very short windows say little, so they only count for a language that has no others.
    """
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    windows, text, size = text_windows(pa.array(texts, pa.string()))
    label = np.searchsorted(names, np.array(languages, dtype=object)[text]) if len(text) else np.zeros(0, int)
    long_enough = size >= WINDOW_BYTES // 8
    usable = [np.flatnonzero((label == k) & (long_enough | ~long_enough[label == k].any())) for k in range(len(names))]
    width = len(WIDTHS) * FILTERS
    model = ByteConvolution(names, [rng.normal(0, 0.1, (FILTERS, w, 256)).astype(np.float32) for w in WIDTHS],
                            rng.normal(0, 0.1, (width + 1, len(names))).astype(np.float32))
    present = [k for k, rows in enumerate(usable) if len(rows)]
    if len(present) < 2:
        return model
    weights = [*model.filters, model.dense]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        drawn = rng.choice(present, BATCH)
        x = windows[[rng.choice(usable[k]) for k in drawn]]
        pooled, responses = model.pooled(x)
        active = np.maximum(pooled, 0)
        error = np.exp(active @ model.dense - (active @ model.dense).max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(BATCH), drawn] -= 1
        error /= BATCH
        back = (error @ model.dense.T) * (pooled > 0)
        slopes = [np.zeros_like(w) for w in model.filters]
        for k, (response, places) in enumerate(zip(responses, (p for slope in slopes for p in slope))):
            place = response.argmax(axis=1)
            for j in range(len(places)):
                np.add.at(places[j], x[np.arange(BATCH), place + j], back[:, k])
        slopes.append(active.T @ error)
        for w, slope, m, s in zip(weights, slopes, mean, square):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope ** 2 - s)
            w -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return model


def identify_language(docs: DataFrame, labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, learning from ``labelled`` (``doc_id, text, lang``).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no labelled row
    is left to learn from.  All columns and rows of ``docs`` stay.
    """
    rows = sample_each(labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang"),
                       "doc_id", "lang", training_texts, LEAST_TEXTS).select("text", "lang").collect()
    if not rows:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(vars(fit([r[0] for r in rows], [r[1] for r in rows])))

    @F.arrow_udf(T.StructType().add("lang", "string").add("score", "double"))
    def predicted(texts: pa.Array) -> pa.Array:
        model = ByteConvolution(**sent.value)
        found = [model.predict(block) for block in blocks(texts)]
        names = np.array(model.languages, dtype=object)
        return pa.StructArray.from_arrays(
            [pa.array([n for which, _ in found for n in names[which]], pa.string()),
             pa.array([float(s) for _, score in found for s in score], pa.float64())], ["lang", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = predicted("text")
    return docs.withColumns({"lang_pred": F.when(letters, found["lang"]).otherwise(UNKNOWN),
                             "score": F.when(letters, found["score"]).otherwise(0.0)})


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is kept from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out("doc_id", 4, 2).alias("held_out"))
    return identify_language(docs.drop("lang"), docs.where("not held_out")) \
        .select("doc_id", "held_out", "lang_pred", "score")
