"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, trained in numpy.

A word enters the network as the sum of learned vectors: one for the word itself, if it is frequent, and one
for every distinct run of two to four characters in it.  Misspelt words, parts of compounds and words in
scripts without spaces are thus known by their characters.  One unit in each direction starts from the
log-odds of words and runs in toxic texts.  The network reads
overlapping windows of words in both directions, and attention picks the states that matter.  A text's
score is that of its worst window, and all windows of the whole text are scored.

Labels hold for texts, not windows.  Training therefore starts around the word of each text that is most
typical of toxic texts, and later returns to the word that the network itself finds worst: in toxic texts
that is the insult, in clean ones the likeliest false alarm.  Windows are placed around it at random, and
half of the clean ones are drawn from anywhere.  Clean texts that still alarm the network come up more often.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.llm.tables import bounded_sample, held_out, read_table
from txnrisk.llm.words import ASCII_PUNCTUATION, blocks, find_words

WINDOW, STRIDE, HIDDEN = 32, 24, 8
#: The network is fitted on about this many texts of each label, however large the table is.
TRAINING_TEXTS = 1_000
#: A whole word gets a vector of its own if this share of the training texts hold it, and three at least.
LEAST_SHARE = 0.01
#: Texts' worth of doubt about each word's share of toxic texts.
PRIOR = 10
DOUBTFUL_ODDS = 1.5
EPOCHS, GUIDED_EPOCHS, BATCHES, BATCH, RATE = 9, 2, 40, 64, 0.05
#: Word vectors learn slowly, or they would learn the training texts by heart.
VECTOR_RATE = 0.006
TOXIC_FROM = 0.7
#: Lengths of character runs, and the number of vectors that they share by hash.
RUN_LENGTHS, RUN_VECTORS = (2, 3, 4), 1 << 16
#: Weight of a run's log-odds at the start; a word has many runs.
RUN_WEIGHT = 0.25


class TextWords(NamedTuple):
    """Words of consecutive texts: ``word`` points into the distinct ones, and text ``i`` has those from ``first[i]``.

    Distinct word ``k`` has the hash ``hashes[k]`` and the character runs ``runs[bounds[k]:bounds[k + 1]]``.
    """

    word: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    runs: np.ndarray
    bounds: np.ndarray

    def runs_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in ``words`` and vector of each character run of these distinct words."""
        each = self.bounds[words + 1] - self.bounds[words]
        owner = np.repeat(np.arange(len(words)), each)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
        return owner, self.runs[self.bounds[words][owner] + within]


def read_words(block: pa.Array) -> TextWords:
    words = find_words(block, ASCII_PUNCTUATION)
    hashes, at, word = np.unique(words.hashes(), return_index=True, return_inverse=True)
    characters = np.append(np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data))
    low, high = np.searchsorted(characters, words.start[at]), np.searchsorted(characters, words.end[at])
    keys = [np.zeros(0, np.int64)]
    for length in RUN_LENGTHS:
        each = np.maximum(high - low - length + 1, 0)
        owner = np.repeat(np.arange(len(at)), each)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + low[owner]
        run = words.bytes_hash(characters[start], characters[start + length]) % np.uint64(RUN_VECTORS)
        keys.append(owner * RUN_VECTORS + run.astype(np.int64))
    keys = np.sort(np.concatenate(keys))  # several times faster than np.unique here
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return TextWords(word, words.first, hashes, (keys % RUN_VECTORS).astype(np.int32),
                     np.searchsorted(keys, np.arange(len(at) + 1) * RUN_VECTORS))


def join_words(parts: list[TextWords]) -> TextWords:
    """The words of several blocks as one; a word of two blocks is there twice."""
    def behind(arrays: list[np.ndarray], sizes: list[int]) -> list[np.ndarray]:
        return [a + n for a, n in zip(arrays, np.cumsum([0, *sizes]))]

    one = np.zeros(1, np.int64)
    return TextWords(
        np.concatenate([one[:0], *behind([p.word for p in parts], [len(p.hashes) for p in parts])]),
        np.concatenate([one, *behind([p.first[1:] for p in parts], [len(p.word) for p in parts])]),
        np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in parts)]),
        np.concatenate([np.zeros(0, np.int32), *(p.runs for p in parts)]),
        np.concatenate([one, *behind([p.bounds[1:] for p in parts], [len(p.runs) for p in parts])]))


def word_windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first and end word of overlapping windows that cover every word of every text."""
    counts = np.diff(first)
    each = np.where(counts > 0, 1 + -(-np.maximum(counts - WINDOW, 0) // STRIDE), 0)
    text = np.repeat(np.arange(len(counts)), each)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * STRIDE + first[text]
    start = np.maximum(np.minimum(start, first[text + 1] - WINDOW), first[text])
    return text, start, np.minimum(start + WINDOW, first[text + 1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _read(inputs: np.ndarray, there: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States of a gated recurrent unit over ``inputs`` (step, window, 3 * HIDDEN), and what its gradient needs.

    The state stays 0 where no word is ``there``.
    """
    state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states, kept = [], []
    for x, word in zip(inputs, there[:, :, None].astype(np.float32)):
        pushed = state @ recurrent
        gates = _sigmoid(x[:, :2 * HIDDEN] + pushed[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(x[:, 2 * HIDDEN:] + reset * pushed[:, 2 * HIDDEN:])
        kept.append((state, update, reset, new, pushed[:, 2 * HIDDEN:], word))
        state = (new + update * (state - new)) * word
        states.append(state)
    return np.stack(states), kept


def _read_back(slopes: np.ndarray, kept: list[tuple], recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the inputs and of the recurrent weights, given those of the states."""
    into, weights = np.zeros((*slopes.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
    carried = np.zeros_like(slopes[0])
    for t in range(len(kept) - 1, -1, -1):
        before, update, reset, new, pushed, word = kept[t]
        slope = (slopes[t] + carried) * word
        inner = slope * (1 - update) * (1 - new ** 2)
        into[t] = np.concatenate([slope * (before - new) * update * (1 - update),
                                  inner * pushed * reset * (1 - reset), inner], axis=1)
        pushes = into[t].copy()
        pushes[:, 2 * HIDDEN:] *= reset
        weights += before.T @ pushes
        carried = slope * update + pushes @ recurrent.T
    return into, weights


@dataclass
class ToxicityNetwork:
    """``vocabulary`` has the sorted hashes that own a row of the first ``vectors``; row 0 is for all others.

    The second ``vectors`` are those of character runs.
    """

    vocabulary: np.ndarray
    vectors: list[np.ndarray]
    forward: np.ndarray
    backward: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def embed(self, words: TextWords, chosen: np.ndarray) -> np.ndarray:
        """Vectors of the chosen distinct words."""
        out = self.vectors[0][self.rows(words.hashes[chosen])]
        for a in range(0, len(chosen), 2048):
            owner, run = words.runs_of(chosen[a:a + 2048])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            if len(starts):
                out[a + owner[starts]] += np.add.reduceat(self.vectors[1][run], starts, axis=0)
        return out

    def run(self, inputs: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of each window; ``inputs`` is (step, window, 6 * HIDDEN) and ``there`` marks steps with a word."""
        ahead, kept_ahead = _read(inputs[:, :, :3 * HIDDEN], there, self.forward)
        back, kept_back = _read(inputs[::-1, :, 3 * HIDDEN:], there[::-1], self.backward)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        focus = np.where(there, states @ self.attention, -1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, states)
        return pooled @ self.output + self.bias[0], (kept_ahead, kept_back, states, focus, pooled)

    def logits(self, words: TextWords, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each window, and the word with the most attention in it."""
        out, worst = [np.zeros(0, np.float32)], [np.zeros(0, np.int64)]
        vectors = self.embed(words, np.arange(len(words.hashes)))
        for a in range(0, len(start), 1024):
            places = start[a:a + 1024] + np.arange(WINDOW)[:, None]
            there = places < end[a:a + 1024]
            logit, kept = self.run(np.take(vectors, words.word[np.where(there, places, 0)], axis=0), there)
            out.append(logit)
            worst.append(start[a:a + 1024] + kept[3].argmax(axis=0))
        return np.concatenate(out), np.concatenate(worst)

    def score(self, block: pa.Array) -> np.ndarray:
        """Highest window probability of each text, 0 for one without words."""
        words = read_words(block)
        text, start, end = word_windows(words.first)
        worst = np.zeros(len(block))
        np.maximum.at(worst, text, _sigmoid(self.logits(words, start, end)[0]))
        return worst


def _vocabulary(hashes: np.ndarray, first: np.ndarray, least_texts: float) -> np.ndarray:
    """Sorted hashes found in at least so many texts, or one that stands for nothing."""
    known, texts = np.unique(np.concatenate([np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]),
                             return_counts=True)
    known = known[texts >= least_texts]
    return known if len(known) else np.zeros(1, np.uint64)


def _log_odds(found: list[np.ndarray], toxic: np.ndarray, size: int) -> np.ndarray:
    """How much likelier each vector is ``found`` in toxic texts than in clean ones, as a logarithm.

    ``PRIOR`` texts in which both are equally likely pull rare ones towards 0.
    """
    hits, texts = np.zeros((2, size)), np.bincount(toxic.astype(int), minlength=2)[:, None]
    for label, used in zip(toxic.astype(int), found):
        hits[label, np.unique(used)] += 1
    shares = (hits + PRIOR * texts / len(toxic)) / texts
    return np.log(shares[1] / shares[0]).astype(np.float32)


def _learn(table: np.ndarray, square: np.ndarray, rows: np.ndarray, slopes: np.ndarray) -> None:
    """Move the vectors of ``rows``, which may repeat, against their summed gradients."""
    order = np.argsort(rows, kind="stable")
    used, starts = np.unique(rows[order], return_index=True)
    if len(used):
        slope = np.add.reduceat(slopes[order], starts, axis=0)
        square[used] += slope ** 2
        table[used] -= VECTOR_RATE * slope / np.sqrt(square[used])


def fit(texts: list[str], labels: list[int], seed: int = 1) -> ToxicityNetwork:
    """Fit the network on whole texts with labels 0 and 1, drawing both equally often."""
    rng = np.random.default_rng(seed)
    words = join_words([read_words(block) for block in blocks(pa.array(texts, pa.string()))])
    first = words.first
    vocabulary = _vocabulary(words.hashes[words.word], first, max(3, LEAST_SHARE * len(texts))) if len(texts) else \
        np.zeros(1, np.uint64)
    small = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    net = ToxicityNetwork(vocabulary, [small(n, 6 * HIDDEN) for n in (len(vocabulary) + 1, RUN_VECTORS)],
                          small(HIDDEN, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN), small(2 * HIDDEN),
                          small(2 * HIDDEN), np.zeros(1, np.float32))
    text, start, end = word_windows(first)
    y = np.array(labels, dtype=np.float32)
    classes = [np.unique(text[y[text] == label]) for label in (0, 1)]
    if not all(len(c) for c in classes):
        net.bias[0] = -10
        return net
    dense = [net.forward, net.backward, net.attention, net.output, net.bias]
    squares = [np.full_like(w, 1e-3) for w in [*dense, *net.vectors]]
    each = [np.unique(words.word[a:b]) for a, b in zip(first[:-1], first[1:])]
    rows = net.rows(words.hashes)
    odds = [_log_odds([rows[w] for w in each], y, len(net.vectors[0])),
            _log_odds([words.runs_of(w)[1] for w in each], y, RUN_VECTORS)]
    odds[0][0] = 0
    for table, known, weight in zip(net.vectors, odds, (1, RUN_WEIGHT)):
        table *= 0.1
        table[:, [2 * HIDDEN, 5 * HIDDEN]] += weight * np.maximum(known - DOUBTFUL_ODDS, 0)[:, None]
    values, worst_words, bounds = odds[0][rows][words.word], np.arange(len(words.word)), first
    for epoch in range(EPOCHS):
        if epoch >= GUIDED_EPOCHS:
            values, worst_words = net.logits(words, start, end)
            bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        order = np.lexsort((values, np.repeat(np.arange(len(texts)), np.diff(bounds))))
        last = order[np.maximum(bounds[1:] - 1, 0)]
        worst = worst_words[last]
        alarm = [_sigmoid(values[last[c]]).astype(np.float64) + 0.05 if epoch >= GUIDED_EPOCHS and label == 0
                 else np.ones(len(c)) for label, c in enumerate(classes)]
        for _ in range(BATCHES):
            drawn = np.concatenate([rng.choice(c, BATCH // 2, p=a / a.sum()) for c, a in zip(classes, alarm)])
            centre = worst[drawn]
            anywhere = slice(0, BATCH // 4)
            centre[anywhere] = rng.integers(first[drawn], first[drawn + 1])[anywhere]
            begin = np.clip(centre - rng.integers(0, WINDOW, BATCH), first[drawn],
                            np.maximum(first[drawn + 1] - WINDOW, first[drawn]))
            places = begin + np.arange(WINDOW)[:, None]
            there = places < first[drawn + 1]
            x = words.word[np.where(there, places, 0)]
            # Some clean windows say each word many times over, as junk texts do.
            said = np.arange(WINDOW) // rng.integers(4, WINDOW + 1)
            stutter = slice(0, BATCH // 8)
            x[:, stutter] = x[np.searchsorted(said, said), stutter]
            used, where = np.unique(x, return_inverse=True)
            where = where.reshape(x.shape)
            logit, (kept_ahead, kept_back, states, focus, pooled) = net.run(net.embed(words, used)[where], there)
            error = (_sigmoid(logit) - y[drawn]) / BATCH
            to_pooled = error[:, None] * net.output
            match = np.einsum("nh,tnh->tn", to_pooled, states)
            to_focus = focus * (match - (focus * match).sum(axis=0))
            to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * net.attention
            ahead, forward = _read_back(to_states[:, :, :HIDDEN], kept_ahead, net.forward)
            back, backward = _read_back(to_states[::-1, :, HIDDEN:], kept_back, net.backward)
            slopes = [forward, backward, np.einsum("tn,tnh->h", to_focus, states), error @ pooled,
                      error.sum(keepdims=True)]
            for w, slope, square in zip(dense, slopes, squares):
                square += slope ** 2
                w -= RATE * slope / np.sqrt(square)
            into = np.concatenate([ahead, back[::-1]], axis=2).reshape(-1, 6 * HIDDEN)
            slope = np.zeros((len(used), 6 * HIDDEN), np.float32)
            np.add.at(slope, where.ravel(), into)
            owner, run = words.runs_of(used)
            _learn(net.vectors[0], squares[-2], rows[used], slope)
            _learn(net.vectors[1], squares[-1], run, slope[owner])
    return net


def score_toxicity(docs: DataFrame, labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to ``docs``, learning from ``labelled`` (``doc_id, toxic``).

    The labelled ids must be ids of ``docs``.  A null or wordless text scores 0; without training rows of
    both labels every score is near 0.  All columns and rows of ``docs`` stay.
    """
    spark = docs.sparkSession
    known = labelled.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = bounded_sample(known.where("toxic = 0"), "doc_id", training_texts) \
        .union(bounded_sample(known.where("toxic = 1"), "doc_id", training_texts)).dropDuplicates(["doc_id"])
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id") \
        .dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "toxic").collect()
    sent = spark.sparkContext.broadcast(vars(fit([r[0] for r in rows], [r[1] for r in rows])))

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        net = ToxicityNetwork(**sent.value)
        return pa.array(np.concatenate([np.zeros(0), *(net.score(block) for block in blocks(texts))]), pa.float64())

    return docs.withColumn("score", scored("text")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is kept from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", held_out("doc_id", 3, 1).alias("held_out"))
    labels = read_table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))
    return score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted")
