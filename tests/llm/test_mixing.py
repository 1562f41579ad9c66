"""Mixing of sources: targets, exact budgets and odd rows.  All texts are made up for these tests."""

from itertools import product

import numpy as np
import pytest

from txnrisk.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, target string, `row` string"


def _targets(sizes, weights, share, most):
    """Share out by weight; whoever has too much gives the rest back, until nobody has."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, budget, left = {}, share * sum(sizes.values()), set(names)
    while left:
        level = budget / sum(weight[s] for s in left)
        full = {s for s in left if weight[s] * level > most * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in left}
        for s in full:
            out[s] = most * sizes[s]
            budget -= out[s]
        left -= full
    return out


def _documents(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(["wörd\t"] * int(n)), ["b", "a", None, "ä", "hot", "hot"][i % 6])
            for i, n in enumerate(rng.integers(1, 60, 400))]
    rows += [(500 + i, "same words here", "hot") for i in range(1500)] + [rows[0], rows[0]]
    rows += [(3000, None, "a"), (3001, "", "empty"), (3002, " \n", None), (None, "no id", "a"), (3003, "x " * 9000, "long")]
    return spark.createDataFrame([(i, t, s, 7, "t", "r") for i, t, s in rows], SCHEMA)


def test_every_source_comes_near_its_target(spark):
    docs = _documents(spark).withColumn("size", mixing.n_words("text"))
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == docs.count()
    assert set(got.columns) == {*docs.columns, "source_size", "copies"}
    sizes = got.assign(source=got.source.where(got.source.notna(), None)).groupby("source", dropna=False)["size"].sum()
    sizes = {None if s != s else s: int(n) for s, n in sizes.items()}
    want = _targets(sizes, mixing.WEIGHTS, mixing.SHARE, mixing.MOST_COPIES)
    for source, size in sizes.items():
        rows = got[got.source.isna() if source is None else got.source == source]
        assert (rows.source_size == size).all()
        assert rows.target.to_numpy() == pytest.approx(want[source])
        assert rows.copies.between(0, 2).all()
        if source not in ("long", "empty"):  # one document alone cannot come nearer
            assert abs((rows["size"] * rows.copies).sum() - want[source]) <= 1
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    columns = ["doc_id", "text", "source", "copies"]
    assert sorted(map(str, got[columns].values.tolist())) == sorted(map(str, again[columns].values.tolist()))
    repeated = mixing.repeat_rows(mixing.mix_sources(docs))
    assert repeated.count() == got.copies.sum()


def test_no_documents(spark):
    docs = _documents(spark).limit(0).withColumn("size", mixing.n_words("text"))
    assert mixing.mix_sources(docs).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_nearest_sum_matches_all_choices(seed):
    rng = np.random.default_rng(seed)
    lengths = np.unique(rng.integers(0, 40, 4))
    spare = rng.integers(0, 4, len(lengths))
    budget = int(rng.integers(0, 90))
    chosen = mixing.nearest_sum(lengths, spare, budget)
    assert (0 <= chosen).all() and (chosen <= spare).all()
    sums = [sum(n * length for n, length in zip(choice, lengths)) for choice in product(*(range(s + 1) for s in spare))]
    assert abs(chosen @ lengths - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_leave_a_small_search():
    lengths, counts = np.arange(2, 5000), np.full(4998, 300)
    for budget in (0, 17, 123_456_789, int(lengths @ counts)):
        used = mixing.documents_per_length(lengths, counts, budget)
        assert used @ lengths == budget or budget == 1
        assert (used <= counts).all()


def test_words_of_each_document(spark, sf0001):
    got = mixing.mix_documents(spark, sf0001).toPandas().set_index("doc_id")
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").toPandas().set_index("doc_id").text
    assert (got["size"] == texts.map(lambda t: len((t or "").encode().split())).loc[got.index]).all()
    assert (got.taken % got["size"].clip(lower=1) == 0).all() and (got.taken <= 2 * got["size"]).all()
