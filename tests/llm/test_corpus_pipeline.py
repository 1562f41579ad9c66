"""Stages of the corpus pipeline on small tables.  All texts are made up for these tests."""

import corpus_pipeline


def _words(n, name="word"):
    return [f"{name}{k}" for k in range(n)]


def test_texts_with_four_fifths_in_common_are_near_duplicates(spark):
    base = _words(200)
    changed = ["changed" if k in (30, 80, 120, 170) else w for k, w in enumerate(base)]  # 176 of 216 shingles
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(changed)), (3, " ".join(_words(200, "other")))],
                                 "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_rows_that_repeat_an_id(spark):
    """Of equal rows one stays, and a near-duplicate goes though another text has its id."""
    first, second = " ".join(_words(100)), " ".join(_words(100, "other"))
    docs = spark.createDataFrame([(5, first), (5, first), (5, second), (3, second + " end"), (7, None), (None, first)],
                                 "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(5, first), (3, second + " end"), (7, None), (None, first)], key=str)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    """Every stage but the last returns the input's columns and values, whatever their names."""
    texts = {1: " ".join(_words(80)), 2: " ".join(_words(80, "other")), 3: " ".join(_words(80, "third"))}
    schema = "row_id string, doc_id long, quality int, text string, n_lines string, n_chars int, others double, kept int"
    docs = spark.createDataFrame([(f"r{i}", i, i, t, "many", len(t), 0.5, 7) for i, t in texts.items()], schema)
    spark.createDataFrame([("b1", " ".join(_words(40, "third")))], "item_id string, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.schema.simpleString() == docs.schema.simpleString(), name
        clean = [r for r in docs.collect() if name != "contamination" or r.doc_id != 3]
        assert sorted(got.collect()) == sorted(clean), name
