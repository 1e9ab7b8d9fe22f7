"""The corpus pipeline over a few documents made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}x" for _ in range(n))


def write_tables(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string, kind string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not (x or "").isupper())) for i, x, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 40))], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_decision_takes_effect(spark, scratch_dir):
    rows = [(i, prose(i), "clean") for i in range(30)] + [(100 + i, prose(i).upper() + "!!", "junk") for i in range(30)]
    rows += [(200, prose(3) + " more", "copy"), (201, prose(50) + " " + prose(99, 40), "leak"), (None, prose(51) + " " + prose(99, 40), "leak")]
    rows += [(202, prose(60) + " mail me@home.org now", "mail"), (203, prose(61), "twice"), (203, prose(61), "twice"), (None, prose(62), "no id")]
    write_tables(spark, scratch_dir, rows)
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kinds = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{i}")
        docs = spark.read.parquet(f"{scratch_dir}/{i}")
        assert docs.columns == ["doc_id", "text", "kind"]
        kinds.append({r.kind: r["count"] for r in docs.groupBy("kind").count().collect()})
    whole = {"clean": 30, "mail": 1, "no id": 1}
    assert kinds[0] == {**whole, "copy": 1, "leak": 2, "twice": 2}
    assert kinds[1] == {**whole, "leak": 2, "twice": 1}
    assert kinds[2] == kinds[3] == {**whole, "twice": 1}
    assert [r.text[-15:] for r in docs.where("kind = 'mail'").collect()] == ["ail <email> now"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir)
    assert packed.select("doc_id").distinct().count() == 33


def test_different_texts_under_one_id_stay(spark, scratch_dir):
    rows = [(1, prose(1), "a"), (1, prose(2), "b"), (1, prose(2), "b"), (2, prose(1) + " more", "copy"), (3, prose(3), "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kind string")
    kept = corpus_pipeline.one_of_each(spark, docs, scratch_dir)
    assert sorted((r.doc_id, r.kind) for r in kept.collect()) == [(1, "a"), (1, "b"), (3, "c")]


def test_empty_and_null_texts_pass_through(spark, scratch_dir):
    write_tables(spark, scratch_dir, [(1, None, "a"), (2, "", "b"), (3, "one", "c")])
    assert corpus_pipeline.run(spark, scratch_dir).select("doc_id").distinct().count() == 2


def test_columns_named_like_the_stages_own_stay(spark, scratch_dir):
    rows = [(1, prose(1), 7, 8), (2, prose(1) + " more", 7, 8), (3, prose(99, 40), 7, 8), (4, prose(4), None, 9)]
    write_tables(spark, scratch_dir, [(i, x, "a") for i, x, *_ in rows])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row_key int, leak int")
    for stage in (corpus_pipeline.one_of_each, corpus_pipeline.without_benchmark):
        docs = stage(spark, docs, scratch_dir)
    assert docs.columns == ["doc_id", "text", "row_key", "leak"]
    assert sorted((r.doc_id, r.row_key, r.leak) for r in docs.collect()) == [(1, 7, 8), (4, None, 9)]
