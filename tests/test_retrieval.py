"""Exact k-NN against brute force, and context assembly."""

from collections import Counter

import numpy as np

from finspark.operators import retrieval as ret


def vectors(spark):
    rng = np.random.default_rng(11)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)], 0) for i in range(60)]
    rows.append((100, rows[3][1], 0))           # an exact copy under another id
    rows.append((101, None, 0))                 # no vector
    rows.append((102, [1.0, 2.0, 3.0], 0))      # another length
    rows.append((103, [1.0, 2.0, 4.0], 0))
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def brute(rows, k):
    out = {}
    for qid, qv, _ in rows:
        if qv is None:
            continue
        cands = []
        for cid, cv, _ in rows:
            if cid == qid or cv is None or len(cv) != len(qv):
                continue
            d = float(np.sum((np.array(qv, dtype=np.float64) - np.array(cv, dtype=np.float64)) ** 2))
            cands.append((d, cid))
        out[qid] = sorted(cands)[:k]
    return out


def test_knn_matches_brute_force_for_any_block_count(spark):
    df = vectors(spark)
    want = brute([tuple(r) for r in df.collect()], 5)
    for rows in (1, 7, 16_000):
        got = {}
        for r in ret.knn_l2(df, 5, block_rows=rows).collect():
            got.setdefault(r["query_id"], []).append((r["rank"], r["distance"], r["neighbor_id"]))
        assert set(got) == set(want)
        for q, items in got.items():
            items.sort()
            assert [n for _, _, n in items] == [c for _, c in want[q]]
            assert np.allclose([d for _, d, _ in items], [d for d, _ in want[q]], rtol=1e-12, atol=1e-12)
    top = {r["query_id"]: r for r in ret.knn_l2(df, 1).collect()}
    assert top[3]["neighbor_id"] == 100 and top[3]["distance"] == 0.0
    assert top[102]["neighbor_id"] == 103


def test_two_blocks_of_vectors_meet_in_one_cell(spark, monkeypatch):
    met = []

    def exchanged(rows, tasks, cell):
        met.append(rows)
        return whole(rows, tasks, cell)

    whole = type(vectors(spark)).repartitionById
    monkeypatch.setattr(type(vectors(spark)), "repartitionById", exchanged)
    plan = ret.knn_l2(vectors(spark), 5, block_rows=7)._jdf.queryExecution().executedPlan().toString()
    copies = Counter(r["vec_id"] for rows in met for r in rows.select("vec_id").collect())
    blocks = max(copies.values())
    assert set(copies.values()) == {blocks}  # each vector travels once for each block
    cells = {r["cell"] for rows in met for r in rows.select("cell").collect()}
    assert cells <= set(range(blocks * (blocks + 1) // 2)) and len(cells) > blocks
    assert plan.count("Exchange") == 3  # both sides of the cells, and the merge


def test_repeated_rows_are_neighbours_as_often_as_they_come(spark):
    rows = [(1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [3.0, 0.0], 0)]
    found = ret.knn_l2(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), 3).collect()
    assert sorted((r["query_id"], r["rank"], r["neighbor_id"], r["distance"]) for r in found) == [
        (1, 1, 2, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 9.0), (2, 1, 1, 1.0), (2, 2, 1, 1.0), (2, 3, 3, 4.0),
        (3, 1, 2, 4.0), (3, 2, 2, 4.0), (3, 3, 1, 9.0)]


def test_vectors_without_a_length_disturb_no_others(spark):
    rows = [tuple(r) for r in vectors(spark).collect()]
    odd = [(200, [float("nan")] * 8, 0), (201, [float("inf")] + [0.0] * 7, 0), (202, [1.0, 2.0, float("nan")], 0)]
    got = {}
    for r in ret.knn_l2(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), 5, block_rows=30).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["neighbor_id"]
    want = brute(rows, 5)
    for q, near in want.items():
        assert [got[q][i + 1] for i in range(len(near))] == [c for _, c in near]
    assert [got[200][i] for i in range(1, 6)] == [0, 1, 2, 3, 4]  # no distance is a number, so by id
    assert got[102] == {1: 103, 2: 202} and got[202] == {1: 102, 2: 103}


def test_context_in_rank_order(spark):
    nb = spark.createDataFrame([(1, 1, 10, 0.1), (1, 2, 11, 0.2), (1, 3, 12, 0.3), (2, 1, 99, 0.1)],
                               "query_id long, rank int, neighbor_id long, distance double")
    docs = spark.createDataFrame([(10, "first"), (12, "third"), (11, None)], "doc_id long, text string")
    got = {r["query_id"]: r for r in ret.retrieve_context(nb.select("query_id").distinct(), nb, docs).collect()}
    assert got[1]["doc_ids"] == [10, 12] and got[1]["context"] == "first\n\nthird"
    assert got[2]["doc_ids"] == [] and got[2]["context"] is None


def test_texts_of_documents_that_no_query_needs_are_not_shuffled(spark):
    nb = spark.createDataFrame([(1, 1, 10, 0.1), (1, 2, 11, 0.2), (2, 1, 10, 0.1), (3, 1, 99, 0.5)],
                               "query_id long, rank int, neighbor_id long, distance double")
    docs = [(i, f"text {i}") for i in range(300)] + [(10, "again"), (None, "no id"), (11, None)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for id_type in ("long", "int"):
            found = ret.retrieve_context(nb.select("query_id").distinct(), nb, spark.createDataFrame(docs, f"doc_id {id_type}, text string"))
            plan = found._jdf.queryExecution().executedPlan().toString()
            if id_type == "long":
                fetched = plan[plan.index("SortMergeJoin [neighbor_id"):]
                assert "BroadcastHashJoin [block" in fetched  # the filter comes before the join's shuffle
            got = {r["query_id"]: (r["doc_ids"], r["context"]) for r in found.collect()}
            assert got == {1: ([10, 10, 11], "again\n\ntext 10\n\ntext 11"), 2: ([10, 10], "again\n\ntext 10"), 3: ([99], "text 99")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
