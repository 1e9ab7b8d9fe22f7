"""Ranked search, sharding and phrases against plain versions. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

pytest.importorskip("finspark.llm")

from finspark.llm import ranked_search
from finspark.llm.collocations import collocations
from finspark.llm.ranked_search import Tree, search, search_documents
from finspark.llm.sharding import ID_BITS, sharded, whole_texts, write_shards

ODD = [None, "", " \t ", ".,;", "One", "É é é a.b a.b", "x" * 3000, "a\x00b a\x00b", "漢字 漢字 k1\nk1"]


def sentences(seed, n, words=60):
    rng = random.Random(seed)
    draw = [f"w{int(rng.paretovariate(0.7)) % words}" for _ in range(n)]
    return " ".join(x + rng.choice(["", "", "", "", ",", ".", "\n", "\tA"]) for x in draw)


def documents(spark, texts, ids=None):
    """Documents with columns whose names clash with the operators' own."""
    langs = ["en", "de", None, "und"]
    rows = [(i if ids is None else ids[i], x, langs[i % 4], 1.0, "key", 5) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score double, `key` string, `rank` int").repartition(3)


# ---------------------------------------------------------------- ranked search

def plain_search(texts, ids, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = [(i, Counter(terms(x))) for i, x in zip(ids, texts)]
    docs = [(i, x) for i, x in docs if x]
    n, total = len(docs), sum(x.total() for _, x in docs)
    df = Counter(t for _, x in docs for t in x)
    out = []
    for item, text in items:
        found = []
        for i, x in docs:
            m = 75 + 25 * x.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * x[t] // (1000 * x[t] + 12 * m)) for t in terms(text))
            found += [(-score, i)] if score else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_search_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES", 17)
    monkeypatch.setattr(ranked_search, "PILOT", 50)
    texts = ODD + [sentences(i, 5 + i % 90, 400) for i in range(500)] + [sentences(3, 40, 400)] * 40
    ids = random.Random(1).sample(range(10_000), len(texts))
    items = [(i, sentences(900 + i, 12, 400)) for i in range(40)] + [(77, "One É"), (78, None), (79, "unseen"), (80, texts[-1])]
    queries = spark.createDataFrame([(i, x, 1) for i, x in items], "item_id bigint, text string, query int")
    found = search_documents(documents(spark, texts, ids), queries, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(texts, ids, items, 7)


def test_search_of_empty_tables(spark):
    docs, queries = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search_documents(docs.limit(0), queries).count() == 0
    assert search_documents(docs, queries.limit(0)).count() == 0
    assert search_documents(docs.limit(0), queries.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_trees_pass_over_most_pairs_and_lose_none():
    rng = np.random.default_rng(5)
    topic = np.repeat(np.arange(16), 40)
    docs = (rng.random((640, 160)) < np.where(np.arange(160) // 10 == topic[:, None], 0.9, 0)).astype(np.float32) * 1000
    weights = np.zeros((32, 160))
    for i in range(32):
        weights[i, i // 2 * 10 + rng.integers(0, 10, 5)] = 7
    exact = docs.astype(float) @ weights.T
    weakest = np.sort(exact, axis=0)[-10]
    tree, queries = Tree(docs, (256, 32), np.ones(160)), Tree(weights, (32, 4), np.ones(160))
    place, query, score = search(tree, queries, weakest)
    assert sorted(zip(place, query, score)) == [(i, j, exact[i, j]) for i, j in zip(*np.nonzero((exact >= weakest) & (exact > 0)))]
    leaves = tree.levels[2].astype(float) @ queries.levels[2].T
    assert (leaves >= weakest[queries.order].reshape(-1, 4).min(axis=1)).mean() < 0.5


# ---------------------------------------------------------------- sharding

def check_shards(rows, texts):
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    for own in by_shard.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    want = Counter((i, len((x or "").encode()) + 1, crc32((x or "").encode())) for i, x in enumerate(texts))
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    return {shard: sum(r.size for r in own) for shard, own in by_shard.items()}


def test_shards_have_nearly_equal_bytes(spark):
    texts = ODD + [sentences(i, 3 + i % 200) for i in range(4000)] + [sentences(5, 90)] * 2000
    rows = sharded(documents(spark, texts), 8).collect()
    sizes = check_shards(rows, texts)
    mean = sum(sizes.values()) / 8
    assert sorted(sizes) == list(range(8)) and all(abs(x - mean) < 0.03 * mean + 3001 for x in sizes.values())
    shards = defaultdict(set)
    for r in rows:
        shards[r.text_crc32].add(r.shard)
    assert sum(len(x) > 1 for x in shards.values()) == 1  # only the text with 2,000 copies is cut


def test_a_poor_sample_is_mended_by_cutting_overfull_ranges(spark):
    texts = [sentences(i, 50) for i in range(3000)]
    sizes = check_shards(sharded(documents(spark, texts), 4, ranges=16, samples=1).collect(), texts)
    assert max(sizes.values()) < 1.1 * sum(sizes.values()) / 4


def test_borders_keep_texts_whole_unless_they_are_large():
    def text(n, part=0):
        return n << ID_BITS | part

    assert whole_texts([text(1, 9), text(2, 5), text(2, 7), text(2, 8), text(4, 1)]) == [text(1), text(2), text(2, 7), text(2, 8), text(4)]


def test_shards_of_odd_tables(spark):
    assert sharded(documents(spark, ["a"]).limit(0)).count() == 0
    assert len(check_shards(sharded(documents(spark, ["a"])).collect(), ["a"])) == 1
    rows = sharded(documents(spark, ["same"] * 50, [None] * 50), 4).collect()
    assert len({(r.shard, r.slot) for r in rows}) == 50


def test_written_shards_are_a_round_trip(spark, scratch_dir):
    docs = documents(spark, ODD + [sentences(i, 30) for i in range(300)]).drop("key")
    write_shards(docs, f"{scratch_dir}/shards", 4)
    back = spark.read.parquet(f"{scratch_dir}/shards")
    assert back.select("shard").distinct().count() == 4
    assert sorted(map(repr, back.drop("shard").collect())) == sorted(map(repr, docs.collect()))
    with pytest.raises(ValueError):
        write_shards(back, f"{scratch_dir}/again")


# ---------------------------------------------------------------- phrases

def plain_collocations(rows, support, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            own = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
    out = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= support}
        absorbed = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * a >= 80 * n[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
            if p not in absorbed:
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_phrases_equal_a_plain_version(spark):
    texts = ODD + [sentences(i, 60, 40) for i in range(300)] + ["New York City hall, of the"] * 40 + ["A B c D. a b C d"] * 30 + ["of the of the of the"] * 30
    docs = documents(spark, texts)
    found = collocations(docs, top=150, support=12)
    want = plain_collocations([(r.text, r.lang) for r in docs.collect()], 12, 150)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == want and len(want) > 300


def test_phrases_of_tables_without_any(spark):
    assert collocations(documents(spark, ["a b"]).limit(0)).count() == 0
    assert collocations(documents(spark, ODD)).count() == 0
