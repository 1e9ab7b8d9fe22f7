"""Operators for training data against brute force, exact round trips and held-out
rows. All texts, addresses and card numbers here are made up for the tests."""

import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

pytest.importorskip("finspark.llm")

from pyspark.sql import functions as F

from finspark.llm.components import connected_components
from finspark.llm.decontamination import benchmark_overlaps
from finspark.llm.labelled import is_held_out, labelled_sample
from finspark.llm.language import Network, fit_language, position_probabilities, predict_language, slopes, states
from finspark.llm.near_duplicates import FREQUENCIES, WordRuns, digest, near_duplicates, signed_rows, texts_of, weighted_samples
from finspark.llm.packing import pack_documents
from finspark.llm.personal_data import personal_data, redacted, span_list
from finspark.llm.quality import fit_neighbours, quality_scores
from finspark.llm.spot_signatures import fingerprints, likeness, with_next
from finspark.llm.token_counts import TokenCounter, token_counts
from finspark.llm.toxicity import fit_toxicity, toxicity_scores
from finspark.llm.url_filter import judge_urls

ODD = [None, "", " ", "word", "a  b\n\n c", "<|endoftext|> x<|endoftext|>", "don't we'll", "漢字 ﬁ é İ,", "!!!", "x" * 5000]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Documents with columns whose names clash with the operators' own."""
    rows = [(i, x, "row", 1.0, ["key"]) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kind string, score double, words array<string>").repartition(3)


def prose(seed, n, words=4000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(words)}x" for _ in range(n)]


def random_texts(n, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice("aab  c'stre\n\t é漢!!..$123 ,") for _ in range(rng.randrange(80))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path, texts = vocabulary("byte_bpe_50k.json"), ODD + random_texts(300)
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in token_counts(documents(spark, texts), path, limit=20).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 20)
    assert token_counts(documents(spark, texts).limit(0), path).count() == 0


def test_counts_do_not_depend_on_what_is_remembered():
    texts = random_texts(200)
    path = vocabulary("byte_bpe_50k.json")
    forgetful = TokenCounter(path, remembered=5)
    assert [forgetful.count([x])[0] for x in texts] == TokenCounter(path).count(texts)


def test_packing_is_a_round_trip_without_gaps(spark):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    texts = ODD + random_texts(200) + [" ".join(prose(9, 3000)), " ".join(prose(8, 700))] * 3
    pieces = pack_documents(documents(spark, texts), path, pool_tokens=20_000).toPandas()
    library = Tokenizer.from_file(path)
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.token_ids), dtype="<u4").tolist()
        assert ids == [*library.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.length.sum() == own.context.iloc[0] <= 4096 and own.context.nunique() == 1
    steps = pieces.groupby("step_group").agg(tokens=("length", "sum"), sizes=("context", "nunique"))
    assert steps.tokens.max() <= 65_536 + 4096 and steps.sizes.max() == 1
    assert pack_documents(documents(spark, texts).limit(0), path).count() == 0


RULES = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("w.a.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/es/", "allow")]
URLS = [None, "", "a.com/en/", "http://A.com/en/1?x=/", "http://w.a.com/en/", "http://ba.com/en/", "http://x.w.a.com/en/q#f", "ftp://net/es/",
        "http://a.net/es", "http://a.net/es/x/y/", "http://com", "http://com?x", "://com/a://b", "http://a.com/en/1?x=/", "http://\n.com/\n/"]


def judged(url):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", after)[0]
    path = re.match(r"[^?#]*", after[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS * 2)], "page_id bigint, url string, rule string")
    listed = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for blocks in (1, 1 << 20):  # one block lets nearly everything through to the exact join
        found = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, listed, max_blocks=blocks).collect()}
        assert found == {i: judged(u) for i, u in enumerate(URLS * 2)}
    assert {r.verdict for r in judge_urls(pages, listed.limit(0)).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), listed).count() == 0


def labelled(spark, make, n=600):
    rng = random.Random(5)
    rows = [(i, *make(rng)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int")


def held_out_errors(rows, scores, cut=0.5):
    held = rows.where(is_held_out(3, 1)).join(scores, "doc_id")
    return held.where((F.col("score") >= cut) != (F.col("label") == 1)).count() / held.count()


def test_factorization_machine_learns_a_pair_of_harmless_terms(spark):
    def make(rng):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [*(rng.choice("red blue green grey".split()) for _ in range(8)), *["insultive"] * a, *["groupname"] * b]
        rng.shuffle(words)
        return " ".join(words), int(a and b)

    rows = labelled(spark, make)
    machine = fit_toxicity(labelled_sample(rows.select("doc_id", "text"), rows.where(~is_held_out(3, 1)).select("doc_id", "label"), 500))
    assert held_out_errors(rows, toxicity_scores(spark, rows, machine)) < 0.02
    odd = toxicity_scores(spark, documents(spark, ODD), machine).toPandas()
    assert len(odd) == len(ODD) and odd.score.between(0, 1).all()
    one_class = toxicity_scores(spark, rows, fit_toxicity(rows.where("label = 0").select("text", "label"))).agg(F.countDistinct("score")).first()[0]
    assert one_class == 1


def test_terms_that_count_only_in_pairs_among_thousands_are_learned(spark):
    def make(rng):  # either word alone says nothing: both or neither make the label
        a, b = rng.random() < 0.5, rng.random() < 0.5
        words = [*(f"w{chr(97 + n % 26)}{chr(97 + n // 26 % 26)}{chr(97 + n // 676)}" for n in rng.choices(range(3000), k=20)), *["insultive"] * a, *["groupname"] * b]
        return " ".join(words), int(a == b)

    rows = labelled(spark, make, 3000)
    machine = fit_toxicity(rows.where(~is_held_out(3, 1)).select("text", "label"))
    assert held_out_errors(rows, toxicity_scores(spark, rows, machine)) < 0.1


def test_neighbours_vote_for_prose(spark):
    def make(rng):
        good = rng.random() < 0.7
        words = [f"w{rng.randrange(900)}" for _ in range(rng.randrange(5, 60))]
        return " ".join(words if good else [w.upper() + "!!" for w in words]), int(good)

    rows = labelled(spark, make)
    machine = fit_neighbours(rows.where(~is_held_out(3, 1)).select("text", "label"))
    assert held_out_errors(rows, quality_scores(spark, rows, machine)) < 0.02
    odd = quality_scores(spark, documents(spark, ODD), machine).toPandas()
    assert len(odd) == len(ODD) and odd.score.between(0, 1).all()
    nothing = fit_neighbours(rows.limit(0).select("text", "label"))
    assert quality_scores(spark, rows.limit(3), nothing).agg(F.min("score")).first()[0] == 1


def test_network_gradient_equals_differences():
    rng = np.random.default_rng(1)
    at = [rng.normal(0, 0.5, s) for s in ((2, 256, 9), (2, 3, 9), (2, 3, 2), (2,))]
    windows, labels = rng.integers(97, 100, (4, 6)).astype(np.uint8), np.array([0, 1, 1, 0])

    def loss(parts):
        net = Network(*parts, ("a", "b"))
        return -np.log(position_probabilities(net, states(net, windows))[:, np.arange(4), labels]).mean()

    found = slopes(Network(*at, ("a", "b")), windows, labels)
    for part, place in ((0, (0, 97, 1)), (0, (1, 98, 7)), (1, (0, 1, 2)), (1, (1, 0, 8)), (2, (1, 2, 0)), (3, (1,))):
        up, down = [x.copy() for x in at], [x.copy() for x in at]
        up[part][place] += 1e-2
        down[part][place] -= 1e-2
        assert found[part][place] == pytest.approx((loss(up) - loss(down)) / 2e-2, abs=2e-4)


def test_languages_of_held_out_texts(spark):
    def make(rng):
        label = rng.randrange(2)
        return " ".join(rng.choice(("the and with that ing".split(), "der und mit dass ung".split())[label]) for _ in range(30)), label

    rows = labelled(spark, make)
    net = fit_language(rows.where(~is_held_out(3, 1)).select("text", F.when(F.col("label") == 1, "de").otherwise("en").alias("label")), 2)
    found = rows.where(is_held_out(3, 1)).join(predict_language(spark, rows, net), "doc_id")
    assert found.where((F.col("lang_pred") == "de") != (F.col("label") == 1)).count() < 0.02 * found.count()
    odd = {r.doc_id: r for r in predict_language(spark, documents(spark, ODD), net).collect()}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {0, 1, 2, 8} and odd[0].score == 0
    signs = predict_language(spark, documents(spark, ["²", "½ ①", "x²", "5 ª"]), net).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in signs] == [True, True, False, False]  # digits of any form are no letters
    nothing = fit_language(rows.limit(0).select("text", F.lit("de").alias("label")))
    assert {r.lang_pred for r in predict_language(spark, rows.limit(3), nothing).collect()} == {"und"}


FORMS = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
         ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"))


def is_valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return {"ip": lambda: max(map(int, value.split("."))) <= 255, "phone": lambda: 9 <= len(digits) <= 15}.get(kind, lambda: True)()


def test_personal_data_equals_plain_forms(spark):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("ab1234567890 0123..@-+()  é漢\n x_%4") for _ in range(rng.randrange(120))) for _ in range(800)]
    texts += ["a@b.c_d@e.f, 4111 1111 1111 1111 and +1 (909) 555-7013", "1" * 20_000 + " " + "a@" * 2000 + ".b" * 5000]
    found = {r.doc_id: r.base for r in personal_data(documents(spark, texts)).select(
        "kept.doc_id", span_list(F.filter("spans", lambda s: s["kind"] < 4)).alias("base")).collect()}
    for i, text in enumerate(texts[:-1]):
        spans = sorted((m.start(), k, m.end()) for k, (kind, form) in enumerate(FORMS) for m in re.finditer(form, text or "") if is_valid(kind, m[0]))
        assert found[i] == ",".join(f"{FORMS[k][0]}:{a}:{b}" for a, k, b in spans)
    assert len(found) == len(texts) and personal_data(documents(spark, texts).limit(0)).count() == 0


def test_context_finds_identifiers_of_unknown_form(spark):
    texts = [f"Write to customer number u{i}@x.org today" for i in range(12)] + ["Ask customer number QZ-77-1234 soon", "see page no. QZ-88-1234 soon"]
    docs = documents(spark, texts)
    found = {r.doc_id: r.text for r in personal_data(docs, keep=("doc_id", "text")).select("kept.doc_id", redacted(F.col("kept.text"), F.col("spans")).alias("text")).collect()}
    assert found[12] == "Ask customer number <identifier> soon" and found[13] == texts[13]
    assert found[0] == "Write to customer number <email> today"


def test_identifiers_found_by_context_induce_further_contexts(spark):
    texts = [f"Write to customer number u{i}@x.org today" for i in range(100)]
    texts += [f"Ask customer number QZ-77-{i:04} soon" for i in range(10)] + [f"the member code QZ-77-{i:04} lapsed" for i in range(10)]
    texts += ["the member code KX-9-55 lapsed", "on page no. KX-9-66 of it"]  # the first follows no known form anywhere
    found = {r.doc_id: r.spans for r in personal_data(documents(spark, texts)).select("kept.doc_id", span_list(F.col("spans")).alias("spans")).collect()}
    assert found[120] == "identifier:16:23" and found[121] == ""


def test_benchmark_passages_survive_replaced_words(spark):
    item = prose(1, 60)
    changed = [w if i % 5 else "other" for i, w in enumerate(item)]
    texts = ODD + [" ".join(prose(2, 300) + item[10:40] + prose(3, 30)), " ".join(prose(4, 50) + changed), " ".join(prose(5, 4000)), " ".join(item[:8] + prose(6, 40)), "One, two three four five six SEVEN eight"]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "one two three four five six seven eight"), (9, None), (10, "too short")], "item_id bigint, text string")
    first = len(ODD)
    for rows in (500_000, 0):  # with the seeds broadcast, and with a filter of them
        found = benchmark_overlaps(documents(spark, texts), items, broadcast_rows=rows).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(first, 7), (first + 1, 7), (first + 4, 8)}
    assert benchmark_overlaps(documents(spark, texts), items.limit(0)).count() == 0


def test_benchmark_copies_with_every_third_to_fifth_word_replaced(spark):
    items = [prose(100 + n, n) for n in (12, 15, 16, 38, 59)]
    texts = [" ".join(prose(n, 40) + [w if i % gap != gap - 1 else "other" for i, w in enumerate(item)] + prose(n + 9, 40))
             for n, item in enumerate(items) for gap in (3, 4, 5)]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")
    found = benchmark_overlaps(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i // 3) for i in range(len(texts))}


def test_hits_carry_only_the_words_around_them(spark):
    items = spark.createDataFrame([(7, " ".join(prose(1, 40)))], "item_id bigint, text string")

    def joins(plan):
        below = [plan.children().apply(i) for i in range(plan.children().size())]
        return [plan] * (plan.nodeName() == "Join") + [x for part in below for x in joins(part)]

    for rows in (200_000, 0):
        plan = benchmark_overlaps(documents(spark, ["a"]), items, broadcast_rows=rows)._jdf.queryExecution().optimizedPlan()
        columns = {x.output().apply(i).name() for x in joins(plan) for i in range(x.output().size())}
        assert "near" in columns and "words" not in columns


def test_passage_from_the_middle_of_a_very_long_item(spark):
    item = prose(1, 20_000, words=10 ** 6)
    texts = [" ".join(prose(2, 100) + item[9_000:9_040] + prose(3, 100)), " ".join(item[-12:]), " ".join(prose(4, 300))]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string")
    for rows in (200_000, 0):
        found = {r.doc_id: r.overlap for r in benchmark_overlaps(documents(spark, texts), items, broadcast_rows=rows).collect()}
        assert set(found) == {0, 1} and found[1] == 12 and found[0] >= 32


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0


def test_fingerprints_and_next_documents(spark):
    text = " ".join(w + (" the" if i % 3 == 0 else "") for i, w in enumerate(prose(1, 300)))
    texts = ODD + [text, text[:-300] + " the other end", " ".join(prose(2, 300))]
    rows = with_next(documents(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    found = {r.doc_id: r for r in fingerprints(rows, {"a": "text", "b": "next_text"}).withColumn("near", likeness("a", "b", 0.2)).collect()}
    assert [found[i].next_text for i in range(len(texts))] == [x or "" for x in texts[1:] + texts[:1]]
    n = len(ODD)
    assert found[n].near == pytest.approx(jaccard(set(found[n].a), set(found[n + 1].a))) and found[n].near > 0.6
    assert found[n + 1].near < 0.1


def test_samples_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(3)
    left = rng.integers(0, 2 ** 63, 400).astype(np.uint64)
    right = np.concatenate([left[:320], rng.integers(0, 2 ** 63, 80).astype(np.uint64)])
    drawn = weighted_samples(np.concatenate([left, right]), np.ones(800, np.float32), np.array([0, 400]), 2000)
    assert (drawn[0] == drawn[1]).mean() == pytest.approx(320 / 480, abs=0.04)


def test_each_text_is_signed_with_one_pass_over_its_words():
    class Counted(WordRuns):
        read: list[str] = []

        def words(self, text):
            self.read.append(text)
            return super().words(text)

    texts = ["One two, THREE -- four's five six", "one two three fours five *six*", "", " -- \t!", "?", "Straße ΟΔΟΣ, x² Σ-Α"]
    signed = signed_rows(pd.DataFrame({"doc_id": range(6), "text": texts}), Counted(), np.ones(FREQUENCIES, dtype=np.float32))
    assert Counted.read == texts
    assert signed["content"].nunique() == 5 and signed["content"][0] == signed["content"][1]
    assert [len(x) > 0 for x in signed["keys"]] == [True, True, False, False, False, True]
    plain = [["".join(filter(str.isalnum, x)).lower() for x in text.split()] for text in texts]
    for text, words in zip(texts, plain):
        assert WordRuns().words(text).tobytes() == b"".join(digest(x.encode()) for x in words if x)


def test_near_duplicate_classes_equal_brute_force(spark):
    base, texts = prose(1, 200), list(ODD) + ["", "word"]
    for i in range(40):  # a large group of near copies, all different
        texts.append(" ".join(w if (j + i) % 197 else f"new{i}" for j, w in enumerate(base)))
    texts += [" ".join(prose(10 + i, 100) + base[:60]) for i in range(20)]  # these only share a passage
    found = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    runs = [set(WordRuns()(x or "")[0].tolist()) for x in texts]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if jaccard(runs[i], runs[j]) >= 0.8 or (texts[i] or "") == (texts[j] or ""):
                a, b = sorted((classes[i], classes[j]))
                classes = [a if c == b else c for c in classes]
    assert found == dict(enumerate(classes))
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_only_texts_that_may_be_wanted_are_shuffled(spark):
    docs = documents(spark, [f"text {i}" for i in range(300)]).select("doc_id", "text")
    ids = spark.createDataFrame([(i,) for i in range(0, 300, 50)], "doc_id bigint")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = texts_of(docs, ids)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")  # the filter comes first
        assert sorted(map(tuple, found.collect())) == [(i, f"text {i}") for i in range(0, 300, 50)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_copies_that_resemble_only_their_original_are_one_class(spark):
    texts = []
    for family in range(2):
        original, rng = prose(50 + family, 200), random.Random(family)
        for i in range(300):
            edited = list(original)
            for place in rng.sample(range(5, 195), 3):
                edited[place] = f"new{i}at{place}"
            texts.append(" ".join(edited))
        texts.append(" ".join(original))
    found = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 301 * 301 for i in range(602)}


def similar_pairs(texts, least):
    """All pairs with a weighted Jaccard similarity of ``least`` or more, for texts that
    repeat no run of words."""
    runs = [WordRuns()(x)[0] for x in texts]
    known, columns, seen = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    weights = (2 + np.log1p(len(texts) / seen) / np.log1p(len(texts))) / 3
    held = np.zeros((len(texts), len(known)), dtype=np.float32)
    held[np.repeat(np.arange(len(texts)), [len(x) for x in runs]), columns] = 1
    sizes = held @ weights
    both = (held * weights.astype(np.float32))[:, seen > 1] @ held[:, seen > 1].T
    return [(a, b) for a, b in zip(*np.nonzero(both >= least * (sizes[:, None] + sizes - both))) if a < b]


def test_links_in_a_large_family_and_beside_a_common_passage_are_found(spark):
    rng, original, passage = random.Random(4), prose(70, 300), prose(71, 60)
    texts = [" ".join(original)]
    for i in range(1200):  # from hardly edited copies to some that are like no other
        edited = list(original)
        for place in rng.sample(range(300), rng.randrange(1, 12)):
            edited[place] = f"new{i}at{place}"
        texts.append(" ".join(edited))
    for i in range(500):  # texts with a common passage, each with one near copy
        own = prose(1000 + i, 60)
        texts += [" ".join(passage + own), " ".join(passage + own[:-3] + ["end"])]
    found = {r.doc_id: r.class_id for r in near_duplicates(documents(spark, texts)).collect()}
    pairs = similar_pairs(texts, 0.8)
    assert np.mean([found[a] == found[b] for a, b in pairs]) > 0.98
    linked = {x for pair in pairs for x in pair}
    together = {x for a, b in pairs if found[a] == found[b] for x in (a, b)}
    assert len(together) >= 0.95 * len(linked) and len(linked) > 1500
    sizes = Counter(found.values())
    assert all(sizes[found[i]] == 2 for i in range(1201, len(texts)))  # the passage alone links none


def test_every_pair_among_many_half_alike_texts_is_found(spark, monkeypatch):
    rng, original, texts = random.Random(6), prose(80, 300), []
    for i in range(600):  # too unlike the original and each other, but each with one near copy
        edited = list(original)
        for place in rng.sample(range(300), 12):
            edited[place] = f"new{i}at{place}"
        texts.append(" ".join(edited))
        for place in rng.sample(range(300), 5):
            edited[place] = f"other{i}at{place}"
        texts.append(" ".join(edited))
    pairs = {i: i // 2 * 2 for i in range(1200)}
    for block in (1000, 50):  # the second deals each key's members into several blocks
        monkeypatch.setattr("finspark.llm.near_duplicates.BLOCK", block, raising=False)
        assert {r.doc_id: r.class_id for r in near_duplicates(documents(spark, texts), threshold=0.75).collect()} == pairs


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 160)}, 5: 5}


def test_held_out_fold_is_a_plain_checksum(spark):
    found = spark.range(50).select("id", is_held_out(3, 1, "id").alias("held")).collect()
    assert [r.held for r in found] == [crc32(str(r.id).encode()) % 3 == 1 for r in found]
