"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over consecutive words: the words under its marks are
hashed and the others may be anything. Seeds of the documents are joined with
those of the benchmark. Around each hit both texts are laid side by side, and the
number of equal words decides, in the best stretch that has most of its words
equal. A copied passage is so found although every third word was replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.functions.bloom import bits_of, block_of, bloom_blocks

#: Offsets of the hashed words. The gaps let in one other word in every four, in
#: every three, and at uneven distances.
SEEDS = ((0, 1, 2, 4, 5, 6), (0, 1, 3, 4, 6, 7), (0, 2, 3, 5, 7, 8))
SHORTEST = 7
#: Words that are compared on either side of a hit's first word.
BEFORE, AFTER = 24, 32
#: Least percentage of equal words in a copied stretch, and the fewest words of an
#: item for which that share of it is enough.
ALIKE, PARTIAL = 60, 12
FILTER_BLOCKS = 1 << 20


def hashed_words(text: str) -> Column:
    """Words of letters and digits in lower case, as 64-bit hashes."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def with_seeds(rows: DataFrame) -> DataFrame:
    """A row (``at``, ``key``) for each seed at each place of the array ``words``."""
    keys = [F.xxhash64(F.lit(i), *(F.get("words", F.col("at") + k) for k in seed)) for i, seed in enumerate(SEEDS)]
    # The outer form keeps Spark from testing the words' array a second time before.
    placed = rows.select("*", F.posexplode_outer("words").alias("at", "word")).drop("word")
    return placed.select("*", F.explode(F.array(*keys)).alias("key"))


def best_stretch(ours: Column, theirs: Column) -> Column:
    """Most equal words in a stretch of both arrays that has at least ``ALIKE``
    percent of them equal."""
    def from_place(same: Column, i: Column) -> Column:
        found = F.aggregate(
            F.slice(same, i + 1, F.size(same)), F.struct(F.lit(0).alias("all"), F.lit(0).alias("equal"), F.lit(0).alias("best")),
            lambda s, x: F.struct((s["all"] + 1).alias("all"), (s["equal"] + x).alias("equal"), F.when(
                (s["equal"] + x) * 100 >= (s["all"] + 1) * ALIKE, F.greatest(s["best"], s["equal"] + x)).otherwise(s["best"]).alias("best")))
        return found["best"]

    def longest(same: Column) -> Column:
        total = F.aggregate(same, F.lit(0), lambda n, x: n + x)
        stretches = F.array_max(F.transform(same, lambda x, i: F.when(x == 1, from_place(same, i)).otherwise(0)))
        return F.when(total < SHORTEST, total).when(total * 100 >= F.size(same) * ALIKE, total).otherwise(stretches)

    same = F.zip_with(ours, theirs, lambda a, b: F.when(a == b, 1).otherwise(0))
    return F.transform(F.array(same), longest)[0]  # so the words are compared once


def around(words: str, at: Column) -> Column:
    """The words of an array that are compared around the place ``at``."""
    return F.slice(words, F.greatest(F.lit(1), at + 1 - BEFORE), BEFORE + AFTER)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least: int = 10, broadcast_rows: int = 200_000,
                       id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``overlap`` (the equal words of the best stretch)
    and ``at`` (the words of the document before its first hit) for each document
    and benchmark item with an overlap of ``least`` or more.

    Of a short item 60% of the words are enough, or the whole if it has fewer than
    12; items of fewer than 7 words are not searched. Null and empty texts overlap with
    nothing, repeated rows count once, and other columns are not read.

    The benchmark's seeds are broadcast if there are at most ``broadcast_rows``,
    each with the words around it only: about half a kilobyte a row, however long
    the items are. Otherwise a Bloom filter of them is broadcast, and the documents'
    seeds that pass it are joined by a shuffle; the result is the same."""
    items = (benchmark.select(F.col(item_id_col).alias("item_id"), hashed_words(item_text_col).alias("words"))
             .where(F.size("words") >= SHORTEST))
    longest = max(map(max, SEEDS))
    seeds = (with_seeds(items).where(F.col("at") <= F.greatest(F.size("words") - 1 - longest, F.size("words") - SHORTEST))
             .select("key", "item_id", F.col("at").alias("item_at"), F.size("words").alias("length"),
                     around("words", F.col("at")).alias("item_near")).distinct())
    # A hit's row must not hold all words of its document: Spark keeps the rows of all
    # hits of a document at once. These few words are cut out for hits only.
    own = (with_seeds(docs.select(F.col(id_col).alias("doc_id"), hashed_words(text_col).alias("words")))
           .select("doc_id", "at", "key", around("words", F.col("at")).alias("near")))
    back = F.least(F.lit(BEFORE), F.col("at"), F.col("item_at"))
    if seeds.count() <= broadcast_rows:
        hits = own.join(F.broadcast(seeds), "key")
    else:
        passing = (own.withColumn("block", block_of("key", FILTER_BLOCKS))
                   .join(F.broadcast(bloom_blocks(seeds.select("key"), FILTER_BLOCKS)), "block")
                   .where(F.col("bits").bitwiseAND(bits_of("key")) == bits_of("key")).select("doc_id", "at", "key", "near"))
        hits = passing.join(seeds, "key")
    ours = F.slice("near", F.least(F.lit(BEFORE), F.col("at")) - back + 1, back + AFTER)
    theirs = F.slice("item_near", F.least(F.lit(BEFORE), F.col("item_at")) - back + 1, back + AFTER)
    # The test comes last: in the join's condition it would take the join, and with
    # it the seeds' rows, out of generated code.
    share = F.when(F.col("length") >= PARTIAL, F.ceil(F.col("length") * ALIKE / 100)).otherwise(F.col("length"))
    return (hits.select("doc_id", "item_id", "at", "length", best_stretch(ours, theirs).alias("overlap"))
            .groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"), F.min("at").alias("at"), F.max("length").alias("length"))
            .where(F.col("overlap") >= F.least(F.lit(least), share)).drop("length"))
