"""Frequent phrases of each language, found shard by shard.

Documents are dealt into a few shards. A phrase that reaches the support in the
whole corpus reaches its proportional part in at least one shard. So every shard
is mined completely at its lowered support, word by word longer: a phrase can only
be frequent there if the phrases without its first and without its last word are.
The union of all that is frequent somewhere is then counted exactly over all
documents.

Phrases frequent in a shard are remembered as bits of one table of fixed size. Two
phrases may share a bit, which lets more through to the exact count but loses none.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finspark.session import shuffles_released
from finspark.sources.files import new_run_dir

SHARDS, LONGEST = 4, 4
#: Bits of a cell that hold the shard, so there may be 64 shards.
CELL_BITS = 6
#: Size of the table of frequent phrases, and of the groups that Spark builds it in.
BITS, GROUP = 1 << 27, 1 << 15
#: A language's phrases are ranked in so many parts first.
PARTS = 200
#: Texts are read in portions of about so many characters.
PORTION = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)

#: A-Z in lower case, blanks as spaces, and all characters that end a piece as full stops.
PLAIN = bytes.maketrans(ascii_uppercase.encode() + b"\t,;:!?\n\x0b\x0c\r", ascii_lowercase.encode() + b" " + b"." * 9)
BLANK, END_OF_PIECE, END_OF_TEXT = b" .!"


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = (x ^ np.uint64(seed)) * MIX
    return x ^ (x >> np.uint64(31))


def hashes_of(langs: list[str]) -> np.ndarray:
    own = {x: int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in set(langs)}
    return np.array([own[x] for x in langs], dtype=np.uint64)


class Words:
    """The words of several texts one after the other: the ``text`` and ``piece`` that
    each is in, and ``hashes`` of the word and its text's language. A word's hash adds
    up those of its bytes and their places, so no word becomes an object of its own."""

    def __init__(self, texts: list[str], langs: np.ndarray):
        self.data = b"!".join(x.encode().translate(PLAIN) for x in texts)
        data = np.frombuffer(self.data, dtype=np.uint8)
        mark = (data == END_OF_PIECE) | (data == END_OF_TEXT)
        inside = np.concatenate([[False], ~mark & (data != BLANK), [False]])
        self.starts, self.ends = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        self.piece, self.text = np.cumsum(mark)[self.starts], np.cumsum(data == END_OF_TEXT)[self.starts]
        if len(self.starts):
            first = self.starts[0]
            place = np.arange(first, len(data)) - np.repeat(self.starts, np.diff(self.starts, append=len(data)))
            values = mixed(mixed(data[first:] + (place << 8).astype(np.uint64)), 1) * inside[1 + first:-1]
            self.hashes = mixed(mixed(np.add.reduceat(values, self.starts - first)) ^ langs[self.text], 2)
        else:
            self.hashes = np.zeros(0, dtype=np.uint64)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and hashes of all phrases of ``length`` words within pieces."""
        n = max(0, len(self.hashes) - length + 1)
        found = np.zeros(n, dtype=np.uint64)
        for i in range(length):
            found = mixed(found + self.hashes[i:i + n], length)
        first = np.flatnonzero(self.piece[:n] == self.piece[length - 1:length - 1 + n])
        return first, found[first]

    def phrase(self, first: int, length: int) -> str:
        return b" ".join(self.data[self.starts[first]:self.ends[first + length - 1]].split()).decode()


def places(phrases: np.ndarray, shard: np.ndarray | int) -> np.ndarray:
    """Bits of phrases frequent in a shard; shard -1 stands for any."""
    own = np.atleast_1d(shard).astype(np.int64).view(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed(phrases + own) % np.uint64(BITS)


def is_set(table: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (table[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // PORTION, sort=False):
                yield part


def shard_counts(docs: DataFrame, lengths: list[int], table: np.ndarray) -> DataFrame:
    """``cell``, ``phrase`` (its hash) and ``n`` of all phrases of some lengths. A cell is
    a language in a shard: a hash of the language, then ``CELL_BITS`` for the shard. Pairs count if
    both words are frequent in the shard, longer phrases if all their pairs are."""
    shared, part_length = docs.sparkSession.sparkContext.broadcast(table), min(lengths[0] - 1, 2)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in portions(batches):
            langs, shard = hashes_of(part["lang"].tolist()), part["shard"].to_numpy()
            words = Words(part["text"].tolist(), langs)
            cells = langs << np.uint64(CELL_BITS) | shard.astype(np.uint64)
            frequent = np.ones(len(words.text), dtype=bool)
            if part_length:
                starts, found = words.phrases(part_length)
                frequent[:] = False
                frequent[starts] = is_set(shared.value, places(found, shard[words.text[starts]]))
            for length in lengths:
                starts, found = words.phrases(length)
                whole = np.logical_and.reduce([frequent[starts + i] for i in range(length - part_length + 1)] if part_length else [frequent[starts]])
                found, cell = found[whole], cells[words.text[starts[whole]]]
                _, first, n = np.unique(mixed(found ^ cell), return_index=True, return_counts=True)
                yield pd.DataFrame({"cell": cell[first].view(np.int64), "phrase": found[first].view(np.int64), "n": n})

    return docs.mapInPandas(count, "cell bigint, phrase bigint, n bigint").groupBy("cell", "phrase").agg(F.sum("n").alias("n"))


def with_bits(table: np.ndarray, frequent: DataFrame) -> np.ndarray:
    """``table`` with the bits of ``frequent`` (``cell``, ``phrase``) set."""

    @F.pandas_udf("array<bigint>")
    def bits(phrase: pd.Series, cell: pd.Series) -> pd.Series:
        found, shard = phrase.to_numpy().view(np.uint64), cell.to_numpy() % (1 << CELL_BITS)
        return pd.Series(list(np.stack([places(found, shard), places(found, -1)], axis=1).astype(np.int64)))

    place = frequent.select(F.explode(bits("phrase", "cell")).alias("bit"))
    groups = place.groupBy((F.col("bit") / GROUP).cast("int").alias("group")).agg(
        F.bitmap_construct_agg(F.col("bit") % GROUP).alias("bits"))
    table = table.copy()
    for group, part in groups.collect():
        table[group * GROUP // 8:(group + 1) * GROUP // 8] |= np.frombuffer(part, dtype=np.uint8)
    return table


def exact_counts(docs: DataFrame, table: np.ndarray, longest: int) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and ``n``, its occurrences in all
    documents, for every phrase that is frequent in some shard. The empty phrase
    stands for all words of the language."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in portions(batches):
            langs = part["lang"].to_numpy(dtype=object)
            words = Words(part["text"].tolist(), hashes_of(list(langs)))
            own = pd.Series(langs[words.text]).value_counts()
            yield pd.DataFrame({"lang": own.index.astype(object), "phrase": "", "words": 0, "n": own.to_numpy()})
            for length in range(1, longest + 1):
                starts, found = words.phrases(length)
                known = is_set(shared.value, places(found, -1))
                _, first, n = np.unique(found[known], return_index=True, return_counts=True)
                first = starts[known][first]
                text = [words.phrase(i, length) for i in first]
                yield pd.DataFrame({"lang": langs[words.text[first]], "phrase": text, "words": length, "n": n})

    def filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (x for x in count(batches) if len(x))

    return (docs.mapInPandas(filled, "lang string, phrase string, words int, n bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))


def wide(x: Column) -> Column:
    return x.cast("decimal(38,0)")


def frequent_phrases(docs: DataFrame, support: int, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur ``support``
    times or more in a language (``lang``, ``phrase``, ``words``, ``n``), and of all its
    words as the empty phrase. ``docs`` has ``shard``, ``lang`` and ``text``."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    shard_counts(docs, [1], np.zeros(1, dtype=np.uint8)).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    lang = F.shiftright("cell", CELL_BITS).alias("of")
    own = counts.groupBy("cell").agg(F.sum("n").alias("own")).withColumn("of", lang)
    own.join(own.groupBy("of").agg(F.sum("own").alias("all")), "of").drop("of").write.parquet(f"{folder}/cells")
    lowered = spark.read.parquet(f"{folder}/cells")  # few rows, so Spark broadcasts them
    table = np.zeros(BITS // 8, dtype=np.uint8)
    for lengths in ([1], [2], [*range(3, longest + 1)]):
        if lengths and lengths[-1] <= longest:
            counts = shard_counts(docs, lengths, table) if lengths != [1] else counts
            enough = wide(F.col("n")) * wide(F.col("all")) >= wide(F.col("own")) * support
            table = with_bits(table, counts.join(lowered, "cell").where(enough))
    exact_counts(docs, table, longest).where((F.col("n") >= support) | (F.col("words") == 0)).write.parquet(f"{folder}/frequent")
    return spark.read.parquet(f"{folder}/frequent")


def collocations(docs: DataFrame, top: int = 2000, support: int = 30, absorbed: int = 80, longest: int = LONGEST,
                 shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language whose words
    belong together most: ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of its two parts), ``n`` (the language's words) and ``score``.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words
    at spaces and tabs; only A-Z are lower-cased. A phrase occurs ``support`` times or
    more. It is cut where 2,000,000 a / (l + r) is lowest, the score. It is left out
    if a longer frequent phrase with at least ``absorbed`` per cent of its occurrences
    contains it. Equal scores go by occurrences, then by the phrase's bytes.

    Null texts are empty and a null language is ``und``. Repeated rows count each
    time, the id only deals documents into shards and may be null. A table without
    frequent phrases gives no rows. Other columns are not read."""
    shard = F.pmod(F.xxhash64(id_col, text_col), F.lit(shards)).cast("int")
    docs = docs.select(shard.alias("shard"), F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    with shuffles_released(docs.sparkSession):
        counted = frequent_phrases(docs, support, longest)
    frequent, totals = counted.where("words > 0"), counted.where("words = 0").select("lang", "n")
    split = F.split("phrase", " ")

    def part(first: Column | int, length: Column) -> Column:
        return F.array_join(F.slice(split, first, length), " ")

    def occurrences(name: str) -> DataFrame:
        return frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(name[0]))

    candidates = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = (candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left_part", part(1, F.col("k"))).withColumn("right_part", part(F.col("k") + 1, F.col("words") - F.col("k")))
            .join(occurrences("left_part"), ["lang", "left_part"]).join(occurrences("right_part"), ["lang", "right_part"]))
    score = F.expr("cast(a as decimal(29,0)) * 2000000 div (l + r)")
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*")
    inner = (candidates.where("words > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)))
             .groupBy("lang", part(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (wide(F.col("longer")) * 100 < wide(F.col("a")) * absorbed))
    best = [F.desc("score"), F.desc("a"), F.col("phrase")]
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):  # no task ranks a whole language
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)).cast("bigint")).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score"))
