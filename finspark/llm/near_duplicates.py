"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its runs of five words, weighted by TF-IDF.
Improved consistent weighted sampling draws the same element from two such sets
with a probability equal to their weighted Jaccard similarity. Samples are
banded; documents that agree in a whole band become candidates, and the exact
weighted Jaccard similarity of their texts decides.

A band's key may be shared by very many documents. Each is compared with two of them
first, one being the member that most others meet, as the original of many edited copies
is. Links found so join documents into classes, and only members of different classes can
still join any. All of these are compared, in cells of two blocks of a key's members: the
samples first, then the texts of those whose samples agree often enough. A key's largest
class is not compared with itself, so a large family of copies costs little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.functions.bloom import perhaps_listed
from finspark.llm.components import connected_components
from finspark.session import shuffles_released
from finspark.sources.files import new_run_dir

WORDS = 5
BANDS, ROWS = 10, 3
#: Members of a key are compared in blocks of about so many.
BLOCK = 1000
#: Document frequencies are counted for this many hashed groups of runs.
FREQUENCIES = 1 << 16
REMEMBERED = 400_000
MIX_1, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def digest(data: bytes) -> bytes:
    """A 64-bit hash."""
    return blake2b(data, digest_size=8).digest()


def mixed(x: np.ndarray, seed: int) -> np.ndarray:
    x = (x ^ np.uint64(seed * 0x632BE59BD9B4E019 & (1 << 64) - 1)) * MIX_1
    x ^= x >> np.uint64(32)
    x *= MIX_2
    return x ^ (x >> np.uint64(29))


class WordHashes(dict):
    """Hash of the word in each chunk of text without spaces, made when first asked for;
    empty if the chunk has no letter or digit."""

    def __missing__(self, chunk: str) -> bytes:
        word = (chunk if chunk.isalnum() else "".join(filter(str.isalnum, chunk))).lower().encode()
        self[chunk] = found = digest(word) if word else b""
        return found


class WordRuns:
    """Hashed runs of five words with their counts. Words are compared by their
    letters and digits in lower case; a shorter text is one run."""

    def __init__(self):
        self.hashes = WordHashes()

    def words(self, text: str) -> np.ndarray:
        if len(self.hashes) > REMEMBERED:
            self.hashes.clear()
        return np.frombuffer(b"".join(map(self.hashes.__getitem__, text.split())), dtype=np.uint64)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        return self.of_words(self.words(text))

    @staticmethod
    def of_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(1, len(words) - WORDS + 1) if len(words) else 0
        runs = np.zeros(n, dtype=np.uint64)
        for i in range(min(WORDS, len(words))):
            runs = runs * MIX_1 + words[i:i + n]
        return np.unique(mixed(runs, 0), return_counts=True)


def run_weights(runs: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (counts * rarity[runs % np.uint64(FREQUENCIES)]).astype(np.float32)


def rarity_of(documents: int, frequencies: dict[int, int]) -> np.ndarray:
    """Inverse document frequency by group, from 2/3 to 1. The damping keeps the
    runs of a text copied very often from counting for little beside its edits."""
    seen = np.zeros(FREQUENCIES)
    seen[list(frequencies)] = list(frequencies.values())
    rare = np.log1p(documents / np.maximum(seen, 1)) / np.log1p(max(documents, 1))
    return ((2 + rare) / 3).astype(np.float32)


@lru_cache(1)
def gamma_quantiles() -> np.ndarray:
    """Gamma(2, 1) at 65,536 evenly spaced probabilities."""
    x = np.geomspace(1e-4, 40, 400_000)
    return np.interp((np.arange(65_536) + 0.5) / 65_536, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def weighted_samples(runs: np.ndarray, weights: np.ndarray, starts: np.ndarray, samples: int) -> np.ndarray:
    """``samples`` consistent draws, as 32-bit hashes, from each of several weighted
    sets that lie one after the other and start at ``starts``."""
    gamma = gamma_quantiles()
    log_gamma, log_weight = np.log(gamma), np.log(weights)
    low, drawn = np.uint64(0xFFFF), np.empty((samples, len(starts)), dtype=np.uint32)
    for k in range(samples):
        x = mixed(runs, k + 1)
        r = gamma.take((x & low).view(np.int64))  # unsigned places would be converted first
        shift = ((x >> np.uint64(32)) & low).astype(np.float32) * np.float32(2 ** -16)
        level = np.floor(log_weight / r + shift)
        rank = log_gamma.take(((x >> np.uint64(16)) & low).view(np.int64)) - r * (level - shift + 1) + np.float32(512)
        same = (x >> np.uint64(32)).astype(np.uint32) ^ level.astype(np.int32).view(np.uint32) * np.uint32(0x85EBCA6B)
        order = np.maximum(rank, 0).view(np.uint32).astype(np.uint64) << np.uint64(32) | same
        drawn[k] = np.minimum.reduceat(order, starts).astype(np.uint32)
    return drawn.T


def band_keys(samples: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit key for each band of each document."""
    rows = samples.reshape(len(samples), -1, length).astype(np.uint64)
    keys = np.arange(1, rows.shape[1] + 1, dtype=np.uint64) * MIX_2
    for i in range(length):
        keys = mixed(keys ^ rows[:, :, i], i + 101)
    return keys.view(np.int64)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs_of, seen, documents = WordRuns(), np.zeros(FREQUENCIES, dtype=np.int64), 0
        for batch in batches:
            documents += len(batch)
            for i in range(0, len(batch), 64):
                runs = np.concatenate([runs_of(x)[0] for x in batch["text"].iloc[i:i + 64]])
                seen += np.bincount((runs % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
        yield pd.DataFrame({"place": [*np.flatnonzero(seen), -1], "documents": [*seen[seen > 0], documents]})

    found = {r["place"]: r["documents"] for r in docs.select("text").mapInPandas(count, "place bigint, documents bigint")
             .groupBy("place").agg(F.sum("documents").alias("documents")).collect()}
    return rarity_of(found.pop(-1, 0), found)


def signed_rows(docs: pd.DataFrame, runs_of: WordRuns, rarity: np.ndarray) -> pd.DataFrame:
    """The rows of ``signatures`` for a few documents. Each text is taken apart once."""
    words = [runs_of.words(x) for x in docs["text"]]
    found = [runs_of.of_words(x) for x in words]
    content = [int.from_bytes(digest(own.tobytes() or x.encode()), "little", signed=True) for own, x in zip(words, docs["text"])]
    full = [j for j, (runs, _) in enumerate(found) if len(runs)]
    keys: list = [[]] * len(docs)
    samples: list = [[]] * len(docs)
    weight = np.zeros(len(docs))
    if full:
        runs, counts = (np.concatenate([found[j][n] for j in full]) for n in (0, 1))
        starts = np.cumsum([0, *(len(found[j][0]) for j in full[:-1])])
        weights = run_weights(runs, counts, rarity)
        weight[full] = np.add.reduceat(weights.astype(float), starts)
        drawn = weighted_samples(runs, weights, starts, BANDS * ROWS)
        for j, own, sample in zip(full, band_keys(drawn, ROWS), drawn.view(np.int32)):
            keys[j], samples[j] = own, sample
    return pd.DataFrame({"doc_id": docs["doc_id"], "content": content, "weight": weight, "samples": samples, "keys": keys})


def signatures(docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``doc_id``, ``content`` (a hash equal for equal words), the ``weight`` of all runs, the
    ``samples`` and the ``keys`` of their bands."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs_of = WordRuns()
        for batch in batches:
            for i in range(0, len(batch), 64):
                yield signed_rows(batch.iloc[i:i + 64], runs_of, shared.value)

    return docs.mapInPandas(sign, "doc_id bigint, content bigint, weight double, samples array<int>, keys array<bigint>")


def similarity(rarity: np.ndarray):
    """Exact weighted Jaccard similarity of two text columns, as a function of them."""

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        runs_of = WordRuns()
        kept = lru_cache(64)(lambda text: runs_of(text))
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                (runs_a, n_a), (runs_b, n_b) = kept(a), kept(b)
                both, in_a, in_b = np.intersect1d(runs_a, runs_b, assume_unique=True, return_indices=True)
                shared = run_weights(both, np.minimum(n_a[in_a], n_b[in_b]), rarity).sum(dtype=float)
                total = run_weights(runs_a, n_a, rarity).sum(dtype=float) + run_weights(runs_b, n_b, rarity).sum(dtype=float) - shared
                out.append(shared / total if total else 1.0)
            yield pd.Series(out, dtype="float64")

    return compare


def pairs_with_heads(members: DataFrame) -> DataFrame:
    """Each member of a key (``key``, ``doc_id``, ``met``) with two of them: the one
    that ``met`` most others in all its keys, and one by a hash. Pairs are ``a`` > ``b``."""
    heads = members.groupBy("key").agg(F.max(F.struct("met", "doc_id")).alias("one"), F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).alias("two"))
    heads = heads.select("key", F.explode(F.array_distinct(F.array("one.doc_id", "two.doc_id"))).alias("head"))
    pairs = members.join(heads, "key").where("doc_id != head")
    return pairs.select(F.greatest("doc_id", "head").alias("a"), F.least("doc_id", "head").alias("b")).distinct()


def cells(members: DataFrame) -> DataFrame:
    """Members of a key (``key``, ``doc_id``, ``class``) dealt into blocks, and a row for
    each ``cell`` of two blocks that a member is in; ``first`` and ``last`` tell in which of
    them. Two members of different classes meet in one cell of their key. Blocks of a large
    key's main class are only set against those of the others; small keys share cells."""
    sizes = (members.groupBy("key", "class").agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("all"))
             .where("most < all"))
    whole = F.col("all") <= BLOCK
    sizes = sizes.select("key", "main", "all", F.when(whole, 1).otherwise(F.ceil((F.col("all") - F.col("most")) / BLOCK)).alias("others"),
                         F.when(whole, 0).otherwise(F.ceil(F.col("most") / BLOCK)).alias("blocks"))
    inside = (F.col("class") == F.col("main")) & (F.col("blocks") > 0)
    dealt = F.xxhash64("doc_id")
    own = F.when(inside, F.col("others") + F.pmod(dealt, "blocks")).otherwise(F.pmod(dealt, "others"))
    met = F.sequence(F.lit(0), F.col("others") - 1 + F.when(inside, 0).otherwise(F.col("blocks")))
    placed = members.join(sizes, "key").select("key", "doc_id", "class", "all", own.alias("own"), F.explode(met).alias("met"))
    low, high = F.least("own", "met"), F.greatest("own", "met")
    small, shared = F.col("all") <= BLOCK // 10, members.count() * 2 // BLOCK + 1
    cell = F.struct(F.when(small, F.pmod(F.xxhash64("key"), F.lit(shared))).otherwise(F.col("key")).alias("place"), small.alias("small"),
                    low.alias("low"), high.alias("high"))
    return placed.select(cell.alias("cell"), "key", "doc_id", "class", (F.col("own") == low).alias("first"), (F.col("own") == high).alias("last"))


def may_be_alike(cell: pd.DataFrame, enough: float, threshold: float) -> np.ndarray:
    """For each two rows of a cell, whether they have a key in common, are of different classes
    and of blocks that meet, have ``enough`` equal samples, and weigh so alike that
    ``threshold`` can be reached."""
    samples = np.stack(cell["samples"].tolist())
    key, own, weight = (cell[name].to_numpy() for name in ("key", "class", "weight"))
    equal = np.zeros((len(cell), len(cell)), dtype=np.uint8)
    for sample in np.ascontiguousarray(samples.T):
        equal += sample[:, None] == sample
    found = (equal >= enough) & (key[:, None] == key) & (own[:, None] != own) & (cell["first"].to_numpy()[:, None] & cell["last"].to_numpy())
    found &= np.minimum(weight[:, None], weight) >= np.maximum(weight[:, None], weight) * (threshold - 1e-6)
    return np.triu(found | found.T)


def links_in_cells(members: DataFrame, signed: DataFrame, docs: DataFrame, rarity: np.ndarray, enough: float, threshold: float,
                   folder: str) -> DataFrame:
    """Links (``a``, ``b``) that join all classes of ``members`` (``key``, ``doc_id``,
    ``class``) between which there are near copies with a common key."""
    def with_partners(cell: pd.DataFrame) -> pd.DataFrame:
        found = may_be_alike(cell, enough, threshold)
        return cell[found.any(axis=0) | found.any(axis=1)]

    def linked(cell: pd.DataFrame) -> pd.DataFrame:
        runs_of = WordRuns()
        parts = [*map(runs_of, cell["text"])]
        cell = cell[[len(runs) > 0 for runs, _ in parts]]  # an id may be repeated with an empty text
        runs, counts = zip(*(part for part in parts if len(part[0])))
        sizes = np.array([len(x) for x in runs])
        starts = np.cumsum(sizes) - sizes
        known, run = np.unique(np.concatenate(runs), return_inverse=True)
        count, weight = np.concatenate(counts), run_weights(known, np.ones(len(known)), rarity).astype(float)
        total = np.add.reduceat(count * weight[run], starts)
        doc, own, found = cell["doc_id"].to_numpy(), cell["class"].to_numpy().copy(), may_be_alike(cell, enough, threshold)
        links = []
        for i in np.flatnonzero(found.any(axis=1)):
            met = np.flatnonzero(found[i] & (own != own[i]))  # classes linked in this cell need no further link
            if not len(met):
                continue
            held = np.zeros(len(known), dtype=count.dtype)
            held[run[starts[i]:starts[i] + sizes[i]]] = count[starts[i]:starts[i] + sizes[i]]
            begin = np.cumsum(sizes[met]) - sizes[met]
            place = np.arange(sizes[met].sum()) + np.repeat(starts[met] - begin, sizes[met])
            shared = np.add.reduceat(np.minimum(held[run[place]], count[place]) * weight[run[place]], begin)
            for j in met[shared >= threshold * (total[i] + total[met] - shared)]:
                links.append((doc[i], doc[j]))
                own[own == own[j]] = own[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    spark = members.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # stated, as the work is far larger than the rows
    rows = cells(members).join(signed.select("doc_id", "samples", "weight"), "doc_id").select("cell", "key", "doc_id", "class", "first", "last", "samples", "weight")
    rows.repartition(tasks, "cell").groupBy("cell").applyInPandas(with_partners, rows.schema).write.parquet(f"{folder}/partners")
    partners = spark.read.parquet(f"{folder}/partners")
    texts = texts_of(docs, partners.select("doc_id").distinct())
    return partners.join(texts, "doc_id").repartition(tasks, "cell").groupBy("cell").applyInPandas(linked, "a bigint, b bigint")


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` is in ``ids``, each id of which is listed once. The ids may
    be too many to broadcast; a filter of them is not, and keeps the other texts out of the
    join's shuffle. Spark would move a semi-join below the filter, but not this one."""
    return perhaps_listed(docs, ids).join(ids, "doc_id")


def both_sides(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``pairs`` with a column of ``rows`` for either document."""
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id`` of every document: the smallest id among those
    it is linked to, directly or through others, by equal words or a similarity
    of ``threshold`` or more; its own id if there are none.

    Texts without words are copies of each other only if they are equal, null
    counting as empty. Rows without an id are left out, rows that repeat an id
    count as one document with all their texts, and an empty table gives no
    rows. Other columns are not read."""
    spark = docs.sparkSession
    docs = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")))
    with shuffles_released(spark):
        return linked_classes(docs, threshold)


def linked_classes(docs: DataFrame, threshold: float) -> DataFrame:
    """``near_duplicates`` of ``doc_id`` and ``text`` without nulls."""
    spark = docs.sparkSession
    folder, rarity = new_run_dir(spark, "near-duplicates"), document_frequencies(docs)
    signatures(docs, rarity).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    copies = signed.groupBy("content").agg(F.min("doc_id").alias("b"))
    links = signed.join(copies, "content").select(F.col("doc_id").alias("a"), "b")
    (signed.join(copies, "content").where("doc_id = b").select("doc_id", F.posexplode("keys").alias("band", "key")).distinct()
     .write.parquet(f"{folder}/keys"))
    keys = spark.read.parquet(f"{folder}/keys")  # of one document for each content
    shared = keys.join(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")
    shared.join(shared.groupBy("doc_id").agg(F.sum("size").alias("met")), "doc_id").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    # Equal samples estimate the similarity. Five standard deviations below the
    # threshold, a pair's texts need not be fetched.
    samples = BANDS * ROWS
    enough = samples * threshold - 5 * (samples * threshold * (1 - threshold)) ** 0.5
    equal = F.size(F.filter(F.zip_with("samples_a", "samples_b", lambda x, y: x == y), lambda same: same))
    compare = similarity(rarity)

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def alike(pairs: DataFrame, turn: str) -> DataFrame:
        """Pairs whose texts are near copies. Only texts that are in a pair travel."""
        pairs = written(pairs, f"{turn}-pairs")
        ids = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), f"{turn}-ids")
        texts = written(texts_of(docs, ids), f"{turn}-texts")
        return written(both_sides(pairs, texts, "text").where(compare("text_a", "text_b") >= threshold).select("a", "b"), f"{turn}-links")

    first = alike(both_sides(pairs_with_heads(members), signed, "samples").where(equal >= enough).select("a", "b").distinct(), "first")
    own = F.coalesce("component", "doc_id").alias("class")
    placed = members.where("size > 2").join(connected_components(first), F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", own)
    second = written(links_in_cells(placed, signed, docs, rarity, enough, threshold, folder), "second")
    groups = connected_components(links.union(first).union(second))
    return groups.select(F.col("node").alias("doc_id"), F.col("component").alias("class_id"))
