"""Shards of nearly equal size by sampled splitters.

Records are put in the order of a key: the hash of their text, then a hash of
their id, so equal texts lie together and all else is mixed. A sample in which a
record's chance grows with its size gives quantiles of that order, which cut it
into many small ranges. The ranges are measured exactly; those that hold too much
are cut again by samples of their own. The shards are runs of whole ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finspark.operators.scan import prefix_scan
from finspark.sources.files import new_run_dir

#: Ranges for each shard, and sampled sizes for each range.
RANGES, SAMPLES = 64, 64
#: The key's low bits come from the id. They allow cuts between equal texts.
ID_BITS = 20


def order_key(id_col: str, text_col: str) -> Column:
    """A record's place in the order, below 2^52."""
    text = F.pmod(F.xxhash64(F.coalesce(text_col, F.lit(""))), F.lit(1 << 32))
    return F.shiftleft(text, ID_BITS).bitwiseOR(F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(1 << ID_BITS)))


def text_bytes(text_col: str) -> Column:
    """UTF-8 bytes of a text plus one for its end."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 1


def whole_texts(borders: list[int]) -> list[int]:
    """Borders moved down to the start of the text they cut, unless the text
    reaches back to the border before and so is larger than a range."""
    moved: list[int] = []
    for border in sorted(set(borders)):
        start = border >> ID_BITS << ID_BITS
        moved.append(start if not moved or start > moved[-1] else border)
    return sorted(set(moved))


def range_of(borders: list[int]) -> Column:
    """Number of ``borders`` at or below ``key``, found in two steps."""
    if not borders:
        return F.lit(0)
    step = max(1, int(len(borders) ** 0.5))
    parts = [borders[i:i + step] for i in range(0, len(borders), step)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda border: border <= F.col("key")))

    def longs(values: list[int]) -> Column:
        return F.array(*(F.lit(x).cast("bigint") for x in values))

    part = F.greatest(below(longs([p[0] for p in parts])), F.lit(1))
    return (part - 1) * step + below(F.element_at(F.array(*map(longs, parts)), part))


def quantiles(rows: DataFrame, total: int, ranges: int, samples: int) -> list[int]:
    """Borders of ``ranges`` ranges by a sample of about ``samples`` draws for each.
    A record is drawn in proportion to its size, large ones several times."""
    chance = F.pmod(F.xxhash64("key", "doc_id", F.lit(2)), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.floor(F.col("size") * (ranges * samples / total) + chance).cast("bigint")
    found = (rows.select("key", drawn.alias("drawn")).where("drawn > 0")
             .agg(F.percentile("key", [i / ranges for i in range(1, ranges)], F.col("drawn"))).first()[0])
    return [int(x) for x in found or []]


def measured(rows: DataFrame, borders: list[int]) -> dict[int, tuple[int, int, int]]:
    """Size, least and largest key of each range."""
    found = rows.groupBy(range_of(borders).alias("range")).agg(F.sum("size"), F.min("key"), F.max("key"))
    return {r[0]: tuple(r)[1:] for r in found.collect()}


def shard_borders(rows: DataFrame, shards: int, ranges: int = RANGES, samples: int = SAMPLES) -> list[int]:
    """Keys at which the second and all later shards start, for rows of ``doc_id``,
    ``key`` and ``size``."""
    total = rows.agg(F.sum("size")).first()[0]
    if not total or shards < 2:
        return []
    fair = total / (shards * ranges)
    borders = whole_texts(quantiles(rows, total, shards * ranges, samples))
    while True:
        sizes = measured(rows, borders)
        more: set[int] = set()
        for size, low, high in sizes.values():
            if size > 2 * fair and low < high:
                inside = rows.where(F.col("key").between(low, high))
                cuts = quantiles(inside, size, int(size / fair) + 1, samples)
                more.update(x for x in whole_texts(cuts) if low < x <= high)
        if more <= set(borders):
            break
        borders = sorted(more.union(borders))
    ends = list(accumulate(sizes.get(i, (0,))[0] for i in range(len(borders) + 1)))
    chosen = []
    for shard in range(1, shards):
        i = bisect_right(ends, total * shard / shards)
        near = min((j for j in (i - 1, i) if 0 <= j < len(borders)), key=lambda j: abs(ends[j] - total * shard / shards), default=None)
        if near is not None:
            chosen.append(borders[near])
    return chosen


def sharded(docs: DataFrame, shards: int = 16, ranges: int = RANGES, samples: int = SAMPLES,
            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0
    without gaps in each shard) of every record.

    The size is the text's UTF-8 bytes plus one; null counts as the empty text.
    Shards differ by little more than the largest record or a sixty-fourth of a
    shard. Equal texts share a shard unless together they are larger than a range
    and lie where a shard ends. Repeated rows and null ids are records like all
    others. Other columns are not read. An empty table gives no rows, and a table
    with fewer records than shards leaves some shards empty."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "sharding")
    text = F.coalesce(text_col, F.lit(""))
    (docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("size"), F.crc32(text).alias("text_crc32"),
                 order_key(id_col, text_col).alias("key")).write.parquet(folder))
    rows = spark.read.parquet(folder)
    placed = rows.withColumn("shard", range_of(shard_borders(rows, shards, ranges, samples)).cast("int"))
    order = [F.col(c).asc_nulls_first() for c in ("key", "doc_id", "size", "text_crc32")]
    return prefix_scan(placed, ["shard"], order, position="place").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> None:
    """All rows and columns of ``docs`` as Parquet, one folder ``shard=N`` for each
    shard. Tasks write parts of shards, so that no shard passes through one task."""
    if {"shard", "key"} & {c.lower() for c in docs.columns}:
        raise ValueError("columns named shard or key would clash with the folders' and the order's")
    rows = docs.select(F.col(id_col).alias("doc_id"), order_key(id_col, text_col).alias("key"), text_bytes(text_col).alias("size"))
    keyed = docs.withColumn("key", order_key(id_col, text_col))
    keyed = keyed.withColumn("shard", range_of(shard_borders(rows, shards)).cast("int"))
    keyed.repartitionByRange("key").drop("key").write.partitionBy("shard").parquet(path)
