"""Blocked Bloom filters as small tables of 64-bit blocks.

A filter's size has a fixed limit, however many keys it holds, so it can be broadcast
where the keys themselves may be too many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that each entry sets in its block.
BITS = 5
#: Size of a filter of wanted ids, in blocks of 64 bits.
FILTER_BLOCKS = 1 << 20


def block_of(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bits_of(key: str) -> Column:
    spread = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("bigint")
    for i in range(BITS):
        place = F.shiftrightunsigned(spread, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return mask


def bloom_blocks(keys: DataFrame, blocks: int) -> DataFrame:
    """The filter as one row (block, bits) for each block that is not empty."""
    return keys.groupBy(block_of("key", blocks).alias("block")).agg(F.bit_or(bits_of("key")).alias("bits"))


def perhaps_listed(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """All of ``rows`` whose ``id_col`` is in ``ids``, and few others. The column has the
    same type in both."""
    listed = bloom_blocks(ids.select(F.col(id_col).alias("key")), FILTER_BLOCKS)
    return (rows.withColumn("block", block_of(id_col, FILTER_BLOCKS)).join(F.broadcast(listed), "block")
            .where(F.col("bits").bitwiseAND(bits_of(id_col)) == bits_of(id_col)).select(*rows.columns))
