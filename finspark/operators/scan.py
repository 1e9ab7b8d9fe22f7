"""Ordered scans that stay parallel when one key holds a large share of rows.

A window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task.
For ledgers and transfer queues one account can hold a third of the feed, so
running totals, row positions and exact quantiles are computed here as a
parallel prefix scan instead:

1. range-partition on ``(key, order)``, so a hot key is spread over many
   contiguous partitions, each holding a slice of its ordered rows;
2. compute positions and running sums inside each ``(partition, key)`` slice;
3. total each slice, and turn the totals of earlier slices of the same key into
   an offset (a key spans at most as many slices as there are partitions);
4. add each slice's offset back to its rows.

Steps 2 and 3 both read the range-partitioned rows, and the range bounds come
from sampling, so a recomputation could place a row in another slice. The
partitioned rows are therefore written once with a reliable ``checkpoint()``
to the session's checkpoint folder: both steps see the same slices, and a
lost executor re-reads them instead of re-sampling.

Money is summed as ``decimal(38, 9)`` so the result does not depend on where
the partition boundaries fall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finspark.sources.files import shared_work_dir

EXACT_MONEY = "decimal(38,9)"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread_by(df: DataFrame, *keys: str, num_partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``keys`` into an explicit number of partitions.

    Used before work whose cost is far larger than its input: CPU-heavy
    grouped pandas functions, or joins that multiply a small table. Adaptive
    execution sizes shuffles by bytes and would pack such a small input into
    one or two tasks; an explicit range repartition is left as is, balances
    rows by sampled bounds, and satisfies any later grouping on these keys.
    """
    return df.repartitionByRange(num_partitions or _shuffle_partitions(df), *keys)


def prefix_scan(df: DataFrame, keys: list[str], order: list[Column],
                sums: dict[str, Column] | None = None, position: str | None = "pos",
                key_total: str | None = None, num_partitions: int | None = None,
                decimal_output: bool = False) -> DataFrame:
    """Add per-key running positions and sums in ``order``.

    ``order`` must be sort orders (``F.col(c).asc_nulls_last()`` and so on);
    rows tied on every key and order column should be interchangeable.
    ``sums`` maps output names to numeric expressions; each output is the
    running SQL ``SUM`` (NULL until a non-NULL value is seen), summed exactly
    as decimals and returned as double. ``position`` names the 1-based row
    position within the key; ``key_total`` optionally names the key's row count.
    NULL keys form one group, as in ``GROUP BY``.
    """
    sums = dict(sums or {})
    key_order = [F.col(k).asc_nulls_first() for k in keys]

    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"__v_{name}", expr.cast(EXACT_MONEY))
    shared_work_dir(df.sparkSession)
    # Without a given count, Spark joins small partitions at run time.
    ranged = (staged.repartitionByRange(*([num_partitions] if num_partitions else []), *key_order, *order)
                    .withColumn("__pid", F.spark_partition_id())
                    .checkpoint(eager=True))

    local_w = (Window.partitionBy("__pid", *keys).orderBy(*order)
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("__lpos", F.row_number().over(
        Window.partitionBy("__pid", *keys).orderBy(*order)))
    agg_exprs = [F.count(F.lit(1)).alias("__tcount")]
    for name in sums:
        local = (local.withColumn(f"__ls_{name}", F.sum(f"__v_{name}").over(local_w))
                      .withColumn(f"__ln_{name}", F.count(f"__v_{name}").over(local_w)))
        agg_exprs += [F.sum(f"__v_{name}").alias(f"__ts_{name}"),
                      F.count(f"__v_{name}").alias(f"__tn_{name}")]

    # One row per (slice, key): the offsets that earlier slices of the key contribute.
    totals = ranged.groupBy("__pid", *keys).agg(*agg_exprs)
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = totals.select(
        "__pid", *[F.col(k).alias(f"__k_{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("__tcount").over(before), F.lit(0)).alias("__ocount"),
        F.sum("__tcount").over(whole).alias("__kcount"),
        *[F.coalesce(F.sum(f"__ts_{n}").over(before), F.lit(0).cast(EXACT_MONEY)).alias(f"__os_{n}")
          for n in sums],
        *[F.coalesce(F.sum(f"__tn_{n}").over(before), F.lit(0)).alias(f"__on_{n}") for n in sums],
    )
    cond = [local["__pid"] == offsets["__pid"]] + [
        local[k].eqNullSafe(offsets[f"__k_{i}"]) for i, k in enumerate(keys)]
    joined = local.join(offsets, cond, "inner")

    out_cols = [F.col(c) for c in df.columns]
    if position:
        out_cols.append((F.col("__ocount") + F.col("__lpos")).cast("long").alias(position))
    if key_total:
        out_cols.append(F.col("__kcount").cast("long").alias(key_total))
    for name in sums:
        seen = F.col(f"__on_{name}") + F.col(f"__ln_{name}")
        running = F.col(f"__os_{name}") + F.coalesce(F.col(f"__ls_{name}"), F.lit(0).cast(EXACT_MONEY))
        out_cols.append(F.when(seen > 0, running if decimal_output else running.cast("double")).alias(name))
    return joined.select(*out_cols)


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      probs: dict[str, float], count_name: str | None = "n") -> DataFrame:
    """Exact linearly interpolated percentiles of ``value`` per key.

    For a key's n non-NULL values sorted ascending as x[0..n-1], percentile p
    is the value at rank p * (n - 1), interpolated between x[floor] and x[ceil].
    Positions come from :func:`prefix_scan`, so a hot key is sorted across many
    tasks; only the at most two rows per percentile that are needed reach the
    final aggregation. ``probs`` maps output names to fractions in [0, 1].
    """
    for name, p in probs.items():
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"percentile {name} must lie within 0 and 1, got {p}")
    data = df.select(*keys, F.col(value).cast("double").alias("__x")).filter(F.col("__x").isNotNull())
    ranked = prefix_scan(data, keys, [F.col("__x").asc()], position="__pos", key_total="__n")
    wanted = F.lit(False)
    conds = {}
    for name, p in probs.items():
        r = F.lit(p) * (F.col("__n") - 1)
        lo, hi = F.floor(r) + 1, F.ceil(r) + 1
        conds[name] = (r, lo, hi)
        wanted = wanted | (F.col("__pos") == lo) | (F.col("__pos") == hi)
    picked = ranked.filter(wanted)
    aggs = [F.max("__n").alias("__n")]
    for name, (r, lo, hi) in conds.items():
        aggs += [F.max(F.when(F.col("__pos") == lo, F.col("__x"))).alias(f"__lo_{name}"),
                 F.max(F.when(F.col("__pos") == hi, F.col("__x"))).alias(f"__hi_{name}"),
                 F.max(r - F.floor(r)).alias(f"__f_{name}")]
    grouped = picked.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"__lo_{name}"), F.col(f"__hi_{name}"), F.col(f"__f_{name}")
        cols.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    if count_name:
        cols.append(F.col("__n").cast("long").alias(count_name))
    return grouped.select(*cols)
