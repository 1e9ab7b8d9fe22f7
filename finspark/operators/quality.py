"""Data-quality steps shared by the batch loads: derived flags, routing into
valid and rejected rows, target-schema checks and run counters."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("finspark")


def incremental_filter(df: DataFrame, ts_col: str, since) -> DataFrame:
    """Rows changed strictly after ``since``; equal and NULL times drop.

    The cut-off is a literal of the column's own type, so the comparison is
    pushed into the Parquet scan as a row-group filter.
    """
    if since is None:
        return df
    dtype = df.schema[ts_col].dataType
    lit = F.lit(since).cast(dtype)
    return df.filter(F.col(ts_col) > lit)


def high_value_flag(amount: Column, threshold: float = 100000.0) -> Column:
    """``HIGH`` when amount > threshold, else ``NORMAL`` (NULL included).

    Spark orders NaN above every number, so a NaN amount is ``HIGH``.
    """
    return F.when(amount > F.lit(float(threshold)), F.lit("HIGH")).otherwise(F.lit("NORMAL"))


def valid_amount_flag(amount: Column) -> Column:
    """0 for a NULL or NaN amount, else 1; negative amounts are valid."""
    return F.when(amount.isNull() | F.isnan(amount), F.lit(0)).otherwise(F.lit(1)).cast("int")


def valid_id_flag(ident: Column, length: int = 9, require_digits: bool = False) -> Column:
    """1 when the id has exactly ``length`` characters as stored (and, optionally,
    only ASCII digits), else 0; NULL is 0."""
    ok = F.length(ident) == length
    if require_digits:
        ok = ok & ident.rlike(f"^[0-9]{{{length}}}$")
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check target column names and types before a write, then project in order.

    Missing columns or a type mismatch raise; extra columns are dropped. Null
    constraints are not forced here (the loads produce nullable columns).
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise ValueError(f"target columns missing: {', '.join(missing)}")
    wrong = [f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}"
             for f in schema.fields if have[f.name] != f.dataType]
    if wrong:
        raise TypeError("target column types differ: " + "; ".join(wrong))
    return df.select(*[f.name for f in schema.fields])


def rejection_rate(rejected: Column, read: Column) -> Column:
    """rejected / max(read, 1) * 100, unrounded."""
    return rejected.cast("double") / F.greatest(read, F.lit(1)).cast("double") * 100.0


def log_metrics(name: str, metrics: dict) -> None:
    log.info("%s: %s", name, ", ".join(f"{k}={v}" for k, v in metrics.items()))


def profile(feed: DataFrame, error: float = 0.02) -> DataFrame:
    """One row per column: ``n_rows``, ``n_null``, ``n_nan``, ``n_blank`` (texts that are
    empty or only spaces) and about ``n_distinct`` values, with a relative standard
    deviation of ``error``.

    The feed is read once. Distinct values go into sketches of fixed size that merge
    across tasks, so neither memory nor shuffled data grows with the rows."""

    def counts(field: T.StructField) -> Column:
        c, number = F.col(f"`{field.name}`"), isinstance(field.dataType, (T.DoubleType, T.FloatType))
        nan = F.count_if(F.isnan(c)) if number else F.lit(0)
        blank = F.count_if(F.trim(c) == "") if isinstance(field.dataType, T.StringType) else F.lit(0)
        value = F.when(F.isnan(c), float("nan")).when(c == 0, 0.0).otherwise(c) if number else c
        return F.struct(F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("n_rows"), F.count_if(c.isNull()).alias("n_null"),
                        nan.cast("bigint").alias("n_nan"), blank.cast("bigint").alias("n_blank"), F.approx_count_distinct(value, error).alias("n_distinct"))

    return feed.agg(F.array(*map(counts, feed.schema.fields)).alias("columns")).select(F.inline("columns"))
