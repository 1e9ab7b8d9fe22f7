"""Customer transaction roll-up ("customer 360"): flags, routing, the
per-customer summary and its comparison with the customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.operators.quality import (high_value_flag, incremental_filter, rejection_rate,
                                        valid_amount_flag)

DEFAULT_CUTOFF = dt.datetime(2023, 1, 1, 0, 0, 0)
HIGH_VALUE_THRESHOLD = 100000.0
TXN_COLUMNS = ("customer_id", "account_id", "txn_amount", "txn_date", "last_updated_ts")

CUSTOMER_TARGET = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_txn", T.DoubleType()),
    T.StructField("avg_txn", T.DoubleType()),
    T.StructField("max_txn", T.DoubleType()),
    T.StructField("load_dt", T.DateType()),
    T.StructField("valid_txn_count", T.LongType()),
    T.StructField("txn_count", T.LongType()),
])

REJECT_COLUMNS = TXN_COLUMNS + ("txn_flag", "valid_txn")


def txn_since(txns: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """The incremental slice: rows updated strictly after ``cutoff``."""
    return incremental_filter(txns, "last_updated_ts", cutoff)


def flag_transactions(txns: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Add ``txn_flag`` (HIGH / NORMAL) and ``valid_txn`` (usable amount 1 / 0)."""
    amount = F.col("txn_amount")
    return txns.select(*TXN_COLUMNS, high_value_flag(amount, threshold).alias("txn_flag"),
                       valid_amount_flag(amount).alias("valid_txn"))


def customer_aggregate(valid: DataFrame, load_date) -> DataFrame:
    """One summary row per customer over its valid rows.

    Sum, mean, max and count go into one ``agg``, which Spark runs as a partial
    aggregation in every task before the shuffle: a customer with a large
    share of the feed still sends one partial row per task, not its rows.
    Both counts equal the valid rows because routing precedes aggregation.
    """
    load_dt = F.lit(load_date).cast("date")
    return (valid.groupBy("customer_id")
            .agg(F.sum("txn_amount").alias("total_txn"),
                 F.avg("txn_amount").alias("avg_txn"),
                 F.max("txn_amount").alias("max_txn"),
                 F.count(F.lit(1)).alias("txn_count"))
            .select("customer_id", "total_txn", "avg_txn", "max_txn", load_dt.alias("load_dt"),
                    F.col("txn_count").alias("valid_txn_count"), "txn_count"))


def customer_360(txns: DataFrame, load_date, cutoff=DEFAULT_CUTOFF,
                 threshold: float = HIGH_VALUE_THRESHOLD) -> tuple[DataFrame, DataFrame]:
    """The two outputs of a load: (per-customer target, rejected rows with flags)."""
    flagged = flag_transactions(txn_since(txns, cutoff), threshold)
    valid = flagged.filter(F.col("valid_txn") == 1)
    rejects = flagged.filter(F.col("valid_txn") == 0)
    return customer_aggregate(valid, load_date), rejects


def run_metrics(txns: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Rows read, valid, rejected, customers loaded and rejection rate, in one pass."""
    kept = txn_since(txns, cutoff)
    valid = ~(F.col("txn_amount").isNull() | F.isnan("txn_amount"))
    counts = kept.agg(F.count(F.lit(1)).alias("rows_read"),
                      F.count_if(valid).alias("rows_valid"),
                      F.count_distinct(F.when(valid, F.col("customer_id"))).alias("customers_loaded"))
    return counts.select(
        "rows_read", "rows_valid", (F.col("rows_read") - F.col("rows_valid")).alias("rows_rejected"),
        "customers_loaded",
        rejection_rate(F.col("rows_read") - F.col("rows_valid"), F.col("rows_read")).alias("rejection_rate_pct"))


def approx_amount_quantiles(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each customer's valid amounts.

    ``percentile_approx`` keeps a fixed-size sketch per customer and merges
    sketches across tasks, so memory does not grow with a customer's rows; its
    rank error is about 1 / ``accuracy`` of n. Returned values are amounts of
    the customer.
    """
    valid = txns.filter(F.col("txn_amount").isNotNull() & ~F.isnan("txn_amount"))
    return (valid.groupBy("customer_id")
            .agg(F.percentile_approx("txn_amount", [0.5, 0.95], accuracy).alias("__q"),
                 F.count(F.lit(1)).alias("n_amounts"))
            .select("customer_id", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"),
                    "n_amounts"))


# ------------------------------------------------------------------ dimension

#: Values that each version of a customer holds.
VERSIONED = ("total_txn", "avg_txn", "max_txn", "valid_txn_count", "txn_count")
_COMPARED = ("total_txn", "max_txn", "valid_txn_count", "txn_count")


def change_flags(fresh: DataFrame, dimension: DataFrame) -> DataFrame:
    """Insert / update / unchanged flag of each fresh customer row.

    ``DD_INSERT`` when the customer is not in the dimension, ``DD_UPDATE`` when
    any compared column differs (money rounded half-even to cents on both
    sides; NULL-safe comparison), ``DD_REJECT`` otherwise.
    """
    dim = dimension.select(F.col("customer_id").alias("__dim_id"),
                           *[F.col(c).alias(f"__d_{c}") for c in _COMPARED])
    joined = fresh.join(dim, fresh["customer_id"] == dim["__dim_id"], "left")

    def same(c: str):
        new, old = F.col(c), F.col(f"__d_{c}")
        if c in ("total_txn", "max_txn"):
            new, old = F.bround(new, 2), F.bround(old, 2)
        return new.eqNullSafe(old)

    unchanged = same(_COMPARED[0])
    for c in _COMPARED[1:]:
        unchanged = unchanged & same(c)
    flag = (F.when(F.col("__dim_id").isNull(), F.lit("DD_INSERT"))
             .when(unchanged, F.lit("DD_REJECT")).otherwise(F.lit("DD_UPDATE")))
    return joined.select("customer_id", flag.alias("change_flag"), "total_txn", "avg_txn", "max_txn",
                         "valid_txn_count", "txn_count")


def merge_dimension(flagged: DataFrame, dimension: DataFrame, load_date) -> DataFrame:
    """Dimension after applying flagged fresh rows: inserts and updates take the
    new values with ``load_dt`` = run date; everything else keeps its row.

    One full outer join on the customer key; no customer appears twice.
    """
    cols = [f.name for f in CUSTOMER_TARGET.fields]
    new = flagged.filter(F.col("change_flag").isin("DD_INSERT", "DD_UPDATE")).select(
        "customer_id", *[F.col(c).alias(f"__n_{c}") for c in cols if c not in ("customer_id", "load_dt")],
        F.lit(load_date).cast("date").alias("__n_load_dt"))
    old = dimension.select(*cols)
    joined = old.join(new, "customer_id", "full_outer")
    take_new = F.col("__n_load_dt").isNotNull()
    return joined.select("customer_id", *[
        F.when(take_new, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c) for c in cols if c != "customer_id"])


# ------------------------------------------------------------------ history

def history_of(dimension: DataFrame) -> DataFrame:
    """A history whose open versions are the rows of ``dimension``, valid from their load date."""
    return dimension.select("customer_id", *VERSIONED, F.col("load_dt").alias("valid_from"),
                            F.lit(None).cast("date").alias("valid_to"), F.lit(1).alias("is_current"))


def merge_history(fresh: DataFrame, history: DataFrame, load_date) -> DataFrame:
    """``history`` after a load: a changed customer's open version ends on ``load_date``
    and a new one starts there; new customers get their first version.

    Fresh rows are compared with the open versions as in :func:`change_flags`, so
    the same rows applied again change nothing. No version is ever overwritten."""
    day = F.lit(load_date).cast("date")
    flagged = change_flags(fresh, history.filter(F.col("is_current") == 1))
    changed = flagged.filter(F.col("change_flag") == "DD_UPDATE").select("customer_id", F.lit(1).alias("is_current"), F.lit(True).alias("__ends"))
    kept = history.join(changed, ["customer_id", "is_current"], "left").select(
        "customer_id", *VERSIONED, "valid_from", F.when(F.col("__ends"), day).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(F.col("__ends"), 0).otherwise(F.col("is_current")).alias("is_current"))
    started = flagged.filter(F.col("change_flag") != "DD_REJECT").withColumn("load_dt", day)
    return kept.unionByName(history_of(started))


# ------------------------------------------------------------------ anomalies

def spending_anomalies(txns: DataFrame, days: int = 90, least: int = 10, deviations: float = 3.0) -> DataFrame:
    """Transactions more than ``deviations`` standard deviations above the mean of the
    customer's usable amounts on the ``days`` days before, of which there are ``least`` or more.

    Amounts are first summed up by customer and day, so the moving statistics see at
    most ``days`` rows however busy a customer is, and transactions find their
    statistics by customer and day. Deviations are taken from the mean itself, since
    one huge amount would swallow the digits of a sum of squares."""
    valid = txns.filter(F.col("txn_amount").isNotNull() & ~F.isnan("txn_amount"))
    amount = F.col("txn_amount")
    daily = valid.groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg(amount).alias("mean"), F.var_pop(amount).alias("var"),
        F.min(amount).alias("low"), F.max(amount).alias("high"))
    before = Window.partitionBy("customer_id").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1)
    history = daily.select(
        "customer_id", "txn_date", F.sum("n").over(before).alias("n"), F.collect_list(F.struct("n", "mean", "var")).over(before).alias("history"),
        (F.min("low").over(before) < F.max("high").over(before)).alias("varied")).filter((F.col("n") >= least) & F.col("varied"))

    def total(value) -> Column:
        return F.aggregate("history", F.lit(0.0), lambda sum_, day: sum_ + day["n"] * value(day))

    usual = history.withColumn("usual_mean", total(lambda day: day["mean"]) / F.col("n")).select(
        "customer_id", "txn_date", "usual_mean",
        F.sqrt(total(lambda day: day["var"] + F.pow(day["mean"] - F.col("usual_mean"), 2)) / (F.col("n") - 1)).alias("usual_sd"))
    above = (amount - F.col("usual_mean")) / F.col("usual_sd")
    return (valid.join(usual, ["customer_id", "txn_date"]).filter((F.col("usual_sd") > 0) & (amount > F.col("usual_mean") + deviations * F.col("usual_sd")))
            .select("customer_id", "account_id", "txn_date", "txn_amount", "usual_mean", "usual_sd", above.alias("deviations")))
