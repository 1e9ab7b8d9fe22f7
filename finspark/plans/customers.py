"""Customer 360 queries over a data folder: the load and its rejects, run
counters, flags, the incremental slice, dimension comparison and merge, and
approximate per-customer quantiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finspark.operators import customer as cust
from finspark.plans import customer360
from finspark.sources import files
from finspark.sources.tables import read_table


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def customer_360_load(spark: SparkSession, data_dir: str, load_date=None, cutoff=cust.DEFAULT_CUTOFF,
                      out_dir: str | None = None) -> DataFrame:
    """Run the load (target, rejects, counters) and return the written target."""
    out_dir = out_dir or files.new_run_dir(spark, "customer-360")
    result = customer360.run_load(_txns(spark, data_dir), f"{out_dir}/target", f"{out_dir}/rejects",
                                  load_date or dt.date.today(), cutoff)
    return spark.read.schema(cust.CUSTOMER_TARGET).parquet(result.target_path)


def customer_360_rejects(spark: SparkSession, data_dir: str, cutoff=cust.DEFAULT_CUTOFF) -> DataFrame:
    """Transactions the load rejects, with their derived flags."""
    _, rejects = cust.customer_360(_txns(spark, data_dir), dt.date.today(), cutoff)
    return rejects


def customer_360_run_metrics(spark: SparkSession, data_dir: str, cutoff=cust.DEFAULT_CUTOFF) -> DataFrame:
    """Rows read, valid, rejected, customers loaded and rejection rate of one load."""
    return cust.run_metrics(_txns(spark, data_dir), cutoff)


def customer_360_restart(spark: SparkSession, data_dir: str, load_date=None, base_dir: str | None = None) -> DataFrame:
    """Run the incremental load from its stored cut-off and return the written target.

    The cut-off advances only after both writes, so a run that stopped earlier
    is repeated from the same cut-off and writes what a clean run writes.
    """
    base_dir = base_dir or files.new_run_dir(spark, "customer-360-restart")
    customer360.run_incremental(_txns(spark, data_dir), base_dir, load_date or dt.date.today())
    return customer360.read_target(spark, base_dir)


def txn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with its high-value and usable-amount flags."""
    return cust.flag_transactions(_txns(spark, data_dir))


def txn_since_cutoff(spark: SparkSession, data_dir: str, cutoff=cust.DEFAULT_CUTOFF) -> DataFrame:
    """Transactions updated strictly after ``cutoff``."""
    return cust.txn_since(_txns(spark, data_dir), cutoff)


def _fresh(spark: SparkSession, data_dir: str, load_date=None) -> DataFrame:
    target, _ = cust.customer_360(_txns(spark, data_dir), load_date or dt.date.today())
    return target


def customer_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert / update / unchanged flag of each fresh customer summary."""
    return cust.change_flags(_fresh(spark, data_dir), read_table(spark, data_dir, "customer_snapshot"))


def customer_dimension_upsert(spark: SparkSession, data_dir: str, load_date=None,
                              dimension_base: str | None = None) -> DataFrame:
    """Merge fresh summaries into the dimension, written as a new table version."""
    load_date = load_date or dt.date.today()
    dimension_base = dimension_base or files.new_run_dir(spark, "customer-dimension")
    path, _ = customer360.run_dimension_merge(_txns(spark, data_dir), read_table(spark, data_dir, "customer_snapshot"),
                                              dimension_base, load_date)
    return spark.read.schema(cust.CUSTOMER_TARGET).parquet(path)


def approx_customer_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each customer's valid amounts."""
    return cust.approx_amount_quantiles(_txns(spark, data_dir))


def customer_dimension_history(spark: SparkSession, data_dir: str, load_date=dt.date(2025, 1, 1),
                               history_base: str | None = None) -> DataFrame:
    """Apply fresh summaries to the dimension's history and write it as a new table
    version. Without an earlier version the history starts from the stored dimension."""
    history_base = history_base or files.new_run_dir(spark, "customer-history")
    history = files.read_latest_version(spark, history_base)
    if history is None:
        history = cust.history_of(read_table(spark, data_dir, "customer_snapshot"))
    fresh, _ = cust.customer_360(_txns(spark, data_dir), load_date)
    path, _ = files.write_new_version(cust.merge_history(fresh, history, load_date), history_base)
    return spark.read.parquet(path)


def spending_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions far above what the customer usually spent in the 90 days before."""
    return cust.spending_anomalies(_txns(spark, data_dir))
