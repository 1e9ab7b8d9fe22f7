"""Customer 360 load: incremental slice of the transaction feed, amount
checks, reject file, per-customer target, run counters and restartable state.

A run does four things: it writes the target
(Parquet, overwritten), writes the rejects (CSV with headers, always
overwritten), logs rows read / valid / rejected / loaded, and raises on any
failure so the caller's process exits non-zero.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from finspark.operators import customer as cust
from finspark.operators.quality import conform, log_metrics
from finspark.sources import files, tables
from finspark.sources.tables import CARD_TXNS

log = logging.getLogger("finspark.customer360")


@dataclass
class LoadResult:
    target_path: str
    rejects_path: str
    rows_read: int
    rows_valid: int
    rows_rejected: int
    customers_loaded: int
    max_updated: dt.datetime | None

    @property
    def rejection_rate_pct(self) -> float:
        return self.rows_rejected / max(self.rows_read, 1) * 100.0


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", header: bool = True) -> DataFrame:
    """The transaction feed with its declared schema; ``header`` applies to CSV."""
    if fmt == "csv":
        return files.scan_csv(spark, path, CARD_TXNS, header=header)
    return tables.read_feed(spark, path, CARD_TXNS)


def run_load(txns: DataFrame, target_path: str, rejects_path: str, load_date=None,
             cutoff=cust.DEFAULT_CUTOFF, threshold: float = cust.HIGH_VALUE_THRESHOLD,
             partitions: int | None = None, versioned: bool = False,
             partition_by: list[str] | None = None) -> LoadResult:
    """Run one load and write its outputs.

    The feed is read once for each output, with its filters pushed into the
    scan of the rejects, and never cached; the target's write also gathers the
    counters. With ``versioned`` the target is written as a new table version, so
    readers never see a partial target. ``partition_by`` writes the target in
    one folder per value of low-cardinality columns (such as ``load_dt``) so
    readers filtering on them prune folders; each task writes its own files,
    with no extra shuffle that would send a large value to one task.
    """
    load_date = load_date or dt.date.today()
    flagged = cust.flag_transactions(cust.txn_since(txns, cutoff), threshold)
    counters = Observation("customer_360_counters")
    measures = (F.count(F.lit(1)).alias("read"), F.max("last_updated_ts").alias("max_ts"), F.sum("valid_txn").alias("valid"))
    counted = flagged.observe(counters, *measures)
    target = conform(cust.customer_aggregate(counted.filter(F.col("valid_txn") == 1), load_date), cust.CUSTOMER_TARGET)
    if versioned:
        written_path, loaded = files.write_new_version(target, target_path, partitions=partitions)
    else:
        loaded = files.write_parquet(target, target_path, partitions=partitions, partition_by=partition_by)
        written_path = target_path
    # Spark reports no observation of a plan that it found to be empty.
    stats = counters.get if loaded else flagged.agg(*measures).first()
    rejected = files.write_rejects_csv(flagged.filter(F.col("valid_txn") == 0), rejects_path)
    result = LoadResult(written_path, rejects_path, int(stats["read"]), int(stats["valid"] or 0), rejected,
                        loaded, stats["max_ts"])
    log_metrics("customer 360 load", {"rows_read": result.rows_read, "rows_valid": result.rows_valid,
                                      "rows_rejected": result.rows_rejected,
                                      "customers_loaded": result.customers_loaded,
                                      "rejection_rate_pct": round(result.rejection_rate_pct, 2)})
    if result.rows_valid + result.rows_rejected != result.rows_read:
        raise RuntimeError("valid and rejected rows do not add up to rows read")
    return result


# ------------------------------------------------------------------ restartable runs

STATE_KEY = "last_successful_cutoff"
_TS_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def read_cutoff(spark: SparkSession, state_path: str, default=cust.DEFAULT_CUTOFF) -> dt.datetime:
    state = files.read_state(spark, state_path)
    return dt.datetime.strptime(state[STATE_KEY], _TS_FORMAT) if STATE_KEY in state else default


def run_incremental(txns: DataFrame, base_dir: str, load_date=None, threshold: float = cust.HIGH_VALUE_THRESHOLD,
                    first_cutoff=cust.DEFAULT_CUTOFF) -> LoadResult:
    """Load everything changed since the last successful run and advance the state.

    Layout under ``base_dir``: ``target/version=N`` (versioned target),
    ``rejects`` and ``state.json``. The stored cut-off moves to the largest
    change time read only after both writes completed, so a run stopped
    earlier leaves the state unchanged and a rerun recomputes the same rows;
    readers of the target see the old or the complete new version. The first
    run starts at ``first_cutoff``.
    """
    spark = txns.sparkSession
    state_path = f"{base_dir}/state.json"
    cutoff = read_cutoff(spark, state_path, first_cutoff)
    result = run_load(txns, f"{base_dir}/target", f"{base_dir}/rejects", load_date, cutoff, threshold,
                      versioned=True)
    if result.max_updated is not None:
        files.write_state(spark, state_path, {STATE_KEY: result.max_updated.strftime(_TS_FORMAT)})
    return result


def read_target(spark: SparkSession, base_dir: str) -> DataFrame | None:
    return files.read_latest_version(spark, f"{base_dir}/target", cust.CUSTOMER_TARGET)


# ------------------------------------------------------------------ dimension merge

def run_dimension_merge(txns: DataFrame, dimension: DataFrame, dimension_base: str, load_date=None,
                        cutoff=cust.DEFAULT_CUTOFF) -> tuple[str, int]:
    """Merge fresh summaries into the customer dimension as a new table version."""
    load_date = load_date or dt.date.today()
    fresh, _ = cust.customer_360(txns, load_date, cutoff)
    merged = cust.merge_dimension(cust.change_flags(fresh, dimension), dimension, load_date)
    return files.write_new_version(conform(merged, cust.CUSTOMER_TARGET), dimension_base)


def main(argv: list[str] | None = None) -> int:
    """``python -m finspark.plans.customer360 FEED OUT_DIR [--csv] [--no-header] [--incremental]``; exit 1 on failure."""
    import argparse
    parser = argparse.ArgumentParser(description="customer 360 load")
    parser.add_argument("feed")
    parser.add_argument("out_dir")
    parser.add_argument("--csv", action="store_true")
    parser.add_argument("--no-header", action="store_true")
    parser.add_argument("--cutoff", default="2023-01-01 00:00:00")
    parser.add_argument("--incremental", action="store_true", help="start from the last successful run in OUT_DIR and advance it")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("customer-360").getOrCreate()
    try:
        txns = read_feed(spark, args.feed, "csv" if args.csv else "parquet", header=not args.no_header)
        cutoff = dt.datetime.strptime(args.cutoff, "%Y-%m-%d %H:%M:%S")
        if args.incremental:
            run_incremental(txns, args.out_dir, first_cutoff=cutoff)
        else:
            run_load(txns, f"{args.out_dir}/target", f"{args.out_dir}/rejects", cutoff=cutoff)
        return 0
    except Exception:
        log.exception("customer 360 load failed")
        return 1


if __name__ == "__main__":
    sys.exit(main())
