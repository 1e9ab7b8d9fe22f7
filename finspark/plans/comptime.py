"""Compensatory-time load: current pay period, validation, typed daily table,
rejects, audit counter and the notification control files.

The pay-period check runs first: without a current period nothing is
written. Every write raises on failure so the process exits non-zero.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from finspark.operators import payroll
from finspark.operators.quality import conform, log_metrics
from finspark.sources import files
from finspark.sources.tables import COMP_TIME_ROWS

log = logging.getLogger("finspark.comptime")


@dataclass
class CompTimeResult:
    daily_path: str
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    period: dict


def read_comp_time_file(spark: SparkSession, path: str) -> DataFrame:
    """The headerless positional file with its declared twelve columns."""
    return files.scan_csv_headerless(spark, path, COMP_TIME_ROWS)


def write_notification(spark: SparkSession, out_dir: str, msg: dict) -> None:
    """The message file (subject and message) and the date file (period id)."""
    files.write_small_text(spark, f"{out_dir}/message_file.txt",
                           f"SUBJECT: {msg['subject']}\nMESSAGE: {msg['message']}\n")
    files.write_small_text(spark, f"{out_dir}/date_file.txt", f"{msg['period_id']}\n")


def run_load(rows: DataFrame, periods: DataFrame, out_dir: str, run_time=None, environment: str = "Dev:",
             require_digits: bool = False) -> CompTimeResult:
    """Write ``daily`` (Parquet), ``rejects`` (CSV), ``counter`` (Parquet), the
    message file and the date file under ``out_dir``."""
    spark = rows.sparkSession
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    period = payroll.fetch_current_pay_period(periods)
    flagged = payroll.flag_rows(rows, require_digits)
    daily, rejects = payroll.split_flagged(flagged, period)
    loaded = files.write_parquet(conform(daily, payroll.DAILY_TARGET), f"{out_dir}/daily")
    rejected = files.write_rejects_csv(rejects, f"{out_dir}/rejects")
    count_row = spark.createDataFrame([(loaded,)], "counter_value long")
    files.write_parquet(payroll.audit_counter(count_row, period, run_time), f"{out_dir}/counter", partitions=1)
    msg = payroll.message_texts(loaded, period, environment)
    write_notification(spark, out_dir, msg)
    result = CompTimeResult(f"{out_dir}/daily", loaded + rejected, loaded, rejected, period)
    log_metrics("comp time load", {"rows_read": result.rows_read, "rows_loaded": loaded,
                                   "rows_rejected": rejected, "period": period["pp_year_num"]})
    return result


def main(argv: list[str] | None = None) -> int:
    """``python -m finspark.plans.comptime COMP_FILE PERIODS_PARQUET OUT_DIR``; exit 1 on failure."""
    import argparse
    parser = argparse.ArgumentParser(description="comp time load")
    parser.add_argument("comp_file")
    parser.add_argument("periods")
    parser.add_argument("out_dir")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("comp-time").getOrCreate()
    try:
        rows = read_comp_time_file(spark, args.comp_file)
        run_load(rows, spark.read.parquet(args.periods), args.out_dir)
        return 0
    except Exception:
        log.exception("comp time load failed")
        return 1


if __name__ == "__main__":
    sys.exit(main())
