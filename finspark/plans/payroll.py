"""Payroll compensatory-time queries over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from finspark.operators import payroll as pay
from finspark.plans import comptime
from finspark.sources import files
from finspark.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comp_time_rows")


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pay_periods")


def current_pay_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current pay period and its year-plus-period id; fails when none is flagged."""
    return pay.current_pay_period(_periods(spark, data_dir))


def comp_time_daily_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the load (daily table, rejects, counter, control files); return the daily table."""
    out_dir = out_dir or files.new_run_dir(spark, "comp-time")
    result = comptime.run_load(_rows(spark, data_dir), _periods(spark, data_dir), out_dir)
    return spark.read.schema(pay.DAILY_TARGET).parquet(result.daily_path)


def comp_time_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the load refuses, with the reason."""
    return pay.comp_time_rejects(_rows(spark, data_dir))


def comp_time_validation(spark: SparkSession, data_dir: str, require_digits: bool = False) -> DataFrame:
    """Nine-character id check of every row."""
    return pay.validation_flags(_rows(spark, data_dir), require_digits)


def comp_time_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, valid, rejected and loaded, and the rejection rate."""
    return pay.comp_time_metrics(_rows(spark, data_dir))


def _loaded_count(spark: SparkSession, data_dir: str, period: dict) -> DataFrame:
    daily, _ = pay.comp_time_split(_rows(spark, data_dir), period)
    return daily.groupBy().count().withColumnRenamed("count", "counter_value")


def comp_time_audit_counter(spark: SparkSession, data_dir: str, run_time=None, out_dir: str | None = None) -> DataFrame:
    """The one-row audit counter of a load, written as the Parquet table ``counter``."""
    out_dir = out_dir or files.new_run_dir(spark, "comp-time-counter")
    period = pay.fetch_current_pay_period(_periods(spark, data_dir))
    run_time = run_time or dt.datetime.now().replace(microsecond=0)
    files.write_parquet(pay.audit_counter(_loaded_count(spark, data_dir, period), period, run_time), f"{out_dir}/counter")
    return spark.read.parquet(f"{out_dir}/counter")


def comp_time_audit_message(spark: SparkSession, data_dir: str, environment: str = "Dev:", out_dir: str | None = None) -> DataFrame:
    """Notification subject, message and period id of a load, also written to the
    message file and the date file."""
    out_dir = out_dir or files.new_run_dir(spark, "comp-time-message")
    period = pay.fetch_current_pay_period(_periods(spark, data_dir))
    loaded = _loaded_count(spark, data_dir, period).first()["counter_value"]
    comptime.write_notification(spark, out_dir, pay.message_texts(loaded, period, environment))
    return pay.audit_message(spark.createDataFrame([(loaded,)], "counter_value long"), period, environment)


def split_employee_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two comma-separated parts of each employee name."""
    return pay.split_employee_name(_rows(spark, data_dir))


def comp_time_period_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compensatory hours and their value per employee and the pay period they were earned in."""
    return pay.period_hours(_rows(spark, data_dir), _periods(spark, data_dir))
