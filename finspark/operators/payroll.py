"""Payroll compensatory-time load: the current pay period, id and date
validation, reject reasons, the typed daily table and its audit outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finspark.functions.parsing import parse_date_strict, split_two
from finspark.operators.quality import valid_id_flag

COMP_TIME_INPUT = ("ssn", "emp_name", "current_acct", "current_org", "flsa_status", "comp_time_cur_bal",
                   "comp_time_year_earned", "pp_end_date", "daily_date_earned", "comp_time_rate",
                   "comp_time_hours", "comp_time_undef")
COMPACT_DATE = "yyyyMMdd"

# Fixed texts of the audit counter row.
COUNTER_PROCESS_NAME = "m_COMPTIME_Build_Message_Counters"
COUNTER_DESCRIPTION = "Number of detail records from the COMP TIME file."

DAILY_TARGET = T.StructType([
    T.StructField("pp_end_year", T.IntegerType()),
    T.StructField("pp_num", T.IntegerType()),
    T.StructField("pp_year_num", T.IntegerType()),
    T.StructField("ssn", T.StringType()),
    T.StructField("emp_name", T.StringType()),
    T.StructField("current_acct", T.StringType()),
    T.StructField("current_org", T.StringType()),
    T.StructField("flsa_status", T.StringType()),
    T.StructField("comp_time_cur_bal", T.DoubleType()),
    T.StructField("comp_time_year_earned", T.IntegerType()),
    T.StructField("pp_end_date", T.DateType()),
    T.StructField("daily_date_earned", T.DateType()),
    T.StructField("comp_time_rate", T.DoubleType()),
    T.StructField("comp_time_hours", T.DoubleType()),
    T.StructField("comp_time_undef", T.DoubleType()),
])

NO_CURRENT_PERIOD = "no pay period is flagged current (curr_pp_flag = 'Y')"


def current_pay_period(periods: DataFrame) -> DataFrame:
    """The current period: among rows flagged exactly ``Y``, the latest end date
    (ties: larger year, then larger period number), with ``pp_year_num`` =
    year * 100 + period.

    Evaluated lazily as one global aggregate over the small calendar; when no
    row is flagged, running the result raises an error naming the problem.
    """
    flagged = periods.filter(F.col("curr_pp_flag") == "Y")
    pick = F.max_by(F.struct("pp_end_year", "pp_num", "pp_start_dte", "pp_end_dte", "pay_dte"),
                    F.struct("pp_end_dte", "pp_end_year", "pp_num"))
    one = flagged.agg(F.count(F.lit(1)).alias("__n"), pick.alias("__p"))
    checked = one.select(F.when(F.col("__n") > 0, F.col("__p"))
                         .otherwise(F.raise_error(F.lit(NO_CURRENT_PERIOD))).alias("p"))
    return checked.select(
        F.col("p.pp_end_year").alias("pp_end_year"), F.col("p.pp_num").alias("pp_num"),
        (F.col("p.pp_end_year") * 100 + F.col("p.pp_num")).cast("int").alias("pp_year_num"),
        F.col("p.pp_start_dte").alias("pp_start_dte"), F.col("p.pp_end_dte").alias("pp_end_dte"),
        F.col("p.pay_dte").alias("pay_dte"))


def fetch_current_pay_period(periods: DataFrame) -> dict:
    """The current period as a Python dict, raising ``LookupError`` when none is
    flagged. The calendar is a small fixed dimension; one row reaches the driver."""
    flagged = periods.filter(F.col("curr_pp_flag") == "Y")
    row = (flagged.orderBy(F.col("pp_end_dte").desc(), F.col("pp_end_year").desc(), F.col("pp_num").desc())
           .select("pp_end_year", "pp_num", "pp_start_dte", "pp_end_dte", "pay_dte").limit(1).collect())
    if not row:
        raise LookupError(NO_CURRENT_PERIOD)
    out = row[0].asDict()
    out["pp_year_num"] = out["pp_end_year"] * 100 + out["pp_num"]
    return out


def validation_flags(rows: DataFrame, require_digits: bool = False) -> DataFrame:
    """``valid_record_flag`` = 1 when the id has exactly nine characters as stored."""
    return rows.select("ssn", "emp_name",
                       valid_id_flag(F.col("ssn"), 9, require_digits).alias("valid_record_flag"))


def _reason(require_digits: bool = False):
    id_ok = valid_id_flag(F.col("ssn"), 9, require_digits) == 1
    dates_ok = (parse_date_strict("pp_end_date", COMPACT_DATE).isNotNull()
                & parse_date_strict("daily_date_earned", COMPACT_DATE).isNotNull())
    return (F.when(~id_ok, F.lit("BAD_ID")).when(~dates_ok, F.lit("BAD_DATE")))


def comp_time_split(rows: DataFrame, period: dict, require_digits: bool = False) -> tuple[DataFrame, DataFrame]:
    """Validated rows typed and stamped with the current period, and the rejects.

    Every loaded row carries the current period's year, number and id, whatever
    its own dates (the period values are literals, not a join). Rejects keep
    the input columns with ``reject_reason`` BAD_ID (wins) or BAD_DATE.
    """
    flagged = rows.withColumn("__reason", _reason(require_digits))
    return _split_flagged(flagged, period)


def _split_flagged(flagged: DataFrame, period: dict) -> tuple[DataFrame, DataFrame]:
    daily = flagged.filter(F.col("__reason").isNull()).select(
        F.lit(period["pp_end_year"]).cast("int").alias("pp_end_year"),
        F.lit(period["pp_num"]).cast("int").alias("pp_num"),
        F.lit(period["pp_year_num"]).cast("int").alias("pp_year_num"),
        *[parse_date_strict(c, COMPACT_DATE).alias(c) if c in ("pp_end_date", "daily_date_earned")
          else F.col(c) for c in COMP_TIME_INPUT])
    rejects = flagged.filter(F.col("__reason").isNotNull()).select(
        *COMP_TIME_INPUT, F.col("__reason").alias("reject_reason"))
    return daily, rejects


def flag_rows(rows: DataFrame, require_digits: bool = False) -> DataFrame:
    """Input rows with their reject reason (NULL for rows the load accepts)."""
    return rows.withColumn("__reason", _reason(require_digits))


def split_flagged(flagged: DataFrame, period: dict) -> tuple[DataFrame, DataFrame]:
    """(daily, rejects) from rows already carrying their reason (see :func:`flag_rows`)."""
    return _split_flagged(flagged, period)


def comp_time_rejects(rows: DataFrame, require_digits: bool = False) -> DataFrame:
    """Rows the load refuses, with the reason; needs no pay period."""
    flagged = rows.withColumn("__reason", _reason(require_digits))
    return flagged.filter(F.col("__reason").isNotNull()).select(
        *COMP_TIME_INPUT, F.col("__reason").alias("reject_reason"))


def comp_time_metrics(rows: DataFrame, rows_loaded=None) -> DataFrame:
    """Rows read, valid, rejected and loaded, and the rejection rate, in one pass."""
    counts = rows.agg(F.count(F.lit(1)).alias("rows_read"),
                      F.count_if(_reason().isNull()).alias("rows_valid"))
    loaded = F.col("rows_valid") if rows_loaded is None else F.lit(int(rows_loaded)).cast("long")
    rejected = F.col("rows_read") - F.col("rows_valid")
    return counts.select("rows_read", "rows_valid", rejected.alias("rows_rejected"),
                         loaded.alias("rows_loaded"),
                         (rejected.cast("double") / F.greatest(F.col("rows_read"), F.lit(1)) * 100.0)
                         .alias("rejection_rate_pct"))


def audit_counter(loaded_count: DataFrame, period: dict, run_time) -> DataFrame:
    """One-row counter: run time, process, description, loaded count, period, cycle 1.

    ``loaded_count`` is a one-row frame with column ``counter_value``.
    """
    return loaded_count.select(
        F.lit(run_time).cast("timestamp_ntz").alias("run_date"),
        F.lit(COUNTER_PROCESS_NAME).alias("process_name"),
        F.lit(COUNTER_DESCRIPTION).alias("counter_description"),
        F.col("counter_value").cast("long").alias("counter_value"),
        F.lit(period["pp_end_year"]).cast("int").alias("pp_end_year"),
        F.lit(period["pp_num"]).cast("int").alias("pp_num"),
        F.lit(1).cast("int").alias("cycle_id"))


# Texts of the load notification; {env}, {period} and {count} are filled in.
SUBJECT_TEMPLATE = "{env} Comp Time File loaded successfully for Pay Period: {period}"
MESSAGE_PREFIX = "Number of Detail Records from Comp Time file\t= "


def message_texts(count: int, period: dict, environment: str = "Dev:") -> dict:
    """Subject, message and period id for a finished load of ``count`` rows."""
    year_num = str(period["pp_year_num"])
    return {"subject": SUBJECT_TEMPLATE.format(env=environment, period=year_num),
            "message": f"{MESSAGE_PREFIX}{int(count)}", "period_id": year_num}


def audit_message(loaded_count: DataFrame, period: dict, environment: str = "Dev:") -> DataFrame:
    """Subject, message and period-id text of the load notification."""
    year_num = str(period["pp_year_num"])
    return loaded_count.select(
        F.lit(SUBJECT_TEMPLATE.format(env=environment, period=year_num)).alias("subject"),
        F.concat(F.lit(MESSAGE_PREFIX), F.col("counter_value").cast("long").cast("string")).alias("message"),
        F.lit(year_num).alias("period_id"))


def split_employee_name(rows: DataFrame) -> DataFrame:
    """First two comma-separated parts of each name, untrimmed."""
    first, second = split_two(F.col("emp_name"), ",")
    return rows.select("ssn", "emp_name", first.alias("name_1"), second.alias("name_2"))


def period_hours(rows: DataFrame, periods: DataFrame) -> DataFrame:
    """Hours and their value per employee and pay period, over the rows the load accepts.

    A row belongs to the period whose days hold ``daily_date_earned``, of several to
    the latest by year and number; days outside all periods form a group with NULL
    period. The calendar is laid out by day, so rows find their period by an equal key."""
    day = F.explode(F.sequence(F.to_date("pp_start_dte"), F.to_date("pp_end_dte"), F.expr("interval 1 day")))
    calendar = (periods.filter(F.to_date("pp_start_dte") <= F.to_date("pp_end_dte")).select("pp_end_year", "pp_num", day.alias("earned"))
                .groupBy("earned").agg(F.max(F.struct("pp_end_year", "pp_num")).alias("period")))
    accepted = rows.filter(_reason().isNull()).withColumn("earned", parse_date_strict("daily_date_earned", COMPACT_DATE))
    return (accepted.join(calendar, "earned", "left")
            .groupBy("ssn", F.col("period.pp_end_year").alias("pp_end_year"), F.col("period.pp_num").alias("pp_num"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.sum("comp_time_hours").alias("hours"),
                 F.sum(F.col("comp_time_hours") * F.col("comp_time_rate")).alias("value")))
