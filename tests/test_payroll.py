"""Compensatory-time load: pay period, validation, reasons, name split and the
full load with its files."""

import datetime as dt
import os

import pytest

from finspark.operators import payroll as pay
from finspark.plans import comptime
from finspark.sources import files
from finspark.sources.tables import COMP_TIME_ROWS, PAY_PERIODS

TS = dt.datetime


def periods(spark, flags):
    rows = []
    for i, flag in enumerate(flags):
        end = TS(2024, 1, 13) + dt.timedelta(days=14 * i)
        rows.append((i + 1, 2024, end - dt.timedelta(days=13), end, i + 1, 2024, end + dt.timedelta(days=6),
                     flag, None, None))
    return spark.createDataFrame(rows, PAY_PERIODS)


def test_current_period_picks_latest_flag_and_fails_without_one(spark):
    p = pay.current_pay_period(periods(spark, ["N", "Y", None, "Y", "y", " Y"])).first()
    assert (p["pp_num"], p["pp_year_num"]) == (4, 202404)
    with pytest.raises(Exception, match="no pay period"):
        pay.current_pay_period(periods(spark, ["N", None])).collect()
    with pytest.raises(LookupError):
        pay.fetch_current_pay_period(periods(spark, ["N"]))


# Employee rows below are made up for the test.
ROWS = [
    ("000000001", "DOE, Ann", "A1", "O1", "E", 1.0, 2024, "20240113", "20240110", 20.0, 8.0, None),
    ("ABCDEFGHI", "ROE, Bo, Jr", "A1", "O1", "N", 1.0, 2024, "20240113", "20240111", 20.0, 8.0, None),
    ("12345678", "NOCOMMA", "A1", "O1", "e", 1.0, 2024, "20240113", "20240112", 20.0, 8.0, None),
    ("123-45-6789", "ÉLAN, Zoë", "A1", "O1", None, 1.0, 2024, "20240113", "20240112", 20.0, 8.0, None),
    (None, None, "A1", "O1", "E", 1.0, 2024, "20240113", "20240112", 20.0, 8.0, None),
    ("000000002", "X,", "A1", "O1", "E", 1.0, 2024, "20241345", "20240112", 20.0, 8.0, None),
    ("000000003", "Y", "A1", "O1", "E", 1.0, 2024, "20240113", "20240231", 20.0, 8.0, None),
    ("000000004", "Z", "A1", "O1", "E", 1.0, 2024, "", None, 20.0, 8.0, None),
]


def test_validation_reasons_and_split(spark):
    rows = spark.createDataFrame(ROWS, COMP_TIME_ROWS)
    flags = [r["valid_record_flag"] for r in pay.validation_flags(rows).collect()]
    assert flags == [1, 1, 0, 0, 0, 1, 1, 1]
    strict = [r["valid_record_flag"] for r in pay.validation_flags(rows, require_digits=True).collect()]
    assert strict[:2] == [1, 0]
    reasons = {r["emp_name"]: r["reject_reason"] for r in pay.comp_time_rejects(rows).collect()}
    assert reasons == {"NOCOMMA": "BAD_ID", "ÉLAN, Zoë": "BAD_ID", None: "BAD_ID", "X,": "BAD_DATE",
                       "Y": "BAD_DATE", "Z": "BAD_DATE"}
    names = {r["emp_name"]: (r["name_1"], r["name_2"]) for r in pay.split_employee_name(rows).collect()}
    assert names["DOE, Ann"] == ("DOE", " Ann") and names["ROE, Bo, Jr"] == ("ROE", " Bo")
    assert names["NOCOMMA"] == ("NOCOMMA", None) and names["X,"] == ("X", "") and names[None] == (None, None)


def test_full_load_writes_every_output(spark, scratch_dir):
    rows = spark.createDataFrame(ROWS, COMP_TIME_ROWS)
    src = os.path.join(scratch_dir, "comp.csv")
    rows.coalesce(1).write.option("header", "false").csv(src)
    out = os.path.join(scratch_dir, "out")
    res = comptime.run_load(comptime.read_comp_time_file(spark, src), periods(spark, ["Y"]), out,
                            run_time=TS(2024, 1, 20, 8))
    assert (res.rows_read, res.rows_loaded, res.rows_rejected) == (8, 2, 6)
    daily = spark.read.parquet(f"{out}/daily")
    assert daily.schema == pay.DAILY_TARGET and daily.count() == 2
    assert {r["pp_year_num"] for r in daily.collect()} == {202401}
    counter = spark.read.parquet(f"{out}/counter").first()
    assert counter["counter_value"] == 2 and counter["cycle_id"] == 1 and counter["run_date"] == TS(2024, 1, 20, 8)
    message = files.read_small_text(spark, f"{out}/message_file.txt").splitlines()
    assert message == ["SUBJECT: Dev: Comp Time File loaded successfully for Pay Period: 202401",
                       "MESSAGE: Number of Detail Records from Comp Time file\t= 2"]
    assert files.read_small_text(spark, f"{out}/date_file.txt").strip() == "202401"
    assert spark.read.option("header", "true").csv(f"{out}/rejects").count() == 6
    with pytest.raises(LookupError):
        comptime.run_load(rows, periods(spark, ["N"]), os.path.join(scratch_dir, "none"))
    assert not os.path.exists(os.path.join(scratch_dir, "none"))
