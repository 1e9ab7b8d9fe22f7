"""Customer 360 load: flags, routing, aggregation, sinks, restart and the
dimension merge, on small tables built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from finspark.operators import customer as cust
from finspark.plans import customer360
from finspark.sources import files
from finspark.sources.tables import CARD_TXNS

TS = dt.datetime


def six_rows(spark):
    rows = [
        (1, 1001, 50000.0, dt.date(2023, 1, 15), TS(2023, 1, 15, 10)),
        (1, 1001, 75000.0, dt.date(2023, 2, 20), TS(2023, 2, 20, 11)),
        (1, 1001, None, dt.date(2023, 3, 10), TS(2023, 3, 10, 12)),
        (2, 1002, 25000.0, dt.date(2023, 1, 5), TS(2023, 1, 5, 9)),
        (2, 1002, 80000.0, dt.date(2023, 3, 25), TS(2023, 3, 25, 13)),
        (3, 1003, 150000.0, dt.date(2023, 1, 10), TS(2023, 1, 10, 14)),
    ]
    return spark.createDataFrame(rows, CARD_TXNS)


def test_six_row_fixture(spark):
    target, rejects = cust.customer_360(six_rows(spark), dt.date(2024, 1, 1))
    got = {r["customer_id"]: r for r in target.collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["total_txn"] == 125000.0 and got[1]["max_txn"] == 75000.0 and got[1]["txn_count"] == 2
    assert got[2]["total_txn"] == 105000.0
    assert got[3]["total_txn"] == 150000.0 and got[3]["max_txn"] == 150000.0
    assert rejects.count() == 1
    flags = {r["txn_amount"]: r["txn_flag"] for r in cust.flag_transactions(six_rows(spark)).collect()}
    assert flags[150000.0] == "HIGH" and flags[75000.0] == "NORMAL"
    m = cust.run_metrics(six_rows(spark)).first()
    assert (m["rows_read"], m["rows_valid"], m["rows_rejected"], m["customers_loaded"]) == (6, 5, 1, 3)


def test_amount_edge_cases(spark):
    rows = [(9, None, 100000.0, dt.date(2024, 1, 1), TS(2024, 1, 2)),
            (9, None, None, dt.date(2024, 1, 1), TS(2024, 1, 2)),
            (9, None, float("nan"), dt.date(2024, 1, 1), TS(2024, 1, 2)),
            (9, None, -5.0, dt.date(2024, 1, 1), TS(2024, 1, 2)),
            (9, None, 7.0, dt.date(2024, 1, 1), TS(2023, 1, 1)),   # equal to the cut-off: dropped
            (9, None, 8.0, dt.date(2024, 1, 1), None)]             # no change time: dropped
    df = spark.createDataFrame(rows, CARD_TXNS)
    flagged = cust.flag_transactions(cust.txn_since(df)).collect()
    assert len(flagged) == 4
    by_amount = {("nan" if r["txn_amount"] != r["txn_amount"] else r["txn_amount"]): r for r in flagged}
    assert by_amount[100000.0]["txn_flag"] == "NORMAL" and by_amount[100000.0]["valid_txn"] == 1
    assert by_amount[None]["valid_txn"] == 0 and by_amount[None]["txn_flag"] == "NORMAL"
    assert by_amount["nan"]["valid_txn"] == 0 and by_amount["nan"]["txn_flag"] == "HIGH"
    assert by_amount[-5.0]["valid_txn"] == 1
    target, _ = cust.customer_360(df, dt.date(2024, 1, 1))
    row = target.first()
    assert row["txn_count"] == 2 and row["total_txn"] == pytest.approx(99995.0)


def test_load_reads_csv_with_and_without_header_and_writes_sinks(spark, scratch_dir):
    src = six_rows(spark)
    with_header = os.path.join(scratch_dir, "with_header")
    no_header = os.path.join(scratch_dir, "no_header")
    src.coalesce(1).write.option("header", "true").csv(with_header)
    src.coalesce(1).write.option("header", "false").csv(no_header)
    a = customer360.read_feed(spark, with_header, "csv", header=True)
    b = customer360.read_feed(spark, no_header, "csv", header=False)
    assert a.count() == 6 and b.count() == 6
    out = os.path.join(scratch_dir, "out")
    res = customer360.run_load(b, f"{out}/target", f"{out}/rejects", dt.date(2024, 1, 1))
    assert (res.rows_read, res.rows_valid, res.rows_rejected, res.customers_loaded) == (6, 5, 1, 3)
    back = spark.read.parquet(f"{out}/target")
    assert back.schema == cust.CUSTOMER_TARGET
    assert back.count() == 3
    rej = spark.read.option("header", "true").csv(f"{out}/rejects")
    assert rej.count() == 1 and "txn_flag" in rej.columns
    # A clean run with no rejects still replaces the earlier reject file.
    clean = b.filter(F.col("txn_amount").isNotNull())
    customer360.run_load(clean, f"{out}/target", f"{out}/rejects", dt.date(2024, 1, 1))
    assert spark.read.option("header", "true").csv(f"{out}/rejects").count() == 0


def test_partitioned_target_prunes_by_load_date(spark, scratch_dir):
    out = os.path.join(scratch_dir, "part")
    customer360.run_load(six_rows(spark), f"{out}/target", f"{out}/rejects", dt.date(2024, 1, 1),
                         partition_by=["load_dt"])
    assert os.path.isdir(os.path.join(out, "target", "load_dt=2024-01-01"))
    back = spark.read.parquet(f"{out}/target").filter(F.col("load_dt") == dt.date(2024, 1, 1))
    assert back.count() == 3
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_dt" in plan


def test_target_schema_check_fails_before_writing(spark):
    bad = spark.createDataFrame([(1, 2.0)], "customer_id long, total_txn double")
    with pytest.raises(ValueError):
        from finspark.operators.quality import conform
        conform(bad, cust.CUSTOMER_TARGET)


def test_restart_after_stop_gives_same_target(spark, scratch_dir, monkeypatch):
    txns = six_rows(spark)
    base = os.path.join(scratch_dir, "inc")

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(customer360.files, "write_state", stop)
        customer360.run_incremental(txns, base, dt.date(2024, 1, 1))
    # State untouched: the next run starts from the same cut-off.
    assert customer360.read_cutoff(spark, f"{base}/state.json") == cust.DEFAULT_CUTOFF
    customer360.run_incremental(txns, base, dt.date(2024, 1, 1))
    clean_base = os.path.join(scratch_dir, "clean")
    customer360.run_incremental(txns, clean_base, dt.date(2024, 1, 1))
    a = sorted(customer360.read_target(spark, base).collect())
    b = sorted(customer360.read_target(spark, clean_base).collect())
    assert a == b
    assert customer360.read_cutoff(spark, f"{base}/state.json") == TS(2023, 3, 25, 13)
    # The next run sees only newer rows: none here, so its target is empty.
    customer360.run_incremental(txns, base, dt.date(2024, 1, 2))
    assert customer360.read_target(spark, base).count() == 0


def test_incomplete_version_is_ignored(spark, scratch_dir):
    base = os.path.join(scratch_dir, "versions")
    df = spark.createDataFrame([(1,)], "x int")
    files.write_new_version(df, base)
    os.makedirs(os.path.join(base, "version=000002"))   # a write that never committed
    assert files.latest_version_path(spark, base).endswith("version=000001")
    path, _ = files.write_new_version(df, base)
    assert path.endswith("version=000003")


def test_change_flags_and_merge(spark):
    fresh = spark.createDataFrame(
        [(1, 10.004, 5.0, 10.0, dt.date(2024, 1, 1), 2, 2),
         (2, 20.0, 10.0, 15.0, dt.date(2024, 1, 1), 2, 2),
         (3, 30.0, 30.0, 30.0, dt.date(2024, 1, 1), 1, 1),
         (4, 40.0, 40.0, 40.0, dt.date(2024, 1, 1), 1, 1)], cust.CUSTOMER_TARGET)
    snap = spark.createDataFrame(
        [(1, 10.0, 5.0, 10.0, dt.date(2023, 1, 1), 2, 2),      # same after rounding to cents
         (2, 20.0, 10.0, 16.0, dt.date(2023, 1, 1), 2, 2),     # max changed
         (3, None, 30.0, 30.0, dt.date(2023, 1, 1), 1, 1),     # NULL against a value
         (5, 50.0, 50.0, 50.0, dt.date(2023, 1, 1), 1, 1)], cust.CUSTOMER_TARGET)
    flags = {r["customer_id"]: r["change_flag"] for r in cust.change_flags(fresh, snap).collect()}
    assert flags == {1: "DD_REJECT", 2: "DD_UPDATE", 3: "DD_UPDATE", 4: "DD_INSERT"}
    merged = cust.merge_dimension(cust.change_flags(fresh, snap), snap, dt.date(2024, 2, 1))
    rows = {r["customer_id"]: r for r in merged.collect()}
    assert len(rows) == snap.count() + 1
    assert rows[1]["load_dt"] == dt.date(2023, 1, 1) and rows[5]["total_txn"] == 50.0
    assert rows[2]["max_txn"] == 15.0 and rows[2]["load_dt"] == dt.date(2024, 2, 1)
    again = cust.merge_dimension(cust.change_flags(fresh, merged), merged, dt.date(2024, 2, 1))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_approx_quantiles_rank_error(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    amounts = rng.lognormal(3, 1.5, 20000).round(2).tolist()
    rows = [(1000000007, None, a, dt.date(2024, 1, 1), TS(2024, 1, 2)) for a in amounts]
    rows += [(5, None, float(x), dt.date(2024, 1, 1), TS(2024, 1, 2)) for x in (1, 2, 3)]
    df = spark.createDataFrame(rows, CARD_TXNS).repartition(7)
    got = {r["customer_id"]: r for r in cust.approx_amount_quantiles(df).collect()}
    xs = np.sort(np.array(amounts))
    n = len(xs)
    for p, col in ((0.5, "p50"), (0.95, "p95")):
        lo = xs[max(1, int(np.floor((p - 0.01) * n))) - 1]
        hi = xs[min(n, int(np.ceil((p + 0.01) * n))) - 1]
        assert lo <= got[1000000007][col] <= hi
    assert got[1000000007]["n_amounts"] == n and got[5]["n_amounts"] == 3
