"""Streaming totals and balances equal the batch results, also across a restart."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from finspark.operators import customer as cust
from finspark.operators import ledger as led
from finspark.sources.tables import read_table
from finspark.streaming import jobs
from support import sf_dir


def _land(df, landing, name):
    df.write.mode("overwrite").parquet(os.path.join(landing, name))


def test_customer_totals_survive_restart(spark, scratch_dir):
    txns = read_table(spark, sf_dir("sf0.001"), "card_txns")
    parts = txns.randomSplit([0.3, 0.3, 0.4], seed=5)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    ck, out = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "out")
    _land(parts[0], landing, "a")
    h = jobs.customer_totals_stream(spark, landing + "/*", ck, out)
    h.drain()
    h.stop()
    _land(parts[1], landing, "b")
    _land(parts[2], landing, "c")
    h = jobs.customer_totals_stream(spark, landing + "/*", ck, out)
    h.drain()
    h.stop()
    got = {r["customer_id"]: r for r in jobs.read_result(spark, h.totals_table, "customer_id").collect()}
    want, _ = cust.customer_360(txns, dt.date(2024, 1, 1))
    want = {r["customer_id"]: r for r in want.collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k]["txn_count"] == w["txn_count"]
        assert got[k]["total_txn"] == pytest.approx(w["total_txn"], rel=1e-9)
        assert got[k]["max_txn"] == w["max_txn"]
    rejects = spark.read.parquet(os.path.join(out, "rejects")).count()
    assert rejects == cust.txn_since(txns).filter(F.col("txn_amount").isNull() | F.isnan("txn_amount")).count()


def test_ledger_balances_stream(spark, scratch_dir):
    raw = read_table(spark, sf_dir("sf0.001"), "ledger_entries")
    landing = os.path.join(scratch_dir, "landing")
    for i, part in enumerate(raw.randomSplit([0.5, 0.5], seed=2)):
        _land(part, landing, f"p{i}")
    h = jobs.ledger_balances_stream(spark, landing + "/*", os.path.join(scratch_dir, "ck"),
                                    os.path.join(scratch_dir, "out"), max_files=1)
    h.drain()
    h.stop()
    got = {r["account_id"]: (r["net_balance"], r["txn_count"]) for r in jobs.read_result(spark, h.totals_table, "account_id").collect()}
    want = {r["account_id"]: (r["net_balance"], r["txn_count"]) for r in led.net_balance(led.build_ledger(raw)).collect()}
    assert set(got) == set(want)
    for k, (bal, n) in want.items():
        assert got[k][1] == n
        assert (got[k][0] is None and bal is None) or got[k][0] == pytest.approx(bal, rel=1e-9, abs=1e-9)


def test_result_holds_every_key_while_batches_write_changes_only(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "WHOLE_EVERY", 2)
    table, write = f"{scratch_dir}/table", jobs._write_changes(f"{scratch_dir}/table", "k")
    batches = [[(1, 10), (None, 5)], [(2, 20)], [(1, 11)], [(3, 30), (None, 6)]]
    for n, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "k int, total int"), n)
    write(spark.createDataFrame(batches[3], "k int, total int"), 3)  # the same batch again, as after a restart
    assert {tuple(r) for r in jobs.read_result(spark, table, "k").collect()} == {(1, 11), (2, 20), (3, 30), (None, 6)}
    assert [spark.read.parquet(f"{table}/batch={n}").count() for n in range(4)] == [2, 1, 3, 2]
    os.makedirs(f"{table}/batch=4")  # begun but not finished
    assert jobs.read_result(spark, table, "k").count() == 4
