"""Ledger build, balances, ordered scans and transfers."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from finspark.functions.parsing import parse_timestamp_strict
from finspark.operators import accounts as acc
from finspark.operators import ledger as led
from finspark.operators.scan import exact_percentiles, prefix_scan
from finspark.sources.tables import BANK_ACCOUNTS, LEDGER_ENTRIES, TRANSFER_REQUESTS


def raw(spark, rows):
    return spark.createDataFrame(rows, LEDGER_ENTRIES)


def test_types_dates_and_signs(spark):
    df = raw(spark, [("t1", "A", 1000.0, "CR", "2024-01-05"), ("t2", "A", 300.0, "Dr", "2024/01/06"),
                     ("t3", "A", 5.0, "refund", "2024-01-07"), ("t4", "A", 5.0, " credit", "2024-02-30"),
                     ("t5", "A", 7.0, None, ""), ("t6", None, None, "DEBIT", None)])
    ledger = {r["txn_id"]: r for r in led.build_ledger(df).collect()}
    assert set(ledger) == {"t1", "t2", "t6"}
    assert ledger["t1"]["txn_type"] == "credit" and ledger["t1"]["signed_amount"] == 1000.0
    assert ledger["t2"]["txn_type"] == "debit" and ledger["t2"]["txn_date"] is None
    assert ledger["t6"]["signed_amount"] is None
    rejects = {r["txn_id"] for r in led.ledger_type_rejects(df).collect()}
    assert rejects == {"t3", "t4", "t5"}
    net = led.net_balance(led.build_ledger(df)).filter(F.col("account_id") == "A").first()
    assert net["net_balance"] == 700.0


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("t1", 1.0)], "txn_id string, amount double")
    with pytest.raises(ValueError, match="account_id, type, date"):
        led.build_ledger(df)


def test_monthly_net_and_pivot(spark):
    df = raw(spark, [("1", "A", 100.0, "credit", "2024-03-01"), ("2", "A", 50.0, "debit", "2024-03-09")])
    ledger = led.build_ledger(df)
    m = led.monthly_net(ledger).first()
    assert m["net_flow"] == 50.0 and m["txn_count"] == 2
    p = led.monthly_credit_debit(ledger).first()
    assert (p["credit"], p["debit"]) == (100.0, -50.0)


def skewed_ledger(spark, n=4000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        acct = "HOT" if rnd.random() < 0.4 else (None if rnd.random() < 0.02 else f"A{rnd.randrange(30)}")
        amount = None if rnd.random() < 0.05 else round(rnd.uniform(-500, 500), 2)
        day = None if rnd.random() < 0.03 else f"2024-{rnd.randrange(1, 13):02d}-{rnd.randrange(1, 29):02d}"
        rows.append((f"t{rnd.randrange(n // 2)}", acct, amount, "credit", day))
    rows += rows[:50]   # repeated rows
    return led.build_ledger(raw(spark, rows)).repartition(5)


def test_running_balance_matches_sequential_replay(spark):
    ledger = skewed_ledger(spark)
    got = led.running_balance(ledger).toPandas()
    pdf = ledger.toPandas()
    pdf["_acct"] = pdf["account_id"].fillna("\x00null")
    pdf = pdf.sort_values(["_acct", "txn_date", "txn_id", "signed_amount"], na_position="last", kind="mergesort")
    pdf["txn_order"] = pdf.groupby("_acct").cumcount() + 1
    pdf["cum"] = pdf.groupby("_acct")["signed_amount"].transform(lambda s: s.cumsum())
    merged = got.assign(_acct=got["account_id"].fillna("\x00null")).merge(
        pdf[["_acct", "txn_order", "cum", "txn_id"]], on=["_acct", "txn_order"])
    assert len(merged) == len(pdf) == len(got)
    assert (merged["txn_id_x"] == merged["txn_id_y"]).all()
    both = merged.dropna(subset=["cum"])
    assert np.allclose(both["cumulative_balance"], both["cum"], rtol=1e-12, atol=1e-6)
    # The last running balance is the net balance.
    last = got.sort_values("txn_order").groupby(got["account_id"].fillna("\x00null")).last()
    net = led.net_balance(ledger).toPandas().set_index(ledger.toPandas()["account_id"].iloc[:0].name or "account_id")
    net.index = net.index.fillna("\x00null")
    for key, row in last.iterrows():
        want = net.loc[key, "net_balance"]
        if pd.isna(want):
            assert pd.isna(row["cumulative_balance"])
        else:
            assert row["cumulative_balance"] == pytest.approx(want, rel=1e-12, abs=1e-6)


def test_prefix_scan_independent_of_partitioning(spark):
    ledger = skewed_ledger(spark)
    order = [F.col("txn_date").asc_nulls_last(), F.col("txn_id").asc_nulls_last(),
             F.col("signed_amount").asc_nulls_last()]
    results = []
    for parts in (1, 3, 11):
        df = prefix_scan(ledger, ["account_id"], order, sums={"s": F.col("signed_amount")},
                         position="pos", num_partitions=parts)
        results.append(sorted((r["account_id"] or "", r["pos"], r["s"]) for r in df.collect()))
    assert results[0] == results[1] == results[2]


def test_rolling_average_matches_pandas(spark):
    ledger = skewed_ledger(spark, n=1500)
    got = led.rolling_avg_balance(ledger, 3).toPandas()
    pdf = ledger.toPandas()
    pdf["_acct"] = pdf["account_id"].fillna("\x00null")
    pdf = pdf.sort_values(["_acct", "txn_date", "txn_id", "signed_amount"], na_position="last", kind="mergesort")
    pdf["txn_order"] = pdf.groupby("_acct").cumcount() + 1
    pdf["ra"] = pdf.groupby("_acct")["signed_amount"].transform(lambda s: s.rolling(3, min_periods=1).mean())
    merged = got.assign(_acct=got["account_id"].fillna("\x00null")).merge(pdf[["_acct", "txn_order", "ra"]],
                                                                           on=["_acct", "txn_order"])
    assert len(merged) == len(pdf)
    assert ((merged["rolling_avg"].isna() & merged["ra"].isna())
            | np.isclose(merged["rolling_avg"], merged["ra"], rtol=1e-9, atol=1e-9)).all()


def test_exact_percentiles_match_numpy(spark):
    ledger = skewed_ledger(spark)
    got = {r["account_id"]: r for r in exact_percentiles(ledger, ["account_id"], "amount",
                                                          {"p50": 0.5, "p95": 0.95}).collect()}
    pdf = ledger.toPandas().dropna(subset=["amount"])
    for key, grp in pdf.groupby(pdf["account_id"].fillna("\x00null")):
        k = None if key == "\x00null" else key
        xs = np.sort(grp["amount"].to_numpy())
        assert got[k]["p50"] == pytest.approx(np.percentile(xs, 50), abs=1e-9)
        assert got[k]["p95"] == pytest.approx(np.percentile(xs, 95), abs=1e-9)
        assert got[k]["n"] == len(xs)
    small = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("A", 3.0), ("A", 4.0)], "account_id string, amount double")
    assert exact_percentiles(small, ["account_id"], "amount", {"p50": 0.5}).first()["p50"] == 2.5


def accounts(spark, rows):
    return spark.createDataFrame(rows, BANK_ACCOUNTS)


def test_transfers_refuse_from_first_excess(spark):
    book = accounts(spark, [("A", 100.0, None, None), ("B", None, None, None), ("C", 50.0, None, None)])
    reqs = spark.createDataFrame([
        (1, "A", "B", 60.0, None), (2, "A", "B", 60.0, None), (3, "A", "B", 30.0, None),
        (4, "B", "A", 10.0, None), (5, "C", "X", 5.0, None), (6, "C", "C", 0.0, None),
        (7, "C", "C", 50.0, None)], TRANSFER_REQUESTS)
    settled = {r["transfer_id"]: r["status"] for r in acc.settle_transfers(reqs, book).collect()}
    assert settled == {1: "ACCEPTED", 2: "REJECTED_FUNDS", 3: "REJECTED_FUNDS", 4: "REJECTED_FUNDS",
                       5: "REJECTED_ACCOUNT", 6: "REJECTED_AMOUNT", 7: "ACCEPTED"}
    closing = {r["account_id"]: r for r in acc.closing_balances(acc.settle_transfers(reqs, book), book).collect()}
    assert closing["A"]["closing_balance"] == 40.0 and closing["B"]["closing_balance"] == 60.0
    assert closing["C"]["closing_balance"] == 50.0
    assert sum(r["closing_balance"] for r in closing.values()) == sum(r["opening_balance"] for r in closing.values())


def test_statement_lines(spark):
    book = accounts(spark, [("A", -12.5, None, None), ("B", 2.675, "Active ", "savings"), ("C", None, "x", "y"),
                            ("D", 1234567.891, "frozen", None)])
    lines = {r["account_id"]: r["line"] for r in acc.statement_lines(book).collect()}
    assert lines["A"] == "Account A: balance=-12.50, status=active, type=checking"
    assert lines["B"] == "Account B: balance=2.68, status=Active , type=savings"
    assert lines["C"] is None
    assert lines["D"] == "Account D: balance=1234567.89, status=frozen, type=checking"


def test_min_balance_and_lookup(spark):
    book = accounts(spark, [("A", 10000.0, None, None), ("B", 500.0, None, None), ("C", None, None, None)])
    assert [r["account_id"] for r in acc.accounts_min_balance(book, 1000).collect()] == ["A"]
    assert {r["account_id"] for r in acc.accounts_min_balance(book, 0).collect()} == {"A", "B", "C"}
    wanted = spark.createDataFrame([("A",), ("A",), ("Z",)], "account_id string")
    assert [r["account_id"] for r in acc.find_accounts(book, wanted).collect()] == ["A"]


def made_up_ledger(spark):
    rows = [("t1", "A", 5.0, "credit", None, 5.0), ("t2", "B", 7.0, "debit", None, -7.0), ("t1", "A", 5.0, "credit", None, 5.0)]
    return spark.createDataFrame(rows, "txn_id string, account_id string, amount double, txn_type string, txn_date date, signed_amount double")


def test_sql_over_the_ledger_and_batches_by_name(spark):
    ledger = made_up_ledger(spark)
    found = led.sql_over_view(ledger, "book", "select account_id, sum(signed_amount) as net from book group by account_id order by account_id")
    assert [tuple(r) for r in found.collect()] == [("A", 10.0), ("B", -7.0)]
    both = led.union_batches(ledger, ledger.select(*reversed(ledger.columns)).limit(3))
    assert both.columns == ledger.columns and sorted(r.txn_id for r in both.collect()) == ["t1"] * 4 + ["t2"] * 2


def test_fields_of_a_struct_become_columns(spark):
    nested = spark.createDataFrame([(1, (2.5, "x")), (2, None)], "id int, s struct<amount:double,kind:string>")
    assert [tuple(r) for r in led.flatten_struct(nested, "s", "s_").orderBy("id").collect()] == [(1, 2.5, "x"), (2, None, None)]


def test_timestamps_are_midnight_where_clocks_skip_it(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        texts = spark.createDataFrame([("2018-11-04",), ("2018-02-30",), ("2018/11/04",), (None,)], "t string")
        found = [r[0] for r in texts.select(parse_timestamp_strict("t", "yyyy-MM-dd")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == [dt.datetime(2018, 11, 4), None, None, None]
