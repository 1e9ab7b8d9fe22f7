"""What the queries write and report, on small feeds made up for the tests."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from finspark.operators import risk
from finspark.operators.market import daily_returns
from finspark.plans import banking, comptime, customer360, forecasting, payroll, retrieval, wealth
from finspark.sources.tables import CARD_TXNS, HOLDINGS, LEDGER_ENTRIES
from support import sf_dir


def test_a_feed_without_a_column_fails_naming_it(spark, scratch_dir):
    rows = spark.createDataFrame([("t1", "a", 1.0, "cr", "2024-01-05")], LEDGER_ENTRIES)
    rows.drop("type").write.parquet(f"{scratch_dir}/ledger_entries.parquet")
    with pytest.raises(ValueError, match="type"):
        banking.ledger_build(spark, scratch_dir)


def test_ledger_build_writes_ledger_and_rejects(spark, scratch_dir):
    lines = [("t1", "a", 5.0, "cr", "2024-01-05"), ("t2", "a", 2.0, "refund", "2024-01-05"), ("t3", None, 3.0, "Dr", "2024/01/05")]
    spark.createDataFrame(lines, LEDGER_ENTRIES).write.parquet(f"{scratch_dir}/ledger_entries.parquet")
    out = {r.txn_id: r.signed_amount for r in banking.ledger_build(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    assert out == {"t1": 5.0, "t3": -3.0}
    rejects = spark.read.option("header", "true").csv(f"{scratch_dir}/out/rejects").collect()
    assert [(r.txn_id, r.reject_reason) for r in rejects] == [("t2", "BAD_TYPE")]
    stamps = {r.txn_id: r.date for r in banking.ledger_timestamps(spark, scratch_dir).collect()}
    assert stamps == {"t1": dt.datetime(2024, 1, 5), "t2": dt.datetime(2024, 1, 5), "t3": None}


def test_sorted_ledger_is_in_order(spark):
    rows = banking.sorted_ledger(spark, sf_dir("sf0.001")).select("account_id", "txn_date", "txn_id").collect()
    keys = [tuple((x is not None, str(x)) for x in r) for r in rows]  # missing values first
    assert keys == sorted(keys) and not keys[0][0][0] and len(keys) > 100


def test_rejects_are_written_by_every_task(spark, scratch_dir):
    stamp = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame([(i, 1, None, stamp.date(), stamp) for i in range(40)], CARD_TXNS).repartition(4)
    result = customer360.run_load(feed, f"{scratch_dir}/target", f"{scratch_dir}/rejects")
    assert (result.rows_read, result.rows_rejected, result.customers_loaded) == (40, 40, 0)
    assert len(glob.glob(f"{scratch_dir}/rejects/part-*.csv")) == 4


def test_programs_exit_with_1_on_failure(scratch_dir, spark, monkeypatch):
    assert customer360.main([f"{scratch_dir}/none", f"{scratch_dir}/out"]) == 1
    assert comptime.main([f"{scratch_dir}/none", f"{scratch_dir}/none", f"{scratch_dir}/out"]) == 1
    spark.createDataFrame([(1, 1, 5.0, dt.date(2024, 1, 1), dt.datetime(2024, 1, 1))], CARD_TXNS).write.parquet(f"{scratch_dir}/feed")
    assert customer360.main([f"{scratch_dir}/feed", f"{scratch_dir}/out", "--incremental"]) == 0
    assert customer360.read_target(spark, f"{scratch_dir}/out").count() == 1


def test_counter_and_message_files(spark, scratch_dir):
    data = sf_dir("sf0.001")
    counter = payroll.comp_time_audit_counter(spark, data, dt.datetime(2024, 1, 1), scratch_dir).first()
    message = payroll.comp_time_audit_message(spark, data, "Test:", scratch_dir).first()
    assert spark.read.parquet(f"{scratch_dir}/counter").first() == counter
    with open(f"{scratch_dir}/message_file.txt") as f:
        assert f.read() == f"SUBJECT: {message.subject}\nMESSAGE: {message.message}\n"
    with open(os.path.join(scratch_dir, "date_file.txt")) as f:
        assert f.read().strip() == message.period_id
    assert message.message.endswith(f"= {counter.counter_value}")


def prices(spark, closes):
    rows = [(s, dt.datetime(2024, 1, 1) + dt.timedelta(i), float(c)) for s, series in closes.items() for i, c in enumerate(series)]
    bars = spark.createDataFrame(rows, "symbol string, bar_date timestamp_ntz, close double")
    return bars.select("symbol", "bar_date", *(F.col("close").alias(c) for c in ("open", "high", "low", "close")), F.lit(1).cast("bigint").alias("volume"))


def test_unpriced_symbols_get_no_weight(spark):
    held = [(1, s, 1.0, 1.0, 10.0, "x") for s in ("A", "B", "NONE")] + [(2, "NONE", 1.0, 1.0, 10.0, "x")]
    returns = daily_returns(prices(spark, {"A": [10.0, 11, 10, 12], "B": [10.0, 10.1, 10, 10.2]}))
    picks = risk.portfolio_selection(risk.portfolio_weights(spark.createDataFrame(held, HOLDINGS)), returns, 200).collect()
    assert all(p.unpriced == ["NONE"] and "NONE" not in p.symbols for p in picks)
    steady = next(p for p in picks if p.pick == "min_volatility")
    assert steady.weights[1] > 0.8
    assert [p.pick for p in picks if p.portfolio_id == 2] == [None]


def test_scenarios_differ_between_symbols(spark):
    returns = daily_returns(prices(spark, {s: [10.0, 11, 10, 12] for s in "AB"}))
    a, b = risk.scenario_var(returns, num_simulations=1000).orderBy("symbol").collect()
    assert a.sd_return == b.sd_return and a.var_amount != b.var_amount


def test_every_query_vector_gets_a_row(spark, scratch_dir):
    vectors = [(1, [0.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [1.0, 0.0, 0.0], 0)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>, label int").write.parquet(f"{scratch_dir}/embeddings.parquet")
    docs = spark.createDataFrame([(1, "one", "en", "s", 3)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.query_id: (r.doc_ids, r.context) for r in retrieval.retrieve_context(spark, scratch_dir).collect()}
    assert found == {1: ([], None), 2: ([1], "one"), 3: ([], None)}


def test_report_scores_the_fitted_model(spark, monkeypatch):
    data = sf_dir("sf0.001")
    good = {r.portfolio_id: r for r in wealth.wealth_report(spark, data).collect()}
    real = forecasting.held_out_price_scores

    def worse(*args):
        return real(*args).withColumn("prediction", F.col("prediction") * 1.5)

    monkeypatch.setattr(forecasting, "held_out_price_scores", worse)
    bad = {r.portfolio_id: r for r in wealth.wealth_report(spark, data).collect()}
    scored = [p for p, r in good.items() if r.model_r2 is not None]
    assert scored and all(bad[p].model_r2 < good[p].model_r2 for p in scored)
    assert all(bad[p].sharpe == good[p].sharpe for p in good)


def test_coefficients_rank_the_features(spark):
    rows = forecasting.linear_model_importance(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 75
    for model in ("linear", "ridge", "lasso"):
        own = sorted((r for r in rows if r.model == model), key=lambda r: r.importance_rank)
        assert [r.importance_rank for r in own] == list(range(1, 26))
        assert all(a.importance >= b.importance == abs(b.coefficient) for a, b in zip(own, own[1:]))
