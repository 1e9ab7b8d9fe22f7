"""Finance formulas, return statistics, risk measures, drawdown and holdings
analytics against known answers and NumPy."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from finspark.functions.studentt import fit_t, t_ppf
from finspark.operators import market as mkt
from finspark.operators import portfolio as pf
from finspark.operators import risk
from finspark.operators import valuation as val
from finspark.sources.tables import CASH_FLOWS, DEPOSIT_BOOK, HOLDINGS, LOAN_BOOK, PRICE_BARS

RETURNS = [0.01, -0.02, 0.015, 0.03]


def test_deposits_cash_flows_and_loans(spark):
    dep = spark.createDataFrame([(1, "A", 10000.0, 5.0, 12, 1.0), (2, "A", 1000.0, 5.0, 12, 1.0),
                                 (3, "A", -1.0, 5.0, 12, 1.0), (4, "A", 1.0, None, 12, 1.0),
                                 (5, "A", 1.0, 5.0, 0, 1.0)], DEPOSIT_BOOK)
    simple = {r["deposit_id"]: r for r in val.deposit_simple_interest(dep).collect()}
    assert simple[1]["interest"] == 500.0 and simple[3]["reason"] == "NEGATIVE_ARGUMENT"
    assert simple[4]["reason"] == "MISSING" and simple[4]["interest"] is None
    comp = {r["deposit_id"]: r for r in val.deposit_compound_value(dep).collect()}
    assert round(comp[2]["value"], 2) == 1051.16 and comp[5]["reason"] == "BAD_FREQUENCY"
    flows = spark.createDataFrame([(1, "A", 1100.0, 0.1, 1), (2, "A", 1000.0, 0.1, 1), (3, "A", 5.0, -1.0, 2),
                                   (4, "A", 5.0, 0.1, -1), (5, "A", 5.0, 0.1, 0)], CASH_FLOWS)
    pv = {r["flow_id"]: r for r in val.cashflow_present_value(flows).collect()}
    fv = {r["flow_id"]: r for r in val.cashflow_future_value(flows).collect()}
    assert pv[1]["present_value"] == pytest.approx(1000.0) and fv[2]["future_value"] == pytest.approx(1100.0)
    assert pv[3]["reason"] == "DIVISION_BY_ZERO" and fv[3]["future_value"] == 0.0
    assert pv[4]["reason"] == "BAD_PERIODS" and pv[5]["present_value"] == 5.0
    loans = spark.createDataFrame([(1, "A", 1200.0, 0.0, 12, dt.date(2024, 1, 1)),
                                   (2, "A", 100000.0, 0.06, 360, dt.date(2024, 1, 1)),
                                   (3, "A", 1.0, 0.05, 0, dt.date(2024, 1, 1)),
                                   (4, "A", 1.0, None, 12, dt.date(2024, 1, 1))], LOAN_BOOK)
    pay = {r["loan_id"]: r for r in val.loan_payments(loans).collect()}
    assert pay[1]["payment"] == 100.0 and pay[2]["payment"] == pytest.approx(599.5505, abs=1e-4)
    assert pay[3]["reason"] == "BAD_TERM" and pay[4]["reason"] == "MISSING"


def test_round_half_even(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (1234.567,), (None,)], "x double")
    assert [r["x"] for r in val.round_currency(df, ["x"]).collect()] == [2.68, 2.66, 1234.57, None]


def returns_frame(spark, values, symbol="S"):
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(symbol, start + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "symbol string, bar_date timestamp_ntz, daily_return double")


def test_return_statistics_and_ratios(spark):
    r = returns_frame(spark, RETURNS)
    st = mkt.return_statistics(r).first()
    assert st["mean"] == pytest.approx(0.00875) and st["sd"] == pytest.approx(0.0209662, abs=1e-7)
    assert st["skewness"] == pytest.approx(-0.581412, abs=1e-6) and st["kurtosis"] == pytest.approx(-0.956088, abs=1e-6)
    assert risk.value_at_risk(r).first()["value_at_risk"] == pytest.approx(0.0155)
    assert risk.expected_shortfall(r).first()["expected_shortfall"] == pytest.approx(0.02)
    assert risk.parametric_var_normal(r).first()["var_return"] == pytest.approx(-0.0257)
    assert risk.sharpe_ratio(r, 0.01).first()["sharpe"] == pytest.approx(6.594982, abs=1e-6)
    h = risk.historical_var(r).first()
    assert h["var_amount"] > 0 and h["short_history"] is True
    assert risk.sharpe_ratio(returns_frame(spark, [0.01])).first()["sharpe"] == 0.0
    # Exactly one negative excess return: no spread of losses, so Sortino is 0.
    assert risk.sortino_ratio(returns_frame(spark, [0.01, -0.02, 0.03])).first()["sortino"] == 0.0
    with pytest.raises(ValueError):
        risk.value_at_risk(r, confidence=1.0)


def test_gains_only_var_is_negative(spark):
    r = returns_frame(spark, [0.01, 0.02, 0.03])
    assert risk.value_at_risk(r).first()["value_at_risk"] < 0
    assert risk.historical_var(r).first()["var_amount"] > 0


def bars(spark, closes, symbol="S"):
    return spark.createDataFrame([(symbol, dt.datetime(2024, 1, i + 1), c, c, c, c, 1) for i, c in enumerate(closes)],
                                 PRICE_BARS)


def test_drawdown(spark):
    row = mkt.max_drawdown(bars(spark, [100.0, 120.0, 90.0, 110.0])).first()
    assert (row["max_drawdown"], row["peak_value"], row["trough_value"], row["recovery_period"]) == (0.25, 1.2, 0.9, 1)
    assert mkt.max_drawdown(bars(spark, [100.0, 50.0, 60.0])).first()["max_drawdown"] == 0.0
    assert mkt.max_drawdown(bars(spark, [100.0, 50.0, 60.0]), include_first=True).first()["max_drawdown"] == 0.5
    none = mkt.max_drawdown(bars(spark, [100.0])).first()
    assert none["max_drawdown"] == 0.0 and none["peak_value"] is None


def test_series_do_not_cross_symbols_and_copies_count_once(spark):
    df = bars(spark, [10.0, 11.0], "A").unionByName(bars(spark, [20.0, 40.0], "B")).unionByName(
        bars(spark, [11.0], "A").withColumn("bar_date", F.lit(dt.datetime(2024, 1, 2))))
    rets = {(r["symbol"], r["bar_date"].day): r["daily_return"] for r in mkt.daily_returns(df).collect()}
    assert len(rets) == 4 and rets[("B", 1)] is None and rets[("B", 2)] == 1.0
    growth = {(r["symbol"], r["bar_date"].day): r["growth_index"] for r in mkt.cumulative_growth(df).collect()}
    assert growth[("A", 1)] == 1.0 and growth[("B", 2)] == 2.0


def holdings(spark):
    return spark.createDataFrame([(1, "A", 100.0, 150.0, 175.0, "Tech"), (1, "B", 50.0, 250.0, 280.0, "Tech"),
                                  (1, "C", 25.0, 2800.0, 3100.0, "Tech")], HOLDINGS)


def test_holdings_example(spark):
    pos = pf.position_metrics(holdings(spark))
    s = pf.portfolio_summary(pos).first()
    assert (s["total_value"], s["total_cost"], s["total_return_pct"]) == (109000.0, 97500.0, 11.79)
    assert s["best_symbol"] == "A" and s["worst_symbol"] == "C"
    w = pf.weighted_metrics(pos).first()
    assert (w["weighted_return"], w["volatility"], w["ratio"]) == (11.84, 3.13, 3.78)
    rules = [r["rule_code"] for r in pf.recommendations(pf.portfolio_summary(pos), pf.sector_allocation(pos), pos)
             .orderBy("rule_order").collect()]
    assert rules == ["FEW_SECTORS", "CONCENTRATED_SECTOR", "FEW_HOLDINGS"]


def test_scenario_var_bounds_and_reproducibility(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(0.0005, 0.02, 400).tolist()
    r = returns_frame(spark, values)
    a = risk.scenario_var(r, seed=7).first()
    b = risk.scenario_var(r.repartition(5), seed=7).first()
    # Same draws on any partitioning; only the summation order of the mean may differ.
    assert a["symbol"] == b["symbol"]
    for field in a.asDict():
        if field != "symbol":
            assert a[field] == pytest.approx(b[field], rel=1e-12)
    m, s, v = np.mean(values), np.std(values, ddof=1), 1e6
    assert abs(a["var_amount"] - v * (1.6448536 * s - m)) <= 0.12 * v * s
    assert abs(a["cvar_amount"] - v * (2.0627128 * s - m)) <= 0.15 * v * s
    assert a["worst_loss"] >= a["var_amount"]


def test_student_t_fit_recovers_planted_parameters():
    rng = np.random.default_rng(3)
    x = 0.001 + 0.02 * rng.standard_t(4, 5000)
    df, loc, scale = fit_t(x)
    assert 3 < df < 6 and abs(loc - 0.001) < 0.002 and abs(scale - 0.02) < 0.003
    assert t_ppf(0.05, 4) == pytest.approx(-2.131846786, abs=1e-7)
    assert t_ppf(0.975, 10) == pytest.approx(2.228138852, abs=1e-7)
    assert t_ppf(0.05, 1e6) == pytest.approx(-1.644853, abs=1e-4)


def test_student_t_var_of_series(spark):
    drawn = (0.001 + 0.01 * np.random.default_rng(8).standard_t(4, 3000)).tolist()
    r = returns_frame(spark, [0.01, 0.03], "two").unionByName(returns_frame(spark, [0.02] * 5, "flat"))
    days = spark.createDataFrame([("long", float(x)) for x in drawn], "symbol string, daily_return double")
    rows = {x["symbol"]: x for x in risk.parametric_var_t(r.select("symbol", "daily_return").unionByName(days)).collect()}
    assert rows["two"]["distribution"] == "normal" and rows["two"]["var_return"] == round(0.02 - 1.644854 * math.sqrt(0.0002), 4)
    assert rows["flat"]["distribution"] == "normal" and rows["flat"]["var_return"] == 0.02
    long = rows["long"]
    assert long["distribution"] == "t" and long["n_returns"] == 3000 and 3 < long["df"] < 5.5
    assert long["var_return"] == pytest.approx(np.quantile(drawn, 0.05), abs=0.002) and long["var_amount"] == pytest.approx(1e6 * abs(long["var_return"]), abs=60)


def test_portfolio_returns_and_risk(spark):
    h = spark.createDataFrame([(1, "A", 1.0, 1.0, 30.0, "x"), (1, "B", 1.0, 1.0, 10.0, "y"),
                               (2, "A", 1.0, 1.0, 5.0, "x")], HOLDINGS)
    r = returns_frame(spark, [0.01, 0.02, None, 0.04], "A").unionByName(
        returns_frame(spark, [0.03, 0.00, 0.05, 0.01], "B"))
    weights = risk.portfolio_weights(h)
    pr = {(row["portfolio_id"], row["bar_date"].day): row["portfolio_return"]
          for row in risk.portfolio_returns(weights, r).collect()}
    assert pr[(1, 1)] == pytest.approx(0.75 * 0.01 + 0.25 * 0.03) and (1, 3) not in pr and pr[(2, 3 + 1)] == 0.04
    pk = {row["portfolio_id"]: row for row in risk.portfolio_risk(weights, r).collect()}
    p1 = [pr[(1, d)] for d in (1, 2, 4)]
    assert pk[1]["n_dates"] == 3
    assert pk[1]["annual_volatility"] == pytest.approx(round(np.std(p1, ddof=1) * math.sqrt(252), 4))
    sd_a, sd_b = np.std([0.01, 0.02, 0.04], ddof=1), np.std([0.03, 0.00, 0.01], ddof=1)
    want = np.std(p1, ddof=1) / (0.75 * sd_a + 0.25 * sd_b)
    assert pk[1]["diversification_ratio"] == pytest.approx(round(want, 4))


def test_no_row_for_each_portfolio_symbol_and_date(spark):
    h = spark.createDataFrame([(1, "A", 1.0, 1.0, 30.0, "x")], HOLDINGS)
    weights, r = risk.portfolio_weights(h), returns_frame(spark, [0.01, 0.02], "A")

    def outputs(plan):
        yield {plan.output().apply(i).name() for i in range(plan.output().size())} if plan.nodeName() == "Join" else set()
        for i in range(plan.children().size()):
            yield from outputs(plan.children().apply(i))

    for work in (risk.portfolio_returns, risk.portfolio_risk, risk.portfolio_drawdown, risk.portfolio_selection):
        found = [*outputs(work(weights, r)._jdf.queryExecution().optimizedPlan())]
        assert any(found) and not any("portfolio_id" in x for x in found)


def test_series_are_copied_once_for_each_running_task(spark):
    h = spark.createDataFrame([(i, "A", 1.0, 1.0, 30.0, "x") for i in range(400)], HOLDINGS)
    weights, r = risk.portfolio_weights(h), returns_frame(spark, [0.01, 0.02], "A")
    at_once, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")

    def task(portfolios, table):
        return pd.DataFrame({"task": [TaskContext.get().partitionId()] * len(portfolios)})

    spark.conf.set("spark.sql.shuffle.partitions", str(8 * at_once))
    try:
        tasks = [x["task"] for x in risk.each_portfolio(weights, r, task, "task int").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(tasks) == 400 and len(set(tasks)) <= at_once


def test_portfolio_selection_is_reproducible(spark):
    h = spark.createDataFrame([(1, "A", 1.0, 1.0, 30.0, "x"), (1, "B", 1.0, 1.0, 10.0, "y")], HOLDINGS)
    rng = np.random.default_rng(5)
    r = returns_frame(spark, rng.normal(0.001, 0.01, 60).tolist(), "A").unionByName(
        returns_frame(spark, rng.normal(0.0005, 0.02, 60).tolist(), "B"))
    w = risk.portfolio_weights(h)
    a = sorted(risk.portfolio_selection(w, r, num_portfolios=500, target_return=0.1).collect())
    b = sorted(risk.portfolio_selection(w, r.repartition(3), num_portfolios=500, target_return=0.1).collect())
    # Same candidates and picks on any partitioning; means may differ in the last bit.
    assert [(x["pick"], x["candidate"], x["weights"]) for x in a] == [(x["pick"], x["candidate"], x["weights"]) for x in b]
    assert [x["sharpe"] for x in a] == pytest.approx([x["sharpe"] for x in b], rel=1e-12)
    assert {x["pick"] for x in a} == {"max_sharpe", "min_volatility", "target_return"}
    best = [x for x in a if x["pick"] == "min_volatility"][0]
    assert all(wt >= 0 for wt in best["weights"]) and sum(best["weights"]) == pytest.approx(1.0)


def test_moments_of_a_block_equal_those_of_each_pair():
    rng = np.random.default_rng(2)
    rows = []
    for i in range(12):
        days = np.sort(rng.choice(60, rng.integers(1, 50), replace=False))
        values = rng.normal(0.001, 0.02, len(days))
        if i == 3:
            values[:] = 0.1  # constant
        if i == 4:
            values[days > 10] = 0.3  # constant on the dates that it shares with the next
        if i == 6:
            values[0] = math.nan
        rows.append((f"S{i}", days, values))
    rows[5] = ("S5", np.arange(11, 60), rng.normal(0, 0.02, 49))
    series = pd.DataFrame(rows, columns=["symbol", "days", "values"])
    names = [*series["symbol"], "UNKNOWN"]
    pairs = pd.DataFrame([(a, b) for a in names for b in names if a <= b], columns=["symbol_a", "symbol_b"])
    found = mkt.block_moments(pairs, series)
    held = series.set_index("symbol").reindex(names).astype(object).where(lambda x: x.notna(), None)
    sides = [held.loc[pairs[c], part] for c in ("symbol_a", "symbol_b") for part in ("days", "values")]
    plain = mkt.common_moments(*sides)
    assert found["n_dates"].tolist() == plain["n_dates"].tolist()
    np.testing.assert_allclose(found[["cov", "sd_a", "sd_b"]].to_numpy(float), plain[["cov", "sd_a", "sd_b"]].to_numpy(float), rtol=1e-8, atol=1e-15)
    assert len(mkt.block_moments(pairs, series.iloc[:0])) == len(pairs) and mkt.block_moments(pairs.iloc[:0], series).empty
