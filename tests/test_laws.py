"""Laws that hold between query results on the shared sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from finspark.operators.customer import customer_360
from finspark.plans import banking, customers, payroll, wealth
from finspark.sources.tables import read_table
from support import sf_dir



@pytest.fixture(scope="module")
def data():
    return sf_dir("sf0.01")


def test_ledger_rows_are_split_without_loss(spark, data):
    raw = read_table(spark, data, "ledger_entries").count()
    built = banking.ledger_build(spark, data).count()
    assert built + banking.ledger_type_rejects(spark, data).count() == raw
    assert (banking.ledger_with_accounts(spark, data).count()
            + banking.ledger_unknown_accounts(spark, data).count()) == built


def test_monthly_pivot_adds_up_to_net_flow(spark, data):
    pivot = banking.monthly_credit_debit_pivot(spark, data)
    net = banking.account_monthly_net(spark, data)
    joined = pivot.join(net, [pivot["account_id"].eqNullSafe(net["account_id"]),
                              pivot["month"].eqNullSafe(net["month"])])
    bad = joined.filter(F.abs(F.col("credit") + F.col("debit") - F.coalesce(F.col("net_flow"), F.lit(0.0))) > 1e-6)
    assert joined.count() == pivot.count() == net.count() and bad.count() == 0


def test_transfers_conserve_money_and_never_overdraw(spark, data):
    closing = banking.transfer_closing_balances(spark, data)
    sums = closing.agg(F.sum("opening_balance").alias("o"), F.sum("closing_balance").alias("c")).first()
    assert sums["o"] == pytest.approx(sums["c"], rel=1e-12)
    floor = F.least(F.col("opening_balance"), F.lit(0.0)) + F.col("inflow")
    assert closing.filter(F.col("closing_balance") < floor - 1e-6).count() == 0


def test_customer_counters_agree(spark, data):
    m = customers.customer_360_run_metrics(spark, data).first()
    assert m["rows_valid"] + m["rows_rejected"] == m["rows_read"]
    assert customers.customer_360_rejects(spark, data).count() == m["rows_rejected"]
    target, _ = customer_360(read_table(spark, data, "card_txns"), "2024-12-31")
    t = target.agg(F.sum("txn_count").alias("n"), F.count(F.lit(1)).alias("c")).first()
    assert t["n"] == m["rows_valid"] and t["c"] == m["customers_loaded"]
    assert target.filter(F.abs(F.col("total_txn") - F.col("avg_txn") * F.col("txn_count"))
                         > 1e-6 * F.abs(F.col("total_txn")) + 1e-6).count() == 0


def test_dimension_merge_counts(spark, data):
    flags = customers.customer_change_flags(spark, data)
    inserts = flags.filter(F.col("change_flag") == "DD_INSERT").count()
    merged = customers.customer_dimension_upsert(spark, data)
    assert merged.count() == read_table(spark, data, "customer_snapshot").count() + inserts
    assert merged.select("customer_id").distinct().count() == merged.count()


def test_comp_time_rows_are_split_without_loss(spark, data):
    m = payroll.comp_time_run_metrics(spark, data).first()
    assert m["rows_valid"] + m["rows_rejected"] == m["rows_read"] == read_table(spark, data, "comp_time_rows").count()
    assert payroll.comp_time_rejects(spark, data).count() == m["rows_rejected"]


def test_risk_laws(spark, data):
    var = wealth.value_at_risk(spark, data)
    es = wealth.expected_shortfall(spark, data)
    joined = var.join(es, "symbol")
    assert joined.count() == var.count()
    assert joined.filter(F.col("expected_shortfall") < F.col("value_at_risk") - 1e-12).count() == 0
    corr = wealth.correlation_matrix(spark, data)
    assert corr.filter((F.col("correlation") > 1) | (F.col("correlation") < -1)).count() == 0
    assert corr.filter(F.col("symbol_a") >= F.col("symbol_b")).count() == 0


def test_allocation_sums_to_one_hundred(spark, data):
    totals = (wealth.sector_allocation(spark, data).groupBy("portfolio_id")
              .agg(F.sum("allocation_pct").alias("s"), F.count(F.lit(1)).alias("k")).filter(F.col("s").isNotNull()))
    # Each share is rounded to cents of a percent, so the sum may be off by half a cent per sector.
    assert totals.filter(F.abs(F.col("s") - 100.0) > F.col("k") * 0.005 + 1e-9).count() == 0


def test_recommendation_orders_are_dense(spark, data):
    rec = wealth.portfolio_recommendations(spark, data)
    per = rec.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("n"), F.max("rule_order").alias("m"))
    assert per.filter(F.col("n") != F.col("m")).count() == 0
    assert per.count() == read_table(spark, data, "holdings").select("portfolio_id").distinct().count()
