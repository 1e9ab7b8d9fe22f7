"""Hand-worked results of the customer history, spending anomalies, period hours,
statements, loan schedules, feed profile and attribution. All rows are made up."""

import datetime as dt
import math

import pytest

from finspark.operators import customer, ledger, payroll, portfolio, quality, valuation
from finspark.plans import customers
from finspark.sources.tables import CARD_TXNS, COMP_TIME_ROWS, HOLDINGS, LOAN_BOOK, PAY_PERIODS
from support import sf_dir

DAY = dt.date


def test_a_changed_customer_gets_a_new_version_and_the_old_one_ends(spark):
    dimension = spark.createDataFrame([(1, 10.0, 5.0, 7.0, DAY(2024, 1, 1), 2, 2), (2, 3.0, 3.0, 3.0, DAY(2024, 1, 1), 1, 1), (3, 1.0, 1.0, 1.0, DAY(2024, 1, 1), 1, 1)],
                                      customer.CUSTOMER_TARGET)
    fresh = spark.createDataFrame([(1, 12.0, 6.0, 7.0, DAY(2025, 1, 1), 2, 2), (2, 3.0, 3.0, 3.0, DAY(2025, 1, 1), 1, 1), (4, 9.0, 9.0, 9.0, DAY(2025, 1, 1), 1, 1)],
                                  customer.CUSTOMER_TARGET)
    history = customer.merge_history(fresh, customer.history_of(dimension), DAY(2025, 1, 1))
    want = {(1, 10.0, DAY(2024, 1, 1), DAY(2025, 1, 1), 0), (1, 12.0, DAY(2025, 1, 1), None, 1), (2, 3.0, DAY(2024, 1, 1), None, 1),
            (3, 1.0, DAY(2024, 1, 1), None, 1), (4, 9.0, DAY(2025, 1, 1), None, 1)}

    def versions(rows):
        return sorted(map(repr, rows.select("customer_id", "total_txn", "valid_from", "valid_to", "is_current").collect()))

    assert {tuple(r) for r in history.select("customer_id", "total_txn", "valid_from", "valid_to", "is_current").collect()} == want
    assert versions(customer.merge_history(fresh, history, DAY(2025, 2, 1))) == versions(history)


def test_history_written_twice_is_the_same(spark, scratch_dir):
    first = customers.customer_dimension_history(spark, sf_dir("sf0.001"), history_base=scratch_dir)
    again = customers.customer_dimension_history(spark, sf_dir("sf0.001"), DAY(2025, 3, 1), scratch_dir)
    assert sorted(map(repr, first.collect())) == sorted(map(repr, again.collect())) and first.count() > 0


def test_spending_is_compared_with_the_ninety_days_before(spark):
    stamp, start = dt.datetime(2024, 1, 1), DAY(2024, 1, 1)
    rows = [(1, 5, 99.0 + i % 3, start + dt.timedelta(i), stamp) for i in range(12)]  # 99, 100, 101 again and again
    rows += [(1, 5, 1e6, start + dt.timedelta(12), stamp), (1, 5, 103.0, start + dt.timedelta(12), stamp),
             (1, 5, 102.0, start + dt.timedelta(12), stamp), (1, 5, float("nan"), start, stamp), (1, 5, None, start, stamp),
             (1, 5, 1e9, start + dt.timedelta(103), stamp)]  # only three amounts in its ninety days
    rows += [(2, 6, 50.0, start + dt.timedelta(i), stamp) for i in range(20)] + [(2, 6, 51.0, start + dt.timedelta(21), stamp)]
    found = customer.spending_anomalies(spark.createDataFrame(rows, CARD_TXNS)).orderBy("txn_amount").collect()
    sd = math.sqrt(8 / 11)
    assert [(r.customer_id, r.txn_amount) for r in found] == [(1, 103.0), (1, 1e6)]
    assert found[0].usual_mean == pytest.approx(100) and found[0].usual_sd == pytest.approx(sd) and found[0].deviations == pytest.approx(3 / sd)


def test_hours_go_to_the_period_they_were_earned_in(spark):
    def period(number, year, start, end):
        return (number, year, dt.datetime(*start), dt.datetime(*end), 1, 2024, dt.datetime(*end), "N", None, None)

    def row(ssn, earned, hours, rate):
        return (ssn, "A, B", "x", "y", "E", 0.0, 2024, "20240113", earned, rate, hours, None)

    periods = spark.createDataFrame([period(1, 2024, (2024, 1, 1), (2024, 1, 14)), period(2, 2024, (2024, 1, 14), (2024, 1, 27))], PAY_PERIODS)
    rows = spark.createDataFrame([row("123456789", "20240113", 2.0, 10.0), row("123456789", "20240113", None, 10.0), row("123456789", "20240114", 1.0, None),
                                  row("123456789", "20240301", 4.0, 5.0), row("short", "20240113", 9.0, 9.0), row("123456789", "20240230", 9.0, 9.0)], COMP_TIME_ROWS)
    found = {tuple(r) for r in payroll.period_hours(rows, periods).collect()}
    assert found == {("123456789", 2024, 1, 2, 2.0, 20.0), ("123456789", 2024, 2, 1, 1.0, None), ("123456789", None, None, 1, 4.0, 20.0)}


def test_statements_carry_balances_through_quiet_months(spark):
    rows = [("t1", "A", 100.0, "credit", DAY(2024, 1, 5), 100.0), ("t2", "A", 30.0, "debit", DAY(2024, 1, 9), -30.0), ("t3", "A", 5.0, "debit", DAY(2024, 4, 30), -5.0),
            ("t4", None, 7.0, "credit", DAY(2024, 3, 1), 7.0), ("t5", "A", 9.0, "credit", None, 9.0), ("t6", "B", None, "credit", DAY(2024, 4, 1), None)]
    built = spark.createDataFrame(rows, "txn_id string, account_id string, amount double, txn_type string, txn_date date, signed_amount double")
    found = {tuple(r) for r in ledger.monthly_statements(built).collect()}
    assert found == {("A", DAY(2024, 1, 1), 0.0, 100.0, -30.0, 70.0, 2), ("A", DAY(2024, 2, 1), 70.0, 0.0, 0.0, 70.0, 0), ("A", DAY(2024, 3, 1), 70.0, 0.0, 0.0, 70.0, 0),
                     ("A", DAY(2024, 4, 1), 70.0, 0.0, -5.0, 65.0, 1), (None, DAY(2024, 3, 1), 0.0, 7.0, 0.0, 7.0, 1), (None, DAY(2024, 4, 1), 7.0, 0.0, 0.0, 7.0, 0),
                     ("B", DAY(2024, 4, 1), 0.0, 0.0, 0.0, 0.0, 1)}


def test_schedules_pay_loans_back(spark):
    loans = [(1, "A", 1200.0, 0.0, 12, DAY(2024, 1, 31)), (2, "A", 5000.0, 0.06, 360, DAY(2024, 1, 31)), (3, "A", 5000.0, 1e-13, 36, DAY(2024, 1, 1)),
             (4, "A", 5000.0, None, 12, DAY(2024, 1, 1)), (5, "A", 5000.0, 0.05, 0, DAY(2024, 1, 1))]
    found = valuation.repayment_schedule(spark.createDataFrame(loans, LOAN_BOOK)).orderBy("loan_id", "month_no").collect()
    by_loan = {i: [r for r in found if r.loan_id == i] for i in range(1, 6)}
    assert [(r.due_date, r.interest, r.principal_paid) for r in by_loan[1][:3]] == [(DAY(2024, 2, 29), 0.0, 100.0), (DAY(2024, 3, 31), 0.0, 100.0), (DAY(2024, 4, 30), 0.0, 100.0)]
    assert by_loan[2][0].interest == pytest.approx(25.0) and by_loan[2][0].principal_paid == pytest.approx(4.97752576)
    for i, term in ((1, 12), (2, 360), (3, 36)):
        own = by_loan[i]
        assert len(own) == term and math.fsum(r.principal_paid for r in own) == pytest.approx(own[0].opening_balance, rel=1e-9)
        assert own[-1].principal_paid == pytest.approx(own[-1].opening_balance, rel=1e-9)
        assert all(b.opening_balance == pytest.approx(a.opening_balance - a.principal_paid, abs=1e-6) for a, b in zip(own, own[1:]))
    assert not by_loan[4] and not by_loan[5]


def test_profile_counts_odd_values(spark):
    rows = [(0.0, " ", 1), (-0.0, "", 1), (float("nan"), "a", None), (float("nan"), "A", 2), (None, None, 2), (1.5, "a ", 2)]
    feed = spark.createDataFrame(rows, "x double, `a.b` string, n int")
    assert {tuple(r) for r in quality.profile(feed).collect()} == {("x", 6, 1, 2, 0, 3), ("a.b", 6, 1, 0, 2, 5), ("n", 6, 1, 0, 0, 2)}
    assert {tuple(r) for r in quality.profile(feed.limit(0)).collect()} == {(c, 0, 0, 0, 0, 0) for c in ("x", "a.b", "n")}
    many = quality.profile(spark.range(200_000)).first()
    assert abs(many.n_distinct - 200_000) < 20_000


def test_attribution_adds_up_to_the_lead(spark):
    lots = [(1, "X", 1.0, 100.0, 120.0, "Tech"), (1, "Y", 1.0, 100.0, 100.0, "Bank"), (2, "Z", 2.0, 100.0, 90.0, "Bank"), (2, "Z", 1.0, 100.0, 90.0, None), (3, "Q", 1.0, 0.0, 5.0, "Tech")]
    found = portfolio.performance_attribution(portfolio.position_metrics(spark.createDataFrame(lots, HOLDINGS))).collect()
    rows = {(r.portfolio_id, r.sector): r for r in found}
    assert set(rows) == {(1, "Tech"), (1, "Bank"), (2, "Tech"), (2, "Bank")}  # everyone together: 400 became 400
    first, lacking = rows[1, "Tech"], rows[2, "Tech"]
    assert (first.weight, first.benchmark_weight, first.sector_return, first.benchmark_return) == (0.5, 0.25, 0.2, 0.2)
    assert first.allocation_effect == pytest.approx(0.05) and first.selection_effect == pytest.approx(0)
    assert (lacking.weight, lacking.sector_return, lacking.selection_effect) == (0, None, 0) and lacking.allocation_effect == pytest.approx(-0.05)
    for portfolio_id, lead in ((1, 0.1), (2, -0.1)):
        assert sum(r.allocation_effect + r.selection_effect for r in found if r.portfolio_id == portfolio_id) == pytest.approx(lead)
