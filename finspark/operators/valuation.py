"""Valuation of whole deposit, cash-flow and loan books with native column
arithmetic; bad rows get a NULL value and a reason instead of failing the job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.functions import finance


def deposit_simple_interest(deposits: DataFrame) -> DataFrame:
    value, reason = finance.simple_interest("principal", "annual_rate_pct", "years")
    return deposits.select("deposit_id", value.alias("interest"), reason.alias("reason"))


def deposit_compound_value(deposits: DataFrame) -> DataFrame:
    value, reason = finance.compound_value("principal", "annual_rate_pct", "times_per_year", "years")
    return deposits.select("deposit_id", value.alias("value"), reason.alias("reason"))


def cashflow_present_value(flows: DataFrame) -> DataFrame:
    value, reason = finance.present_value("amount", "rate", "periods")
    return flows.select("flow_id", value.alias("present_value"), reason.alias("reason"))


def cashflow_future_value(flows: DataFrame) -> DataFrame:
    value, reason = finance.future_value("amount", "rate", "periods")
    return flows.select("flow_id", value.alias("future_value"), reason.alias("reason"))


def loan_payments(loans: DataFrame) -> DataFrame:
    value, reason = finance.level_payment("principal", "annual_rate", "term_months")
    return loans.select("loan_id", "account_id", value.alias("payment"), reason.alias("reason"))


def round_currency(df: DataFrame, columns: list[str], scale: int = 2) -> DataFrame:
    """Round money columns half-to-even in place."""
    return df.select(*[finance.round_half_even(c, scale).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def repayment_schedule(loans: DataFrame) -> DataFrame:
    """Every monthly payment of every loan that has one, split into interest and principal.

    The balance before a payment follows from the number of payments left, so months
    don't depend on each other and no rounding adds up over a long term."""
    payment, _ = finance.level_payment("principal", "annual_rate", "term_months")
    i, term = F.col("annual_rate") / 12.0, F.col("term_months")
    paying = (loans.withColumn("payment", payment).filter(F.abs("payment") < float("inf"))
              .withColumn("month_no", F.explode(F.sequence(F.lit(1), term))))
    left = (term - F.col("month_no") + 1).cast("double")
    share = F.when(i == 0, left / term).otherwise(F.try_divide(finance.discounted_share(i, left), finance.discounted_share(i, term.cast("double"))))
    interest = F.col("opening_balance") * i
    return paying.withColumn("opening_balance", F.col("principal") * share).select(
        "loan_id", "month_no", F.add_months("opened_on", F.col("month_no")).alias("due_date"),
        "opening_balance", interest.alias("interest"), (F.col("payment") - interest).alias("principal_paid"))
