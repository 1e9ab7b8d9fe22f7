"""Ledger, account, transfer and valuation queries over a data folder.

Each function takes ``(spark, data_dir)`` (plus optional parameters), reads
the feeds it needs with their declared schemas and returns the result as a
DataFrame; ``ledger_build`` also writes its two outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finspark.functions.parsing import parse_timestamp_strict
from finspark.operators import accounts as acc
from finspark.operators import ledger as led
from finspark.operators import valuation as val
from finspark.operators.quality import profile
from finspark.sources import files
from finspark.sources.tables import read_table

#: Feeds that are profiled before a load.
FEEDS = ("card_txns", "customer_snapshot", "pay_periods", "comp_time_rows", "bank_accounts", "ledger_entries", "transfer_requests",
         "loan_book", "deposit_book", "cash_flows", "price_bars", "holdings")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.build_ledger(read_table(spark, data_dir, "ledger_entries"))


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_accounts")


# ------------------------------------------------------------------ accounts

def accounts_min_balance(spark: SparkSession, data_dir: str, min_balance: float = 1000.0) -> DataFrame:
    """Accounts whose balance (missing = 0) is at least ``min_balance``."""
    return acc.accounts_min_balance(_accounts(spark, data_dir), min_balance)


def high_value_account_ids(spark: SparkSession, data_dir: str, min_balance: float = 10000.0) -> DataFrame:
    """Ids of accounts with balance (missing = 0) of at least ``min_balance``."""
    return acc.high_value_account_ids(_accounts(spark, data_dir), min_balance)


def find_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account records of every account that asks to send a transfer."""
    wanted = read_table(spark, data_dir, "transfer_requests").select(F.col("from_account").alias("account_id"))
    return acc.find_accounts(_accounts(spark, data_dir), wanted)


def account_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One printable summary line per account."""
    return acc.statement_lines(_accounts(spark, data_dir))


def settle_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or refuse each queued transfer without overdrawing any account."""
    return acc.settle_transfers(read_table(spark, data_dir, "transfer_requests"), _accounts(spark, data_dir))


def transfer_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balance of every account after the accepted transfers."""
    book = _accounts(spark, data_dir)
    settled = acc.settle_transfers(read_table(spark, data_dir, "transfer_requests"), book)
    return acc.closing_balances(settled, book)


# ------------------------------------------------------------------ ledger

def ledger_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, signed ledger from raw posting lines, written to ``ledger``; lines with an
    unrecognised type go to ``rejects`` with their reason. Without ``out_dir`` both
    are written to a new run folder."""
    out_dir = out_dir or files.new_run_dir(spark, "ledger")
    ledger, rejects = led.split_ledger(read_table(spark, data_dir, "ledger_entries"))
    files.write_rejects_csv(rejects, f"{out_dir}/rejects")
    files.write_parquet(ledger, f"{out_dir}/ledger")
    return spark.read.parquet(f"{out_dir}/ledger")


def ledger_timestamps(spark: SparkSession, data_dir: str, column: str = "date", layout: str = "yyyy-MM-dd") -> DataFrame:
    """Every ledger line with its date text turned into a timestamp, NULL where it is no date."""
    raw = read_table(spark, data_dir, "ledger_entries")
    return raw.withColumn(column, parse_timestamp_strict(column, layout))


def ledger_type_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with an unrecognised transaction type."""
    return led.ledger_type_rejects(read_table(spark, data_dir, "ledger_entries"))


def ledger_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed ledger rows with their account's balance, status and type."""
    return led.ledger_with_accounts(_ledger(spark, data_dir), _accounts(spark, data_dir))


def join_accounts_transactions(spark: SparkSession, data_dir: str, how: str = "left") -> DataFrame:
    """Every signed ledger row with its account's attributes (NULL when the
    account is unknown), or another join type through ``how``."""
    out = led.join_accounts(_ledger(spark, data_dir), _accounts(spark, data_dir), how)
    if how in ("left_semi", "left_anti"):
        return out.select(*led.LEDGER_COLUMNS)
    return out.select(*led.LEDGER_COLUMNS, "balance", "status", "account_type")


def pivot_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed amounts summed per account with one column per transaction type,
    credit and debit; empty cells are NULL."""
    return led.pivot_sum(_ledger(spark, data_dir), "account_id", "txn_type", "signed_amount", ["credit", "debit"])


def ledger_unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed ledger rows pointing to no known account."""
    return led.ledger_unknown_accounts(_ledger(spark, data_dir), _accounts(spark, data_dir))


def sorted_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger in one global order by account, date, id and amount."""
    return led.sorted_ledger(_ledger(spark, data_dir))


def largest_transactions(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest ledger transactions by amount."""
    return led.largest_transactions(_ledger(spark, data_dir), k)


def account_net_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net balance and line count per account."""
    return led.net_balance(_ledger(spark, data_dir))


def account_monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flow per account and calendar month."""
    return led.monthly_net(_ledger(spark, data_dir))


def monthly_credit_debit_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and debits per account and month side by side."""
    return led.monthly_credit_debit(_ledger(spark, data_dir))


def account_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed amounts per account in one column per year."""
    return led.year_pivot(_ledger(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance and position of each ledger row within its account."""
    return led.running_balance(_ledger(spark, data_dir))


def rolling_avg_balance(spark: SparkSession, data_dir: str, window: int = 3) -> DataFrame:
    """Mean of each account's last ``window`` signed amounts at every row."""
    return led.rolling_avg_balance(_ledger(spark, data_dir), window)


def unusual_transactions(spark: SparkSession, data_dir: str, threshold: float = 5000.0) -> DataFrame:
    """Ledger rows whose absolute amount exceeds ``threshold``."""
    return led.unusual_transactions(_ledger(spark, data_dir), threshold)


def amount_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 95th percentile of amounts per account."""
    return led.amount_percentiles(_ledger(spark, data_dir))


def distinct_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ledger without exact repeated lines."""
    return read_table(spark, data_dir, "ledger_entries").distinct()


DEFAULT_PREDICATE = "txn_type = 'credit' AND signed_amount > 1000"


def ledger_predicate_filter(spark: SparkSession, data_dir: str, predicate: str = DEFAULT_PREDICATE) -> DataFrame:
    """Signed ledger rows matching a SQL predicate."""
    return led.filter_by_predicate(_ledger(spark, data_dir), predicate)


DEFAULT_LEDGER_STATEMENT = (
    "SELECT account_id, txn_type, count(*) AS n_rows, sum(signed_amount) AS total "
    "FROM ledger GROUP BY account_id, txn_type")


def ledger_sql_query(spark: SparkSession, data_dir: str, statement: str = DEFAULT_LEDGER_STATEMENT,
                     view_name: str = "ledger") -> DataFrame:
    """Run a SQL statement over the signed ledger registered as ``view_name``."""
    return led.sql_over_view(_ledger(spark, data_dir), view_name, statement)


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows whose nested ``posting`` struct (amount, type, date) is lifted
    back to top-level columns, one per field."""
    raw = read_table(spark, data_dir, "ledger_entries")
    nested = raw.select("txn_id", "account_id", F.struct("amount", "type", "date").alias("posting"))
    return led.flatten_struct(nested, "posting")


def union_ledger_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's 2023 and 2024 batches appended by column name, duplicates
    kept (the second batch lists its columns in another order)."""
    ledger = _ledger(spark, data_dir)
    first = ledger.filter(F.year("txn_date") <= 2023)
    second = ledger.filter((F.year("txn_date") > 2023) | F.col("txn_date").isNull())
    return led.union_batches(first, second.select(*reversed(second.columns)))


# ------------------------------------------------------------------ valuation

def deposit_simple_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple interest of every term deposit."""
    return val.deposit_simple_interest(read_table(spark, data_dir, "deposit_book"))


def deposit_compound_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maturity value of every term deposit under periodic compounding."""
    return val.deposit_compound_value(read_table(spark, data_dir, "deposit_book"))


def cashflow_present_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present value of every cash flow."""
    return val.cashflow_present_value(read_table(spark, data_dir, "cash_flows"))


def cashflow_future_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future value of every present sum."""
    return val.cashflow_future_value(read_table(spark, data_dir, "cash_flows"))


def loan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level monthly payment of every loan."""
    return val.loan_payments(read_table(spark, data_dir, "loan_book"))


def round_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's monthly payment rounded half-even to cents."""
    pay = val.loan_payments(read_table(spark, data_dir, "loan_book"))
    return val.round_currency(pay.select("loan_id", F.col("payment").alias("payment_rounded")),
                              ["payment_rounded"])


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of every account, quiet months included."""
    return led.monthly_statements(_ledger(spark, data_dir))


def loan_repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest and principal of every monthly payment of every loan."""
    return val.repayment_schedule(read_table(spark, data_dir, "loan_book"))


def feed_quality_profile(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = FEEDS) -> DataFrame:
    """Rows, missing, NaN and blank values and distinct values of every column of every feed."""
    profiles = [profile(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in feeds]
    return reduce(DataFrame.unionByName, profiles)
