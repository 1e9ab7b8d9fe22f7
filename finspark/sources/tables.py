"""Declared schemas of the banking and wealth feeds, and a reader that enforces them.

Every feed is read with a fixed schema rather than an inferred one, so a feed
whose columns drift fails at the scan instead of producing silently wrong types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARD_TXNS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("txn_amount", T.DoubleType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("last_updated_ts", T.TimestampNTZType()),
])

CUSTOMER_SNAPSHOT = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_txn", T.DoubleType()),
    T.StructField("avg_txn", T.DoubleType()),
    T.StructField("max_txn", T.DoubleType()),
    T.StructField("load_dt", T.DateType()),
    T.StructField("valid_txn_count", T.LongType()),
    T.StructField("txn_count", T.LongType()),
])

PAY_PERIODS = T.StructType([
    T.StructField("pp_num", T.IntegerType()),
    T.StructField("pp_end_year", T.IntegerType()),
    T.StructField("pp_start_dte", T.TimestampNTZType()),
    T.StructField("pp_end_dte", T.TimestampNTZType()),
    T.StructField("lv_num", T.IntegerType()),
    T.StructField("lv_year", T.IntegerType()),
    T.StructField("pay_dte", T.TimestampNTZType()),
    T.StructField("curr_pp_flag", T.StringType()),
    T.StructField("holiday_1", T.StringType()),
    T.StructField("holiday_2", T.StringType()),
])

# Positional layout of the headerless compensatory-time file, in file order.
COMP_TIME_ROWS = T.StructType([
    T.StructField("ssn", T.StringType()),
    T.StructField("emp_name", T.StringType()),
    T.StructField("current_acct", T.StringType()),
    T.StructField("current_org", T.StringType()),
    T.StructField("flsa_status", T.StringType()),
    T.StructField("comp_time_cur_bal", T.DoubleType()),
    T.StructField("comp_time_year_earned", T.IntegerType()),
    T.StructField("pp_end_date", T.StringType()),
    T.StructField("daily_date_earned", T.StringType()),
    T.StructField("comp_time_rate", T.DoubleType()),
    T.StructField("comp_time_hours", T.DoubleType()),
    T.StructField("comp_time_undef", T.DoubleType()),
])

BANK_ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("account_type", T.StringType()),
])

LEDGER_ENTRIES = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("date", T.StringType()),
])

TRANSFER_REQUESTS = T.StructType([
    T.StructField("transfer_id", T.LongType()),
    T.StructField("from_account", T.StringType()),
    T.StructField("to_account", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

LOAN_BOOK = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("principal", T.DoubleType()),
    T.StructField("annual_rate", T.DoubleType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("opened_on", T.DateType()),
])

DEPOSIT_BOOK = T.StructType([
    T.StructField("deposit_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("principal", T.DoubleType()),
    T.StructField("annual_rate_pct", T.DoubleType()),
    T.StructField("times_per_year", T.IntegerType()),
    T.StructField("years", T.DoubleType()),
])

CASH_FLOWS = T.StructType([
    T.StructField("flow_id", T.LongType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("periods", T.IntegerType()),
])

PRICE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("bar_date", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

HOLDINGS = T.StructType([
    T.StructField("portfolio_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("shares", T.DoubleType()),
    T.StructField("purchase_price", T.DoubleType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("sector", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "card_txns": CARD_TXNS,
    "customer_snapshot": CUSTOMER_SNAPSHOT,
    "pay_periods": PAY_PERIODS,
    "comp_time_rows": COMP_TIME_ROWS,
    "bank_accounts": BANK_ACCOUNTS,
    "ledger_entries": LEDGER_ENTRIES,
    "transfer_requests": TRANSFER_REQUESTS,
    "loan_book": LOAN_BOOK,
    "deposit_book": DEPOSIT_BOOK,
    "cash_flows": CASH_FLOWS,
    "price_bars": PRICE_BARS,
    "holdings": HOLDINGS,
    "embeddings": EMBEDDINGS,
    "documents": DOCUMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of feed ``name`` under ``data_dir`` (one Parquet dataset per feed)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet feed under its declared schema; fails, naming them, if columns are
    missing, which a declared schema alone would read as NULL. Column pruning and
    filter pushdown still apply."""
    present = set(spark.read.parquet(path).columns)
    missing = [name for name in schema.names if name not in present]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Feed ``name`` of ``data_dir``, checked against its declared columns."""
    return read_feed(spark, table_path(data_dir, name), SCHEMAS[name])
