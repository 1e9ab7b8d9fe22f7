"""Ledger jobs: from raw posting lines to a typed, signed ledger, and the
balances, pivots and per-account series built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finspark.functions.parsing import normalize_txn_type, parse_date_strict, signed_amount
from finspark.operators.scan import exact_percentiles, prefix_scan

LEDGER_REQUIRED = ("txn_id", "account_id", "amount", "type", "date")
LEDGER_COLUMNS = ("txn_id", "account_id", "amount", "txn_type", "txn_date", "signed_amount")


def require_columns(df: DataFrame, required=LEDGER_REQUIRED) -> DataFrame:
    """Fail, naming them, when any required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"ledger is missing required columns: {', '.join(missing)}")
    return df


def _with_type(raw: DataFrame) -> DataFrame:
    return require_columns(raw).withColumn("__txn_type", normalize_txn_type("type"))


def build_ledger(raw: DataFrame, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Typed, signed ledger: recognised types only, parsed dates, signed amounts.

    Repeated lines and re-sent ids are kept; unparseable dates become NULL and
    the row stays. Lines with another type are left to :func:`ledger_type_rejects`.
    """
    typed = _with_type(raw).filter(F.col("__txn_type").isNotNull())
    return typed.select(
        F.col("txn_id").cast("string"),
        F.col("account_id").cast("string"),
        F.col("amount").cast("double"),
        F.col("__txn_type").alias("txn_type"),
        parse_date_strict(F.col("date").cast("string"), date_format).alias("txn_date"),
        signed_amount("amount", "__txn_type").cast("double").alias("signed_amount"),
    )


def ledger_type_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines whose type is no accepted credit or debit spelling (NULL included)."""
    return (_with_type(raw).filter(F.col("__txn_type").isNull())
            .select(*LEDGER_REQUIRED, F.lit("BAD_TYPE").alias("reject_reason")))


def split_ledger(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of the type check: (ledger, rejects)."""
    return build_ledger(raw), ledger_type_rejects(raw)


# ------------------------------------------------------------------ joins with accounts

def ledger_with_accounts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner equi-join to the account book; NULL and unknown accounts drop.

    The book has one row per account, so no ledger row multiplies. A hot account
    makes one join key large; adaptive execution splits that skewed partition
    and, when the book is small at run time, broadcasts it instead.
    """
    acc = accounts.select("account_id", "balance", "status", "account_type")
    return ledger.join(acc, "account_id", "inner").select(*LEDGER_COLUMNS, "balance", "status", "account_type")


def join_accounts(ledger: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Equi-join of the ledger to the account book on ``account_id`` with the
    given join type (inner, left, right, full, left_semi, left_anti)."""
    acc = accounts.select("account_id", "balance", "status", "account_type")
    return ledger.join(acc, "account_id", how)


def ledger_unknown_accounts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger rows whose account is NULL or absent from the book (anti-join)."""
    return ledger.join(accounts.select("account_id"), "account_id", "left_anti").select(*LEDGER_COLUMNS)


# ------------------------------------------------------------------ aggregates

def net_balance(ledger: DataFrame) -> DataFrame:
    """Net signed amount and row count per account (NULL account is one group)."""
    return ledger.groupBy("account_id").agg(
        F.sum("signed_amount").alias("net_balance"),
        F.count(F.lit(1)).alias("txn_count"))


def monthly_net(ledger: DataFrame) -> DataFrame:
    """Net flow per account and calendar month; not cumulative."""
    return (ledger.withColumn("month", F.trunc("txn_date", "month"))
            .groupBy("account_id", "month")
            .agg(F.sum("signed_amount").alias("net_flow"), F.count(F.lit(1)).alias("txn_count")))


def monthly_credit_debit(ledger: DataFrame) -> DataFrame:
    """Credits and (negative) debits per account and month, empty cells 0.

    The pivot values are given, so no extra job discovers them; partial
    aggregation runs before the shuffle.
    """
    return (ledger.withColumn("month", F.trunc("txn_date", "month"))
            .groupBy("account_id", "month").pivot("txn_type", ["credit", "debit"])
            .agg(F.sum("signed_amount"))
            .na.fill(0.0, ["credit", "debit"])
            .select("account_id", "month", "credit", "debit"))


def year_pivot(ledger: DataFrame, years=(2023, 2024)) -> DataFrame:
    """One column per year of summed signed amounts; empty cells stay NULL."""
    return (ledger.groupBy("account_id")
            .agg(*[F.sum(F.when(F.year("txn_date") == y, F.col("signed_amount"))).alias(f"y{y}")
                   for y in years]))


def pivot_sum(df: DataFrame, index_col: str, pivot_col: str, value_col: str, values=None) -> DataFrame:
    """Generic sum pivot; empty cells are NULL. Pass ``values`` to skip value discovery."""
    return df.groupBy(index_col).pivot(pivot_col, values).sum(value_col)


# ------------------------------------------------------------------ ordered per-account work

def _account_order() -> list[Column]:
    return [F.col("txn_date").asc_nulls_last(), F.col("txn_id").asc_nulls_last(),
            F.col("signed_amount").asc_nulls_last()]


def running_balance(ledger: DataFrame) -> DataFrame:
    """Running balance and 1-based position of each row within its account.

    Uses the parallel prefix scan, so an account holding a large share of the
    ledger is still sorted and summed by many tasks.
    """
    columns = ["account_id", "txn_id", "txn_date", "signed_amount"]
    scanned = prefix_scan(ledger.select(columns), ["account_id"], _account_order(),
                          sums={"cumulative_balance": F.col("signed_amount")}, position="txn_order")
    return scanned.select(*columns, "txn_order", "cumulative_balance")


def rolling_avg_balance(ledger: DataFrame, window: int = 3, run_rows: int = 100_000) -> DataFrame:
    """Mean of the last ``window`` non-NULL signed amounts at each ledger row.

    Rows are numbered by the parallel scan and averaged in runs of ``run_rows``
    consecutive rows of an account, so a hot account is many groups. The last
    rows of a run are also sent to the next one, whose first rows look back at them.
    """
    if not 1 <= window <= run_rows:
        raise ValueError("window must be at least 1 and fit into a run")
    columns = ["account_id", "txn_id", "txn_date", "signed_amount"]
    scanned = prefix_scan(ledger.select(columns), ["account_id"], _account_order(), position="txn_order")
    place = F.col("txn_order") - 1
    own = F.floor(place / run_rows)
    runs = F.when(place % run_rows > run_rows - window, F.array(own, own + 1)).otherwise(F.array(own))
    frame = Window.partitionBy("account_id", "__run").orderBy("txn_order").rowsBetween(1 - window, 0)
    return (scanned.withColumn("__run", F.explode(runs)).withColumn("rolling_avg", F.avg("signed_amount").over(frame))
            .filter(F.col("__run") == own).select(*columns, "txn_order", "rolling_avg"))


def amount_percentiles(ledger: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of unsigned amounts per account."""
    return exact_percentiles(ledger, ["account_id"], "amount", {"p50": 0.50, "p95": 0.95},
                             count_name="n_amounts")


def unusual_transactions(ledger: DataFrame, threshold: float = 5000.0) -> DataFrame:
    """Rows whose absolute amount is strictly above ``threshold``.

    Stated as two comparisons rather than ``abs`` so they reach the Parquet
    scan as pushed filters (amount is copied unchanged from the raw lines).
    """
    t = float(threshold)
    if t < 0:
        return ledger.filter(F.col("amount").isNotNull())
    return ledger.filter((F.col("amount") > F.lit(t)) | (F.col("amount") < F.lit(-t)))


def largest_transactions(ledger: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` rows by amount (ties by id, then account with NULL last).

    A global ``orderBy().limit(k)`` plans as a distributed top-k: each task keeps
    its best k rows and only those reach the final merge.
    """
    order = [F.col("amount").desc(), F.col("txn_id").asc_nulls_last(),
             F.col("account_id").asc_nulls_last(), F.col("txn_date").asc_nulls_last(),
             F.col("txn_type").asc_nulls_last()]
    top = ledger.filter(F.col("amount").isNotNull()).orderBy(*order).limit(k)
    # Rank the k survivors; one tiny final window over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *LEDGER_COLUMNS)


def sorted_ledger(ledger: DataFrame) -> DataFrame:
    """The whole ledger in one global order (range-partitioned sort)."""
    return ledger.orderBy(F.col("account_id").asc_nulls_first(), F.col("txn_date").asc_nulls_first(),
                          F.col("txn_id").asc_nulls_first(), F.col("signed_amount").asc_nulls_first())


def filter_by_predicate(ledger: DataFrame, predicate: str) -> DataFrame:
    """Rows for which a SQL boolean expression is true (false and NULL drop)."""
    return ledger.filter(F.expr(predicate))


def sql_over_view(ledger: DataFrame, view_name: str, statement: str) -> DataFrame:
    """Register the ledger under ``view_name`` and run ``statement`` against it."""
    ledger.createOrReplaceTempView(view_name)
    return ledger.sparkSession.sql(statement)


def union_batches(first: DataFrame, second: DataFrame) -> DataFrame:
    """Append two batches by column name, keeping duplicates."""
    return first.unionByName(second)


def flatten_struct(df: DataFrame, struct_col: str, prefix: str = "") -> DataFrame:
    """Lift each field of a struct column to its own top-level column."""
    fields = df.schema[struct_col].dataType.fieldNames()
    return df.select(*[c for c in df.columns if c != struct_col],
                     *[F.col(f"{struct_col}.{f}").alias(f"{prefix}{f}") for f in fields])


def monthly_statements(ledger: DataFrame) -> DataFrame:
    """Opening balance, credits, debits and closing balance of every account and month,
    from its first month with a dated row to the latest month of any account.

    Rows are summed up by month before they are put in order, so an account has at
    most one row a month. Each such row also stands for the quiet months after it."""
    month = F.trunc("txn_date", "month").cast("date")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("txn_type") == kind, F.col("signed_amount"))), F.lit(0.0))

    active = ledger.filter(F.col("txn_date").isNotNull()).groupBy("account_id", month.alias("first")).agg(
        total("credit").alias("credits"), total("debit").alias("debits"), F.count(F.lit(1)).alias("txn_count"))
    last = active.agg(F.max("first")).scalar()
    own = Window.partitionBy("account_id").orderBy("first")
    until = F.coalesce(F.add_months(F.lead("first").over(own), -1), last)
    flow = F.col("credits") + F.col("debits")
    closing = F.sum(flow).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    opening = F.coalesce(F.sum(flow).over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    filled = active.select("*", until.alias("until"), opening.alias("before"), closing.alias("after")).withColumn(
        "month", F.explode(F.sequence("first", "until", F.expr("interval 1 month"))))
    busy = F.col("month") == F.col("first")
    return filled.select(
        "account_id", "month", F.round(F.when(busy, F.col("before")).otherwise(F.col("after")), 2).alias("opening_balance"),
        *[F.round(F.when(busy, F.col(c)).otherwise(0.0), 2).alias(c) for c in ("credits", "debits")],
        F.round("after", 2).alias("closing_balance"), F.when(busy, F.col("txn_count")).otherwise(0).alias("txn_count"))
