"""Account-book jobs: balance screens, statement lines, look-ups and the
settlement of a batch of queued transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finspark.operators.scan import prefix_scan


def accounts_min_balance(accounts: DataFrame, min_balance: float = 1000.0) -> DataFrame:
    """Accounts with balance at or above ``min_balance``; a missing balance counts as 0.

    The threshold is known when the plan is built, so the NULL case is
    decided here and the remaining comparison is pushed into the scan.
    """
    at_least = F.col("balance") >= F.lit(float(min_balance))
    if min_balance <= 0:
        at_least = at_least | F.col("balance").isNull()
    return accounts.filter(at_least)


def high_value_account_ids(accounts: DataFrame, min_balance: float = 10000.0) -> DataFrame:
    """Ids of the accounts passing the same balance screen."""
    return accounts_min_balance(accounts, min_balance).select("account_id")


def find_accounts(accounts: DataFrame, wanted_ids: DataFrame, id_col: str = "account_id") -> DataFrame:
    """Account rows whose id is among ``wanted_ids`` (exact match), each once.

    A left-semi join, so an id wanted many times never multiplies the account.
    The wanted ids are de-duplicated first: that runs as a partial aggregate in
    every task, so a sender with a large share of the queue reaches the join
    as one row per task instead of all its requests.
    """
    wanted = wanted_ids.select(F.col(id_col).alias("account_id")).distinct()
    return accounts.join(wanted, "account_id", "left_semi")


def statement_lines(accounts: DataFrame) -> DataFrame:
    """``Account <id>: balance=<2 dp>, status=<s>, type=<t>`` per account.

    The balance is rounded half-even first and printed with two decimals and no
    separators; missing status and type default to ``active`` and ``checking``.
    """
    bal = F.bround(F.col("balance"), 2).cast("decimal(38,2)").cast("string")
    line = F.concat(F.lit("Account "), F.col("account_id"), F.lit(": balance="), bal,
                    F.lit(", status="), F.coalesce(F.col("status"), F.lit("active")),
                    F.lit(", type="), F.coalesce(F.col("account_type"), F.lit("checking")))
    return accounts.select("account_id", F.when(F.col("balance").isNotNull(), line).alias("line"))


# ------------------------------------------------------------------ transfers

def settle_transfers(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accept or refuse every queued transfer against opening balances.

    Checks, in order: amount NULL or not positive -> ``REJECTED_AMOUNT``; either
    account NULL or unknown -> ``REJECTED_ACCOUNT``. The remaining requests of
    each sending account are taken in ``transfer_id`` order; a request is
    ``ACCEPTED`` while the running total of those requests stays within the
    opening balance (missing balance = 0), and ``REJECTED_FUNDS`` from the first
    excess on. Amounts are positive, so the running total only grows and the
    first excess refuses every later request of that account. Incoming
    transfers of the same batch are not spendable, so no account is overdrawn.

    The running total is a parallel prefix scan, so a sender with a large
    share of the queue does not serialise the job on one task.
    """
    book = accounts.select("account_id", F.coalesce(F.col("balance"), F.lit(0.0)).alias("opening"))
    known_from = book.select(F.col("account_id").alias("from_account"), "opening")
    known_to = book.select(F.col("account_id").alias("to_account"), F.lit(True).alias("__to_known"))
    req = (transfers.select("transfer_id", "from_account", "to_account", "amount")
           .join(known_from, "from_account", "left")
           .join(known_to, "to_account", "left"))
    status0 = (F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("REJECTED_AMOUNT"))
                .when(F.col("from_account").isNull() | F.col("to_account").isNull()
                      | F.col("opening").isNull() | F.col("__to_known").isNull(), F.lit("REJECTED_ACCOUNT")))
    req = req.withColumn("__status0", status0)
    well_formed = req.filter(F.col("__status0").isNull())
    scanned = prefix_scan(well_formed, ["from_account"], [F.col("transfer_id").asc()],
                          sums={"__running": F.col("amount")}, position=None, decimal_output=True)
    fits = F.col("__running") <= F.col("opening").cast("decimal(38,9)")
    settled = scanned.select("transfer_id", "from_account", "to_account", "amount",
                             F.when(fits, F.lit("ACCEPTED")).otherwise(F.lit("REJECTED_FUNDS")).alias("status"))
    refused = req.filter(F.col("__status0").isNotNull()).select(
        "transfer_id", "from_account", "to_account", "amount", F.col("__status0").alias("status"))
    return settled.unionByName(refused)


def closing_balances(settled: DataFrame, accounts: DataFrame) -> DataFrame:
    """Opening, outflow, inflow and closing balance of every account.

    Accepted legs are summed per sending and per receiving account first
    (partial aggregation before the shuffle), so the joins to the book are
    one row per account on both sides.
    """
    ok = settled.filter(F.col("status") == "ACCEPTED").select(
        "from_account", "to_account", F.col("amount").cast("decimal(38,9)").alias("amount"))
    out = ok.groupBy(F.col("from_account").alias("account_id")).agg(F.sum("amount").alias("__out"))
    inn = ok.groupBy(F.col("to_account").alias("account_id")).agg(F.sum("amount").alias("__in"))
    zero = F.lit(0).cast("decimal(38,9)")
    book = accounts.select("account_id", F.coalesce(F.col("balance"), F.lit(0.0)).alias("opening_balance"))
    joined = book.join(out, "account_id", "left").join(inn, "account_id", "left")
    outflow = F.coalesce(F.col("__out"), zero)
    inflow = F.coalesce(F.col("__in"), zero)
    closing = F.col("opening_balance").cast("decimal(38,9)") - outflow + inflow
    return joined.select("account_id", "opening_balance", outflow.cast("double").alias("outflow"),
                         inflow.cast("double").alias("inflow"), closing.cast("double").alias("closing_balance"))
