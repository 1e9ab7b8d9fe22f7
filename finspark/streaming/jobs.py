"""Continuous customer totals and ledger balances with Structured Streaming.

Both jobs read newly arriving Parquet files from a landing folder, apply the
same rules as the batch jobs, and keep one aggregate row per key in the
streaming state store. Progress and state live in the checkpoint folder, so a
restarted stream resumes after the last committed micro-batch: a file is
neither skipped nor counted twice. Rejected rows go to their own file sink,
which records its committed batches and so is also exactly-once.

A micro-batch writes only the keys that it changed; :func:`read_result` gives the
current row of every key.

No watermark is set: late rows, however late, still update their key. The
state therefore holds one row per key (customer or account), which is the
size of the result itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finspark.functions.parsing import normalize_txn_type, parse_date_strict, signed_amount
from finspark.operators.customer import DEFAULT_CUTOFF
from finspark.sources.files import list_children, path_exists
from finspark.sources.tables import CARD_TXNS, LEDGER_ENTRIES

#: Prefix of the folders that micro-batches write, and how often one holds all keys.
BATCH, WHOLE_EVERY = "batch=", 50


@dataclass
class StreamHandles:
    totals: StreamingQuery
    rejects: StreamingQuery
    totals_table: str

    def drain(self) -> None:
        """Process everything that has arrived so far (for batch-style runs)."""
        self.totals.processAllAvailable()
        self.rejects.processAllAvailable()

    def stop(self) -> None:
        self.totals.stop()
        self.rejects.stop()


def _source(spark: SparkSession, landing: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def read_result(spark: SparkSession, table: str, key: str, before: int | None = None) -> DataFrame:
    """The newest row of every key, from the finished micro-batches (those before
    ``before``). A batch that is being written is not seen."""
    done = sorted(int(name[len(BATCH):]) for name in list_children(spark, table)
                  if name.startswith(BATCH) and path_exists(spark, f"{table}/{name}/_SUCCESS"))
    done = [n for n in done if before is None or n < before]
    if not done:
        raise ValueError(f"no finished batch in {table}")
    whole = done[-1] - done[-1] % WHOLE_EVERY
    rows = spark.read.option("basePath", table).parquet(*(f"{table}/{BATCH}{n}" for n in done if n >= whole))
    return newest_rows(rows, key).drop("batch")


def newest_rows(rows: DataFrame, key: str) -> DataFrame:
    """The row of the latest ``batch`` for every key."""
    return rows.groupBy(key).agg(F.max_by(F.struct(*rows.columns), "batch").alias("newest")).select("newest.*")


def _write_changes(table: str, key: str):
    """foreachBatch sink for updated keys: each batch writes just these to a folder of
    its own, so replaying a batch after a restart is harmless. One batch in
    ``WHOLE_EVERY`` also takes over all other keys, which bounds what readers merge."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % WHOLE_EVERY == 0:
            earlier = read_result(batch.sparkSession, table, key, before=batch_id).withColumn("batch", F.lit(-1))
            batch = newest_rows(batch.withColumn("batch", F.lit(0)).unionByName(earlier), key).drop("batch")
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH}{batch_id}")
    return write


def customer_totals_stream(spark: SparkSession, landing: str, checkpoint_dir: str, output_dir: str,
                           cutoff=DEFAULT_CUTOFF, max_files: int | None = None) -> StreamHandles:
    """Per-customer total, mean, max and count of valid rows changed after ``cutoff``."""
    txns = _source(spark, landing, CARD_TXNS, max_files)
    kept = txns.filter(F.col("last_updated_ts") > F.lit(cutoff).cast("timestamp_ntz"))
    bad = F.col("txn_amount").isNull() | F.isnan("txn_amount")
    totals = (kept.filter(~bad).groupBy("customer_id")
              .agg(F.sum("txn_amount").alias("total_txn"), F.max("txn_amount").alias("max_txn"),
                   F.count(F.lit(1)).alias("txn_count"))
              .select("customer_id", "total_txn", (F.col("total_txn") / F.col("txn_count")).alias("avg_txn"),
                      "max_txn", "txn_count"))
    table = f"{output_dir}/totals"
    q1 = (totals.writeStream.outputMode("update").foreachBatch(_write_changes(table, "customer_id"))
          .option("checkpointLocation", f"{checkpoint_dir}/totals").start())
    q2 = (kept.filter(bad).writeStream.format("parquet").outputMode("append")
          .option("path", f"{output_dir}/rejects").option("checkpointLocation", f"{checkpoint_dir}/rejects")
          .start())
    return StreamHandles(q1, q2, table)


def ledger_balances_stream(spark: SparkSession, landing: str, checkpoint_dir: str, output_dir: str,
                           max_files: int | None = None) -> StreamHandles:
    """Per-account net balance and line count of the typed ledger as lines arrive."""
    raw = _source(spark, landing, LEDGER_ENTRIES, max_files)
    typed = raw.withColumn("txn_type", normalize_txn_type("type"))
    good = typed.filter(F.col("txn_type").isNotNull()).select(
        "account_id", parse_date_strict("date").alias("txn_date"),
        signed_amount("amount", "txn_type").alias("signed_amount"))
    balances = good.groupBy("account_id").agg(F.sum("signed_amount").alias("net_balance"),
                                              F.count(F.lit(1)).alias("txn_count"))
    table = f"{output_dir}/balances"
    q1 = (balances.writeStream.outputMode("update").foreachBatch(_write_changes(table, "account_id"))
          .option("checkpointLocation", f"{checkpoint_dir}/balances").start())
    rejects = typed.filter(F.col("txn_type").isNull()).select(
        "txn_id", "account_id", "amount", "type", "date", F.lit("BAD_TYPE").alias("reject_reason"))
    q2 = (rejects.writeStream.format("parquet").outputMode("append")
          .option("path", f"{output_dir}/rejects").option("checkpointLocation", f"{checkpoint_dir}/rejects")
          .start())
    return StreamHandles(q1, q2, table)
