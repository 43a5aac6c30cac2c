"""Stream jobs that keep one row per transaction or customer in a stored table.

Messages may come late, repeated and in any order. Each micro-batch is merged into the
table by a fixed order of messages, so neither order nor division into batches matters,
and a batch that is replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.context import run_dir
from tessera.functions import strip_whitespace
from tessera.plans.transactions import decode_messages, message_day, message_time, user_key
from tessera.sinks.keyed import keep_best, read_keyed
from tessera.streaming.transactions import table_message_stream

LEDGER_SCHEMA = ("transaction_id string, user_id string, agence string, operation_value int, operation_type string, date string, "
                 "account_balance int, day date, kafka_partition int, msg_offset bigint, kafka_ts timestamp_ntz")
BALANCE_SCHEMA = ("id bigint, account_balance int, transaction_id string, balance_at timestamp_ntz, "
                  "kafka_ts timestamp_ntz, kafka_partition int, msg_offset bigint")
ARRIVAL = ["kafka_ts", "kafka_partition", "msg_offset"]


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def start_ledger_stream(messages: DataFrame, ledger: str, quarantine: str, checkpoint: str, available_now: bool = True,
                        buckets: int = 8) -> StreamingQuery:
    """Store every transaction once, partitioned by its day, however often its message is delivered.

    The earliest message of a transaction counts, also if it arrives after others.
    Messages without an id go to the ``quarantine`` folder as they came, one subfolder per batch.
    Each day has up to ``buckets`` files; a merge looks for known transactions in all days of a bucket.
    """
    def merge(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            decoded = decode_messages(batch).withColumn("day", message_day(F.col("date")))
            nameless = F.coalesce(strip_whitespace(F.col("transaction_id")), F.lit("")) == ""
            # A replayed batch replaces what its first attempt wrote.
            decoded.where(nameless).select("kafka_partition", "msg_offset", "kafka_ts", "value").write.mode("overwrite").parquet(f"{quarantine}/batch={number}")
            keep_best(decoded.where(~nameless).select(*_names(LEDGER_SCHEMA)), ledger, ["transaction_id"], ARRIVAL,
                      f"{checkpoint}/merges/{number}", partition_by=("day",), buckets=buckets)
        finally:
            batch.unpersist()

    return _started(messages, merge, checkpoint, available_now)


def start_balance_stream(messages: DataFrame, balances: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each customer's latest reported balance: by the message's own date, then by its arrival.

    Messages without a readable user number, date or balance change nothing.
    """
    def merge(batch: DataFrame, number: int) -> None:
        reported = (decode_messages(batch).withColumn("id", user_key("user_id")).withColumn("balance_at", message_time(F.col("date")))
                    .where("id IS NOT NULL AND balance_at IS NOT NULL AND account_balance IS NOT NULL").select(*_names(BALANCE_SCHEMA)))
        keep_best(reported, balances, ["id"], ["balance_at", *ARRIVAL], f"{checkpoint}/merges/{number}", latest=True)

    return _started(messages, merge, checkpoint, available_now)


def _started(messages: DataFrame, merge, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return read_keyed(spark, ledger, LEDGER_SCHEMA, ["transaction_id"])


def read_balances(spark: SparkSession, balances: str) -> DataFrame:
    return read_keyed(spark, balances, BALANCE_SCHEMA, ["id"]).select("id", "account_balance", "transaction_id", "balance_at")


# -- queries over a folder of tables ------------------------------------------------------


def transaction_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ledger stream over the stored topic and return the ledger."""
    out = run_dir(spark, "transaction_ledger")
    stream = table_message_stream(spark, tables_dir)
    # All messages come in one batch, so there is nothing to look up; a file for each day is enough.
    start_ledger_stream(stream, f"{out}/ledger", f"{out}/quarantine", f"{out}/checkpoint", buckets=1).awaitTermination()
    return read_ledger(spark, f"{out}/ledger")


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the balance stream over the stored topic and return the balances."""
    out = run_dir(spark, "account_balances")
    stream = table_message_stream(spark, tables_dir)
    start_balance_stream(stream, f"{out}/balances", f"{out}/checkpoint").awaitTermination()
    return read_balances(spark, f"{out}/balances")
