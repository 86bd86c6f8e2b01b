"""Dispatch queued messages through a sender and log every attempt."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, sha2, when

from tillcards.operators.ordering import with_global_row_number
from tillcards.operators.picking import last_per_key
from tillcards.sinks.filesystem import exists
from tillcards.sinks.outbox import read_outbox
from tillcards.sinks.senders import Sender
from tillcards.sinks.tables import date_partition

SEND_LOG = "send_log"
ATTEMPT_SCHEMA = "card_key string, phone string, attempt int, error string"
MESSAGES_PER_PARTITION = 500
MAX_CONCURRENT_SENDS = 8


def dispatch(
    spark: SparkSession,
    output_dir: str,
    report_date: date,
    sender: Sender,
    part_size: int = MESSAGES_PER_PARTITION,
    at_once: int = MAX_CONCURRENT_SENDS,
) -> None:
    """Send every queued message for `report_date` that is not already logged as sent.

    Failures are logged and do not block other messages. Each task commits to the log on completion,
    so a failed job keeps the records of its finished tasks. A task that fails midway resends its
    messages on retry; message IDs are deterministic, so a gateway can use them as idempotency keys.

    Args:
        part_size: Maximum messages per partition, which bounds the duplicates from a task retry.
        at_once: Number of concurrent sender threads per task.
    """
    pending = _get_pending_messages(spark, output_dir, report_date).select(
        "card_key",
        "phone",
        "attempt",
        "payload",
        sha2(concat_ws("/", "report_date", "card_key"), 256).alias("message_id"),
    )
    numbered = with_global_row_number(pending, ["card_key"])
    partition_id = expr(f"CAST((place - 1) DIV {part_size} AS int)")
    (
        numbered.repartitionById(
            max(math.ceil(numbered.count() / part_size), 1), partition_id
        )
        .mapInArrow(_make_send_task(sender, at_once), ATTEMPT_SCHEMA)
        .write.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        .parquet(_log_path(output_dir, report_date), mode="append")
    )


def send_log(spark: SparkSession, output_dir: str, report_date: date) -> DataFrame:
    """Return the `status`, `runs_tried` and last `error` of each message attempted for a date."""
    attempts = spark.read.schema(ATTEMPT_SCHEMA).parquet(
        _log_path(output_dir, report_date)
    )
    is_sent = col("error").isNull()
    return last_per_key(attempts, ["card_key"], [is_sent, "attempt"]).select(
        lit(report_date).alias("report_date"),
        "card_key",
        "phone",
        when(is_sent, "sent").otherwise("failed").alias("status"),
        col("attempt").alias("runs_tried"),
        "error",
    )


def _get_pending_messages(
    spark: SparkSession, output_dir: str, report_date: date
) -> DataFrame:
    """Return unsent messages, each with its next `attempt` number."""
    queued = read_outbox(spark, output_dir).filter(col("report_date") == report_date)
    if not exists(spark, _log_path(output_dir, report_date)):
        return queued.withColumn("attempt", lit(1))
    statuses = send_log(spark, output_dir, report_date).select(
        "card_key", "status", "runs_tried"
    )
    return (
        queued.join(statuses, "card_key", "left")
        .filter("status IS DISTINCT FROM 'sent'")
        .withColumn("attempt", coalesce("runs_tried", lit(0)) + 1)
    )


def _make_send_task(
    sender: Sender, at_once: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function as a closure, so executors do not need this package."""

    def try_send(payload: str, message_id: str) -> str | None:
        try:
            sender(payload, message_id)
        except Exception as exc:
            return f"{type(exc).__name__}: {exc}"
        return None

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                send_args = batch.select(["payload", "message_id"]).to_pydict().values()
                errors = pa.array(pool.map(try_send, *send_args), pa.string())
                yield batch.select(["card_key", "phone", "attempt"]).append_column(
                    "error", errors
                )

    return send_batches


def _log_path(output_dir: str, report_date: date) -> str:
    return f"{output_dir}/{date_partition(SEND_LOG, report_date)}"
