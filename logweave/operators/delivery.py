"""Producer side: outbox messages, publishing, receipts and delivery checks.

The outbox holds what producers were asked to send (one row per enqueue,
retries repeated); the log holds what arrived.  A message is matched to the
records with the same ``msg_id`` and topic.  All checks are joins and
aggregations on ``msg_id``, a well-spread key, so they scale with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.layouts import numbered_payload, receipt_line
from logweave.functions.text import decode_utf8, utf8_bytes
from logweave.operators.records import RECORD_ID, record_columns


def outbox_messages(outbox: DataFrame) -> DataFrame:
    """One row per distinct ``msg_id``; retried enqueues are identical copies."""
    return outbox.dropDuplicates(["msg_id"])


def numbered_payloads(ids: DataFrame, prefix: str, id_col: str = "msg_id") -> DataFrame:
    """``prefix + id`` for every distinct id (columns ``msg_id``, ``value``)."""
    return (ids.select(F.col(id_col).alias("msg_id")).distinct()
            .select("msg_id", numbered_payload(prefix, "msg_id").alias("value")))


def to_messages(df: DataFrame, topic: str | Column, value: str | Column,
                key: str | Column | None = None, extra: list[str] | None = None) -> DataFrame:
    """Rows to outgoing messages: topic, key bytes (null by default), UTF-8 value bytes."""
    t = F.lit(topic) if isinstance(topic, str) else topic
    v = F.col(value) if isinstance(value, str) else value
    k = (F.lit(None).cast("binary") if key is None
         else utf8_bytes(F.col(key) if isinstance(key, str) else key))
    return df.select(*(extra or []), t.alias("topic"), k.alias("key"), utf8_bytes(v).alias("value"))


def outbox_to_messages(outbox: DataFrame) -> DataFrame:
    """Outbox rows to messages once per ``msg_id``; texts become UTF-8 bytes."""
    return to_messages(outbox_messages(outbox), topic=F.col("topic"), value="value",
                       key="key", extra=["msg_id"])


def _landed(raw: DataFrame) -> DataFrame:
    """Distinct records that carry a message id."""
    return (record_columns(raw, "msg_id", "timestamp").filter(F.col("msg_id").isNotNull())
            .select("msg_id", *RECORD_ID, "timestamp"))


def receipts(outbox: DataFrame, raw: DataFrame) -> DataFrame:
    """Where each sent message landed: one row per (message, matching record).

    A message that never arrived gives one row with null partition and
    offset; one that arrived twice gives two rows.
    """
    sent = outbox.select("msg_id", "topic").distinct()
    landed = _landed(raw).select("msg_id", "topic", "partition", "offset")
    return sent.join(landed, ["msg_id", "topic"], "left")


def receipt_report(outbox: DataFrame, raw: DataFrame) -> DataFrame:
    """One receipt sentence per landed message."""
    return (receipts(outbox, raw).filter(F.col("offset").isNotNull())
            .select("msg_id", receipt_line("msg_id", "partition", "offset").alias("line")))


def delivery_counts(outbox: DataFrame, raw: DataFrame) -> DataFrame:
    """Per sent message: its topic, producer and number of distinct landed records."""
    sent = outbox_messages(outbox).select("msg_id", "topic", "producer", "created_at")
    landed = (_landed(raw).groupBy("msg_id", "topic")
              .agg(F.count(F.lit(1)).alias("n_landed")))
    return (sent.join(landed, ["msg_id", "topic"], "left")
            .withColumn("n_landed", F.coalesce("n_landed", F.lit(0)).cast("bigint")))


def reconcile(outbox: DataFrame, raw: DataFrame) -> DataFrame:
    """Per topic: messages produced vs. distinct records with a msg_id consumed.

    A message that landed twice counts twice on the consumed side, a replayed
    batch does not.  Topics present on either side appear; a missing side is 0.
    """
    produced = (outbox.select("topic", "msg_id").distinct()
                .groupBy("topic").agg(F.count(F.lit(1)).alias("n_produced")))
    consumed = (_landed(raw).groupBy("topic").agg(F.count(F.lit(1)).alias("n_consumed")))
    both = produced.join(consumed, "topic", "full")
    return both.select(
        "topic",
        F.coalesce("n_produced", F.lit(0)).cast("bigint").alias("n_produced"),
        F.coalesce("n_consumed", F.lit(0)).cast("bigint").alias("n_consumed"),
    ).withColumn("counts_match", F.col("n_produced") == F.col("n_consumed"))


def roundtrip_counts(outbox: DataFrame, consumed: DataFrame) -> DataFrame:
    """Per outbox topic: messages produced, and how many came back at least once."""
    sent = outbox.select("topic", "msg_id").distinct()
    back = (consumed.filter(F.col("msg_id").isNotNull())
            .select("topic", "msg_id").distinct().withColumn("_back", F.lit(1)))
    return (sent.join(back, ["topic", "msg_id"], "left")
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_produced"),
                 F.count("_back").alias("n_consumed"))
            .withColumn("counts_match", F.col("n_produced") == F.col("n_consumed")))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Messages found at two or more distinct records of their topic."""
    return (_landed(raw).groupBy("topic", "msg_id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("timestamp").alias("first_ts"))
            .filter(F.col("n_records") >= 2))


def lost_messages(outbox: DataFrame, raw: DataFrame) -> DataFrame:
    """Sent messages with no record of the same msg_id and topic in the log."""
    landed = raw.filter(F.col("msg_id").isNotNull()).select("msg_id", "topic")
    return (outbox_messages(outbox)
            .join(landed, ["msg_id", "topic"], "left_anti")
            .select("msg_id", "topic", "created_at", "producer"))


def producer_delivery_rate(outbox: DataFrame, raw: DataFrame) -> DataFrame:
    """Per producer: sent, delivered, delivered twice or more, lost, ratio."""
    per_msg = delivery_counts(outbox, raw)
    return (per_msg.groupBy("producer")
            .agg(F.count(F.lit(1)).alias("n_sent"),
                 F.count(F.when(F.col("n_landed") >= 1, 1)).alias("n_delivered"),
                 F.count(F.when(F.col("n_landed") >= 2, 1)).alias("n_duplicated"))
            .withColumn("n_lost", F.col("n_sent") - F.col("n_delivered"))
            .withColumn("delivery_ratio", F.col("n_delivered") / F.col("n_sent")))

