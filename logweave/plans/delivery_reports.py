"""Producer-side jobs: outbox, publishing, receipts and delivery checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators.delivery import (
    duplicate_deliveries, lost_messages, numbered_payloads, outbox_messages, outbox_to_messages,
    producer_delivery_rate, receipt_report, receipts, reconcile, roundtrip_counts, to_messages,
)
from logweave.operators.records import record_columns
from logweave.session import scratch_folder
from logweave.sinks.log import append_messages, read_log
from logweave.sources.tables import read_table, table_path
from logweave.sources.topics import read_topics
from logweave.streaming.consume import run_until_drained
from logweave.plans.key_reports import DISTINCT_RECORDS_SQL


def _outbox(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outbox")


def _raw(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    return read_topics(spark, folder, topics)


def order_payloads(spark: SparkSession, folder: str, prefix: str = "order-") -> DataFrame:
    """``order-<id>`` for every distinct outbox message id."""
    return numbered_payloads(_outbox(spark, folder), prefix)


ORDER_PAYLOADS_SQL = """
SELECT DISTINCT msg_id, 'order-' || CAST(msg_id AS VARCHAR) AS "value" FROM outbox
"""


def dev_log_to_audit(spark: SparkSession, folder: str, source: str = "dev_log",
                     target: str = "audit_trail") -> DataFrame:
    """Distinct records of ``source`` as keyless messages for ``target``."""
    recs = record_columns(_raw(spark, folder, [source]), "value")
    return to_messages(recs, topic=target, value=decode_utf8("value"))


def unique_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox with retried enqueues removed: one row per msg_id."""
    return outbox_messages(_outbox(spark, folder)).select(
        "msg_id", "topic", "key", "value", "created_at", "producer")


UNIQUE_OUTBOX_SQL = """
SELECT DISTINCT msg_id, topic, "key", "value", created_at, producer FROM outbox
"""


def message_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Partition and offset where each produced message landed (null if never)."""
    return receipts(_outbox(spark, folder), _raw(spark, folder))


MESSAGE_RECEIPTS_SQL = DISTINCT_RECORDS_SQL + """
SELECT s.msg_id, s.topic, d."partition", d."offset"
FROM (SELECT DISTINCT msg_id, topic FROM outbox) s
LEFT JOIN (SELECT msg_id, topic, "partition", "offset" FROM distinct_records
           WHERE msg_id IS NOT NULL) d USING (msg_id, topic)
"""


def receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One receipt sentence per landed message."""
    return receipt_report(_outbox(spark, folder), _raw(spark, folder))


RECEIPT_LINES_SQL = DISTINCT_RECORDS_SQL + """
SELECT s.msg_id, 'Record sent with key ' || CAST(s.msg_id AS VARCHAR) || ' to partition '
       || CAST(d."partition" AS VARCHAR) || ' with offset ' || CAST(d."offset" AS VARCHAR) AS line
FROM (SELECT DISTINCT msg_id, topic FROM outbox) s
JOIN (SELECT msg_id, topic, "partition", "offset" FROM distinct_records
      WHERE msg_id IS NOT NULL) d USING (msg_id, topic)
"""


def produced_vs_consumed(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: produced messages vs. consumed records carrying a msg_id."""
    return reconcile(_outbox(spark, folder), _raw(spark, folder))


RECONCILE_SQL = DISTINCT_RECORDS_SQL + """
, p AS (SELECT topic, count(DISTINCT msg_id) AS n FROM outbox GROUP BY 1),
c AS (SELECT topic, count(*) AS n FROM distinct_records WHERE msg_id IS NOT NULL GROUP BY 1)
SELECT coalesce(p.topic, c.topic) AS topic, coalesce(p.n, 0) AS n_produced,
       coalesce(c.n, 0) AS n_consumed, coalesce(p.n, 0) = coalesce(c.n, 0) AS counts_match
FROM p FULL JOIN c ON p.topic = c.topic
"""


def twice_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Messages found at two or more distinct records."""
    return duplicate_deliveries(_raw(spark, folder))


TWICE_DELIVERED_SQL = DISTINCT_RECORDS_SQL + """
SELECT topic, msg_id, count(*) AS n_records, min("timestamp") AS first_ts
FROM distinct_records WHERE msg_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def never_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Produced messages that never reached their topic."""
    return lost_messages(_outbox(spark, folder), _raw(spark, folder))


NEVER_DELIVERED_SQL = """
SELECT DISTINCT o.msg_id, o.topic, o.created_at, o.producer FROM outbox o
WHERE NOT EXISTS (SELECT 1 FROM topic_records r WHERE r.msg_id = o.msg_id AND r.topic = o.topic)
"""


def delivery_rate_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer: sent, delivered, duplicated, lost and the delivery ratio."""
    return producer_delivery_rate(_outbox(spark, folder), _raw(spark, folder))


DELIVERY_RATE_SQL = DISTINCT_RECORDS_SQL + """
, landed AS (SELECT msg_id, topic, count(*) AS n FROM distinct_records
             WHERE msg_id IS NOT NULL GROUP BY 1, 2),
sent AS (SELECT DISTINCT msg_id, topic, producer FROM outbox),
per AS (SELECT s.producer, coalesce(l.n, 0) AS n FROM sent s LEFT JOIN landed l USING (msg_id, topic))
SELECT producer, count(*) AS n_sent, count(*) FILTER (WHERE n >= 1) AS n_delivered,
       count(*) FILTER (WHERE n >= 2) AS n_duplicated,
       count(*) - count(*) FILTER (WHERE n >= 1) AS n_lost,
       (count(*) FILTER (WHERE n >= 1)) / count(*) AS delivery_ratio
FROM per GROUP BY 1
"""


def publish_outbox(spark: SparkSession, folder: str, log: str | None = None) -> DataFrame:
    """Publish each outbox message once to its topic, then read the log back.

    Messages are appended to a log folder partitioned by topic with
    ``msg_id`` as a header column; a failed write fails the job.  Returns
    the published messages read back from the log.  A table beside the log,
    ``<log>-receipts``, tells for every message how often it was found there.
    """
    log = log or scratch_folder(spark, "outbox-log")
    messages = outbox_to_messages(_outbox(spark, folder))
    append_messages(messages, log, extra=["msg_id"])
    published = read_log(spark, log).select("msg_id", "topic", "key", "value")
    landed = published.groupBy("msg_id", "topic").agg(F.count(F.lit(1)).alias("n_landed"))
    (messages.select("msg_id", "topic").join(landed, ["msg_id", "topic"], "left")
     .select("msg_id", "topic", F.coalesce("n_landed", F.lit(0)).alias("n_landed"))
     .write.parquet(f"{log.rstrip('/')}-receipts"))
    return published


PUBLISH_OUTBOX_SQL = """
SELECT DISTINCT msg_id, topic, encode("key") AS "key", encode("value") AS "value" FROM outbox
"""


def roundtrip_check(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the outbox, consume the log back as a stream, compare counts per outbox topic.

    The archived log is drained with its schema, of which only topic and message
    id are read.  A message counts as consumed when some record of its topic
    carries its id.
    """
    out = scratch_folder(spark, "round-trip")
    append_messages(outbox_to_messages(_outbox(spark, folder)), f"{out}/log", extra=["msg_id"])
    produced = read_log(spark, f"{out}/log").select("topic", "msg_id")
    # A pattern, since a stream reads folders and patterns but no single file by its name.
    stream = (spark.readStream.schema("topic string, msg_id bigint")
              .parquet(table_path(folder, "topic_records") + "*").where("msg_id is not null"))
    run_until_drained(stream.writeStream.format("parquet").option("path", f"{out}/consumed"), f"{out}/checkpoint")
    consumed = spark.read.schema(stream.schema).parquet(f"{out}/consumed")
    return roundtrip_counts(produced, consumed)


ROUNDTRIP_SQL = """
WITH sent AS (SELECT DISTINCT topic, msg_id FROM outbox),
back AS (SELECT DISTINCT topic, msg_id FROM topic_records WHERE msg_id IS NOT NULL)
SELECT s.topic, count(*) AS n_produced, count(b.msg_id) AS n_consumed,
       count(*) = count(b.msg_id) AS counts_match
FROM sent s LEFT JOIN back b USING (topic, msg_id) GROUP BY 1
"""
