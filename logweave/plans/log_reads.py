"""Jobs that read the archived topic log: decoded views, projections, checks.

Reads keep every received row unless a job says it works on distinct
records (one per topic, partition and offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import debug_line, record_text, show_null
from logweave.functions.text import is_valid_utf8
from logweave.operators.records import (
    RECORD_ID, decode_records, dedup_records, distinct_records, key_values,
    record_columns, late_records,
    malformed_values, map_values, record_fields, redelivered_records,
)
from logweave.operators.transactions import committed_records, open_transactions
from logweave.session import scratch_folder
from logweave.sources.tables import read_table
from logweave.sources.topics import read_topics

# Start of batch 0 of the archive: batch n starts n hours later.
ARCHIVE_ORIGIN = "2026-11-01 00:00:00"


def _raw(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    return read_topics(spark, folder, topics)


def scan_topics(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    """Decoded records of the listed topics with their position (default ``dev_log``)."""
    topics = ["dev_log"] if topics is None else topics
    return decode_records(_raw(spark, folder, topics)).select(
        "topic", "partition", "offset", "key", "value")


def decoded_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the log with key and value decoded to text."""
    return decode_records(_raw(spark, folder)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "batch_id", "msg_id")


def scan_values(spark: SparkSession, folder: str, topic: str = "order_record") -> DataFrame:
    """Only the decoded values of one topic."""
    return decode_records(_raw(spark, folder, [topic]).select("value")).select("value")


def scan_committed(spark: SparkSession, folder: str) -> DataFrame:
    """Records of committed transactions, and those written outside transactions.

    From Kafka the same read sets the isolation level
    (``kafka_read_options(read_committed=True)``).
    """
    return decode_records(committed_records(read_table(spark, folder, "txn_log"))).select(
        "topic", "partition", "offset", "key", "value")


def unfinished_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Producers whose open transactions keep readers of committed records waiting, and since when."""
    return open_transactions(read_table(spark, folder, "txn_log"))


def log_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Key/value pairs of every row."""
    return key_values(decode_records(_raw(spark, folder).select("key", "value")))


def log_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Key, value, partition and offset of every row."""
    return record_fields(decode_records(_raw(spark, folder).select(
        "key", "value", "partition", "offset")))


def upper_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded value upper-cased (full Unicode case mapping)."""
    return map_values(decode_records(_raw(spark, folder).select("value")), F.upper).select("value")


def record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record as four labelled lines."""
    recs = decode_records(record_columns(_raw(spark, folder), "key", "value"))
    return recs.select(*RECORD_ID, record_text(show_null("key"), show_null("value"),
                                               "partition", "offset").alias("text"))


def debug_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every received row as the round-trip debug line."""
    recs = decode_records(_raw(spark, folder).select("key", "value"))
    return recs.select(debug_line("key", "value").alias("line"))


def exactly_once_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record with the batch it first arrived in."""
    return dedup_records(_raw(spark, folder))


EXACTLY_ONCE_LOG_SQL = """
SELECT topic, "partition", "offset", r."key", r."value", r."timestamp", r.timestamp_type, r.msg_id, first_batch_id
FROM (SELECT topic, "partition", "offset", min(batch_id) AS first_batch_id,
             arg_min({'key': "key", 'value': "value", 'timestamp': "timestamp",
                      'timestamp_type': timestamp_type, 'msg_id': msg_id}, batch_id) AS r
      FROM topic_records GROUP BY topic, "partition", "offset")
"""


def redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Records received again in a later batch."""
    return redelivered_records(_raw(spark, folder).select(*RECORD_ID, "batch_id"))


REDELIVERED_SQL = """
SELECT topic, "partition", "offset", count(DISTINCT batch_id) AS n_batches,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM topic_records GROUP BY topic, "partition", "offset"
HAVING count(DISTINCT batch_id) >= 2
"""


def _split_by(rows: DataFrame, set_aside: Column, label: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once, in two folders: those that go on, and the quarantine."""
    out = scratch_folder(rows.sparkSession, label)
    rows.withColumn("set_aside", set_aside).write.partitionBy("set_aside").parquet(out)
    written = rows.sparkSession.read.schema(f"{_ddl(rows)}, set_aside boolean").parquet(out)
    return (written.where("not set_aside").drop("set_aside"),
            written.where("set_aside").drop("set_aside"))


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)


def split_malformed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Distinct records, decoded, that go on; and the quarantine of malformed values."""
    records = record_columns(_raw(spark, folder), "key", "value")
    broken = F.col("value").isNotNull() & ~is_valid_utf8("value")
    valid, malformed = _split_by(records, broken, "malformed-values")
    return decode_records(valid), malformed_values(malformed)


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of distinct records with malformed value bytes."""
    return split_malformed(spark, folder)[1]


def split_unknown_topics(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose topic is in the catalog; and the quarantine of all others."""
    catalog = read_table(spark, folder, "topic_config").select("topic", F.lit(True).alias("known")).distinct()
    rows = _raw(spark, folder)
    marked = rows.join(catalog, "topic", "left").select(*rows.columns, F.col("known").isNull().alias("unknown"))
    known, unknown = _split_by(marked, F.col("unknown"), "unknown-topics")
    return known.drop("unknown"), unknown.drop("unknown")


def quarantine_unknown_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Where the rows of topics missing from the catalog stand."""
    return split_unknown_topics(spark, folder)[1].select("topic", "partition", "offset", "batch_id")


UNKNOWN_TOPICS_SQL = """
SELECT topic, "partition", "offset", batch_id FROM topic_records
WHERE topic NOT IN (SELECT topic FROM topic_config)
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Records stamped more than an hour before the start of their first batch."""
    raw = _raw(spark, folder).select(*RECORD_ID, "timestamp", "batch_id")
    return late_records(raw, ARCHIVE_ORIGIN, max_delay_s=3600)


LATE_ARRIVALS_SQL = """
WITH firsts AS (
  SELECT topic, "partition", "offset", arg_min("timestamp", batch_id) AS ts,
         min(batch_id) AS first_batch_id
  FROM topic_records GROUP BY 1, 2, 3),
lat AS (
  SELECT *, CAST(floor((epoch_us(TIMESTAMP '2026-11-01 00:00:00' + first_batch_id * INTERVAL 1 HOUR)
                        - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lateness_s
  FROM firsts)
SELECT topic, "partition", "offset", ts AS "timestamp", first_batch_id, lateness_s
FROM lat WHERE lateness_s > 3600
"""


def archive_by_topic(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive distinct records in a folder partitioned by topic and partition.

    Each run replaces the partitions it writes (dynamic overwrite), so a
    rerun or a retry after a crash leaves the same contents.  The folder is
    read back with its schema, ``partition`` as int.
    """
    out = archive or scratch_folder(spark, "topic-archive")
    recs = distinct_records(_raw(spark, folder)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type", "msg_id")
    # Range partitioning balances tasks by rows, so a hot partition is cut
    # into several offset ranges instead of landing in one task.
    (recs.repartitionByRange("topic", "partition", "offset")
     .sortWithinPartitions("topic", "partition", "offset")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("topic", "partition").parquet(out))
    schema = recs.schema
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


ARCHIVE_SQL = """
SELECT topic, "partition", "offset", r."key", r."value", r."timestamp", r.timestamp_type, r.msg_id
FROM (SELECT topic, "partition", "offset",
             arg_min({'key': "key", 'value': "value", 'timestamp': "timestamp",
                      'timestamp_type': timestamp_type, 'msg_id': msg_id}, batch_id) AS r
      FROM topic_records GROUP BY topic, "partition", "offset")
"""
