"""Publishing messages to a topic log.

Offline the log is a Parquet folder partitioned by topic, appended to by the
executors; on a cluster with Kafka the same frame goes to Spark's Kafka sink.
Both fail the job when a write fails instead of skipping the message.
Neither returns receipts: partitions and offsets are learnt by reading the
log back (see ``operators.delivery.receipts``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_COLUMNS = ["topic", "key", "value"]


def append_messages(messages: DataFrame, log_folder: str, extra: list[str] | None = None) -> None:
    """Append messages (topic, key, value [, msg_id ...]) to a log folder.

    The folder is partitioned by topic, so a reader of one topic scans only
    that topic's files.
    """
    cols = MESSAGE_COLUMNS + list(extra or [])
    messages.select(*cols).write.mode("append").partitionBy("topic").parquet(log_folder)


def read_log(spark: SparkSession, log_folder: str, topics: list[str] | None = None) -> DataFrame:
    """Read a log folder written by ``append_messages``; topic filters prune folders."""
    # Folder names are topic names, also where all of them look like numbers.
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == "topic" else f
                           for f in spark.read.parquet(log_folder).schema])
    df = spark.read.schema(schema).parquet(log_folder)
    if topics is not None:
        df = df.filter(F.col("topic").isin(topics))
    return df


def to_kafka_frame(messages: DataFrame) -> DataFrame:
    """Shape messages for Spark's Kafka sink; ``msg_id`` travels as a header."""
    cols = [F.col("topic"), F.col("key"), F.col("value")]
    if "msg_id" in messages.columns:
        header = F.struct(F.lit("msg_id").alias("key"),
                          F.col("msg_id").cast("string").cast("binary").alias("value"))
        cols.append(F.when(F.col("msg_id").isNotNull(), F.array(header)).alias("headers"))
    return messages.select(*cols)


def kafka_write_options(bootstrap_servers: str, idempotent: bool = True) -> dict[str, str]:
    """Producer options for Spark's Kafka sink.

    Only producer settings are given; consumer-only settings have no place
    here.  Idempotence stops broker-side duplicates from producer retries.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if idempotent:
        opts["kafka.enable.idempotence"] = "true"
        opts["kafka.acks"] = "all"
    return opts


def write_to_kafka(messages: DataFrame, bootstrap_servers: str, idempotent: bool = True) -> None:
    """Send messages (topic, key, value [, msg_id]) to Kafka; a failed send fails the job."""
    (to_kafka_frame(messages).write.format("kafka")
     .options(**kafka_write_options(bootstrap_servers, idempotent), includeHeaders="true").save())
