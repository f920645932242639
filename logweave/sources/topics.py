"""Topic logs as DataFrames.

A record is identified by (topic, partition, offset).  The raw columns are
those of Spark's Kafka source (key and value as bytes); an archive of a topic
is a Parquet dataset with the same columns plus ``batch_id``, the micro-batch
in which the archive received the row, and ``msg_id``, the producer's id.

The same operators run over a Kafka stream, a stream of landed archive files
or a batch read of the archive.  Kafka needs the ``spark-sql-kafka-0-10``
package on the cluster; the option builders here translate consumer settings
into the ones Spark's Kafka source accepts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.sources.tables import read_table

# Columns of an archived topic log, in storage order.
RAW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def only_topics(records: DataFrame, topics: Iterable[str] | None) -> DataFrame:
    """Keep rows of the named topics (exact, case-sensitive names)."""
    if topics is None:
        return records
    names = list(topics)
    return records.filter(F.col("topic").isin(names))


def read_topics(spark: SparkSession, folder: str, topics: Iterable[str] | None = None,
                table: str = "topic_records") -> DataFrame:
    """Batch read of an archived log, optionally limited to some topics.

    The topic filter is pushed into the Parquet scan.
    """
    return only_topics(read_table(spark, folder, table), topics)


def read_topic_stream(spark: SparkSession, landing: str, topics: Iterable[str] | None = None,
                      files_per_trigger: int = 1, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Stream of archive files landing in ``landing``, oldest file first.

    The schema is explicit (a stream never infers one), the file source keeps
    which files it has read in the query's checkpoint, and
    ``files_per_trigger`` bounds how many landed files one micro-batch takes.
    The source starts from the earliest file on a new checkpoint.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    return only_topics(stream, topics)


def kafka_read_options(bootstrap_servers: str, topics: Iterable[str], *,
                       start: str = "earliest", read_committed: bool = False,
                       allow_gaps: bool = False,
                       max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source.

    * ``start``: ``earliest``, ``latest`` or a JSON map of offsets per partition.
      Only a new checkpoint honours it; afterwards the checkpoint decides.
    * ``read_committed``: hide records of open and aborted transactions.
    * ``allow_gaps``: accept holes in the offset sequence (compacted topics,
      transaction markers) instead of failing the query.  This also hides real
      data loss, so it is opt-in.

    Consumer settings that Spark manages itself (deserializers, auto commit,
    offset reset, group id) are not passed through.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": start,
    }
    if read_committed:
        opts["kafka.isolation.level"] = "read_committed"
    if allow_gaps:
        opts["failOnDataLoss"] = "false"
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
                      **options) -> DataFrame:
    """Kafka topics as a stream with the archive's raw columns (no batch_id)."""
    opts = kafka_read_options(bootstrap_servers, topics, **options)
    raw = spark.readStream.format("kafka").options(**opts).load()
    return raw.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.col("timestampType").alias("timestamp_type"))
