"""Offset bookkeeping over the archived log: ranges, positions, gaps, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators.offsets import (
    BATCH_PARTITION, batch_throughput, log_end_offsets, max_offsets, offset_gaps, offset_ranges,
    partition_ordinal, partition_skew, range_report, with_ranges,
)
from logweave.operators.records import RECORD_ID, batch_start, record_columns, seconds_before
from logweave.plans.log_reads import ARCHIVE_ORIGIN
from logweave.sources.topics import read_topics


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_topics(spark, folder)


def batch_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """``[from, until)`` and record count per batch, topic and partition."""
    return offset_ranges(_raw(spark, folder).select(*BATCH_PARTITION, "offset"))


RANGES_SQL = """
SELECT batch_id, topic, "partition", min("offset") AS from_offset,
       max("offset") + 1 AS until_offset, count(DISTINCT "offset") AS n_records
FROM topic_records GROUP BY 1, 2, 3
"""


def gapped_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Batch ranges that tolerate holes, with the number of missing offsets."""
    return offset_ranges(_raw(spark, folder).select(*BATCH_PARTITION, "offset"),
                         with_missing=True)


GAPPED_RANGES_SQL = """
SELECT *, until_offset - from_offset - n_records AS n_missing FROM (
""" + RANGES_SQL + ")"


def records_with_batch_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct received record with its own partition's range in its batch."""
    raw = _raw(spark, folder).select(*BATCH_PARTITION, "offset", "key", "value")
    per_batch = raw.dropDuplicates([*BATCH_PARTITION, "offset"])
    tagged = with_ranges(per_batch)
    return tagged.select(*BATCH_PARTITION, "offset", decode_utf8("key").alias("key"),
                         decode_utf8("value").alias("value"), "from_offset", "until_offset")


def batch_range_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each batch's ranges as ``<topic> <partition> <from> <until>`` lines."""
    return range_report(offset_ranges(_raw(spark, folder).select(*BATCH_PARTITION, "offset")))


RANGE_REPORT_SQL = """
SELECT batch_id, topic || ' ' || CAST("partition" AS VARCHAR) || ' ' || CAST(min("offset") AS VARCHAR)
       || ' ' || CAST(max("offset") + 1 AS VARCHAR) AS line
FROM topic_records GROUP BY batch_id, topic, "partition"
"""


def partition_max_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Highest offset per topic partition over the whole log."""
    return max_offsets(_raw(spark, folder).select("topic", "partition", "offset"))


MAX_OFFSETS_SQL = """
SELECT topic, "partition", max("offset") AS max_offset FROM topic_records GROUP BY 1, 2
"""


def partition_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Start, end, size and time span of every topic partition."""
    return log_end_offsets(_raw(spark, folder).select("topic", "partition", "offset", "timestamp"))


END_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS n_records, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts
FROM topic_records GROUP BY 1, 2
"""


def batch_partition_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal of every record within its partition of its batch, in offset order."""
    return partition_ordinal(_raw(spark, folder).select(*BATCH_PARTITION, "offset"))


ORDINALS_SQL = """
SELECT batch_id, topic, "partition", "offset",
       row_number() OVER (PARTITION BY batch_id, topic, "partition" ORDER BY "offset") AS ordinal
FROM (SELECT DISTINCT batch_id, topic, "partition", "offset" FROM topic_records)
"""


def partition_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every hole in each partition's offset sequence."""
    return offset_gaps(_raw(spark, folder).select("topic", "partition", "offset"))


OFFSET_GAPS_SQL = """
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until,
       "offset" - prev - 1 AS n_missing
FROM (SELECT topic, "partition", "offset",
             lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records))
WHERE prev IS NOT NULL AND "offset" > prev + 1
"""


def batch_topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, records, value bytes and partitions per batch and topic."""
    return batch_throughput(_raw(spark, folder).select("batch_id", "topic", "partition",
                                                       "offset", "value"))


THROUGHPUT_SQL = """
SELECT batch_id, topic, count(*) AS n_rows,
       count(DISTINCT ("partition", "offset")) AS n_records,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes,
       count(DISTINCT "partition") AS n_partitions
FROM topic_records GROUP BY 1, 2
"""


def topic_partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each topic's distinct records per partition."""
    return partition_skew(_raw(spark, folder).select(*RECORD_ID))


PARTITION_SKEW_SQL = """
WITH p AS (
  SELECT topic, "partition", count(*) AS n_records
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records) GROUP BY 1, 2)
SELECT topic, "partition", n_records,
       n_records / sum(n_records) OVER (PARTITION BY topic) AS share,
       n_records / (sum(n_records) OVER (PARTITION BY topic) / count(*) OVER (PARTITION BY topic))
         AS ratio_to_mean
FROM p
"""


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and topic: create-time rows, late rows (> 1 h) and the largest delay."""
    rows = (_raw(spark, folder).filter(F.col("timestamp_type") == 0)
            .select("batch_id", "topic", "timestamp"))
    delay = seconds_before(batch_start("batch_id", ARCHIVE_ORIGIN), F.col("timestamp"))
    return (rows.withColumn("delay_s", delay)
            .groupBy("batch_id", "topic")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(F.col("delay_s") > 3600, 1)).alias("n_late"),
                 F.max("delay_s").alias("max_delay_s")))


ARRIVAL_DELAYS_SQL = """
WITH d AS (
  SELECT batch_id, topic,
         CAST(floor((epoch_us(TIMESTAMP '2026-11-01 00:00:00' + batch_id * INTERVAL 1 HOUR)
                     - epoch_us("timestamp")) / 1000000.0) AS BIGINT) AS delay_s
  FROM topic_records WHERE timestamp_type = 0)
SELECT batch_id, topic, count(*) AS n_rows, count(*) FILTER (WHERE delay_s > 3600) AS n_late,
       max(delay_s) AS max_delay_s
FROM d GROUP BY 1, 2
"""
