"""Per-key and per-word reports over the archived log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators.keys import (
    approx_distinct_keys, compact_topics, compacted_snapshot, hot_key_partition_load, key_counts,
    top_keys, value_size_quantiles,
)
from logweave.operators.records import record_columns
from logweave.operators.words import heavy_hitters, text_tokens, word_count
from logweave.sources.tables import read_table
from logweave.sources.topics import read_topics

# Distinct records of the log: the copy of the earliest batch wins.
DISTINCT_RECORDS_SQL = """
WITH records AS (
  SELECT topic, "partition", "offset", min(batch_id) AS first_batch_id,
         arg_min({'key': "key", 'value': "value", 'timestamp': "timestamp", 'msg_id': msg_id},
                 batch_id) AS r
  FROM topic_records GROUP BY 1, 2, 3),
distinct_records AS (
  SELECT topic, "partition", "offset", r."key" AS "key", r."value" AS "value",
         r."timestamp" AS "timestamp", r.msg_id AS msg_id, first_batch_id FROM records)
"""


def _raw(spark: SparkSession, folder: str, topics: list[str] | None = None) -> DataFrame:
    return read_topics(spark, folder, topics)


def records_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per (topic, key), each with weight 1 summed."""
    counts = key_counts(_raw(spark, folder))
    return counts.select("topic", "key", F.col("n_records").alias("total"))


RECORDS_PER_KEY_SQL = DISTINCT_RECORDS_SQL + """
SELECT topic, decode("key") AS "key", count(*) AS total FROM distinct_records GROUP BY 1, 2
"""


def hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The ten keys with the most distinct records in each topic."""
    return top_keys(_raw(spark, folder), n=10)


HOT_KEYS_SQL = DISTINCT_RECORDS_SQL + """
SELECT topic, CAST(rk AS INTEGER) AS "rank", k AS "key", n AS n_records FROM (
  SELECT topic, decode("key") AS k, count(*) AS n,
         row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, decode("key")) AS rk
  FROM distinct_records WHERE "key" IS NOT NULL GROUP BY topic, "key")
WHERE rk <= 10
"""


def estimated_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct keys per topic, with exact row counts."""
    return approx_distinct_keys(_raw(spark, folder).select("topic", "key"))


def member_value_words(spark: SparkSession, folder: str,
                       topic: str = "member_account") -> DataFrame:
    """Word frequencies over the values of one topic, each record counted once."""
    recs = record_columns(_raw(spark, folder, [topic]), "value")
    return word_count(text_tokens(recs.select(decode_utf8("value").alias("value")), "value"))


def frequent_member_words(spark: SparkSession, folder: str, share: float = 0.01,
                          topic: str = "member_account") -> DataFrame:
    """Words holding at least ``share`` of all tokens in a topic's values.

    Every received row counts.  Counts are exact: a partial aggregation per
    word already keeps the shuffle to one row per word and task, so no
    sketch is needed to bound memory.
    """
    values = _raw(spark, folder, [topic]).select(decode_utf8("value").alias("value"))
    counts = word_count(text_tokens(values, "value"))
    return heavy_hitters(counts, share).select("word", F.col("cnt").cast("double").alias("est_cnt"))


def value_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of value bytes per topic."""
    return value_size_quantiles(_raw(spark, folder).select(
        "topic", "partition", "offset", "value", "batch_id"))


def partition_hot_key_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each topic partition's records held by its busiest key."""
    return hot_key_partition_load(_raw(spark, folder))


HOT_KEY_SHARE_SQL = DISTINCT_RECORDS_SQL + """
, per_key AS (
  SELECT topic, "partition", "key", count(*) AS n FROM distinct_records GROUP BY 1, 2, 3)
SELECT topic, "partition", sum(n) AS n_records, max(n) AS top_key_records,
       max(n) / sum(n) AS top_share,
       coalesce(max(n) FILTER (WHERE "key" IS NULL) = max(n), false) AS top_key_is_null
FROM per_key GROUP BY 1, 2
"""


def compacted_topics_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest value per key of every compacted topic, delete markers applied."""
    catalog = read_table(spark, folder, "topic_config")
    return compacted_snapshot(_raw(spark, folder), compact_topics(catalog))
