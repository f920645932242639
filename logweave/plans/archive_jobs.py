"""Upkeep of an archived log: retention, and the move to a new log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.commits import moved_positions
from logweave.operators.offsets import TOPIC_PARTITION, count_around
from logweave.operators.ordered import ordinal_in_order
from logweave.operators.records import distinct_records, record_columns
from logweave.session import scratch_folder
from logweave.sources.tables import read_table, table_path
from logweave.sources.topics import read_topics


def retained_from(raw: DataFrame, catalog: DataFrame, now: str) -> DataFrame:
    """First offset that each partition keeps, as ``position``, by its topic's retention time.

    Only topics with cleanup policy ``delete`` and a retention time expire.  A
    partition is cut at its first record that is not expired, or after its
    last record if all are.
    """
    records = record_columns(raw, "timestamp")
    limits = (catalog.where("cleanup_policy = 'delete' and retention_hours is not null")
              .groupBy("topic").agg(F.max("retention_hours").alias("hours")))
    oldest = F.timestamp_add("HOUR", -F.col("hours"), F.lit(now).cast(records.schema["timestamp"].dataType))
    kept = F.col("hours").isNull() | (F.col("timestamp") >= oldest)
    return (records.join(limits, "topic", "left").groupBy(*TOPIC_PARTITION)
            .agg(F.coalesce(F.min(F.when(kept, F.col("offset"))), F.max("offset") + 1).alias("position")))


def expire_archive(spark: SparkSession, folder: str, out: str | None = None,
                   now: str = "2026-11-18 00:00:00") -> DataFrame:
    """Write the archive without records past their retention time; report each partition's new start.

    Rows that stay are written to ``out`` as they are, under the table's own
    name, so that the same job can run on ``out`` next time.  The old archive is
    left for the caller to remove.
    """
    out = out or scratch_folder(spark, "retained-log")
    raw = read_topics(spark, folder)
    starts_at = f"{out}/starts"
    retained_from(raw, read_table(spark, folder, "topic_config"), now).write.parquet(starts_at)
    starts = spark.read.parquet(starts_at)
    (raw.join(starts, TOPIC_PARTITION).where("offset >= position").select(*raw.columns)
     .write.parquet(table_path(out, "topic_records")))
    return count_around(starts, raw).select(
        *TOPIC_PARTITION, F.col("position").alias("start_offset"), F.col("n_before").alias("n_removed"),
        F.col("n_from").alias("n_kept"))


def migrate_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Copy the log so that every partition's offsets are 0, 1, 2 and so on; move all groups with it.

    Each record is copied once, with its old offset as ``source_offset``.  The new
    log is written to ``out/log`` and the groups' positions in it to ``out/positions``.
    """
    out = out or scratch_folder(spark, "migrated-log")
    raw = read_topics(spark, folder)
    records = distinct_records(raw.select(*TOPIC_PARTITION, "offset", "key", "value", "timestamp",
                                          "timestamp_type", "msg_id", "batch_id")).drop("batch_id")
    numbered = ordinal_in_order(records, TOPIC_PARTITION, "offset", F.floor(F.col("offset") / F.lit(1 << 16)))
    numbered.select(*TOPIC_PARTITION, (F.col("ordinal") - 1).alias("offset"), F.col("offset").alias("source_offset"),
                    "key", "value", "timestamp", "timestamp_type", "msg_id").write.parquet(f"{out}/log")
    moved_positions(read_table(spark, folder, "consumer_commits"), raw).write.parquet(f"{out}/positions")
    return spark.read.parquet(f"{out}/log")
