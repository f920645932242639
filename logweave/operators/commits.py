"""Consumer positions from the commit log.

The latest commit per (group, topic, partition) is the group's position:
latest ``committed_at``, and among commits at the same time the larger
``next_offset``.  That is the maximum of the pair, a partial aggregate.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8
from logweave.operators.offsets import count_around
from logweave.operators.ordered import previous_in_order
from logweave.operators.records import record_columns

GROUP_PARTITION = ["group_id", "topic", "partition"]
# How the Kafka source writes "from the earliest record".
EARLIEST = -2


def latest_positions(commits: DataFrame) -> DataFrame:
    """Current position per group and partition, even if it moved backwards."""
    latest = (commits.groupBy(*GROUP_PARTITION)
              .agg(F.max(F.struct("committed_at", "next_offset")).alias("c")))
    return latest.select(*GROUP_PARTITION, F.col("c.next_offset").alias("next_offset"),
                         F.col("c.committed_at").alias("committed_at"))


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose ``next_offset`` is below that of the commit just before.

    Commits are ordered by ``committed_at`` then ``next_offset`` per group and
    partition; exact repeats count once.  Ordering runs on day slices so a
    long commit history is not sorted in one task.
    """
    distinct = commits.select(*GROUP_PARTITION, "committed_at", "next_offset").distinct()
    day = F.to_date("committed_at")
    with_prev = previous_in_order(distinct, GROUP_PARTITION, ["committed_at"],
                                  ["next_offset"], day)
    return (with_prev.filter(F.col("next_offset") < F.col("prev_next_offset"))
            .select(*GROUP_PARTITION, "committed_at", "next_offset",
                    F.col("prev_next_offset")))


def group_start_offsets(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Start offset per topic partition for a consumer group.

    The group's latest committed position where it has one, otherwise the
    partition's smallest offset (the earliest record).  Only partitions that
    have records are listed.
    """
    pos = (latest_positions(commits.filter(F.col("group_id") == group))
           .select("topic", "partition", "next_offset"))
    earliest = records.groupBy("topic", "partition").agg(F.min("offset").alias("earliest"))
    return (earliest.join(pos, ["topic", "partition"], "left")
            .select("topic", "partition",
                    F.coalesce("next_offset", "earliest").alias("start_offset")))


def positions_since(raw: DataFrame, since: str) -> DataFrame:
    """Start offset per partition: its smallest offset with a record stamped ``since`` or later.

    A record's time is that of its first received copy.
    """
    records = record_columns(raw, "timestamp")
    return (records.where(F.col("timestamp") >= F.lit(since).cast(records.schema["timestamp"].dataType))
            .groupBy("topic", "partition").agg(F.min("offset").alias("start_offset")))


def consumer_lag(commits: DataFrame, records: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Position, log end, lag and pending records per group and partition.

    ``n_pending`` counts distinct offsets at or after the position, in blocks of ``block`` offsets.
    """
    found = latest_positions(commits).select(*GROUP_PARTITION, F.col("next_offset").alias("position"))
    return count_around(found, records, block).select(
        *GROUP_PARTITION, "position", "end_offset",
        (F.col("end_offset") - F.col("position")).alias("lag"), F.col("n_from").alias("n_pending"))


def moved_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Each group's position in a copy of the log whose offsets start at 0 without gaps."""
    found = latest_positions(commits).select(*GROUP_PARTITION, F.col("next_offset").alias("position"))
    return count_around(found, records).select(*GROUP_PARTITION, F.col("n_before").alias("next_offset"))


def from_offsets(starts: dict[str, dict[int, int]]) -> Column:
    """Filter for records at or after their partition's start, in the topics of ``starts``.

    Partitions that are not listed are read from their earliest record.  The
    filter consists of plain comparisons, which a Parquet scan can use to skip
    what was read before.
    """
    wanted = []
    for topic, offsets in starts.items():
        of_topic = F.col("topic") == topic
        wanted += [of_topic & (F.col("partition") == p) & (F.col("offset") >= at) for p, at in offsets.items()]
        wanted.append(of_topic & ~F.col("partition").isin(*offsets))
    while len(wanted) > 1:  # joined in pairs, so that many partitions do not nest deeply
        wanted = [reduce(or_, wanted[i:i + 2]) for i in range(0, len(wanted), 2)]
    return wanted[0] if wanted else F.lit(False)


def resume_from_commits(records: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Distinct records a new consumer of ``group`` would read from the commit log.

    Only topics the group committed for; partitions without a commit start
    at their earliest offset.  The positions, one per partition, are read first.
    """
    starts: dict[str, dict[int, int]] = {}
    for row in latest_positions(commits.where(F.col("group_id") == group)).collect():
        starts.setdefault(row.topic, {})[row.partition] = row.next_offset
    return record_columns(records.where(from_offsets(starts)), "key", "value").select(
        "topic", "partition", "offset", decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"))


def starting_offsets_json(commits: DataFrame, partitions: DataFrame) -> DataFrame:
    """Per group and topic, the ``startingOffsets`` JSON that resumes a new checkpoint.

    Structured Streaming does not read consumer-group offsets from the
    broker; a new checkpoint starts where this JSON says, e.g.
    ``{"order_record":{"0":1200,"3":-2}}``.  It has to name every partition of
    the topic: those of ``partitions`` (topic, partition) where the group never
    committed start at -2, the earliest record.
    """
    pos = latest_positions(commits)
    every = (pos.select("group_id", "topic").distinct()
             .join(partitions.select("topic", "partition").distinct(), "topic")
             .select(*GROUP_PARTITION, F.lit(EARLIEST).alias("next_offset")))
    known = pos.select(*GROUP_PARTITION, "next_offset").unionByName(every)
    starts = known.groupBy(*GROUP_PARTITION).agg(F.max("next_offset").alias("next_offset"))
    per_topic = (starts.groupBy("group_id", "topic")
                 .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(
                     F.col("partition").cast("string"), F.col("next_offset"))))).alias("p")))
    return per_topic.select("group_id", "topic",
                            F.to_json(F.create_map(F.col("topic"), F.col("p")))
                            .alias("starting_offsets"))
