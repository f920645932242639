"""Consumer-group jobs over the commit log and the archived topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.commits import (
    commit_regressions, consumer_lag, latest_positions, resume_from_commits,
    starting_offsets_json,
)
from logweave.sources.tables import read_table
from logweave.sources.topics import read_topics


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_commits")


def group_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Current committed position of every group on every partition."""
    return latest_positions(_commits(spark, folder))


LATEST_COMMITS_SQL = """
WITH latest AS (
  SELECT group_id, topic, "partition", max({'t': committed_at, 'n': next_offset}) AS c
  FROM consumer_commits GROUP BY 1, 2, 3)
"""

GROUP_POSITIONS_SQL = LATEST_COMMITS_SQL + """
SELECT group_id, topic, "partition", c.n AS next_offset, c.t AS committed_at FROM latest
"""


def backwards_commits(spark: SparkSession, folder: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    return commit_regressions(_commits(spark, folder))


BACKWARDS_COMMITS_SQL = """
SELECT group_id, topic, "partition", committed_at, next_offset, prev AS prev_next_offset FROM (
  SELECT *, lag(next_offset) OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY committed_at, next_offset) AS prev
  FROM (SELECT DISTINCT group_id, topic, "partition", committed_at, next_offset
        FROM consumer_commits))
WHERE next_offset < prev
"""


def group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each group is behind the end of each partition it committed on."""
    return consumer_lag(_commits(spark, folder),
                        read_topics(spark, folder).select("topic", "partition", "offset"))


GROUP_LAG_SQL = LATEST_COMMITS_SQL + """
, offs AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offs GROUP BY 1, 2)
SELECT l.group_id, l.topic, l."partition", l.c.n AS position, e.end_offset,
       e.end_offset - l.c.n AS lag,
       (SELECT count(*) FROM offs o WHERE o.topic = l.topic AND o."partition" = l."partition"
                                      AND o."offset" >= l.c.n) AS n_pending
FROM latest l LEFT JOIN ends e USING (topic, "partition")
"""


def shared_group_resume(spark: SparkSession, folder: str, group: str = "grp-shared") -> DataFrame:
    """What a new consumer of ``group`` reads when it starts from the commit log."""
    return resume_from_commits(read_topics(spark, folder), _commits(spark, folder), group)


def group_starting_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """The startingOffsets JSON per group and topic, from the commit log."""
    return starting_offsets_json(_commits(spark, folder), read_topics(spark, folder))
