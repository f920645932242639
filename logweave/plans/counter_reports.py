"""Resettable counters computed from the counter operation log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators.counters import counter_trace, counter_values, global_counter
from logweave.sources.tables import read_table


def _ops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counter_ops").select("counter_key", "seq", "reset_to")


def keyed_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's counter: last reset value plus the increments after it."""
    return counter_values(_ops(spark, folder))


KEYED_COUNTERS_SQL = """
WITH ops AS (SELECT DISTINCT counter_key, seq, reset_to FROM counter_ops),
last AS (SELECT counter_key, max(seq) AS last_seq, arg_max(reset_to, seq) AS base
         FROM ops WHERE reset_to IS NOT NULL GROUP BY 1)
SELECT o.counter_key,
       CAST(coalesce(any_value(l.base), 0)
            + count(*) FILTER (WHERE o.reset_to IS NULL
                               AND (l.last_seq IS NULL OR o.seq > l.last_seq)) AS BIGINT) AS counter
FROM ops o LEFT JOIN last l USING (counter_key) GROUP BY 1
"""


def single_counter(spark: SparkSession, folder: str) -> DataFrame:
    """One counter over all operations, with operation and reset counts."""
    return global_counter(_ops(spark, folder))


SINGLE_COUNTER_SQL = """
WITH ops AS (SELECT DISTINCT seq, reset_to FROM counter_ops),
last AS (SELECT max(seq) AS last_seq, arg_max(reset_to, seq) AS base
         FROM ops WHERE reset_to IS NOT NULL)
SELECT CAST(coalesce(any_value(l.base), 0)
            + count(*) FILTER (WHERE o.reset_to IS NULL
                               AND (l.last_seq IS NULL OR o.seq > l.last_seq)) AS BIGINT) AS counter,
       count(*) AS n_ops, count(o.reset_to) AS n_resets
FROM ops o, last l
"""


def counter_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyed counter's value right after each of its operations."""
    return counter_trace(_ops(spark, folder))


COUNTER_HISTORY_SQL = """
WITH ops AS (SELECT DISTINCT counter_key, seq, reset_to FROM counter_ops),
seg AS (SELECT *, count(reset_to) OVER (PARTITION BY counter_key ORDER BY seq) AS s FROM ops)
SELECT counter_key, seq, reset_to IS NOT NULL AS is_reset,
       CAST(sum(CASE WHEN reset_to IS NULL THEN 1 ELSE reset_to END)
            OVER (PARTITION BY counter_key, s ORDER BY seq) AS BIGINT) AS value_after
FROM seg
"""
