"""Decoding and projecting log records, and record-level checks.

A record is identified by (topic, partition, offset).  The archive receives
some records more than once (replayed batches, exact copies); rows equal on
the identity carry the same payload, so ``distinct_records`` keeps one row
per identity with a shuffle on that well-spread key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import decode_utf8, is_valid_utf8

RECORD_ID = ["topic", "partition", "offset"]


def decode_records(raw: DataFrame) -> DataFrame:
    """Key and value bytes to text (malformed UTF-8 -> U+FFFD, null kept).

    Either column may be absent; every other column passes through and the
    row count is unchanged.
    """
    out = raw
    for c in ("key", "value"):
        if c in raw.columns:
            out = out.withColumn(c, decode_utf8(c))
    return out


def key_values(records: DataFrame) -> DataFrame:
    """Key/value pairs; null keys, equal pairs and repeats all stay."""
    return records.select("key", "value")


def record_fields(records: DataFrame) -> DataFrame:
    """Payload plus position in the log."""
    return records.select("key", "value", "partition", "offset")


def map_values(records: DataFrame, fn: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """Apply a one-to-one Column function to ``value`` (identity by default)."""
    return records.withColumn("value", fn(F.col("value")))


def distinct_records(raw: DataFrame, keep_first_batch: bool = False) -> DataFrame:
    """One row per (topic, partition, offset), however often it was received.

    Copies received in one batch are identical.  When a record was received
    in several batches, the copy of the earliest batch is kept, so the
    result is the same whatever the order of rows; with ``keep_first_batch``
    that batch is returned as ``first_batch_id``.  Select the needed columns
    before calling: every remaining column is carried through the shuffle.
    The aggregation is partial, so copies collapse before the exchange.
    """
    if "batch_id" not in raw.columns:
        return raw.dropDuplicates(RECORD_ID)
    payload = [c for c in raw.columns if c not in RECORD_ID and c != "batch_id"]
    first = F.min_by(F.struct(*[F.col(c) for c in payload]), F.col("batch_id")) if payload else None
    aggs = [F.min("batch_id").alias("first_batch_id")]
    if first is not None:
        aggs.append(first.alias("_first"))
    out = raw.groupBy(*RECORD_ID).agg(*aggs)
    cols = [*RECORD_ID, *[F.col("_first").getField(c).alias(c) for c in payload]]
    if keep_first_batch:
        cols.append("first_batch_id")
    else:
        cols.append(F.col("first_batch_id").alias("batch_id"))
    return out.select(*cols)


def record_columns(raw: DataFrame, *cols: str, keep_first_batch: bool = False) -> DataFrame:
    """Distinct records carrying only the identity and ``cols``."""
    sel = [*RECORD_ID, *cols] + (["batch_id"] if "batch_id" in raw.columns else [])
    return distinct_records(raw.select(*sel), keep_first_batch)


def dedup_records(raw: DataFrame) -> DataFrame:
    """Exactly-once view of the log with the batch each record first arrived in."""
    return distinct_records(raw, keep_first_batch=True)


def redelivered_records(raw: DataFrame) -> DataFrame:
    """Records received in two or more distinct batches.

    Exact copies inside one batch do not qualify.  What a batch received of 64
    neighbouring offsets is one row with a bit for each, so what has to be kept in
    memory are ranges.  Only those that two batches have bits in common of are
    taken apart into records.
    """
    neighbours = ["topic", "partition", F.shiftright("offset", 6).alias("range")]
    received = raw.where("batch_id is not null").groupBy(*neighbours, "batch_id").agg(
        F.expr("bit_or(shiftleft(1L, int(coalesce(offset & 63, 0))))").alias("bits"))
    shared = (received.groupBy("topic", "partition", "range")
              .agg(F.collect_list(F.struct("batch_id", "bits")).alias("batches"),
                   F.sum(F.bit_count("bits")).alias("n_received"), F.bit_count(F.bit_or("bits")).alias("n_offsets"))
              .where("n_received > n_offsets"))
    return (shared.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
            .withColumn("batches", F.expr("filter(batches, b -> getbit(b.bits, bit) = 1).batch_id"))
            .where(F.size("batches") >= 2)
            .select("topic", "partition", (F.shiftleft("range", 6) + F.col("bit")).alias("offset"),
                    F.size("batches").cast("bigint").alias("n_batches"),
                    F.array_min("batches").alias("first_batch_id"), F.array_max("batches").alias("last_batch_id")))


def malformed_values(records: DataFrame) -> DataFrame:
    """Records whose value bytes are not valid UTF-8, with raw and repaired value.

    Null and empty values are well-formed.
    """
    return (records.filter(F.col("value").isNotNull() & ~is_valid_utf8("value"))
            .select(*RECORD_ID, F.col("value").alias("raw"),
                    decode_utf8("value").alias("repaired")))



def batch_start(batch_id: Column | str, origin: str, batch_seconds: int = 3600) -> Column:
    """Start time of a batch: ``origin`` plus ``batch_id`` batch lengths (no time zone)."""
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.timestamp_add("SECOND", b * F.lit(batch_seconds),
                           F.lit(origin).cast("timestamp_ntz"))


def seconds_before(later: Column, earlier: Column) -> Column:
    """Whole seconds (rounded down) from ``earlier`` to ``later``."""
    from logweave.functions.text import floor_div

    micros = F.timestamp_diff("MICROSECOND", earlier.cast("timestamp_ntz"),
                              later.cast("timestamp_ntz"))
    return floor_div(micros, 1_000_000)


def late_records(raw: DataFrame, origin: str, max_delay_s: int = 3600,
                 batch_seconds: int = 3600) -> DataFrame:
    """Records whose own timestamp lies more than ``max_delay_s`` before the
    start of the batch that first received them."""
    firsts = distinct_records(raw.select(*RECORD_ID, "timestamp", "batch_id"),
                              keep_first_batch=True)
    lateness = seconds_before(batch_start("first_batch_id", origin, batch_seconds),
                              F.col("timestamp"))
    return (firsts.withColumn("lateness_s", lateness)
            .filter(F.col("lateness_s") > max_delay_s)
            .select(*RECORD_ID, "timestamp", "first_batch_id", "lateness_s"))
