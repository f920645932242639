"""Offset ranges, positions and partition statistics of a topic log.

Ranges are derived from the rows received: per (batch_id, topic, partition)
``[from, until)`` with ``from`` the smallest and ``until`` the largest offset
plus one.  Offsets may skip numbers, so the record count is counted, never
derived from the range.  Two topics that share a partition number always get
separate ranges because the topic is part of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.layouts import range_line
from logweave.functions.text import floor_div
from logweave.operators.records import RECORD_ID

BATCH_PARTITION = ["batch_id", "topic", "partition"]
TOPIC_PARTITION = ["topic", "partition"]


def offset_ranges(records: DataFrame, with_missing: bool = False) -> DataFrame:
    """``[from_offset, until_offset)`` and ``n_records`` per batch, topic and partition.

    Copies of a row count once; a record replayed in a later batch counts in
    both batches.  With ``with_missing`` the holes inside each range are
    reported as ``n_missing``.  Partial aggregation runs before the shuffle.
    """
    ranges = (records.groupBy(*BATCH_PARTITION)
              .agg(F.min("offset").alias("from_offset"),
                   (F.max("offset") + 1).alias("until_offset"),
                   F.countDistinct("offset").alias("n_records")))
    if with_missing:
        ranges = ranges.withColumn(
            "n_missing", F.col("until_offset") - F.col("from_offset") - F.col("n_records"))
    return ranges


def with_ranges(records: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Attach to each record the range of its own partition in its batch.

    The row count is unchanged.  Per micro-batch the ranges are few and are
    broadcast; over a whole archive AQE picks the join at run time.
    """
    if ranges is None:
        ranges = offset_ranges(records)
    return records.join(ranges.select(*BATCH_PARTITION, "from_offset", "until_offset"),
                        BATCH_PARTITION, "inner")


def range_report(ranges: DataFrame) -> DataFrame:
    """One ``<topic> <partition> <from> <until>`` line per range."""
    return ranges.select("batch_id", range_line("topic", "partition", "from_offset",
                                                "until_offset").alias("line"))


def max_offsets(records: DataFrame) -> DataFrame:
    """Highest offset seen per topic partition."""
    return records.groupBy(*TOPIC_PARTITION).agg(F.max("offset").alias("max_offset"))


def positions(ranges: DataFrame) -> DataFrame:
    """Committed position per topic partition: the largest ``until_offset``."""
    return ranges.groupBy(*TOPIC_PARTITION).agg(F.max("until_offset").alias("next_offset"))


def log_end_offsets(records: DataFrame) -> DataFrame:
    """Start, end (next offset to write), size and time span per topic partition."""
    return (records.groupBy(*TOPIC_PARTITION)
            .agg(F.min("offset").alias("start_offset"),
                 (F.max("offset") + 1).alias("end_offset"),
                 F.countDistinct("offset").alias("n_records"),
                 F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts")))


def count_around(positions: DataFrame, records: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Add the partition's ``end_offset`` and the number of records before and from each position.

    ``positions`` has ``topic, partition, position`` and any other columns;
    ``n_before`` and ``n_from`` count distinct offsets below it, and at or above it.
    Offsets are summarised per block of ``block`` offsets.  A position adds up
    whole blocks and compares itself only with the offsets of its own, so no
    position is paired with a whole partition.
    """
    placed = positions.withColumn("block", floor_div("position", block))
    offsets = (records.select(*TOPIC_PARTITION, "offset").distinct()
               .withColumn("block", floor_div("offset", block)))
    blocks = (offsets.groupBy(*TOPIC_PARTITION, "block")
              .agg(F.count(F.lit(1)).alias("n"), (F.max("offset") + 1).alias("end")))
    partition = Window.partitionBy(*TOPIC_PARTITION)
    earlier = partition.orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    summed = (placed.withColumn("is_position", F.lit(True)).unionByName(blocks, allowMissingColumns=True)
              .withColumns({"end_offset": F.max("end").over(partition),
                            "n_all": F.coalesce(F.sum("n").over(partition), F.lit(0)),
                            "n_earlier": F.coalesce(F.sum("n").over(earlier), F.lit(0))})
              .where("is_position").drop("n", "end", "is_position"))
    place = [*TOPIC_PARTITION, "block", "position"]
    within = (placed.select(*place).distinct().join(offsets, [*TOPIC_PARTITION, "block"])
              .where("offset < position").groupBy(*place).agg(F.count(F.lit(1)).alias("n_within")))
    n_before = F.col("n_earlier") + F.coalesce("n_within", F.lit(0))
    return (summed.join(within, place, "left")
            .select(*positions.columns, "end_offset", n_before.alias("n_before"), (F.col("n_all") - n_before).alias("n_from")))


def partition_ordinal(records: DataFrame) -> DataFrame:
    """Number records 1..n in offset order within each batch's partition.

    Copies are removed first.  Numbering runs on slices of 2^20 offsets with
    the counts of earlier slices added, so a hot partition is not numbered
    in one task.
    """
    from logweave.operators.ordered import ordinal_in_order

    distinct = records.select(*BATCH_PARTITION, "offset").distinct()
    return ordinal_in_order(distinct, BATCH_PARTITION, "offset",
                            F.floor(F.col("offset") / F.lit(1 << 20)))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Every hole between consecutive present offsets of each topic partition.

    A partition's distinct offsets are cut into slices of 2^20 offsets, so no
    window task holds a whole hot partition.  Gaps inside a slice come from
    ``lag`` within the slice; a gap across slices is found by pairing each
    slice's first offset with the previous non-empty slice's last one.
    """
    offsets = records.select(*TOPIC_PARTITION, "offset").distinct()
    sliced = offsets.withColumn("slice", F.floor(F.col("offset") / F.lit(1 << 20)))
    in_slice = Window.partitionBy("topic", "partition", "slice").orderBy("offset")
    inner = (sliced.withColumn("prev", F.lag("offset").over(in_slice))
             .filter(F.col("prev").isNotNull() & (F.col("offset") > F.col("prev") + 1))
             .select(*TOPIC_PARTITION, "prev", "offset"))
    bounds = (sliced.groupBy("topic", "partition", "slice")
              .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")))
    across_w = Window.partitionBy(*TOPIC_PARTITION).orderBy("slice")
    across = (bounds.withColumn("prev", F.lag("hi").over(across_w))
              .filter(F.col("prev").isNotNull() & (F.col("lo") > F.col("prev") + 1))
              .select(*TOPIC_PARTITION, "prev", F.col("lo").alias("offset")))
    gaps = inner.unionByName(across)
    return gaps.select(*TOPIC_PARTITION,
                       (F.col("prev") + 1).alias("gap_from"),
                       F.col("offset").alias("gap_until"),
                       (F.col("offset") - F.col("prev") - 1).alias("n_missing"))


def batch_throughput(raw: DataFrame) -> DataFrame:
    """Rows, distinct records, value bytes and partitions per batch and topic.

    Three stacked partial aggregations (per record, per partition, per
    topic) replace distinct counts, so no row is expanded and every
    shuffle carries one row per group and task.
    """
    per_record = (raw.groupBy("batch_id", "topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes")))
    per_partition = (per_record.groupBy("batch_id", "topic", "partition")
                     .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("records"),
                          F.sum("bytes").alias("bytes")))
    return (per_partition.groupBy("batch_id", "topic")
            .agg(F.sum("rows").cast("bigint").alias("n_rows"),
                 F.sum("records").cast("bigint").alias("n_records"),
                 F.sum("bytes").cast("bigint").alias("value_bytes"),
                 F.count(F.lit(1)).alias("n_partitions")))


def partition_skew(records: DataFrame) -> DataFrame:
    """Share of each topic's distinct records per partition, and ratio to the mean."""
    per_part = (records.select(*RECORD_ID).distinct()
                .groupBy(*TOPIC_PARTITION).agg(F.count(F.lit(1)).alias("n_records")))
    topic_w = Window.partitionBy("topic")
    total = F.sum("n_records").over(topic_w)
    n_parts = F.count(F.lit(1)).over(topic_w)
    return per_part.select(
        *TOPIC_PARTITION, "n_records",
        (F.col("n_records") / total).alias("share"),
        (F.col("n_records") / (total / n_parts)).alias("ratio_to_mean"))
