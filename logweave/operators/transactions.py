"""Reading a log of transactional producers: committed records, open transactions.

A producer ends its transaction with a commit or abort marker in every
partition that it wrote to.  Nothing at or above a partition's first record of an
open transaction can be read yet, whoever wrote it.

Each producer's entries are cut into slices of offsets.  A record's marker is the
next one of its slice or, if there is none, the first of the later slices, known
from one summary row per slice.  So no task sorts a busy producer as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import floor_div
from logweave.operators.offsets import TOPIC_PARTITION, count_around

MARKERS = ("commit", "abort")
PRODUCER = [*TOPIC_PARTITION, "producer_id"]
SLICE = [*PRODUCER, "slice"]


def _with_markers(entries: DataFrame, slice_offsets: int) -> DataFrame:
    """Entries once each, with ``is_marker`` and ``ending``: the next marker of producer and slice."""
    is_marker = F.col("entry_type").isin(*MARKERS)
    # Backwards, so that the marker after a record is the last one met before it.
    backwards = Window.partitionBy(*SLICE).orderBy(F.col("offset").desc())
    ending = F.last(F.when(is_marker, F.col("entry_type")), ignorenulls=True)
    return (entries.withColumn("slice", floor_div("offset", slice_offsets))
            .withColumns({"is_marker": is_marker, "above": F.lag("offset").over(backwards),
                          "ending": ending.over(backwards.rowsBetween(Window.unboundedPreceding, -1))})
            .where("above is null or above > offset").drop("above"))


def _slices(entries: DataFrame, slice_offsets: int, *carried: str) -> DataFrame:
    """Per slice: the marker that follows it (``later``) and its records of an open transaction.

    ``first`` holds the first open record's offset and ``carried`` columns, ``n_open`` their number.
    """
    marked = _with_markers(entries.select(*PRODUCER, "offset", "transactional", "entry_type", *carried), slice_offsets)
    pending = F.col("transactional") & ~F.col("is_marker") & F.col("ending").isNull()
    slices = marked.groupBy(*SLICE).agg(
        F.min_by("entry_type", F.when(F.col("is_marker"), F.col("offset"))).alias("marker"),
        F.min_by(F.struct("offset", *carried), F.when(pending, F.col("offset"))).alias("first"),
        F.count_if(pending).alias("n_open"))
    backwards = Window.partitionBy(*PRODUCER).orderBy(F.col("slice").desc()).rowsBetween(Window.unboundedPreceding, -1)
    is_open = F.col("later").isNull()
    return slices.withColumn("later", F.last("marker", ignorenulls=True).over(backwards)).select(
        *SLICE, "later", F.when(is_open, F.col("first")).alias("first"),
        F.when(is_open, F.col("n_open")).otherwise(0).alias("n_open"))


def committed_records(entries: DataFrame, slice_offsets: int = 1 << 16) -> DataFrame:
    """Readable records of ``entries``, with all columns and once each.

    ``entries`` has the record's identity, ``producer_id``, ``transactional`` and
    ``entry_type`` (a marker's type or anything else for records).  It is read
    twice: without payloads for the summary of its slices, then as a whole.
    """
    slices = _slices(entries, slice_offsets).withColumn(
        "first_open", F.min("first.offset").over(Window.partitionBy(*TOPIC_PARTITION)))
    return (_with_markers(entries, slice_offsets).join(slices.select(*SLICE, "later", "first_open"), SLICE)
            .where("not is_marker and (first_open is null or offset < first_open)")
            .where("not transactional or coalesce(ending, later) = 'commit'").select(*entries.columns))


def open_transactions(entries: DataFrame, slice_offsets: int = 1 << 16) -> DataFrame:
    """Transactions without an end, and what they keep from readers of committed records.

    One row per partition and producer: offset and time of the first open record,
    the number of open records, and that of all records from there on.
    """
    found = (_slices(entries, slice_offsets, "timestamp").where("first is not null").groupBy(*PRODUCER)
             .agg(F.min("first").alias("first"), F.sum("n_open").alias("n_open"))
             .select(*PRODUCER, F.col("first.offset").alias("position"), "first.timestamp", "n_open"))
    records = entries.where(~F.col("entry_type").isin(*MARKERS))
    return count_around(found, records).select(
        *PRODUCER, F.col("position").alias("first_offset"), F.col("timestamp").alias("open_since"), "n_open",
        F.col("n_from").alias("n_held_back"))
