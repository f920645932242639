"""Streaming consumer jobs: print, tag with offset ranges, commit, resume, drain.

Every job takes a stream of raw log rows (``sources.topics``), a folder for
its output and a checkpoint folder.  Output goes through sinks that make a
retried batch harmless: the file sink's own commit log, or tables whose
partitions are replaced per batch.  Offsets are committed to the checkpoint
only after a batch's output is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import RANGE_RULE, pair_line, range_line, record_text, show_null
from logweave.functions.text import decode_utf8
from logweave.operators.offsets import BATCH_PARTITION
from logweave.operators.records import record_columns
from logweave.session import settings
from logweave.sinks.files import list_names
from logweave.sinks.tables import committed_folders, read_batches, write_once
from logweave.sinks.text import escape_line, read_written_lines
from logweave.streaming.consume import (
    ProgressLog, drain, drain_whole_batches, partition_calls, run_until_drained,
)

RECEIVED_COLUMNS = ["batch_id", "topic", "partition", "offset", "key", "value"]


def decoded(df: DataFrame) -> DataFrame:
    """Key and value bytes decoded to text (U+FFFD for malformed bytes)."""
    return df.withColumn("key", decode_utf8("key")).withColumn("value", decode_utf8("value"))


def write_text_stream(lines: DataFrame, line: Column, sink: str, checkpoint: str) -> DataFrame:
    """Drain a stream into a text sink, one escaped line per row; read it back.

    The file sink records committed files in its own log, so a retried batch
    leaves no second copy and the read-back sees committed output only.
    """
    out = lines.select(escape_line(line).alias("value"))
    run_until_drained(out.writeStream.format("text").option("path", sink), checkpoint)
    return read_written_lines(lines.sparkSession, sink)


def print_pairs(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """``key=<key> value=<value>`` for every received row, to a text sink."""
    rows = decoded(stream.select("key", "value"))
    return write_text_stream(rows, pair_line("key", "value"), sink, checkpoint)


def print_values(stream: DataFrame, sink: str, checkpoint: str,
                 fn: Callable[[Column], Column] = lambda c: c) -> DataFrame:
    """Each decoded value mapped one-to-one by ``fn``, one line per row."""
    rows = decoded(stream.select("key", "value"))
    return write_text_stream(rows, fn(F.col("value")), sink, checkpoint).select(
        F.col("line").alias("value"))


def _new_run(out: str, name: str) -> str:
    """A folder for what one run makes of all committed output."""
    return f"{out.rstrip('/')}/{name}/run={uuid.uuid4().hex[:12]}"


TAGGED = ("batch_id bigint, topic string, partition int, offset bigint, key string, value string, "
          "from_offset bigint, until_offset bigint")
RANGES = "batch_id bigint, topic string, partition int, from_offset bigint, until_offset bigint"
POSITIONS = "topic string, partition int, next_offset bigint"


def tag_with_ranges(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Tag each received record with its own partition's range in its batch.

    A range goes from the smallest offset of a (batch_id, topic, partition) to
    its largest + 1.  As soon as a batch is complete its records are written,
    copies dropped, then its report (a range line under a rule per
    range and the four-line text per record), and after both its positions.
    A batch that is retried after a crash replaces what it wrote.
    """
    spark = stream.sparkSession

    def handler(rows: DataFrame, number: int) -> None:
        # One row per partition that the batch has records of.
        ranges = rows.groupBy(*BATCH_PARTITION).agg(
            F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")).collect()
        if not ranges:
            return
        ranges = spark.createDataFrame(ranges, RANGES)
        write_once(rows.dropDuplicates([*BATCH_PARTITION, "offset"]).join(F.broadcast(ranges), BATCH_PARTITION)
                   .select(*BATCH_PARTITION, "offset", "key", "value", "from_offset", "until_offset"),
                   number, f"{out}/records")
        lines = read_batches(spark, f"{out}/records", TAGGED, [number]).select(
            F.explode(F.array_compact(_report(F.col("offset") == F.col("from_offset")))).alias("line"))
        lines.select(escape_line("line").alias("value")).write.mode("overwrite").text(f"{out}/report/batch={number}")
        write_once(ranges.groupBy("topic", "partition").agg(F.max("until_offset").alias("next_offset")).coalesce(1),
                   number, f"{out}/positions")

    drain_whole_batches(decoded(stream.select(*RECEIVED_COLUMNS)), handler, out, checkpoint)
    return read_batches(spark, f"{out}/records", TAGGED)


def _report(first_of_range: Column) -> Column:
    """A record's text; the record that holds a range's first offset also carries the range line."""
    range_block = F.when(first_of_range, F.concat_ws(
        "\n", F.lit(RANGE_RULE), range_line("topic", "partition", "from_offset", "until_offset")))
    return F.array(range_block, record_text(show_null("key"), show_null("value"), "partition", "offset"))


def committed_positions(spark: SparkSession, out: str) -> DataFrame:
    """Positions after the last batch that ``tag_with_ranges`` has finished."""
    return (read_batches(spark, f"{out}/positions", POSITIONS)
            .groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset")))


def record_batches(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Write every received row (decoded) per micro-batch; return what this run got.

    A restart returns only what it received itself.
    """
    seen: list[int] = []

    def handler(batch: DataFrame, epoch: int) -> None:
        write_once(decoded(batch.select(*RECEIVED_COLUMNS)), epoch, out)
        seen.append(epoch)

    drain(stream, handler, checkpoint)
    return read_batches(stream.sparkSession, out, decoded_schema(stream), seen)


def decoded_schema(stream: DataFrame):
    """Schema of the rows ``record_batches`` returns."""
    return decoded(stream.select(*RECEIVED_COLUMNS)).schema


def from_positions(stream: DataFrame, starts: DataFrame, unlisted: bool) -> DataFrame:
    """Rows of ``stream`` at or after their partition's ``start_offset``.

    ``starts`` has one row per partition of the topics read, as many as the Kafka
    source's own start positions.  They become part of the stream's filter, so a
    micro-batch neither reads nor joins them.  ``unlisted`` tells whether
    partitions without a position are read.
    """
    at = {f"{r.partition} {r.topic}": r.start_offset for r in starts.collect()}
    if not at:
        return stream.where(F.lit(unlisted))
    known = F.create_map(*[F.lit(x) for pair in at.items() for x in pair])
    start = known[F.concat_ws(" ", "partition", "topic")]
    return stream.where(F.coalesce(F.col("offset") >= start, F.lit(unlisted)))


def consume_from_positions(stream: DataFrame, starts: DataFrame, out: str, checkpoint: str,
                           unlisted: bool = True) -> DataFrame:
    """Consume records at or after each partition's position, once each.

    ``starts`` (topic, partition, start_offset) holds the positions; a partition
    without one begins at its earliest record, or is left out if ``unlisted`` is
    false.  Micro-batches only filter and copy, and the file sink's log leaves
    out what a retry writes again.  When the stream is drained, the first
    received copy of each record is kept in one pass over the committed rows,
    decoded, and printed as four labelled lines to a new folder in ``out/report``.
    """
    spark = stream.sparkSession
    rows = from_positions(stream, starts, unlisted).select(*RECEIVED_COLUMNS, "timestamp")
    run_until_drained(rows.writeStream.format("parquet").option("path", f"{out}/received"), checkpoint)
    path = _new_run(out, "records")
    received = spark.read.schema(rows.schema).parquet(f"{out}/received")
    decoded(record_columns(received, "key", "value", "timestamp")).write.parquet(path)
    records = spark.read.parquet(path).drop("batch_id")
    (records.select(escape_line(record_text(show_null("key"), show_null("value"), "partition", "offset"))
                    .alias("value")).write.text(_new_run(out, "report")))
    return records


def write_once_table(stream: DataFrame, table: str, checkpoint: str,
                     handler_wrapper: Callable | None = None) -> None:
    """Write every row of a stream to ``table`` once, partitioned by micro-batch and ``batch_id``.

    A micro-batch retried after a crash replaces what its first attempt wrote.
    A landed batch may span any number of micro-batches.  ``handler_wrapper``
    may wrap the handler (for fault injection).
    """
    def handler(batch: DataFrame, epoch: int) -> None:
        write_once(decoded(batch.select(*RECEIVED_COLUMNS)), epoch, table, ["batch_id"])

    h = handler_wrapper(handler) if handler_wrapper else handler
    drain(stream, h, checkpoint)


CALLS = ("batch_id bigint, topic string, partition int, n_rows bigint, first_offset bigint, "
         "last_offset bigint")


def call_per_partition(stream: DataFrame, fn: Callable, out: str, checkpoint: str) -> DataFrame:
    """Run ``fn(rows)`` once per (batch_id, topic, partition) of the stream.

    ``rows`` is an iterator of dictionaries in ascending offset, decoded; what
    ``fn`` does before taking the first is its set-up.  Rows stream through, so
    a busy partition never has to fit in memory.  The calls of a batch are made
    when it is complete, however many micro-batches it spans, and a crash can
    repeat those of an unfinished one.  Returns one row per call with how many
    rows it took and the first and last offset.
    """
    def handler(rows: DataFrame, number: int) -> None:
        write_once(rows.repartition(*BATCH_PARTITION).sortWithinPartitions(*BATCH_PARTITION, "offset")
                   .mapInArrow(partition_calls(fn), CALLS), number, f"{out}/calls")

    drain_whole_batches(decoded(stream.select(*RECEIVED_COLUMNS)), handler, out, checkpoint)
    return read_batches(stream.sparkSession, f"{out}/calls", CALLS)


LATENCY = "epoch bigint, n_rows bigint, duration_ms bigint"


def measured_batches(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """``batch_id, n_rows, duration_ms, rows_per_second`` per micro-batch of a stream.

    Every row is decoded and written out.  Figures are those that the running
    query reports: rows received, and the time from the start of a micro-batch to
    its commit.  Each micro-batch has to hold the rows of one ``batch_id``.  The row
    groups of a large landed file are dealt to all cores.
    """
    spark, name = stream.sparkSession, f"measured-{uuid.uuid4().hex}"
    log = ProgressLog(spark, f"{out}/progress", name)
    spark.streams.addListener(log)
    try:
        with settings(spark, {"spark.sql.files.openCostInBytes": "256k"}):  # also the smallest part of a file
            run_until_drained(stream.writeStream.queryName(name).foreachBatch(
                lambda batch, epoch: write_once(decoded(batch.select(*RECEIVED_COLUMNS)), epoch, f"{out}/rows",
                                                ["batch_id"])), checkpoint)
        log.ended.wait(60)  # reports arrive in order, the end last
    finally:
        spark.streams.removeListener(log)
    batches = [(epoch, int(n.partition("=")[2])) for epoch, folder in committed_folders(spark, f"{out}/rows").items()
               for n in list_names(spark, folder) if n.startswith("batch_id=")]
    if not batches:
        return spark.createDataFrame([], "batch_id bigint, n_rows bigint, duration_ms bigint, rows_per_second double")
    return (spark.read.schema(LATENCY).json(f"{out}/progress")
            .join(spark.createDataFrame(batches, "epoch bigint, batch_id bigint"), "epoch")
            .select("batch_id", "n_rows", "duration_ms", (F.col("n_rows") * 1000 / F.col("duration_ms"))
                    .alias("rows_per_second")))
