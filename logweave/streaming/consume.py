"""Running streaming queries: drains, time boxes, processing-time triggers, hooks."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from logweave.sinks.files import list_names, read_text, write_text
from logweave.sinks.tables import read_batches, write_once

Handler = Callable[[DataFrame, int], None]
CALL_TYPES = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Consume the backlog present at the start, commit each batch, then stop.

    Each batch's offsets are committed to ``checkpoint`` only after its
    output is written, so a crash replays at most the unfinished batch.  A
    rerun on the same checkpoint starts after the last committed batch.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def drain(stream: DataFrame, handler: Handler, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    """Feed every batch of the backlog to ``handler(batch, batch_id)``, commit, stop."""
    return run_until_drained(stream.writeStream.outputMode(output_mode).foreachBatch(handler), checkpoint)


def consume(stream: DataFrame, handler: Handler, checkpoint: str, every: str = "5 seconds",
            timeout_s: float | None = None) -> StreamingQuery:
    """Micro-batches started every ``every`` of processing time.

    With ``timeout_s`` the query runs for that long and is then stopped (a
    timeout alone would leave it running); otherwise the caller stops it.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(processingTime=every).start())
    if timeout_s is not None:
        query.awaitTermination(timeout_s)
        query.stop()
    return query


def drain_rounds(make_stream: Callable[[], DataFrame], handler: Handler, checkpoint: str,
                 before_round: Callable[[int], None] | None = None) -> int:
    """Drain repeatedly on one checkpoint until a round receives nothing.

    ``before_round(n)`` runs before round ``n``: it may wait for more data, or
    raise to give up.  Returns the number of rounds that received rows.
    """
    rounds = 0
    while True:
        if before_round is not None:
            before_round(rounds)
        query = drain(make_stream(), handler, checkpoint)
        if not any(p.get("numInputRows", 0) for p in query.recentProgress):
            return rounds
        rounds += 1


def each_record(fn: Callable[[object], None]) -> Handler:
    """A batch handler that runs ``fn(row)`` once per record on the executors."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.foreach(fn)
    return handler


def print_records(rows: Iterator[dict]) -> None:
    """Print key and value of each record on the executor."""
    for row in rows:
        print(f"key={row['key']} value={row['value']}")


def partition_calls(fn: Callable[[Iterator[dict]], object]) -> Callable:
    """Function for ``mapInArrow`` that calls ``fn(rows)`` per (batch_id, topic, partition).

    Its input is sorted by these and the offset.  Rows that ``fn`` leaves are skipped.
    """
    def calls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, group in groupby(rows, itemgetter("batch_id", "topic", "partition")):
            taken = [0, None, None]

            def watched(group=group, taken=taken):
                for row in group:
                    taken[:] = taken[0] + 1, row["offset"] if taken[0] == 0 else taken[1], row["offset"]
                    yield row

            fn(watched())
            names = ("batch_id", "topic", "partition", "n_rows", "first_offset", "last_offset")
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip((*key, *taken), CALL_TYPES, strict=True)], names)
    return calls


def drain_whole_batches(stream: DataFrame, handler: Handler, out: str, checkpoint: str) -> None:
    """Call ``handler(rows, number)`` with landed batches once all their rows have come.

    ``stream`` has a ``batch_id`` that rises with arrival.  A batch can span
    micro-batches: its rows are stored in ``out/received`` and handed on when a later
    batch begins or the stream is drained.  Rows that come after that are handed on
    on their own.  A retry after a crash repeats a call with the same number.
    """
    spark, schema = stream.sparkSession, stream.schema
    received, progress = f"{out}/received", f"{out}/progress"

    def before(epoch: int) -> dict:
        """The batch that was open before a micro-batch, and the first one that holds its rows."""
        names = [n for n in list_names(spark, progress) if int(n[:12]) < epoch]
        return json.loads(read_text(spark, f"{progress}/{names[-1]}")) if names else {"open": None, "since": 0}

    def keep(batch: DataFrame, epoch: int) -> None:
        folder = write_once(batch, epoch, received, ["batch_id"])
        ids = [int(n.partition("=")[2]) for n in list_names(spark, folder) if n.startswith("batch_id=")]
        if not ids:
            return
        was = before(epoch)
        newest = max([*ids, *([] if was["open"] is None else [was["open"]])])
        complete = read_batches(spark, received, schema, [epoch]).where(F.col("batch_id") < newest)
        if was["open"] is not None and was["open"] < newest:
            held = read_batches(spark, received, schema, range(was["since"], epoch))
            complete = complete.unionByName(held.where(F.col("batch_id") == was["open"]))
        if min(ids) < newest or was["open"] not in (None, newest):
            handler(complete, 2 * epoch)
        since = was["since"] if was["open"] == newest else epoch
        write_text(spark, f"{progress}/{epoch:012d}", json.dumps({"open": newest, "since": since}))

    drain(stream, keep, checkpoint)
    names = list_names(spark, progress)
    if not names or names[-1].endswith("_end"):
        return
    last, was = int(names[-1]), json.loads(read_text(spark, f"{progress}/{names[-1]}"))
    rest = read_batches(spark, received, schema, range(was["since"], last + 1))
    handler(rest.where(F.col("batch_id") == was["open"]), 2 * last + 1)
    write_text(spark, f"{progress}/{last:012d}_end", json.dumps({"open": was["open"], "since": last + 1}))


class ProgressLog(StreamingQueryListener):
    """Stores every progress report of one streaming query as a file in ``folder``.

    Spark itself keeps only the latest reports.  A micro-batch has one report,
    whatever the number of tries, and triggers without data have none.
    """

    def __init__(self, spark: SparkSession, folder: str, query: str):
        self.spark, self.folder, self.query = spark, folder, query
        self.run = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.query:
            self.run = event.runId

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = event.progress
        if report.name == self.query and report.numInputRows:
            write_text(self.spark, f"{self.folder}/{report.batchId:012d}.json", json.dumps({
                "epoch": report.batchId, "n_rows": report.numInputRows,
                "duration_ms": max(1, report.durationMs["triggerExecution"])}))

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()
