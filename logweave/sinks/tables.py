"""Tables written by streaming queries, one micro-batch at a time.

Every write of a micro-batch goes to a folder of its own.  Once it is complete,
an empty file in ``commits`` names that folder; readers look there first, so
they see whole micro-batches or nothing of them.  A micro-batch that is retried
after a crash is written again and takes the place of its first attempt.

A table belongs to one streaming checkpoint: a new checkpoint restarts Spark's
batch numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.sinks.files import list_names, remove_folder, write_text

# Folders that this process wrote; no others are ever removed.
_written: set[str] = set()


def committed_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of every committed micro-batch, in order of their numbers."""
    latest = {}
    for name in list_names(spark, f"{path}/commits"):  # later attempts come later
        latest[int(name.split("-")[0])] = name
    return {epoch: f"{path}/data/write={latest[epoch]}" for epoch in sorted(latest)}


def write_once(batch: DataFrame, epoch: int, path: str, partition_by: Iterable[str] = ()) -> str:
    """``foreachBatch`` handler body: write a micro-batch so that a retry adds nothing.

    The table is partitioned by micro-batch and, within it, by ``partition_by``.
    Spark's number of the micro-batch is needed as well as a batch column of the
    data: a landed batch of several files can span micro-batches.  Returns the
    folder written.
    """
    spark = batch.sparkSession
    attempts = list_names(spark, f"{path}/commits", f"{epoch:012d}-*")
    name = f"{epoch:012d}-{len(attempts):04d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path}/data/write={name}"
    batch.write.partitionBy(*partition_by).parquet(folder)
    write_text(spark, f"{path}/commits/{name}", "")
    _written.add(folder)
    for old in attempts:
        _remove(spark, f"{path}/data/write={old}")
    return folder


def _remove(spark: SparkSession, folder: str) -> None:
    if folder in _written:
        remove_folder(spark, folder)
        _written.discard(folder)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str,
                 epochs: Iterable[int] | None = None) -> DataFrame:
    """Rows of all committed micro-batches, or of those numbered ``epochs``; empty if there are none."""
    folders = committed_folders(spark, path)
    wanted = folders.values() if epochs is None else [folders[e] for e in sorted(set(epochs)) if e in folders]
    empty = spark.createDataFrame([], schema)
    if not wanted:
        return empty
    # Partition columns come last; the given order is restored.
    return spark.read.schema(empty.schema).option("basePath", f"{path}/data").parquet(*wanted).select(*[F.col(f"`{c}`") for c in empty.columns])


def merge_batch(batch: DataFrame, epoch: int, path: str, merge: Callable[[DataFrame], DataFrame],
                every: int = 16) -> None:
    """Add a micro-batch of changes to a table whose rows ``merge`` brings up to date.

    ``merge`` takes rows of the table and of any later changes, and returns rows
    with the same columns.  Changes are only appended, and merged into the table
    after every ``every`` micro-batches, which then makes them superfluous: what
    is stored stays in proportion to the table.  The state before the last merge is
    kept for readers that are still at it, and for a retry.
    """
    spark = batch.sparkSession
    write_once(batch, epoch, f"{path}/changes")
    if (epoch + 1) % every:
        return
    write_once(merge(_with_changes(spark, path, batch.schema, epoch)), epoch, f"{path}/merged")
    merges = [e for e in committed_folders(spark, f"{path}/merged") if e < epoch]
    if merges:
        for part, last in (("changes", merges[-1]), ("merged", merges[-1] - 1)):
            for old, folder in committed_folders(spark, f"{path}/{part}").items():
                if old <= last:
                    _remove(spark, folder)


def _with_changes(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The last merged rows (of a micro-batch earlier than ``before``) and all changes since."""
    merges = [e for e in committed_folders(spark, f"{path}/merged") if before is None or e < before]
    last = merges[-1] if merges else -1
    changes = [e for e in committed_folders(spark, f"{path}/changes") if e > last]
    return (read_batches(spark, f"{path}/merged", schema, merges[-1:])
            .unionByName(read_batches(spark, f"{path}/changes", schema, changes)))


def read_merged(spark: SparkSession, path: str, schema: T.StructType | str,
                merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table that ``merge_batch`` keeps, up to its last micro-batch; empty if there was none."""
    return merge(_with_changes(spark, path, schema))
