"""Running counts, counters, sketches and snapshots kept as streaming state.

Counts use Spark's streaming aggregation: state lives in the checkpoint
(RocksDB with the recommended settings) and is partially aggregated in each
task before the shuffle, so a hot key costs little.  Each job hands the rows that
a micro-batch changed to a table that is merged at intervals (``sinks.tables``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweave.functions.text import decode_utf8, floor_div
from logweave.operators.words import text_tokens
from logweave.sinks.tables import merge_batch, read_merged
from logweave.streaming.consume import run_until_drained


def drain_changes(changes: DataFrame, out: str, checkpoint: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge the rows that each micro-batch changes into the table ``out``; returns the table."""
    run_until_drained(changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, epoch: merge_batch(batch, epoch, out, merge)), checkpoint)
    return read_merged(changes.sparkSession, out, changes.schema, merge)


def _largest(keys: list[str], count: str) -> Callable[[DataFrame], DataFrame]:
    """Current counts from all that were ever written: counts only grow."""
    return lambda rows: rows.groupBy(*keys).agg(F.max(count).alias(count))


def running_count(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running total of received rows, reported per received ``batch_id``.

    Rows per ``batch_id`` are streaming state, and a micro-batch writes only the
    counts that it changed.  The totals are one cumulative sum on reading, over
    one row per ``batch_id``.
    """
    counts = drain_changes(stream.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")), out, checkpoint,
                            _largest(["batch_id"], "n"))
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select("batch_id", F.sum("n").over(so_far).cast("bigint").alias("total"))


def running_key_counts(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Rows received per (topic, key), key decoded; null keys are one group."""
    keyed = stream.select("topic", decode_utf8("key").alias("key"))
    return drain_changes(keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("n")), out, checkpoint,
                          _largest(["topic", "key"], "n"))


def streaming_word_count(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running word counts over decoded values; every received row counts."""
    words = text_tokens(stream.select(decode_utf8("value").alias("value")), "value")
    return drain_changes(words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt")), out, checkpoint,
                          _largest(["word"], "cnt"))


# Counter state per slice of a key: value, whether a reset set it, last applied sequence number.
COUNTER_STATE = "value long, is_set boolean, last_seq long"
COUNTER_OUT = f"counter_key string, slice long, {COUNTER_STATE}"


def _apply_counter_ops(key: tuple, frames: Iterator[pd.DataFrame],
                       state: GroupState) -> Iterator[pd.DataFrame]:
    value, is_set, last_seq = state.get if state.exists else (0, False, None)
    ops = pd.concat(list(frames), ignore_index=True)
    ops = ops.drop_duplicates("seq").sort_values("seq")
    if last_seq is not None:
        ops = ops[ops["seq"] > last_seq]
    if len(ops):
        resets = ops["reset_to"].notna().to_numpy()
        if resets.any():
            last = len(resets) - 1 - resets[::-1].argmax()
            value, is_set = int(ops["reset_to"].iloc[last]) + int((~resets[last + 1:]).sum()), True
        else:
            value = int(value) + len(ops)
        last_seq = int(ops["seq"].iloc[-1])
        state.update((value, is_set, last_seq))
    yield pd.DataFrame({"counter_key": [key[0]], "slice": [key[1]], "value": [value],
                        "is_set": [is_set], "last_seq": [last_seq]})


def counter_stream(stream: DataFrame, out: str, checkpoint: str,
                   slice_ops: int = 1 << 16) -> DataFrame:
    """Keyed resettable counters kept as checkpointed state.

    Operations arrive in ascending ``seq``; one already applied (a copy in a
    later batch) is skipped by comparing with the last applied seq.  State is
    kept per key and slice of ``slice_ops`` sequence numbers, which bounds what
    one call gets of a busy key.  Each batch writes the slices it changed.  A
    counter is the sum of its slices from the last one that holds a reset.
    """
    ops = stream.select("counter_key", floor_div("seq", slice_ops).alias("slice"), "seq", "reset_to")
    slices = ops.groupBy("counter_key", "slice").applyInPandasWithState(
        _apply_counter_ops, COUNTER_OUT, COUNTER_STATE, "update", GroupStateTimeout.NoTimeout)
    latest = drain_changes(slices, out, checkpoint, lambda rows: rows.groupBy("counter_key", "slice").agg(
        F.max(F.struct("last_seq", "value", "is_set")).alias("s")).select(
        "counter_key", "slice", "s.value", "s.is_set", "s.last_seq"))
    last_set = F.max(F.when(F.col("is_set"), F.col("slice"))).over(Window.partitionBy("counter_key"))
    return (latest.withColumn("last_set", last_set)
            .where("last_set is null or slice >= last_set")
            .groupBy("counter_key").agg(F.sum("value").alias("counter")))


def snapshot_updates(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Maintain the compacted snapshot of a stream as a table.

    Streaming state keeps, per (topic, partition, key bytes), the record with
    the largest offset, of equal offsets the one received first; a null value
    stays there as a delete marker, so that an older value replayed later cannot
    bring a deleted key back.  Each micro-batch hands on the keys that it touched,
    and the table drops deleted ones whenever it is merged.
    """
    arrival = F.struct("offset", -F.col("batch_id"))
    latest = (stream.where("key is not null").groupBy("topic", "partition", "key")
              .agg(F.max_by(F.struct("value", "offset", "batch_id"), arrival).alias("w")))

    def merge(rows: DataFrame) -> DataFrame:
        order = F.struct("w.offset", -F.col("w.batch_id"))
        return rows.groupBy("topic", "partition", "key").agg(F.max_by("w", order).alias("w")).where("w.value is not null")

    return drain_changes(latest, out, checkpoint, merge).select(
        "topic", "partition", decode_utf8("key").alias("key"), decode_utf8("w.value").alias("value"), "w.offset")


# An order as it is sent: digits, a product without white space, a quantity, and any text after a space.
ORDER = r"(?s)\Aorder ([0-9]+) for product ([^\p{IsWhite_Space}]+) qty ([0-9]{1,9})(?: .*)?\z"
ORDER_PLACE = ["batch_id", "partition", "offset"]
DEMAND = "hour_start timestamp, product string, n_orders long, quantity long"


def _first_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(ORDER_PLACE).drop_duplicates("order_no")


def _packed(rows: pd.DataFrame) -> bytes:
    table, packed = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(packed, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return packed.getvalue().to_pybytes()


def _correct_demand(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the hourly totals when orders are first seen, or earlier rows of them turn up."""
    come = _first_rows(pd.concat([_first_rows(frame) for frame in frames])).drop(columns="slice")
    known = pa.ipc.open_stream(bytes(state.get[0])).read_pandas() if state.exists else come.iloc[:0]
    first = _first_rows(pd.concat([known.assign(n_orders=0), come.assign(n_orders=1)]))
    added = first[first["n_orders"] == 1]
    if len(added):
        replaced = known[known["order_no"].isin(added["order_no"])]
        state.update((_packed(first.drop(columns="n_orders")),))
        changes = pd.concat([added, replaced.assign(n_orders=-1, quantity=-replaced["quantity"])])
        yield changes.groupby(["hour_start", "product"], as_index=False)[["n_orders", "quantity"]].sum()


def order_demand(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Hourly orders and quantity per product, each order counted once.

    An order is identified by its number, and its valid row with the smallest
    (batch_id, partition, offset) counts, in the hour of its own timestamp.  State
    holds that row of every order; if an earlier one comes later, the totals are
    corrected.  Orders whose numbers differ in the last four digits only share one
    state, so a call handles thousands of them, and no more than about 11,000.  The
    table ``out`` is up to date after every micro-batch.  Values that are no valid
    UTF-8 or read otherwise are left out.
    """
    value = F.col("value").cast("string")
    orders = (stream.where(F.is_valid_utf8(value) & value.rlike(ORDER)).select(
        F.regexp_extract(value, ORDER, 1).alias("order_no"), "batch_id", "partition", "offset",
        F.date_trunc("hour", "timestamp").alias("hour_start"), F.regexp_extract(value, ORDER, 2).alias("product"),
        F.regexp_extract(value, ORDER, 3).cast("bigint").alias("quantity")))
    changes = orders.withColumn("slice", F.left("order_no", F.length("order_no") - 4)).groupBy("slice").applyInPandasWithState(
        _correct_demand, DEMAND, "orders binary", "update", GroupStateTimeout.NoTimeout)

    def merge(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("hour_start", "product")
                .agg(F.sum("n_orders").alias("n_orders"), F.sum("quantity").alias("quantity")).where("n_orders > 0"))

    return drain_changes(changes, out, checkpoint, merge)


def approx_word_counts(stream: DataFrame, out: str, checkpoint: str, width: int = 1 << 15,
                       depth: int = 6) -> DataFrame:
    """Running word counts from a count-min sketch.

    The sketch, ``depth x width`` counters, is a streaming count per cell and
    lives in the checkpoint; its size never grows.  A second query on the same
    stream appends each batch's distinct words to the word list.  A word's
    estimate is the smallest of its ``depth`` counters: never below the true
    count, and above it by more than ``N / 1000`` tokens (N = all tokens) only
    with negligible probability at these sizes.
    """
    words = text_tokens(stream.select(decode_utf8("value").alias("value")), "value")

    def cells(df: DataFrame) -> DataFrame:
        return df.select("*", F.posexplode(F.array(*[
            F.pmod(F.xxhash64("word", F.lit(r)), F.lit(width)) for r in range(depth)])).alias("row", "col"))

    sketch = drain_changes(cells(words).groupBy("row", "col").agg(F.count(F.lit(1)).alias("n")),
                            f"{out}/sketch", f"{checkpoint}/sketch", _largest(["row", "col"], "n"))

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.select("word").distinct()

    run_until_drained(words.select("word").writeStream.foreachBatch(
        lambda batch, epoch: merge_batch(distinct(batch), epoch, f"{out}/words", distinct)), f"{checkpoint}/words")
    vocabulary = read_merged(stream.sparkSession, f"{out}/words", "word string", distinct)
    return (cells(vocabulary).join(sketch, ["row", "col"])
            .groupBy("word").agg(F.min("n").alias("est_cnt")))
