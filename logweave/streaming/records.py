"""Jobs that take each record of a log once, however often it is received.

``first_receptions`` remembers which offsets have come, one bit each, so replayed
batches and copies change nothing further on.  What follows is built from rows
that can be merged in any order, which is why late records need no special case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logweave.functions.formats import LOG_LINE, VALUE_FORMATS
from logweave.functions.text import decode_utf8, floor_div, is_valid_utf8
from logweave.operators.ordered import last_before
from logweave.operators.records import RECORD_ID
from logweave.sinks.tables import read_batches, write_once
from logweave.streaming.consume import drain
from logweave.streaming.state import drain_changes

# Offsets whose bits are kept together: also the most records that one call gets.
SLICE_OFFSETS = 1 << 13


def _new_records(columns: list[str]) -> Callable:
    def take(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = (np.unpackbits(np.frombuffer(bytes(state.get[0]), np.uint8)).astype(bool) if state.exists
                else np.zeros(SLICE_OFFSETS, bool))
        rows = pd.concat(list(frames), ignore_index=True)
        rows = rows.sort_values("batch_id", kind="stable").drop_duplicates("offset")
        bits = (rows["offset"] % SLICE_OFFSETS).to_numpy(dtype=np.int64)
        new = ~seen[bits]
        seen[bits] = True
        state.update((np.packbits(seen).tobytes(),))
        if new.any():
            yield rows.loc[new, columns]
    return take


def first_receptions(stream: DataFrame) -> DataFrame:
    """Rows of a log stream whose (topic, partition, offset) has not been received before.

    Batches have to arrive in the order of ``batch_id``; of several rows in one
    micro-batch, that of the smallest ``batch_id`` stays.  All columns are kept.
    """
    # pandas has no whole numbers with nulls, so other columns of that type travel as text.
    numbers = [f.name for f in stream.schema
               if isinstance(f.dataType, T.IntegralType) and f.name not in (*RECORD_ID, "batch_id")]
    sent = stream.withColumns({c: F.col(c).cast("string") for c in numbers})
    new = (sent.withColumn("slice", floor_div("offset", SLICE_OFFSETS)).groupBy("topic", "partition", "slice")
           .applyInPandasWithState(_new_records(stream.columns), sent.schema, "seen binary", "update",
                                   GroupStateTimeout.NoTimeout))
    return new.withColumns({c: F.col(c).cast(stream.schema[c].dataType) for c in numbers})


def rejection_reason(known: Column, compacted: Column, value_format: Column) -> Column:
    """Why a record is no valid message of its topic; null if it is."""
    text = F.col("value").cast("string")
    misfit = F.lit(False)
    for name, pattern in VALUE_FORMATS.items():
        misfit = misfit | ((value_format == name) & ~text.rlike(pattern))
    return (F.when(~known, "unknown topic")
            .when(F.col("value").isNull(), F.when(~compacted, "no value"))
            .when(~is_valid_utf8("value"), "not UTF-8")
            .when(misfit, "wrong format"))


def set_aside_invalid(stream: DataFrame, catalog: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Check each record against its topic's format; returns the rejected ones with a reason.

    Accepted records go to the table ``out/accepted`` as they came, rejected ones
    to ``out/dead_letters``.  A micro-batch is committed after both are written.
    A null value is a delete marker in compacted topics and is rejected in others.
    """
    formats = catalog.select("topic", F.lit(True).alias("known"), (F.col("cleanup_policy") == "compact").alias("compacted"),
                             "value_format").dropDuplicates(["topic"])
    reason = rejection_reason(F.col("known").isNotNull(), F.col("compacted"), F.col("value_format"))

    def handler(batch: DataFrame, epoch: int) -> None:
        checked = batch.join(formats, "topic", "left").select(*batch.columns, reason.alias("reason")).persist()
        write_once(checked.where("reason is null").drop("reason"), epoch, f"{out}/accepted")
        write_once(checked.where("reason is not null"), epoch, f"{out}/dead_letters")
        checked.unpersist()

    drain(first_receptions(stream), handler, checkpoint, "update")
    rejected = T.StructType([*stream.schema.fields, T.StructField("reason", T.StringType())])
    return read_batches(stream.sparkSession, f"{out}/dead_letters", rejected).select(*RECORD_ID, "key", "value", "reason")


def joined_incidents(incidents: DataFrame, gap_minutes: int) -> DataFrame:
    """Join incidents of a service that are at most ``gap_minutes`` apart.

    They are joined within each hour first, which leaves a few per hour for
    the pass over a service's whole history.
    """
    def joined(rows: DataFrame, group: list[str]) -> DataFrame:
        in_order = Window.partitionBy(*group).orderBy("started_at", "ended_at")
        before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        starts = before.isNull() | (F.col("started_at") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
        return (rows.withColumn("starts", starts.cast("int"))
                .withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*group, "number")
                .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                     F.sum("n_errors").alias("n_errors")).drop("number"))

    hourly = joined(incidents.withColumn("hour", F.date_trunc("hour", "started_at")), ["service", "hour"])
    return joined(hourly.drop("hour"), ["service"]).select("service", "started_at", "ended_at", "n_errors")


def error_incidents(stream: DataFrame, out: str, checkpoint: str, gap_minutes: int = 10) -> DataFrame:
    """Incidents per service of an application log: errors at most ``gap_minutes`` apart.

    Every error enters the table ``out`` as an incident of its own and is joined
    with its neighbours there, so a late error can join two incidents.
    """
    line = F.substring_index(decode_utf8("value"), "\n", 1)
    parsed = stream.select(*RECORD_ID, "batch_id", "timestamp", F.when(
        line.startswith("ERROR ") & line.rlike(LOG_LINE), F.regexp_extract(line, LOG_LINE, 2)).alias("service"))
    errors = first_receptions(parsed).where("service is not null").select(
        "service", F.col("timestamp").alias("started_at"), F.col("timestamp").alias("ended_at"),
        F.lit(1).cast("bigint").alias("n_errors"))
    return drain_changes(errors, out, checkpoint, lambda rows: joined_incidents(rows, gap_minutes))


def account_periods(versions: DataFrame) -> DataFrame:
    """Versions of accounts with the time until which each is valid, in ``valid_to``.

    Of an account's versions with the same time, that with the largest partition
    and offset counts.  Accounts are cut into days, so a busy one is spread out.
    """
    place = F.struct("partition", "offset")
    latest = (versions.groupBy("key", "valid_from").agg(F.max_by(F.struct("partition", "offset", "value"), place).alias("v"))
              .select("v.partition", "v.offset", "key", "v.value", "valid_from", F.col("valid_from").alias("valid_to")))
    backwards = -F.unix_micros(F.col("valid_from").cast("timestamp"))
    return last_before(latest, ["key"], [backwards], "valid_to", floor_div(backwards, 86_400_000_000)).select(
        "partition", "offset", "key", "value", "valid_from", "valid_to")


def account_history(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """The time from and until which each line of an account was valid.

    A line is valid from its own time to the account's next one; a null value
    ends the account.  Such ends stay in the table ``out``, since a line that is
    older than they are can still come.
    """
    versions = first_receptions(stream.select(*RECORD_ID, "batch_id", "timestamp", "key", "value")).where("key is not null").select(
        "partition", "offset", "key", "value", F.col("timestamp").alias("valid_from"), F.col("timestamp").alias("valid_to"))
    return drain_changes(versions, out, checkpoint, account_periods).where("value is not null").select(
        "partition", "offset", decode_utf8("key").alias("key"), decode_utf8("value").alias("value"), "valid_from", "valid_to")
