"""Resettable counters driven by operation rows.

An operation with a null ``reset_to`` adds one; ``reset_to = v`` sets the
counter to ``v`` (not to zero).  Operations apply in ascending ``seq``; a
repeated ``seq`` is a copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.text import floor_div


def distinct_ops(ops: DataFrame) -> DataFrame:
    """One row per ``seq``."""
    return ops.dropDuplicates(["seq"])


def _summaries(ops: DataFrame, keys: list[str], slice_ops: int) -> DataFrame:
    """One row per slice of sequence numbers: the value of its last reset, and the increments after it.

    A slice is bounded, so a hot key is spread over many tasks; copies are
    dropped where the slice is put together, without a shuffle of their own.
    """
    part = [*keys, "slice"]
    rows = (ops.select(*keys, "seq", "reset_to", floor_div("seq", slice_ops).alias("slice"))
            .repartition(*part).dropDuplicates([*part, "seq"]))
    last = F.max(F.when(F.col("reset_to").isNotNull(), F.col("seq"))).over(Window.partitionBy(*part))
    later = F.col("last").isNull() | (F.col("seq") > F.col("last"))
    return (rows.withColumn("last", last).groupBy(*part)
            .agg(F.max(F.when(F.col("seq") == F.col("last"), F.col("reset_to"))).alias("base"),
                 F.count_if(later).alias("n_after"), F.count(F.lit(1)).alias("n_ops"),
                 F.count("reset_to").alias("n_resets")))


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Slices added up in order: those before the last reset no longer count."""
    last = F.max(F.when(F.col("base").isNotNull(), F.col("slice"))).over(Window.partitionBy(*keys))
    counts = F.when(F.col("last_set").isNull() | (F.col("slice") >= F.col("last_set")),
                    F.col("n_after") + F.coalesce("base", F.lit(0)))
    return (summaries.withColumn("last_set", last).groupBy(*keys)
            .agg(F.coalesce(F.sum(counts), F.lit(0)).cast("bigint").alias("counter"),
                 F.coalesce(F.sum("n_ops"), F.lit(0)).cast("bigint").alias("n_ops"),
                 F.coalesce(F.sum("n_resets"), F.lit(0)).cast("bigint").alias("n_resets")))


def counter_values(ops: DataFrame, key: str = "counter_key", slice_ops: int = 1 << 16) -> DataFrame:
    """Final value per key: last reset value plus the increments after it."""
    return _merged(_summaries(ops, [key], slice_ops), [key]).select(key, "counter")


def global_counter(ops: DataFrame, slice_ops: int = 1 << 16) -> DataFrame:
    """One counter over all operations, with operation and reset counts."""
    return _merged(_summaries(ops, [], slice_ops), [])


def counter_trace(ops: DataFrame, key: str = "counter_key", slice_size: int = 1 << 20) -> DataFrame:
    """Value of each key's counter right after each of its operations.

    A key's operations are cut into ``seq`` slices.  Inside a slice, a running
    sum from the slice's latest reset gives the value; rows before the first
    reset of a slice add the value carried in from earlier slices.  The
    carry comes from one summary row per slice, so a hot key's history is
    never sorted in a single task.
    """
    ops = distinct_ops(ops).select(key, "seq", "reset_to")
    is_reset = F.col("reset_to").isNotNull()
    step = F.when(is_reset, F.col("reset_to")).otherwise(F.lit(1))
    s = (ops.withColumn("_slice", F.floor(F.col("seq") / F.lit(slice_size)))
         .withColumn("_step", step.cast("bigint"))
         .withColumn("is_reset", is_reset))
    w = Window.partitionBy(key, "_slice").orderBy("seq")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.withColumn("_seg", F.sum(F.col("is_reset").cast("int")).over(running))
    seg_w = (Window.partitionBy(key, "_slice", "_seg").orderBy("seq")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = s.withColumn("_local", F.sum("_step").over(seg_w))
    # Per slice: does it reset, and what its last segment adds up to.
    summary = (s.groupBy(key, "_slice")
               .agg(F.max("_seg").alias("_nseg"),
                    F.max_by("_local", "seq").alias("_tail")))
    sw = Window.partitionBy(key).orderBy("_slice")
    srun = sw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("_sseg", F.sum((F.col("_nseg") > 0).cast("int")).over(srun))
    sseg_w = (Window.partitionBy(key, "_sseg").orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summary = (summary.withColumn("_end", F.sum("_tail").over(sseg_w))
               .withColumn("_carry", F.coalesce(F.lag("_end").over(sw), F.lit(0)))
               .select(key, "_slice", "_carry"))
    out = s.join(summary, [key, "_slice"], "inner")
    value = F.col("_local") + F.when(F.col("_seg") == 0, F.col("_carry")).otherwise(F.lit(0))
    return out.select(key, "seq", "is_reset", value.cast("bigint").alias("value_after"))
