"""Mixing sources to target weights by repeating documents.

Each source gets a share of the mix by weight, up to a largest repetition rate;
what a capped source leaves over goes to the others by weight.  A document of a
source with rate r is taken floor(r) times, and once more with the probability
of r's fraction, decided by a seeded hash of the document, so that runs agree.
Few or very unequal documents can leave a source far from its target, so each
source tries several seeds and takes the one that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.shared import saved

SPACED_WORD = r"[^\x20\x09-\x0D]+"
# Seeds that every source tries.
TRIALS = 32


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(column, F.lit(SPACED_WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   max_rate: float) -> DataFrame:
    """``source, source_size, target, rate`` for one row ``source, source_size`` per source.

    Sources sorted by code point, null last, take ``weights`` in turn.  All
    targets add up to ``share`` times all sizes.  No target exceeds ``max_rate``
    times its source's size: sources are filled up to a common level per weight,
    and those that are full at that level stay at their cap.  A source without
    words has target and rate 0.
    """
    n = len(weights)
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                      (rank % n + 1).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_rate)))
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    every = Window.partitionBy()
    fuller = Window.orderBy("full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(every) * F.lit(float(share))
    left = total - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0))
    among = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    levels = ranked.withColumn("level", left / among)
    # The first source, in order of filling up, that the level of the rest does not fill.
    level = F.min(F.when(F.col("level") <= F.col("full_at"),
                         F.struct("full_at", "source", "level"))).over(every)["level"]
    return (levels.withColumn("target", F.coalesce(F.least(level * F.col("weight"), "cap"),
                                                   F.col("cap")))
            .select("source", "source_size", "target",
                    F.when(F.col("source_size") > 0,
                           F.least(F.col("target") / F.col("source_size"), F.lit(float(max_rate))))
                    .otherwise(0.0).alias("rate")))


def planned_copies(docs: DataFrame, weights: Sequence[float], share: float = 1.0,
                   max_rate: float = 2.0, seed: int = 0, doc_id: str = "doc_id",
                   text: str = "text", source: str = "source") -> DataFrame:
    """``row`` (all columns of ``docs``), ``size, source_size, target, copies`` per row.

    Sizes are in words.  Null is a source of its own, a null text has size 0,
    and repeated rows get the same number of copies each.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        word_count(docs[text]).alias("size"), docs[source].alias("source"),
        F.xxhash64(F.lit(seed), docs[doc_id], docs[text]).alias("draw"))
    measured = saved(rows.select("source", "size", "draw"), "document-sizes")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source, read back from a file: its size decides how it is joined.
    rates = saved(source_targets(sizes, weights, share, max_rate), "source-rates")
    seeds = saved(_nearest_trials(measured, rates), "source-seeds").withColumnRenamed("source", "of")
    return rows.join(seeds, F.col("source").eqNullSafe(F.col("of"))).select(
        "row", "size", "source_size", "target", _copies(F.col("trial")).alias("copies"))


def _copies(trial: Column) -> Column:
    """Copies of a document by its source's ``rate``, its own ``draw`` and the seed tried."""
    chance = F.shiftrightunsigned(F.xxhash64("draw", trial), 11) / F.lit(float(1 << 53))
    whole = F.floor("rate")
    return (whole + (chance < F.col("rate") - whole).cast("int")).cast("int")


def _nearest_trials(measured: DataFrame, rates: DataFrame) -> DataFrame:
    """``rates`` with the ``trial`` whose words come nearest to each source's target."""
    known = rates.withColumnRenamed("source", "of")
    taken = [F.sum(F.col("size") * _copies(F.lit(t))).alias(f"taken_{t}") for t in range(TRIALS)]
    nearest = F.array_min(F.array(*[
        F.struct(F.abs(F.col(f"taken_{t}") - F.col("target")).alias("off"), F.lit(t).alias("trial"))
        for t in range(TRIALS)]))["trial"]
    return (measured.join(known, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source", "source_size", "target", "rate").agg(*taken)
            .select("source", "source_size", "target", "rate", nearest.alias("trial")))


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.0, max_rate: float = 2.0,
          seed: int = 0, doc_id: str = "doc_id", text: str = "text",
          source: str = "source") -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its columns."""
    plan = planned_copies(docs, weights, share, max_rate, seed, doc_id, text, source)
    return (plan.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("row.*"))
