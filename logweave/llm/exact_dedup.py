"""Exact duplicates by a distributed radix partition of the texts' bytes.

All documents start in one group.  Each pass splits the groups by the next
stretch of bytes, most significant first, and stretches grow eightfold.  A
document alone in its group has no copy; documents whose texts end together
within a group are equal.  Only the others go on to the next pass.  Texts are
compared byte by byte and never by a digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import saved

FIRST_BYTES = 64
GROWTH = 8


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among equal texts (null if none has an id),
    ``group_size`` the number of rows with that text, ``kept`` tells whether the
    row has ``keep_id``; rows that repeat an id and a text share one verdict.  A
    null text counts as empty.  Other columns are ignored.

    Groups are counted before they are shuffled, so a text that a third of all
    documents share adds one row per task.
    """
    live = docs.select(F.col(doc_id).alias("doc_id"), F.lit(0).cast("bigint").alias("group"),
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("bytes"))
    decided, start, end = [], 0, FIRST_BYTES
    while not decided or not live.isEmpty():
        split = live.withColumns({
            "stretch": F.substring("bytes", start + 1, end - start),
            "ended": F.octet_length("bytes") <= end})
        keys = ["group", "stretch", "ended"]
        shared = saved(split.groupBy(*keys)
                       .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                       .where("group_size > 1")
                       .withColumn("next", F.monotonically_increasing_id()), "text-groups")
        # Groups grow with the documents, so they are never broadcast, whatever their size.
        shared = shared.hint("merge")
        alone = F.col("next").isNull()
        done = alone | F.col("ended")
        step = saved(split.join(shared, keys, "left").select(
            "doc_id", done.alias("done"), F.col("next").alias("group"),
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            F.when(done, F.sha2("bytes", 256)).alias("text_sha256"),
            F.when(~done, F.col("bytes")).alias("bytes")), "text-split")
        decided.append(step.where("done").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id"))
            .alias("kept"), "text_sha256"))
        live = step.where("not done").select("doc_id", "group", "bytes")
        start, end = end, end * GROWTH
    return reduce(DataFrame.unionByName, decided)


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all columns, without the rows whose text a larger id repeats."""
    kept = (exact_duplicates(docs, doc_id, text).where("kept")
            .select(F.col("doc_id").alias("_kept"), F.col("text_sha256").alias("_text")).distinct())
    own = F.sha2(F.coalesce(docs[text].cast("binary"), F.lit(b"")), 256)
    return docs.join(kept, docs[doc_id].eqNullSafe(kept["_kept"]) & (own == kept["_text"]), "left_semi")
