"""Lines that many documents share, removed from all but one of them.

Lines are exploded with their position and reduced to 128 hash bits of their
normalised text, so only numbers are shuffled to find frequent lines.  Each
document then gets the positions that it loses and is put together again from
the others, in order.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """``line`` without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() also changes other letters, so it only serves lines without any.
    return (F.when(F.length(bare) == F.octet_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase)))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def without_frequent_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every row of ``docs`` with the lines that it keeps.

    A line whose key has at least ``min_chars`` code points and occurs in at
    least ``min_docs`` documents stays only in the document with the largest id
    that holds it.  Shorter lines, empty ones included, always stay.  A null or
    empty text is one empty line.  Rows with the same id are one document; a
    null id is the smallest one.  Other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    key = F.col("key")
    lines = saved(
        rows.select("doc_id", "tie", F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "tie", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "tie", "pos", F.xxhash64(key).alias("h1"),
                F.xxhash64(F.lit(1), key).alias("h2")), "line-hashes")
    # Written first, so that a line that very many documents hold can be split when they are joined.
    frequent = saved(lines.groupBy("h1", "h2")
                .agg(F.count_distinct(F.struct("doc_id")).alias("n"), F.max("doc_id").alias("keeper"))
                .where(F.col("n") >= min_docs).select("h1", "h2", "keeper"), "frequent-lines")
    dropped = (lines.join(frequent, ["h1", "h2"])
               .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("doc_id").alias("of"), F.col("tie").alias("of_tie"))
               .agg(F.collect_set("pos").alias("gone")))
    # The outer transform holds the split lines, so that they are split only once.
    kept = F.transform(F.array(_lines(F.col("text"))), lambda every: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("gone")),
        lambda i: F.get(every, i)), "\n"))[0]
    return (rows.join(dropped, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("tie") == F.col("of_tie")),
                      "left")
            .select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
                    (F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1)
                    .cast("bigint").alias("n_lines"),
                    F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint")
                    .alias("n_dropped")))
