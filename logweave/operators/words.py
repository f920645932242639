"""Lines, tokens and word counts.

Text is split into lines at ``\\n``, ``\\r\\n`` or ``\\r`` and lines into tokens at
single spaces (see ``functions.text``).  Case, tabs, punctuation and Unicode
are kept, and numbers are words too.  Counting is one ``groupBy`` with
partial aggregation before the shuffle, so a very frequent word costs one
row per task, not one row per occurrence, in the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.text import split_lines, split_words


def text_lines(df: DataFrame, text: str = "content", keep: list[str] | None = None) -> DataFrame:
    """One row per line of ``text``: kept columns, ``line_no`` (1-based), ``line``."""
    keep = list(keep or [])
    return df.select(*keep, F.posexplode(split_lines(text)).alias("pos", "line")).select(
        *keep, (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def line_tokens(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per line with its token array ``tokens``."""
    keep = [c for c in (keep or []) if c != line]
    return lines.select(*keep, split_words(line).alias("tokens"))


def tokens(lines: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence (column ``word``)."""
    keep = [c for c in (keep or []) if c != line]
    return lines.select(*keep, F.explode(split_words(line)).alias("word"))


def text_tokens(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """Tokens of every line of a text column, in one pass."""
    keep = list(keep or [])
    return (df.select(*keep, F.explode(split_lines(text)).alias("line"))
            .select(*keep, F.explode(split_words("line")).alias("word")))


def with_weight(df: DataFrame, weight: int = 1) -> DataFrame:
    """Pair every row with a constant weight (column ``weight``)."""
    return df.withColumn("weight", F.lit(weight).cast("bigint"))



def word_count(words: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences per distinct word (columns ``word``, ``cnt``)."""
    return words.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def line_stats(files: DataFrame, text: str = "content",
               keep: list[str] | None = None) -> DataFrame:
    """Lines, tokens and empty lines per row of ``files``, without exploding.

    Everything is computed with array functions inside each row, so no
    shuffle is needed and a file's statistics stay on its own row.
    """
    keep = list(keep or [])
    lines = split_lines(text)
    n_tokens = F.aggregate(F.transform(lines, lambda ln: F.size(split_words(ln))),
                           F.lit(0).cast("bigint"), lambda acc, n: acc + n)
    n_empty = F.size(F.filter(lines, lambda ln: ln == F.lit("")))
    return files.select(*keep,
                        F.size(lines).cast("bigint").alias("n_lines"),
                        n_tokens.alias("n_tokens"),
                        n_empty.cast("bigint").alias("n_empty_lines"))


def heavy_hitters(counts: DataFrame, share: float, cnt: str = "cnt") -> DataFrame:
    """Words holding at least ``share`` of all tokens, with exact counts.

    The total is a scalar subquery over the same counts, which Spark
    evaluates once and reuses; only the qualifying rows are returned.
    """
    total = counts.agg(F.sum(cnt)).scalar()
    return counts.filter(F.col(cnt) >= total * F.lit(share))
