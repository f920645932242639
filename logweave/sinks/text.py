"""Text sinks: one report line per row, written by the executors.

A printed report line may itself contain line breaks (a multi-line message
value).  To keep one row per line in the files, backslash, CR and LF inside a
line are written as ``\\\\``, ``\\r`` and ``\\n``, and a null line as ``\\N``;
``read_written_lines`` reverses that, so a write followed by a read returns
the lines unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# How a null line is written: backslash and N, which no escaped text produces.
NULL_LINE = "\\N"


def escape_line(c: Column | str) -> Column:
    """Escape backslash, CR and LF so a line stays on one text line."""
    x = F.col(c) if isinstance(c, str) else c
    e = F.replace(x, F.lit("\\"), F.lit("\\\\"))
    e = F.replace(e, F.lit("\n"), F.lit("\\n"))
    e = F.replace(e, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(e, F.lit(NULL_LINE))


def unescape_line(c: Column | str) -> Column:
    """Inverse of ``escape_line``.

    Splitting at escaped backslashes first leaves pieces in which a backslash
    can only start ``\\n`` or ``\\r``.
    """
    x = F.col(c) if isinstance(c, str) else c
    pieces = F.split(x, r"\\\\", -1)
    restored = F.transform(
        pieces, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")),
                                    F.lit("\\r"), F.lit("\r")))
    return F.when(x == F.lit(NULL_LINE), F.lit(None).cast("string")).otherwise(
        F.array_join(restored, "\\"))


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "overwrite") -> None:
    """Write one escaped text line per row to the folder ``path``."""
    df.select(escape_line(line).alias("value")).write.mode(mode).text(path)


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_lines`` (or a text stream sink) as ``line``."""
    return spark.read.text(path).select(unescape_line("value").alias("line"))
