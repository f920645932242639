"""Landed text files: writing their lines as text and scanning text back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_files(files: DataFrame, folder: str, content: str = "content") -> None:
    """Write every file's text into ``folder`` as plain text, lines intact.

    Line ends are normalised to ``\\n`` and one final terminator is dropped
    (the text writer adds its own), so a scan of the folder returns exactly
    the lines of every file.  Files with no text have no lines and write
    nothing.  Executors write in parallel; nothing passes through the driver.
    """
    text = F.regexp_replace(F.col(content), "\r\n?", "\n")
    t = F.col("t")
    body = F.when(t.endswith("\n"), F.expr("substring(t, 1, length(t) - 1)")).otherwise(t)
    (files.select(text.alias("t"))
     .filter(F.col("t") != "")
     .select(body.alias("value"))
     .write.mode("overwrite").text(folder))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``line``) of the text files under ``path``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; large files are split across tasks.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")
