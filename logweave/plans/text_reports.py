"""Jobs over landed text files: lines, tokens, word counts and reports.

Lines end at LF, CR LF or CR, with no extra line for a final terminator;
tokens are split at single spaces with trailing empty tokens dropped.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.layouts import count_line
from logweave.operators.delivery import to_messages
from logweave.operators.words import (
    line_stats, line_tokens, text_lines, text_tokens, tokens, with_weight, word_count,
)
from logweave.session import scratch_folder
from logweave.sinks.log import append_messages, read_log
from logweave.sinks.text import read_written_lines, write_lines
from logweave.sources.tables import read_table
from logweave.sources.text import read_lines, write_text_files

# Views shared by the SQL statements below (DuckDB dialect).
LINES_SQL_VIEWS = r"""
WITH split AS (
  SELECT file_id, path, content, regexp_split_to_array(content, '\r\n|\r|\n') AS parts
  FROM text_files),
files AS (
  SELECT file_id, path,
         CASE WHEN content = '' OR regexp_matches(content, '[\r\n]$')
              THEN parts[1:len(parts) - 1] ELSE parts END AS lines
  FROM split),
lines AS (
  SELECT file_id, path, i AS line_no, lines[i] AS line
  FROM (SELECT file_id, path, lines, unnest(range(1, len(lines) + 1)) AS i FROM files)),
split_lines AS (
  SELECT file_id, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS tokens
  FROM lines),
tokens AS (SELECT file_id, unnest(tokens) AS word FROM split_lines)
"""

TEXT_LINES_SQL = LINES_SQL_VIEWS + "SELECT line FROM lines"
LINE_TOKENS_SQL = LINES_SQL_VIEWS + "SELECT file_id, line_no, tokens FROM split_lines"
TOKENS_SQL = LINES_SQL_VIEWS + "SELECT file_id, word FROM tokens"
UNIT_WEIGHT_SQL = LINES_SQL_VIEWS + "SELECT word, CAST(1 AS BIGINT) AS weight FROM tokens"
WORD_COUNT_SQL = LINES_SQL_VIEWS + "SELECT word, count(*) AS cnt FROM tokens GROUP BY word"
WORD_COUNT_REPORT_SQL = (LINES_SQL_VIEWS
                         + "SELECT word || ': ' || CAST(count(*) AS VARCHAR) AS line "
                           "FROM tokens GROUP BY word")
LINE_STATS_SQL = LINES_SQL_VIEWS + """
SELECT f.file_id, f.path, CAST(len(f.lines) AS BIGINT) AS n_lines,
       CAST(coalesce((SELECT sum(len(s.tokens)) FROM split_lines s WHERE s.file_id = f.file_id), 0)
            AS BIGINT) AS n_tokens,
       CAST(len(list_filter(f.lines, lambda x: x = '')) AS BIGINT) AS n_empty_lines
FROM files f"""
PUBLISHED_LINES_SQL = (LINES_SQL_VIEWS
                       + "SELECT 'member_account' AS topic, CAST(NULL AS BLOB) AS \"key\", "
                         "encode(line) AS \"value\" FROM lines")


# A report line: the word (any characters, even none), ': ', the count.
REPORT_LINE = r"(?s)^(.*): ([0-9]+)\z"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files")


def scan_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write every landed file as plain text, then scan the text back as lines."""
    out = scratch_folder(spark, "text-scan")
    write_text_files(_files(spark, folder).select("content"), out)
    return read_lines(spark, out)


def line_token_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's token list, with its file and 1-based line number."""
    lines = text_lines(_files(spark, folder), keep=["file_id"])
    return line_tokens(lines, keep=["file_id", "line_no"])


def file_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every line, with its file id."""
    return text_tokens(_files(spark, folder), "content", keep=["file_id"])


def weighted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every token paired with the weight 1."""
    return with_weight(text_tokens(_files(spark, folder), "content")).select("word", "weight")


def file_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over all lines of all landed files."""
    return word_count(text_tokens(_files(spark, folder), "content"))


def word_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``<word>: <cnt>`` lines to a text folder and read them back."""
    out = scratch_folder(spark, "word-count-report")
    counts = file_word_counts(spark, folder)
    write_lines(counts, count_line("word", "cnt"), out)
    return read_written_lines(spark, out)


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, tokens and empty lines per landed file."""
    return line_stats(_files(spark, folder), keep=["file_id", "path"])


def publish_lines(spark: SparkSession, folder: str, topic: str = "member_account") -> DataFrame:
    """Publish every line as a keyless message to ``topic`` and read the log back."""
    log = scratch_folder(spark, "published-log")
    lines = text_lines(_files(spark, folder))
    append_messages(to_messages(lines, topic=topic, value="line"), log)
    return read_log(spark, log, [topic]).select("topic", "key", "value")


def run_word_count_job(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """The batch word count job end to end.

    Writes the files' lines as text under ``output_folder/lines``, scans them
    back, counts words and writes ``<word>: <cnt>`` report lines under
    ``output_folder/report``.  Returns the counts read back from the report.
    """
    if not input_folder:
        raise ValueError("the word count job needs an input folder")
    lines_dir = f"{output_folder}/lines"
    report_dir = f"{output_folder}/report"
    write_text_files(_files(spark, input_folder).select("content"), lines_dir)
    counts = word_count(tokens(read_lines(spark, lines_dir)))
    write_lines(counts, count_line("word", "cnt"), report_dir)
    parsed = read_written_lines(spark, report_dir)
    return parsed.select(F.regexp_extract("line", REPORT_LINE, 1).alias("word"),
                         F.regexp_extract("line", REPORT_LINE, 2).cast("bigint").alias("cnt"))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch word count job on ``folder`` into a fresh output folder."""
    return run_word_count_job(spark, folder, scratch_folder(spark, "word-count-job"))


def main(argv: list[str] | None = None) -> int:
    """``spark-submit -m logweave.plans.text_reports INPUT [OUTPUT]``."""
    args = list(sys.argv[1:] if argv is None else argv)
    if not args:
        print("usage: text_reports INPUT_FOLDER [OUTPUT_FOLDER]", file=sys.stderr)
        return 2
    spark = SparkSession.builder.getOrCreate()
    output = args[1] if len(args) > 1 else scratch_folder(spark, "word-count-job")
    run_word_count_job(spark, args[0], output).count()
    print(output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
