"""Line and token rules, text round trips and the word count on a small sample."""

from collections import Counter

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from logweave.functions.text import split_lines, split_words
from logweave.operators.words import line_stats, text_tokens, word_count
from logweave.session import scratch_folder
from logweave.sinks.text import read_written_lines, write_lines
from logweave.sources.text import read_lines, write_text_files
from tests import brute

TOKEN_CASES = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    (" ", []),
    ("a\tb", ["a\tb"]),
    ("A a,", ["A", "a,"]),
    ("a ", ["a "]),
]


def test_split_words_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)] + [(99, None)],
                               "i int, line string")
    got = {r.i: r.t for r in df.select("i", split_words("line").alias("t")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want
    assert got[99] is None


def test_split_lines_cases(spark):
    cases = {"a\r\nb\rc\n\nd\n": ["a", "b", "c", "", "d"], "": [], "\n": [""], "a": ["a"],
             "a\r": ["a"], "a\r\r": ["a", ""], "\r\n\r\n": ["", ""], "x y\n": ["x y"]}
    df = spark.createDataFrame(list(cases.items()), "c string, want array<string>")
    for r in df.select("c", "want", split_lines("c").alias("got")).collect():
        assert r.got == r.want, r.c


# Made-up name/number lines for the test.
SAMPLE = "ada 3\nbo 17\ncy 40\ndee 11\neli 6\nada 25\nfay 9"


def test_sample_word_count(spark):
    files = spark.createDataFrame([(1, SAMPLE)], "file_id long, content string")
    counts = {r.word: r.cnt for r in word_count(text_tokens(files, "content")).collect()}
    assert len(counts) == 13 and sum(counts.values()) == 14 and counts["ada"] == 2


def test_line_stats_odd_rows(spark):
    texts = ["", "\n", "a  b\r\n \r\n\tc", "x\r\r", "  \n"]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    got = {r.file_id: (r.n_lines, r.n_tokens, r.n_empty_lines)
           for r in line_stats(files, keep=["file_id"]).collect()}
    for i, t in enumerate(texts):
        lines = brute.split_lines(t)
        assert got[i] == (len(lines), sum(len(brute.split_words(ln)) for ln in lines),
                          sum(1 for ln in lines if ln == ""))


text_st = st.text(alphabet=st.sampled_from(list("ab \t\r\n\\Nné中")), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(text_st, min_size=1, max_size=6))
def test_text_files_round_trip(spark, contents):
    files = spark.createDataFrame([(c,) for c in contents], "content string")
    out = scratch_folder(spark, "roundtrip")
    write_text_files(files, out)
    got = Counter(r.line for r in read_lines(spark, out).collect())
    want = Counter(ln for c in contents for ln in brute.split_lines(c))
    assert got == want


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), text_st), min_size=1, max_size=6))
def test_report_lines_round_trip(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = scratch_folder(spark, "lines")
    write_lines(df, F.col("line"), out)
    assert Counter(r.line for r in read_written_lines(spark, out).collect()) == Counter(lines)


def test_tokens_law(spark):
    texts = ["a b\n\nc  d  \r\n ", "z"]
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    n_tokens = text_tokens(files, "content").count()
    assert n_tokens == sum(len(brute.tokens_of(t)) for t in texts)
    counts = word_count(text_tokens(files, "content"))
    assert counts.agg(F.sum("cnt")).first()[0] == n_tokens
