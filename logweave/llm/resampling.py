"""Drawing documents so that their words resemble a target text collection.

Words come from a tokenizer library's pre-tokenizer: an untrained splitting
rule that returns every word with its place in the text.  Windows over those
places give the runs of words, each run falls into a bucket by its CRC-32, and
a bucket's gain is the logarithm of how much more of the target than of the
corpus it holds.  A document's weight is its mean gain, and Gumbel noise added
to the weights turns "take the highest scores" into drawing without
replacement, with chances in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from logweave.llm.shared import saved

# What stands between words: ASCII characters that are neither small letters nor digits.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
REMEMBERED_RUNS = 300_000
# Texts are split in stretches of about this many characters, which keeps the lists of words short.
STRETCH_CHARS = 50_000
_GAP = re.compile(GAPS)
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


class RunBuckets(dict):
    """The bucket of every run of words met so far."""

    def __init__(self, min_words: int, max_words: int, n_buckets: int):
        self.sizes, self.n_buckets = range(min_words, max_words + 1), n_buckets
        self.split = pre_tokenizers.Split(Regex(GAPS), "removed").pre_tokenize_str

    def __missing__(self, run: str) -> int:
        bucket = self[run] = crc32(run.encode()) % self.n_buckets
        return bucket

    def words(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """Words of a text in lower case, each with its start and end in the text."""
        if len(text) <= STRETCH_CHARS:
            return self.split(text)
        found, start = [], 0
        while start < len(text):
            gap = _GAP.search(text, start + STRETCH_CHARS)
            stop = gap.start() if gap else len(text)
            found += [(word, (start + a, start + b)) for word, (a, b) in self.split(text[start:stop])]
            start = stop
        return found

    def of(self, text: str) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all runs."""
        if len(self) > REMEMBERED_RUNS:
            self.clear()
        text = text.translate(_LOWER)
        words = self.words(text)
        places = [place for _, place in words] if self.sizes[-1] > 1 else []
        found = []
        for n in self.sizes:
            runs = ([word for word, _ in words] if n == 1 else
                    [" ".join([text[a:b] for a, b in window])
                     for window in zip(*(places[i:] for i in range(n)), strict=False)])
            found.append(np.fromiter(map(self.__getitem__, runs), np.int32, len(runs)))
        return len(words), np.concatenate(found)


def histograms(texts: DataFrame, min_words: int = 1, max_words: int = 1, n_buckets: int = 10_000,
               text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep``, or all), ``n_words, n_features, buckets, counts`` for every row.

    ``buckets`` lists each bucket that holds runs of the text once and ``counts``
    how many; ``n_features`` is their sum.  A null text has none.
    """
    @F.arrow_udf("n_words bigint, n_features bigint, buckets array<int>, counts array<int>")
    def histogram(values: pa.Array) -> pa.Array:
        known = RunBuckets(min_words, max_words, n_buckets)
        n_words, n_features, ends, buckets, counts = [], [], [0], [], []
        for value in values:
            words, found = known.of(value.as_py() or "")
            held, count = np.unique(found, return_counts=True)
            n_words.append(words)
            n_features.append(len(found))
            ends.append(ends[-1] + len(held))
            buckets.append(held.astype(np.int32))
            counts.append(count.astype(np.int32))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(c))
                 if c else pa.array([], pa.list_(pa.int32())) for c in (buckets, counts)]
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_features, pa.int64()), *lists],
            ["n_words", "n_features", "buckets", "counts"])

    kept = texts.columns if keep is None else keep
    return texts.select(F.struct(*[texts[f"`{c}`"] for c in kept]).alias("row"),
                        histogram(texts[text]).alias("found")).select("row", "found.*")


def bucket_totals(found: DataFrame, n_buckets: int) -> np.ndarray:
    """Runs per bucket over all rows of ``histograms``; every task adds up its own rows first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            buckets, counts = (batch.column(c).flatten().to_numpy() for c in ("buckets", "counts"))
            np.add.at(total, buckets, counts)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held.astype(np.int32), "n": total[held]})

    total = np.zeros(n_buckets, np.int64)
    for bucket, n in (found.select("buckets", "counts").mapInArrow(add, "bucket int, n bigint")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        total[bucket] = n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share of ``target`` over its share of ``corpus``.

    Every bucket counts one run more than it holds.
    """
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate, from a hash of the seed and the id (null: as if empty)."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))


def importance_ranks(docs: DataFrame, target: DataFrame, share: float, min_doc_words: int = 20,
                     min_words: int = 1, max_words: int = 1, n_buckets: int = 10_000, seed: int = 2024,
                     doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """``row``, ``n_features, weight, score, rank`` for every row of ``docs``.

    ``row`` has the columns ``keep``, which include the id, or all columns.

    The share ``share`` of all documents with at least ``min_doc_words`` words,
    rounded down, is drawn: ``rank`` counts them from the highest score, ties by
    smaller id (null first), and is null for the others.  Repeated rows have
    equal scores and count each on its own.  Texts without words have weight 0.
    An empty ``target`` counts as one run per bucket.
    """
    sizes = (min_words, max_words, n_buckets)
    found = saved(histograms(docs, *sizes, text, keep), "run-histograms")
    wanted = histograms(target.select(F.col(target_text).alias("text")), *sizes)
    # As many numbers as there are buckets.
    gain = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_totals(found, n_buckets), bucket_totals(wanted, n_buckets)))

    @F.arrow_udf("bigint")
    def weight(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        held, count = (a.flatten().to_numpy() for a in (buckets, counts))
        ends = np.concatenate(([0], np.cumsum(buckets.value_lengths().to_numpy())))
        gained, runs = (np.concatenate(([0], np.cumsum(c)))[ends]
                        for c in (gain.value[held] * count, count.astype(np.int64)))
        return pa.array(np.diff(gained) // np.maximum(1, np.diff(runs)))

    scored = saved(
        found.withColumn("weight", weight("buckets", "counts"))
        .select("row", "n_features", "weight", (F.col("n_words") >= min_doc_words).alias("long_enough"),
                (F.col("weight") + gumbel_noise(F.col("row")[doc_id], seed)).alias("score")), "document-scores")
    return _with_ranks(scored, share, doc_id)


def _with_ranks(scored: DataFrame, share: float, doc_id: str) -> DataFrame:
    """Rank within each score, after all documents with higher scores.

    Scores are whole thousandths, so one row per score is a small table.
    """
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    before = saved(
        scored.where("long_enough").groupBy("score").agg(F.count(F.lit(1)).alias("n"))
        .select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
                F.floor(F.sum("n").over(every) * F.lit(round(share * 10_000)) / 10_000).alias("n_drawn"))
        .where("before < n_drawn").select(F.col("score").alias("at"), "before", "n_drawn"), "score-ranks")
    ranked = scored.join(before, (F.col("score") == F.col("at")) & F.col("long_enough"), "left")
    # Rows that can't be drawn need no order: they are dealt by a hash instead of into one group.
    spread = F.when(F.col("at").isNull(), F.xxhash64("row"))
    within = F.row_number().over(Window.partitionBy("at", spread).orderBy(F.col("row")[doc_id]))
    rank = F.col("before") + within
    return ranked.select("row", "n_features", "weight", "score",
                         F.when(rank <= F.col("n_drawn"), rank).cast("bigint").alias("rank"))


def resampled(docs: DataFrame, target: DataFrame, share: float, **settings) -> DataFrame:
    """The drawn rows of ``docs`` with their columns; ``settings`` are those of ``importance_ranks``."""
    return importance_ranks(docs, target, share, **settings).where("rank is not null").select("row.*")
