"""Passages of benchmark items in training documents, found with a suffix automaton.

The automaton holds the normalised words of all items.  A document's words run
through it once; the length of the longest match that ends at each word tells
which stretches also stand in an item.  Words are runs of ASCII letters, digits
and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.shared import saved
from logweave.llm.suffix_automaton import SuffixAutomaton
from logweave.llm.words import alnum_text, alnum_words

# Words of items that one automaton holds.  Larger benchmarks are matched in several blocks.
BLOCK_WORDS = 500_000
FOUND = ("n_words bigint, spans array<struct<start: int, stop: int>>, items array<string>, "
         "rest string, complete array<struct<start: int, stop: int>>")


class ItemMatcher:
    """Finds windows of items: ``window`` words in a row, or a whole item that is shorter.

    Complete items of fewer than ``min_span`` words are also listed on their own.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int, min_span: int = 0):
        self.window = window
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for _, ws in items for w in ws}))}
        self.automaton = automaton = SuffixAutomaton()
        walks = [(item, words, automaton.add([self.vocabulary[w] for w in words]))
                 for item, words in items if words]
        self.shortest = min([window, *(len(words) for _, words, _ in walks)])
        n = len(automaton.step)
        # Items that hold a state's stretches, for states as long as a window; short items by state.
        self.items: list[set[str]] = [set() for _ in range(n)]
        self.short: dict[int, tuple[int, set[str]]] = {}
        for item, words, _ in walks:
            state = 0
            for word in words:
                state = automaton.step[state][self.vocabulary[word]]
                up = state
                while automaton.length[up] >= window and item not in self.items[up]:
                    self.items[up].add(item)
                    up = automaton.link[up]
            if len(words) < max(window, min_span):
                self.short.setdefault(state, (len(words), set()))[1].add(item)

    def find(self, words: list[bytes], complete: list[tuple[int, int]] | None = None
             ) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of ``words`` within windows, in order and apart, and the items they are of.

        The places of complete short items are added to ``complete``.
        """
        complete = [] if complete is None else complete
        ids = list(map(self.vocabulary.get, words))
        known = np.fromiter((i is not None for i in ids), bool, len(ids))
        turns = np.flatnonzero(np.diff(known, prepend=False, append=False)).reshape(-1, 2)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for start, stop in turns[turns[:, 1] - turns[:, 0] >= self.shortest].tolist():
            self._run(ids, start, stop, spans, items, complete)
        return spans, items

    def _run(self, ids: list, start: int, stop: int, spans: list, items: set,
             complete: list) -> None:
        step, link, length = self.automaton.step, self.automaton.link, self.automaton.length
        window, short = self.window, self.short
        state = matched = 0
        for i in range(start, stop):
            while (after := step[state].get(ids[i])) is None:
                state = link[state]
                matched = length[state]
            state, matched = after, matched + 1
            hit = 0
            if matched >= window:
                hit, up = matched, state
                while length[link[up]] >= window:
                    up = link[up]
                items |= self.items[up]
            if short:
                up = state
                while up > 0:
                    if up in short and short[up][0] <= matched:
                        hit = max(hit, short[up][0])
                        complete.append((i + 1 - short[up][0], i + 1))
                        items |= short[up][1]
                    up = link[up]
            if hit:
                first = i + 1 - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i + 1))


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list]:
    """Items with their words, a block at a time; one empty block if there are none."""
    block, size = [], 0
    for item, value in items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")),
                                    F.col(text).cast("binary")).toLocalIterator():
        words = alnum_words(bytes(value or b""))
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def _scan(matcher, min_span: int):
    """Matches of a text with one automaton, added to those found earlier.

    The text is cut here as well, since a second Python function in the same
    task would take a second worker with its memory.
    """
    @F.arrow_udf(f"struct<{FOUND}>")
    def scan(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = []
        for value, old in zip(texts, earlier, strict=True):
            value, old = value.as_py(), old.as_py()
            words = alnum_words(value or b"")
            complete: list[tuple[int, int]] = []
            spans, found = matcher.value.find(words, complete)
            if old:
                complete += [(s["start"], s["stop"]) for s in old["complete"]]
                spans = _union([*spans, *((s["start"], s["stop"]) for s in old["spans"])])
                found |= set(old["items"])
            complete = _union(complete)
            cut = _union([*complete, *((a, b) for a, b in spans if b - a >= min_span)])
            rows.append({"n_words": len(words), "items": sorted(found),
                         "rest": cut_spans(value, cut) if cut else None,
                         "spans": [{"start": a, "stop": b} for a, b in spans],
                         "complete": [{"start": a, "stop": b} for a, b in complete]})
        return pa.array(rows, pa.struct([
            ("n_words", pa.int64()),
            ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
            ("items", pa.list_(pa.string())), ("rest", pa.string()),
            ("complete", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))]))

    # Otherwise Spark would run a filter on what was found before the rest, and scan twice.
    return scan.asNondeterministic()


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", min_span: int = 10,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``found`` for every row of ``docs``.

    ``found`` has ``n_words``, ``spans`` (word positions, from 0, of the
    stretches inside windows of items, ``stop`` not included), ``items`` (ids
    as text, each once), ``complete`` (places of whole items that are shorter than a
    window or than ``min_span``) and ``rest``, the text without those items and
    without stretches of at least ``min_span`` words, which is null if it has none.
    A window is ``window`` consecutive words of an item; an item of fewer words,
    but not none, is one window.  Null texts have no words;
    a null item id counts as the empty one; items may repeat.
    """
    context = docs.sparkSession.sparkContext
    frame = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                        F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    for i, block in enumerate(_blocks(items, item_id, item_text, block_words)):
        if i:  # one automaton at a time in the workers' memory
            frame = saved(frame, "benchmark-matches")
        frame = frame.select("row", _scan(context.broadcast(ItemMatcher(block, window, min_span)), min_span)(
            F.col("row")[text].cast("binary"), "found").alias("found"))
    return frame


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def cut_spans(data: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the given stretches of words; what stands around them stays."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", alnum_text(data))]
    kept, at = [], 0
    for start, stop in spans:
        kept.append(data[at:places[start][0]])
        at = places[stop - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10,
                              min_span: int = 10, max_coverage: float = 0.5, text: str = "text",
                              item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` without passages of benchmark items, with the same columns.

    A document of which more than the share ``max_coverage`` of all words stands
    in items is dropped; from others, stretches of at least ``min_span`` words
    and complete items of any length are cut out.  Documents without such passages stay as they are.
    """
    matches = benchmark_matches(docs, items, window, text, item_id, item_text, min_span)
    size = F.aggregate("found.spans", F.lit(0), lambda n, s: n + s["stop"] - s["start"])
    clean = F.coalesce("found.rest", F.col("row")[text])
    return (matches.where(size <= F.lit(max_coverage) * F.col("found.n_words"))
            .select(F.col("row").withField(f"`{text}`", clean).alias("row")).select("row.*"))
