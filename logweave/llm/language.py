"""Language identification by cross-parsing.

Each language is learned from a bounded sample of labelled text, kept as it
runs.  A suffix automaton knows every stretch of it.  A text to be judged is cut
into the fewest phrases that occur there, always taking the longest match, over
word ends as well.  A phrase costs the bits that point into the learned text, so
languages with more text have no advantage; the lowest cost wins.

Workers follow all texts of a batch and all languages at once, a character at a
time, in arrays whose size does not depend on the texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.suffix_automaton import SuffixAutomaton
from logweave.llm.words import letter_words

UNKNOWN = "und"
# Texts are parsed in stretches of this many bytes; a phrase ends with its stretch.
STRETCH_BYTES = 1024
# Stretches that are followed at once, so that their states stay in the processor's cache.
STRETCHES = 4096
_LETTER = regex.compile(r"\p{L}")


def running_text(text: str) -> bytes:
    """Words of a text in lower case, with one space around each; empty if it has no letter."""
    words = letter_words(text.lower().encode())
    if not words or not (text.isascii() or _LETTER.search(text)):
        return b""
    return b" %b " % b" ".join(words)


@dataclass(frozen=True)
class Parser:
    """Suffix automata of several languages in one table.

    A step from state s with byte c is at place ``base[s] + c``: it exists if
    ``owner`` names s there, and leads to ``target``.  ``roots`` are the states
    before the first byte; ``first[i]`` has the steps from root i for every byte.
    """

    names: tuple[str, ...]
    bits: np.ndarray
    roots: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    first: np.ndarray

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases of every text in every language."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([0, *map(len, texts)])
        parts = -(-np.diff(ends) // STRETCH_BYTES)
        text = np.repeat(np.arange(len(texts)), parts)
        start = ends[text] + STRETCH_BYTES * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
        size = np.minimum(STRETCH_BYTES, ends[text + 1] - start)
        order = np.argsort(-size, kind="stable")
        text, start, size = text[order], start[order], size[order]
        found = np.zeros((len(texts), len(self.names)), np.int64)
        for i in range(0, len(order), STRETCHES):
            np.add.at(found, text[i:i + STRETCHES], self._follow(data, start[i:i + STRETCHES], size[i:i + STRETCHES]).T)
        return found

    def _follow(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Phrases in every language of stretches of ``data``, the longest first."""
        count = np.zeros((len(self.names), len(start)), np.int32)
        state = np.repeat(self.roots[:, None], len(start), axis=1)
        # The stretches that reach so far are the first ones.
        for at, active in enumerate(np.searchsorted(-size, -np.arange(size.max(initial=0)), "left").tolist()):
            symbol = data.take(start[:active] + at)
            now = state[:, :active]
            place = self.base.take(now) + symbol
            ended = self.owner.take(place) != now
            # A new phrase starts where no step goes on; an unknown byte is a phrase of its own.
            count[:, :active] += ended
            state[:, :active] = np.where(ended, self.first.take(symbol, axis=1), self.target.take(place))
        return count


def make_parser(learned: tuple[tuple[str, bytes], ...]) -> Parser:
    """Parser for languages, given as names with their learned text."""
    steps: list[dict[int, int]] = []
    roots = []
    for _, known in learned:
        automaton = SuffixAutomaton()
        automaton.add(known)
        shift = len(steps)
        roots.append(shift)
        steps += [{symbol: after + shift for symbol, after in step.items()} for step in automaton.step]
    base, owner, target = _packed(steps, set(roots))
    first = np.array([[steps[root].get(symbol, root) for symbol in range(256)] for root in roots], np.int32)
    return Parser(tuple(name for name, _ in learned), np.array([math.log2(len(known)) for _, known in learned]),
                  np.array(roots, np.int32), base, owner, target, first.reshape(len(roots), 256))


def _packed(steps: list[dict[int, int]], roots: set[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All steps in one row, moved so that no two fall on the same place.

    Steps of roots are left out: every phrase ends before it starts there.
    """
    held = [s for s in range(len(steps)) if steps[s] and s not in roots]
    single = [s for s in held if len(steps[s]) == 1]
    free = np.ones(256 + 2 * sum(len(steps[s]) for s in held), bool)
    places: list[tuple[int, int, int]] = []
    at = 0
    # States with many steps leave gaps, which those with a single one fill.
    for state in sorted((s for s in held if len(steps[s]) > 1), key=lambda s: -len(steps[s])):
        symbols = np.array(list(steps[state]))
        while True:
            if at + 512 > len(free):
                free = np.concatenate((free, np.ones(len(free), bool)))
            fits = free[np.arange(at, at + 256)[:, None] + symbols].all(axis=1)
            found = int(fits.argmax())
            if fits[found]:
                break
            at += 256
        at += found
        free[at + symbols] = False
        places += [(state, at + symbol, after) for symbol, after in steps[state].items()]
    gaps = 256 + np.flatnonzero(free[256:])[:len(single)]
    gaps = np.concatenate((gaps, len(free) + np.arange(len(single) - len(gaps))))
    places += [(state, int(gap), *steps[state].values()) for state, gap in zip(single, gaps, strict=True)]
    states, slots, targets = np.array(places, np.int32).reshape(-1, 3).T
    symbols = [symbol for state in [*dict.fromkeys(states.tolist())] for symbol in steps[state]]
    base = np.zeros(len(steps), np.int32)
    base[states] = slots - symbols
    owner = np.full(int(slots.max(initial=0)) + 257, -1, np.int32)
    target = np.zeros_like(owner)
    owner[slots], target[slots] = states, targets
    return base, owner, target


def learn_languages(labelled: DataFrame, docs_per_language: int = 32, max_bytes: int = 32_000,
                    doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> tuple:
    """Names of the languages, each with up to ``max_bytes`` bytes of its running text.

    The text comes from up to ``docs_per_language`` documents, picked by a hash of
    their id and text, each of which gives an equal share out of its middle, or
    all it has.  Rows without text or language teach nothing.
    """
    share = max(1, max_bytes // docs_per_language)
    rows = (labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
            .where("lang is not null and octet_length(text) > 0")
            .select("lang", F.xxhash64("id", "lang", "text").alias("draw"), "text"))
    # Documents shorter than their share come last.  Spark keeps the first rows of each
    # language in every task before it shuffles.
    first = Window.partitionBy("lang").orderBy("short", "draw")
    picked = (rows.select("lang", (F.octet_length("text") < share).alias("short"), "draw").distinct()
              .withColumn("rank", F.row_number().over(first))
              .where(F.col("rank") <= docs_per_language).select("lang", "draw"))
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - share) / 2).cast("int"))
    # Repeated rows share a draw; one of them is enough.
    sample = (rows.join(F.broadcast(picked), ["lang", "draw"])
              .select("lang", "draw", F.substring("text", middle, F.lit(share)).alias("text"))
              .dropDuplicates(["lang", "draw"]))
    known: dict[str, list[bytes]] = defaultdict(list)
    for name, _, value in sorted(sample.collect()):
        known[name].append(running_text(value))
    texts = ((name, b"".join(parts)) for name, parts in sorted(known.items()))
    return tuple((name, found) for name, found in texts if found)


def predict_languages(docs: DataFrame, learned: tuple, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``lang_pred`` and ``score`` for every row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text if no language was learned.  Of equally good languages the first by name
    is taken.  The score is the runner-up's share of both costs: 0.5 for a tie,
    nearer to 1 the clearer the case; 1 if only one language is known.
    """
    parser = docs.sparkSession.sparkContext.broadcast(make_parser(learned) if learned else None)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = parser.value
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        running = [running_text(value.as_py() or "") for value in texts] if known else []
        judged = np.flatnonzero([len(r) > 0 for r in running])
        if len(judged):
            cost = known.phrases([running[i] for i in judged]) * known.bits
            best = cost.argmin(axis=1)
            names[judged], scores[judged] = np.array(known.names, object)[best], 1.0
            if len(known.names) > 1:
                low, rival = np.sort(cost, axis=1)[:, :2].T
                scores[judged] = rival / (rival + low)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    # Otherwise Spark would run a filter on the language before the rest, and predict twice.
    predict = predict.asNondeterministic()
    return (docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                        predict(docs[text]).alias("found"))
            .select("row", F.col("found.lang").alias("lang_pred"), "found.score"))
