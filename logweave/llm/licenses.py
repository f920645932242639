"""License wording in documents, found by templates compiled into one word automaton.

A template is plain text with two kinds of markup:

* ``[ ... ]``: wording that may be left out, with markup inside allowed;
* ``{a-b}``: a place where ``a`` to ``b`` words of any kind stand, such as a name.

All other words are mandatory and have to stand exactly as written.  Words are
runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case,
so punctuation and line breaks do not matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import alnum_words


@dataclass(frozen=True)
class Template:
    """``name`` tells templates apart; several may share a ``label``."""

    name: str
    label: str
    wording: str


# Short mentions of a license.
MENTIONS = (
    Template("mit mention", "mit", "under the mit license"),
    Template("apache mention", "apache-2", "apache license version 2"),
    Template("cc by-nc mention", "cc-by-nc", "cc by nc"),
)

# Notices and complete license texts, as published by the licenses' authors.
NOTICES = (
    Template("mit text", "mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall
        be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
        BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL {1-15} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""),
    Template("isc text", "isc", """
        Permission to use, copy, modify, and[/or] distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND {1-15} {1-1} ALL WARRANTIES WITH REGARD TO THIS
        SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
        {1-15} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
        PERFORMANCE OF THIS SOFTWARE"""),
    Template("bsd text", "bsd", """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:
        [1.] Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer.
        [2.] Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.
        [[3.] All advertising materials mentioning features or use of this software must display the
        following acknowledgement: This product includes software developed by {1-25}.]
        [[3.] [4.] Neither the name {1-16} nor the names of [its] [the] [any] [other] contributors may
        be used to endorse or promote products derived from this software without specific prior
        written permission.]
        [[3.] [4.] The name of {1-15} may not be used to endorse or promote products derived from this
        software without specific prior written permission.]
        THIS SOFTWARE IS PROVIDED BY {1-20} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
        BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {1-20} BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
        INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
        LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
        THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"""),
    Template("apache notice", "apache-2", """
        Licensed under the Apache License, Version 2.0 [(the "License"); you may not use {1-3} file
        except in compliance with the License]"""),
    Template("gpl notice", "gpl", """
        under the terms of the GNU General Public License [as published by the Free Software
        Foundation]"""),
    Template("lgpl notice", "lgpl", """
        under the terms of the GNU Lesser General Public License [as published by the Free Software
        Foundation]"""),
    Template("library gpl notice", "lgpl", """
        under the terms of the GNU Library General Public License [as published by the Free Software
        Foundation]"""),
    Template("agpl notice", "agpl", """
        under the terms of the GNU Affero General Public License [as published by the Free Software
        Foundation]"""),
    Template("gpl-3 mention", "gpl-3", "GNU General Public License[,] version 3"),
    Template("gpl-2 mention", "gpl-2", "GNU General Public License[,] version 2"),
    Template("creative commons by-nc", "cc-by-nc", """
        Creative Commons Attribution [-] NonCommercial [{0-2} International] License"""),
    Template("creative commons by", "cc-by", """
        Creative Commons Attribution [{1-1} International] License"""),
)

_MARKUP = re.compile(r"\[|\]|\{(\d+)-(\d+)\}|[^\[\]{]+")


class WordAutomaton:
    """All templates in one automaton; ``find`` follows it from every possible first word."""

    def __init__(self, templates: tuple[Template, ...]):
        self.templates = templates
        self.step: list[dict[bytes, set[int]]] = []
        self.any: list[set[int]] = []
        self.skip: list[set[int]] = []
        starts, self.accepts = [], {}
        for number, template in enumerate(templates):
            start, end = self._compile(template)
            if end in self._closed({start}):
                raise ValueError(f"template {template.name!r} has no mandatory wording")
            starts.append(start)
            self.accepts[end] = number
        self.start = self._closed(set(starts))
        if any(self.any[s] for s in self.start):
            raise ValueError("a template has to begin with given wording")
        self.first = {word for s in self.start for word in self.step[s]}

    def _state(self) -> int:
        self.step.append({})
        self.any.append(set())
        self.skip.append(set())
        return len(self.step) - 1

    def _compile(self, template: Template) -> tuple[int, int]:
        start = at = self._state()
        open_groups = []
        for part in _MARKUP.finditer(template.wording):
            if part[0] == "[":
                open_groups.append(at)
            elif part[0] == "]":
                end = self._state()
                self.skip[at].add(end)
                self.skip[open_groups.pop()].add(end)
                at = end
            elif part[1]:
                least, most = int(part[1]), int(part[2])
                end = self._state()
                for i in range(most + 1):
                    if i >= least:
                        self.skip[at].add(end)
                    if i < most:
                        after = self._state()
                        self.any[at].add(after)
                        at = after
                at = end
            else:
                for word in alnum_words(part[0].encode()):
                    after = self._state()
                    self.step[at].setdefault(word, set()).add(after)
                    at = after
        if open_groups:
            raise ValueError(f"template {template.name!r} has an open bracket")
        return start, at

    def _closed(self, states: set[int]) -> set[int]:
        """``states`` and all that are reached from them without a word."""
        closed, new = set(states), list(states)
        while new:
            for after in self.skip[new.pop()] - closed:
                closed.add(after)
                new.append(after)
        return closed

    def find(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, start, stop) for each template and first word, with the longest match."""
        found = []
        for start in [i for i, word in enumerate(words) if word in self.first]:
            states, longest = self.start, {}
            for i in range(start, len(words)):
                states = self._closed({after for s in states
                                       for after in (*self.step[s].get(words[i], ()), *self.any[s])})
                if not states:
                    break
                longest |= {self.accepts[s]: i + 1 for s in states if s in self.accepts}
            found += [(number, start, stop) for number, stop in sorted(longest.items())]
        return found


def license_places(docs: DataFrame, templates: tuple[Template, ...] = (*MENTIONS, *NOTICES),
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_license_words, places`` for every row of ``docs``.

    ``places`` lists every template at every word where it begins to match:
    ``name, label, start, stop`` in words from 0, ``stop`` not included.
    ``n_license_words`` counts the words inside any of them.  Null and empty
    texts have no words.  Other columns are ignored.
    """
    found_type = pa.struct([
        ("n_words", pa.int64()), ("n_license_words", pa.int64()),
        ("places", pa.list_(pa.struct([("name", pa.string()), ("label", pa.string()),
                                       ("start", pa.int64()), ("stop", pa.int64())])))])
    automaton = docs.sparkSession.sparkContext.broadcast(WordAutomaton(templates))

    @F.arrow_udf("n_words bigint, n_license_words bigint, places array<struct<name: string, "
                 "label: string, start: bigint, stop: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            words = alnum_words(value or b"")
            found = automaton.value.find(words)
            inside = {i for _, start, stop in found for i in range(start, stop)}
            rows.append({"n_words": len(words), "n_license_words": len(inside), "places": [
                {"name": templates[n].name, "label": templates[n].label, "start": a, "stop": b}
                for n, a, b in found]})
        return pa.array(rows, found_type)

    return (docs.select(F.col(doc_id).alias("doc_id"), scan(F.col(text).cast("binary")).alias("found"))
            .select("doc_id", "found.*"))
