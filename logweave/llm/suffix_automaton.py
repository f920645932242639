"""Suffix automaton over any hashable symbols, for one or several sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Every path from state 0 spells a stretch of an added sequence.

    ``step[s]`` maps symbols to states, ``length[s]`` is the longest stretch of
    state s, ``link[s]`` the state of its longest suffix outside s.
    """

    def __init__(self) -> None:
        self.step: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: Iterable[Hashable]) -> list[int]:
        """Add a sequence; returns the state of each of its prefixes."""
        states, last = [], 0
        for symbol in sequence:
            last = self._extend(last, symbol)
            states.append(last)
        return states

    def _extend(self, last: int, symbol: Hashable) -> int:
        step, link, length = self.step, self.link, self.length
        known = step[last].get(symbol)
        if known is not None:
            return known if length[known] == length[last] + 1 else self._split(last, symbol, known)
        new = self._state({}, length[last] + 1)
        while last != -1 and symbol not in step[last]:
            step[last][symbol] = new
            last = link[last]
        if last == -1:
            link[new] = 0
        else:
            target = step[last][symbol]
            link[new] = (target if length[target] == length[last] + 1
                         else self._split(last, symbol, target))
        return new

    def _split(self, last: int, symbol: Hashable, target: int) -> int:
        """Separate the stretches of ``target`` that end a longer sequence from the shorter ones."""
        step, link = self.step, self.link
        part = self._state(dict(step[target]), self.length[last] + 1)
        link[part], link[target] = link[target], part
        while last != -1 and step[last].get(symbol) == target:
            step[last][symbol] = part
            last = link[last]
        return part

    def _state(self, step: dict, length: int) -> int:
        self.step.append(step)
        self.link.append(-1)
        self.length.append(length)
        return len(self.step) - 1
