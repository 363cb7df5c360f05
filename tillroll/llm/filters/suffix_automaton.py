"""A generalised suffix automaton that finds windows of benchmark items in a stream of words.

It accepts every contiguous word sequence of any item, with a state count linear in total item length
(Blumer et al., "Complete inverted files for efficient text retrieval and analysis", 1987).
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Suffix automaton over ``(item_id, symbols)`` pairs. Symbol sequences must be non-empty.

    A *window* is ``window`` consecutive symbols of an item, or the entire item if it is shorter.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[int]]], window: int):
        self._window = window
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        for _, symbols in items:
            state = _ROOT
            for symbol in symbols:
                state = self._extend(state, symbol)

        # A state accepts one substring of each length in its range, so it represents at most one
        # full window. A short item is always the longest substring of its state.
        self._full_windows: dict[int, set] = defaultdict(set)
        self._short_items: dict[int, set] = defaultdict(set)
        for item_id, symbols in items:
            for state, length in self._walk(symbols):
                if length == window:
                    self._full_windows[state].add(item_id)
                elif length == len(symbols):
                    self._short_items[state].add(item_id)

        self._nearest_short = [_ROOT] * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._longest.__getitem__):
            inherited = self._nearest_short[self._links[state]]
            self._nearest_short[state] = (
                state if state in self._short_items else inherited
            )

    def occurrences(self, symbols: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """Yield ``(start, end, item_ids)`` for every window found in the stream."""
        for end, (state, length) in enumerate(self._walk(symbols), 1):
            if length == self._window:
                yield end - length, end, self._full_windows[state]
            short_state = self._nearest_short[state]
            while short_state != _ROOT:
                if self._longest[short_state] <= length:
                    yield end - self._longest[short_state], end, self._short_items[
                        short_state
                    ]
                short_state = self._nearest_short[self._links[short_state]]

    def _walk(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match at each symbol, capped at ``window``."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        state = length = 0
        for symbol in symbols:
            while state != _ROOT and symbol not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = min(length + 1, self._window)
                if max_lengths[suffix_links[state]] >= length:
                    state = suffix_links[state]
            yield state, length

    def _extend(self, last_state: int, symbol: int) -> int:
        if symbol in self._moves[last_state]:
            return self._exact_target(last_state, symbol)
        new_state = self._add_state({}, _ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self._moves[state]:
            self._moves[state][symbol] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` followed by ``symbol``.

        Clones the transition's target state if necessary.
        """
        target = self._moves[state][symbol]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
