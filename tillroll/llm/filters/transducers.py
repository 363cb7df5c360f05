"""Deterministic weighted finite-state transducers that emit one symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# (next state, output symbol, transition weight)
Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table with one arc per state and input symbol. The initial state is 0."""

    arcs: list[list[Arc]]

    @classmethod
    def build(
        cls, transition: Callable[..., Arc], start: Hashable, n_symbols: int
    ) -> "Transducer":
        """Tabulate ``transition(state, symbol)`` for every state reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        while len(arcs) < len(states):
            state_arcs = [
                transition(states[len(arcs)], symbol) for symbol in range(n_symbols)
            ]
            for target, _, _ in state_arcs:
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
            arcs.append(
                [
                    (state_ids[target], int(output), weight)
                    for target, output, weight in state_arcs
                ]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``, multiplying weights."""

        def transition(states: tuple[int, int], symbol: int) -> Arc:
            next_state, intermediate, weight = self.arcs[states[0]][symbol]
            other_next_state, output, other_weight = other.arcs[states[1]][intermediate]
            return (next_state, other_next_state), output, weight * other_weight

        return self.build(transition, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
