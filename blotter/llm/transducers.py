"""Deterministic weighted finite-state transducers with multiplicative real-valued weights."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

Symbol = TypeVar("Symbol", bound=Hashable)


@dataclass(frozen=True)
class Transducer(Generic[Symbol]):
    """A transducer whose `arc` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

    def then(self, other: Transducer[Symbol]) -> Transducer[Symbol]:
        """Compose with `other`, feeding it this transducer's output and multiplying the weights."""

        def composed_arc(states: tuple, symbol: Symbol) -> tuple[tuple, Symbol, float]:
            first_state, intermediate_symbol, first_weight = self.arc(states[0], symbol)
            second_state, output_symbol, second_weight = other.arc(
                states[1], intermediate_symbol
            )
            return (
                (first_state, second_state),
                output_symbol,
                first_weight * second_weight,
            )

        return Transducer((self.start, other.start), composed_arc)

    def tabulate(self, alphabet: Sequence[Symbol]) -> ArcTable:
        """Build the transition table of states reachable over `alphabet`. The start state is 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        arcs = []
        for state in states:
            row = []
            for symbol in alphabet:
                next_state, _, weight = self.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                row.append((state_ids[next_state], weight))
            arcs.append(row)
        return ArcTable(arcs)


@dataclass(frozen=True)
class ArcTable:
    """A transition table of (next state, weight), indexed by state id and input symbol index."""

    arcs: Sequence[Sequence[tuple[int, float]]]

    def weight(self, symbols: Iterable[int]) -> float:
        """Return the weight of the path that consumes `symbols` from the start state."""
        state, product = 0, 1.0
        for symbol in symbols:
            state, weight = self.arcs[state][symbol]
            product *= weight
        return product
