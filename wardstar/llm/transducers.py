"""Deterministic weighted finite-state transducers and their composition (Mohri, 1997)."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import Any, NamedTuple

# Maps (state, input symbol) to (next state, output symbol, weight).
TransitionRule = Callable[[Any, Any], tuple[Hashable, Hashable, float]]


class Arc(NamedTuple):
    state: int
    output: Hashable
    weight: float


@dataclass(frozen=True)
class Transducer:
    """A transition table of arcs indexed by state and input symbol. The initial state is 0."""

    arcs: tuple[dict[Hashable, Arc], ...]

    @classmethod
    def build(
        cls, rule: TransitionRule, start: Hashable, symbols: Iterable[Hashable]
    ) -> Transducer:
        """Build a transducer by applying `rule` to every state reachable from `start`."""
        symbols = list(symbols)
        states = [start]
        state_ids = {start: 0}
        arcs = []
        while len(arcs) < len(states):
            state_arcs = {}
            for symbol in symbols:
                next_state, output, weight = rule(states[len(arcs)], symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                state_arcs[symbol] = Arc(state_ids[next_state], output, weight)
            arcs.append(state_arcs)
        return cls(tuple(arcs))

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output to `other`, multiplying their weights."""

        def transition(
            states: tuple[int, int], symbol: Hashable
        ) -> tuple[Hashable, Hashable, float]:
            inner = self.arcs[states[0]][symbol]
            outer = other.arcs[states[1]][inner.output]
            return (inner.state, outer.state), outer.output, inner.weight * outer.weight

        return Transducer.build(transition, (0, 0), self.arcs[0])
