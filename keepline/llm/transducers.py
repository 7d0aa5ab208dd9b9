"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

# (output symbol, target state, weight)
Arc = tuple[str, Any, float]


@dataclass(frozen=True)
class Transducer:
    """A transducer with numbered states, starting at 0. Each has ``arcs`` keyed by input symbol and a final weight."""

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    finals: Sequence[float]

    @classmethod
    def tabulate(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        transition: Callable[[Any, str], Iterable[Arc]],
        final_weight: Callable[[Any], float] = lambda state: 1.0,
    ) -> Self:
        """Build a transducer from all states reachable from ``start`` via ``transition``."""
        states, state_ids, arcs = [start], {start: 0}, []

        def get_state_id(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        def build_arcs(state: Hashable, symbol: str) -> list[Arc]:
            return [
                (output, get_state_id(target), weight)
                for output, target, weight in transition(state, symbol)
            ]

        while len(arcs) < len(states):
            arcs.append(
                {symbol: build_arcs(states[len(arcs)], symbol) for symbol in alphabet}
            )
        return cls(arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: Self) -> Self:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(pair: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for intermediate, first_target, first_weight in self.arcs[pair[0]][symbol]:
                for output, second_target, second_weight in other.arcs[pair[1]][
                    intermediate
                ]:
                    yield output, (
                        first_target,
                        second_target,
                    ), first_weight * second_weight

        def final_weight(pair: tuple[int, int]) -> float:
            return self.finals[pair[0]] * other.finals[pair[1]]

        return self.tabulate(list(self.arcs[0]), (0, 0), transition, final_weight)

    def weigh(self, symbols: Iterable[str]) -> float:
        """Return the total weight of all paths that accept ``symbols``, using the forward algorithm."""
        state_weights = {0: 1.0}
        for symbol in symbols:
            next_weights = defaultdict(float)
            for state, state_weight in state_weights.items():
                for _, target, weight in self.arcs[state][symbol]:
                    next_weights[target] += state_weight * weight
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
