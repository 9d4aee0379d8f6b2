"""Deterministic weighted finite-state transducers that emit one output symbol per input symbol."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

type Arc[Symbol] = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer[Symbol]:
    """Maps each state and input symbol to a next state, output symbol and weight. The start state is 0."""

    arcs: Sequence[Mapping[Symbol, Arc[Symbol]]]

    @classmethod
    def of(
        cls,
        transition_fn: Callable[[Hashable, Symbol], Arc[Symbol]],
        start: Hashable,
        alphabet: Iterable[Symbol],
    ):
        """Build a transducer by evaluating `transition_fn` for every state reachable from `start`."""
        alphabet, states, arcs = list(alphabet), [start], []
        while len(arcs) < len(states):
            outgoing = {
                symbol: transition_fn(states[len(arcs)], symbol) for symbol in alphabet
            }
            states.extend(
                dict.fromkeys(
                    state for state, _, _ in outgoing.values() if state not in states
                )
            )
            arcs.append(
                {
                    symbol: (states.index(state), *rest)
                    for symbol, (state, *rest) in outgoing.items()
                }
            )
        return cls(arcs)

    def then(self, other: "Transducer[Symbol]") -> "Transducer[Symbol]":
        """Compose with `other`, feeding this transducer's output into it and multiplying the weights."""

        def composed_transition(state: tuple[int, int], symbol: Symbol) -> Arc[Symbol]:
            first_state, intermediate, first_weight = self.arcs[state[0]][symbol]
            second_state, output, second_weight = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer.of(composed_transition, (0, 0), self.arcs[0])

    def run(self, symbols: Iterable[Symbol]) -> Iterator[tuple[Symbol, float]]:
        """Yield the output symbol and arc weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
