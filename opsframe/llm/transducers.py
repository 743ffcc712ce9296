"""Compose weighted finite-state transducers and use the result to score symbol sequences."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

# A transducer maps a state and input symbol to outgoing arcs: (next state, output symbol, weight). The start state
# is 0. Multiple arcs are nondeterministic branches, and a branch is dropped when it has no arc for a later symbol.
Arcs = Iterator[tuple[Hashable, int, float]]
Transducer = Callable[[Hashable, int], Arcs]


class Cascade:
    """Lazy composition of transducers into one transition table, each consuming the previous one's output.

    Composed states are tuples of component states, added as the input reaches them. Weights multiply across the
    transducers, and a path's score is the sum of the weights of its arcs whose final output symbol is `counted`.
    """

    def __init__(self, transducers: Sequence[Transducer], counted: int, end: int):
        self._transducers = transducers
        self._counted = counted
        self._end = end
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple] = []
        self._arcs: list[dict[int, list[tuple[int, float]]]] = []
        self._number_of((0,) * len(transducers))

    def score(self, symbols: Iterable[int]) -> float:
        """Return the minimum score over all paths that consume `symbols` followed by `end`."""
        scores = {0: 0.0}
        for symbol in (*symbols, self._end):
            next_scores = {}
            for state, total in scores.items():
                if (arcs := self._arcs[state].get(symbol)) is None:
                    arcs = self._arcs[state][symbol] = self._compose(
                        self._states[state], symbol
                    )
                for next_state, weight in arcs:
                    if (
                        next_state not in next_scores
                        or total + weight < next_scores[next_state]
                    ):
                        next_scores[next_state] = total + weight
            scores = next_scores
        return min(scores.values())

    def _compose(self, state: tuple, symbol: int) -> list[tuple[int, float]]:
        arcs = [((), symbol, 1.0)]
        for transducer, component_state in zip(self._transducers, state):
            arcs = [
                ((*target, next_state), output_symbol, product * weight)
                for target, input_symbol, product in arcs
                for next_state, output_symbol, weight in transducer(
                    component_state, input_symbol
                )
            ]
        return [
            (self._number_of(target), product * (output == self._counted))
            for target, output, product in arcs
        ]

    def _number_of(self, state: tuple) -> int:
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._arcs.append({})
        return self._numbers[state]
