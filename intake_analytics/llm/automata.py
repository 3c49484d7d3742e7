"""Probabilistic automata for string formats, inferred from examples by state merging.

Uses ALERGIA (Carrasco and Oncina, 1994). States count emissions per character but transition on
character class, so random characters do not increase the prefix tree's fan-out.
"""

import math
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "+/",
    "_-",
    ".",
    "=",
)
ALPHABET = "".join(CHAR_CLASSES)
END = len(ALPHABET)
# Total pseudocount per state, spread over all symbols to avoid zero probabilities.
SMOOTHING = 1.0
# Per-symbol prior count for the background model, to avoid overfitting small samples.
BACKGROUND_PRIOR = 5.0

_SYMBOLS = bytes.maketrans(ALPHABET.encode(), bytes(range(END)))
_CLASS_OF = [index for index, chars in enumerate(CHAR_CLASSES) for _ in chars]
_CLASS_STARTS = np.cumsum([0, *map(len, CHAR_CLASSES)])


class State:
    """Automaton state with symbol and end-of-string counts, and a successor per character class.

    A state can be initialized with the remaining ``suffix`` of one example. States along the suffix
    are created lazily, so a long example does not allocate one state per character.
    """

    def __init__(self, suffix: memoryview | None = None) -> None:
        self.counts = np.zeros(END + 1)
        self._rest = suffix
        if suffix is not None:
            self.counts[suffix[0] if suffix else END] = 1

    @cached_property
    def successors(self) -> dict[int, "State"]:
        return {_CLASS_OF[self._rest[0]]: State(self._rest[1:])} if self._rest else {}

    def visits(self) -> float:
        return self.counts.sum()

    def probabilities(self) -> np.ndarray:
        """Return emission probabilities; smoothing grows with a class's distinct symbols seen."""
        smoothed = []
        for counts in np.split(self.counts, _CLASS_STARTS[1:]):
            weights = counts + max(1, np.count_nonzero(counts)) ** 2 / len(counts)
            smoothed.append(counts.sum() * weights / weights.sum())
        return (np.concatenate(smoothed) + SMOOTHING / (END + 1)) / (
            self.visits() + SMOOTHING
        )


class Automaton(NamedTuple):
    """Log-probability and transition tables indexed by state and symbol. The start state is 0."""

    log_probabilities: list[list[float]]
    successors: list[list[int]]

    def log_likelihood(self, symbols: bytes) -> float:
        state, total = 0, 0.0
        for symbol in symbols:
            total += self.log_probabilities[state][symbol]
            state = self.successors[state][symbol]
        return total + self.log_probabilities[state][END]


def encode_symbols(value: str) -> bytes:
    """Encode each character as its index in ``ALPHABET``."""
    if value.strip(ALPHABET):
        raise ValueError(f"a value holds characters other than {ALPHABET}")
    return value.encode().translate(_SYMBOLS)


def infer_format(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Build a prefix tree from the examples and merge statistically indistinguishable states.

    Candidates and merge targets are tried in descending order of visit count, so that sparse
    suffixes merge into the format's main loop rather than into its fixed prefix.
    """
    retained_states = [_build_prefix_tree(examples)]
    while frontier := list(_frontier(retained_states)):
        parent, label, candidate = max(frontier, key=lambda edge: edge[2].visits())
        for state in sorted(retained_states, key=State.visits, reverse=True):
            if _are_compatible(state, candidate, significance):
                parent.successors[label] = state
                _merge_subtree(candidate, state)
                break
        else:
            retained_states.append(candidate)
    return _compile_automaton(retained_states)


def infer_background_model(examples: Iterable[str]) -> Automaton:
    """Fit a model conditioned only on the previous character class, so it cannot learn a format."""
    start, *class_states = states = [State() for _ in range(1 + len(CHAR_CLASSES))]
    for state in states:
        state.counts += BACKGROUND_PRIOR
        state.successors = dict(enumerate(class_states))
    for example in examples:
        _count_path(start, example)
    return _compile_automaton(states)


def uniform_log_likelihood(symbols: bytes) -> float:
    """Return the log-likelihood under a uniform distribution over the character classes used."""
    num_chars = sum(
        len(CHAR_CLASSES[label]) for label in {_CLASS_OF[symbol] for symbol in symbols}
    )
    return -len(symbols) * math.log(num_chars) - math.log(len(symbols))


def _build_prefix_tree(examples: Iterable[str]) -> State:
    root = State()
    for example in examples:
        _merge_subtree(State(memoryview(encode_symbols(example))), root)
    return root


def _count_path(state: State, example: str) -> None:
    for symbol in encode_symbols(example):
        state.counts[symbol] += 1
        state = state.successors[_CLASS_OF[symbol]]
    state.counts[END] += 1


def _frontier(retained_states: list[State]) -> Iterator[tuple[State, int, State]]:
    for parent in retained_states:
        for label, child in sorted(parent.successors.items()):
            if child not in retained_states:
                yield parent, label, child


def _are_compatible(state: State, subtree: State, significance: float) -> bool:
    """Check that symbol and class frequencies agree within the Hoeffding bound at every depth."""
    stack = [(state, subtree)]
    margin = math.sqrt(math.log(2 / significance) / 2)
    while stack:
        left, right = stack.pop()
        sampling_error = left.visits() ** -0.5 + right.visits() ** -0.5
        # Safe to prune: frequency differences are at most 1, and subtree visits never grow with depth.
        if margin * right.visits() ** -0.5 >= 1:
            continue
        diffs = left.counts / left.visits() - right.counts / right.visits()
        max_diff = max(
            np.abs(diffs).max(), np.abs(np.add.reduceat(diffs, _CLASS_STARTS)).max()
        )
        if max_diff > margin * sampling_error:
            return False
        shared_labels = left.successors.keys() & right.successors.keys()
        stack += [
            (left.successors[label], right.successors[label]) for label in shared_labels
        ]
    return True


def _merge_subtree(subtree: State, target_root: State) -> None:
    stack = [(subtree, target_root)]
    while stack:
        source, target = stack.pop()
        target.counts += source.counts
        while source.successors:
            label, child = source.successors.popitem()
            if label in target.successors:
                stack.append((child, target.successors[label]))
            else:
                target.successors[label] = child


def _compile_automaton(states: list[State]) -> Automaton:
    """Compile states into lookup tables. Unseen transitions lead to a uniform sink state."""
    sink = State()
    indices = {state: index for index, state in enumerate([*states, sink])}
    return Automaton(
        [np.log(state.probabilities()).tolist() for state in indices],
        [
            [indices[state.successors.get(label, sink)] for label in _CLASS_OF]
            for state in indices
        ],
    )
