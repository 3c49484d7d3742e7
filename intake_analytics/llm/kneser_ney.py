"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted arrays.

An n-gram's key packs its characters, hashed to 15 bits each, with the last in the lowest bits.
Shifting a key gives its context and masking gives its suffix, so the model needs no strings.
Symbol 0 pads the start of a text. The estimates follow Chen and Goodman (1998), with one discount
per order.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from intake_analytics.llm.batches import run_bounds

ORDER = 4
SYMBOL_BITS = 15
SYMBOLS = 2**SYMBOL_BITS - 1


class SortedTable(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class NgramLevel(NamedTuple):
    """The discounted probability of each n-gram and the backoff weight of each context."""

    discounted: SortedTable
    left_over: SortedTable


class CharacterModel(NamedTuple):
    """A character n-gram model with one level per order, starting with unigrams."""

    levels: list[NgramLevel]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last character, given its context."""
        probabilities = np.full(len(ngrams), 1 / SYMBOLS)
        for length, level in enumerate(self.levels, 1):
            keys = _suffixes(ngrams, length)
            probabilities *= level.left_over.get(keys >> SYMBOL_BITS, 1.0)
            probabilities += level.discounted.get(keys, 0.0)
        return -np.log2(probabilities)


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate a model from distinct highest-order n-grams and their counts.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    """
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    counts = counts[sort_indices]
    levels = []
    for length in range(ORDER, 0, -1):
        levels.insert(0, _estimate_level(ngrams, counts))
        ngrams, counts = np.unique(_suffixes(ngrams, length - 1), return_counts=True)
    return CharacterModel(levels)


def decode_lowercase(texts: pa.Array) -> list[str]:
    """Decode and lower-case UTF-8 texts for the models, replacing malformed bytes."""
    return [text.decode(errors="replace").lower() for text in texts.to_pylist()]


def ngram_keys(texts: Sequence[str]) -> np.ndarray:
    """Return the key of the n-gram ending at each character, concatenated across texts."""
    padding = "\0" * (ORDER - 1)
    joined = "".join(padding + text.replace("\0", " ") for text in texts)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
    symbols = np.where(code_points > SYMBOLS, code_points & SYMBOLS | 1, code_points)
    keys = np.zeros(len(symbols) - len(padding), np.int64)
    for offset in range(ORDER):
        keys <<= SYMBOL_BITS
        keys |= symbols[offset : offset + len(keys)]
    return keys[symbols[len(padding) :] > 0]


def _suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (1 << SYMBOL_BITS * length) - 1


def _estimate_level(ngrams: np.ndarray, counts: np.ndarray) -> NgramLevel:
    n1 = np.sum(counts == 1) + 1
    n2 = np.sum(counts == 2) + 1
    discount = n1 / (n1 + 2 * n2)
    bounds = run_bounds(ngrams >> SYMBOL_BITS)
    num_successors = np.diff(bounds)
    totals = np.add.reduceat(counts, bounds[:-1])
    return NgramLevel(
        SortedTable(ngrams, (counts - discount) / np.repeat(totals, num_successors)),
        SortedTable(
            ngrams[bounds[:-1]] >> SYMBOL_BITS, discount * num_successors / totals
        ),
    )
