"""Word window hashing and span utilities. Spans are zero-based, half-open ``[start, end)``."""

import re
from collections.abc import Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

Span = tuple[int, int]

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
# Matches tokens delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


class WindowHasher:
    """Compute 64-bit multilinear hashes over sliding windows of ``width`` words."""

    def __init__(self, width: int) -> None:
        if width < 1:
            raise ValueError(f"a window needs at least one word, got {width}")
        self.width = width
        self._weights = hash_words([b"%d" % i for i in range(width)]) | np.uint64(1)

    def __call__(self, words: Sequence[bytes]) -> np.ndarray:
        """Return window hashes by start position, or an empty array if there are too few words."""
        return self.combine(hash_words(words), self.width)

    def or_whole(self, words: Sequence[bytes]) -> np.ndarray:
        """Hash each window, treating short input as one window. Empty input yields no hashes."""
        return self.combine(hash_words(words), min(self.width, len(words)))

    def combine(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        """Combine word hashes into window hashes for any ``width`` up to ``self.width``."""
        if not 0 < width <= len(word_hashes):
            return word_hashes[:0]
        return np.correlate(word_hashes, self._weights[:width])


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to buckets by their upper 32 bits, preserving sort order."""
    return (hashes >> 32) * np.uint64(num_buckets) >> 32


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def as_spans(records: list[dict] | None) -> list[Span]:
    """Convert a ``SPANS_SCHEMA`` value to a list of spans, treating null as empty."""
    return [(record["start"], record["end"]) for record in records or ()]


def remove_word_spans(text: bytes, word_pattern: str, spans: Sequence[Span]) -> str:
    """Remove already merged spans of ``word_pattern`` matches, preserving the remaining layout."""
    word_offsets = [match.span() for match in re.finditer(word_pattern.encode(), text)]
    keep_starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    keep_ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(keep_starts, keep_ends)
    ).decode(errors="replace")
