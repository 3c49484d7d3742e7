"""Brute-force reference implementations used to verify the operators."""

import re
import unicodedata
from collections.abc import Iterable
from fractions import Fraction


def edit_distance(source: str, target: str) -> int:
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        current = [row]
        for column, target_char in enumerate(target):
            substitution_cost = previous[column] + (source_char != target_char)
            current.append(
                min(substitution_cost, previous[column + 1] + 1, current[-1] + 1)
            )
        previous = current
    return previous[-1]


def plain(name: str) -> str:
    return re.sub(r"[ \t\r\n]+", " ", unicodedata.normalize("NFC", name).lower()).strip(
        " "
    )


def find_connected_components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    edges = [(src, dst) for src, dst in edges if src != dst]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[src] != roots[dst] for src, dst in edges):
        for src, dst in edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def compute_sigma_clipped_stats(
    values: list[float], sigmas: int = 3
) -> tuple[int, int, float, float, float]:
    """Return the input count, then the count, mean, min and max after iterative sigma clipping."""
    remaining = [Fraction(str(value)) for value in values]
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / max(
            len(remaining) - 1, 1
        )
        inliers = [
            value for value in remaining if (value - mean) ** 2 <= sigmas**2 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                float(mean),
                float(min(remaining)),
                float(max(remaining)),
            )
        remaining = inliers
