"""SentencePiece normalisation rules, such as NFKC, parsed from a precompiled character map.

SentencePiece applies the longest matching rule at each position. The ``tokenizers`` library matches
by grapheme instead, so it drops stacked accents and leaves Hangul letters uncomposed.
"""

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator


class CharacterMap:
    """Normalises text by applying the longest matching rule, from left to right."""

    def __init__(self, charsmap: bytes, symbols: tuple[str, ...] = ()) -> None:
        """Load the rules. ``symbols`` are preserved even where a longer rule would match."""
        rules = {
            old: new
            for old, new in _read_rules(charsmap)
            if not old.startswith(symbols)
        }
        self._rules = rules | {symbol: symbol for symbol in symbols}
        self._longest = max(map(len, self._rules), default=0)
        single_chars = _build_char_class(
            source for source in self._rules if len(source) == 1
        )
        continuation_chars = _build_char_class(
            "".join(source[1:] for source in self._rules)
        )
        # Every rule match lies entirely within one run, so runs can be rewritten independently.
        self._runs = re.compile(f".{continuation_chars}+|{single_chars}", re.DOTALL)

    def __call__(self, text: str) -> str:
        return self._runs.sub(lambda match: "".join(self._rewrite(match[0])), text)

    def _rewrite(self, run: str) -> Iterator[str]:
        start = 0
        while start < len(run):
            source = run[start : start + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            yield self._rules.get(source, source)
            start += len(source)


def _build_char_class(characters: Iterable[str]) -> str:
    escaped = re.escape("".join(sorted(set(characters))))
    return f"[{escaped}]" if escaped else r"[^\s\S]"


def _read_rules(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield the source and target of each rule in a precompiled character map.

    The sources form a double-array trie of 32-bit units, whose leaves point into the targets that
    follow it. A unit holds a label in bits 0 to 7, a leaf flag in bit 8, and the offset of its
    children from bit 10 on, which bit 9 scales by 256. Bit 31 marks a unit that is a leaf's value.
    """
    (trie_size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{trie_size // 4}I", charsmap, 4)
    targets = charsmap[4 + trie_size :]
    children = defaultdict(list)
    for node, unit in enumerate(units):
        if unit & 0xFF and not unit >> 31:
            children[node ^ (unit & 0xFF)].append(node)

    stack = [(0, b"")]
    while stack:
        node, source = stack.pop()
        unit = units[node]
        base = node ^ (unit >> 10) * (256 if unit & 0x200 else 1)
        if unit & 0x100:
            start = units[base] & 0x7FFFFFFF
            yield source.decode(), targets[start : targets.index(0, start)].decode()
        stack += [(child, source + bytes([child ^ base])) for child in children[base]]
