"""Byte-pair merges as a forward table over the prefixes of a word.

For every prefix of a word exactly one token can be its last: the token before
it is the last of the shorter prefix, and merging the two side by side leaves
both as they are. So the tokens of a word follow from the tables of its prefixes,
and words with a common prefix share those tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

#: Entries after which a cache of pairs or words starts anew.
CACHE_ENTRIES = 300_000


def merge(symbols: Sequence, rank: Callable) -> list:
    """Merge neighbours, lowest ``rank(left, right)`` first and leftmost on ties."""
    symbols = list(symbols)
    ranks = [rank(a, b) for a, b in zip(symbols, symbols[1:])]
    while (least := min((r for r in ranks if r is not None), default=None)) is not None:
        at = ranks.index(least)
        symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        del ranks[at]
        if at:
            ranks[at - 1] = rank(symbols[at - 1], symbols[at])
        if at < len(ranks):
            ranks[at] = rank(symbols[at], symbols[at + 1])
    return symbols


class Neighbours:
    """Tells which tokens can stand side by side."""

    def __init__(self, rank: Callable, symbols: Callable, entries: int = CACHE_ENTRIES):
        self.rank, self.symbols, self.entries, self.known = rank, symbols, entries, {}

    def allowed(self, left, right) -> bool:
        """``left`` may be None for the start of a word."""
        key = left, right
        if key not in self.known:
            if len(self.known) >= self.entries:
                self.known.clear()
            whole = right if left is None else left + right
            wanted = [right] if left is None else [left, right]
            self.known[key] = merge(self.symbols(whole), self.rank) == wanted
        return self.known[key]
