"""Encoding texts unit by unit, with the ids of frequent units remembered.

Byte-level tokenizers never join text across a single space between two
visible characters, so a text can be cut before each such space and the parts
encoded on their own. Most parts are common words, whose ids are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: A single space between two characters that are not white space.
CUT = re.compile(r"(?<=\S) (?=\S)")
#: Units remembered before those not seen since the last time are forgotten.
MOST_UNITS = 200_000


class UnitEncoder:
    """Encodes texts with ``encode``, which turns a list of units into the ids of each as bytes."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self.encode = encode
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers; null counts as empty."""
        units = [CUT.split(t) if t else [] for t in texts]
        heads = self.encode([u[0] for u in units if u])
        for own in units:
            if own:
                own[0] = None
        if len(self.known) > MOST_UNITS:
            self.known, self.older = {}, self.known
        missing = set().union(*units) - self.known.keys() - {None}
        self.known.update((u, self.older[u]) for u in missing & self.older.keys())
        new = list(missing - self.older.keys())
        self.known.update(zip(new, self.encode([f" {u}" for u in new]), strict=True))
        head, look_up = iter(heads), self.known.__getitem__
        return [b"".join([next(head), *map(look_up, own[1:])]) if own else b"" for own in units]
