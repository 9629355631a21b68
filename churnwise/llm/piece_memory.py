"""Remember what was worked out for pieces of text, as most pieces of a corpus occur again and again."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import Any

#: Pieces remembered by a worker in each of two generations.
REMEMBERED_PIECES = 60_000


class PieceMemory:
    """Results of ``learn`` by piece, in bounded memory.

    Once the younger generation is full it becomes the older one, and the pieces used again move back.
    So frequent pieces stay, and those not met for long are forgotten.
    """

    def __init__(self, learn: Callable[[list], Iterable[Any]], size: int = REMEMBERED_PIECES):
        self.learn, self.size = learn, size
        self.recent: dict[Hashable, Any] = {}
        self.older: dict[Hashable, Any] = {}

    def recall(self, texts: Sequence[Sequence[Hashable]]) -> Callable[[Hashable], Any]:
        """A lookup that knows all pieces of these texts; it is good until the next call."""
        wanted = set().union(*texts)
        missing = wanted.difference(self.recent)
        if len(self.recent) + len(missing) > self.size:
            self.older, self.recent, missing = self.recent, {}, wanted
        again = {piece: self.older[piece] for piece in missing if piece in self.older}
        self.recent.update(again)
        new = list(missing.difference(again))
        if new:
            self.recent.update(zip(new, self.learn(new)))
        return self.recent.__getitem__
