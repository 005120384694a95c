"""The best split of a word that is too long for the relational lattice, in one pass over it all."""

import heapq
from array import array
from collections import deque

from traitmill.llm.piece_lattice import PieceTable

# Costs are whole multiples of this, so that equal splits tie exactly at any length.
_COST_UNIT = 2**-32


class LongWordSplitter:
    """Splits words of any length by the rules of `segment_words`."""

    def __init__(self, table: PieceTable, merge_order: bool):
        def cost(score: float) -> int:
            return round(max(-score, 0) / _COST_UNIT)

        self._ids = {piece: at for piece, at, _ in table.pieces}
        self._costs = {piece: cost(score) for piece, _, score in table.pieces}
        self._unknown_cost, self._longest = cost(table.unknown_score), max(
            map(len, self._ids)
        )
        self._table = table
        self._merge_order = merge_order

    def ids(self, word: str) -> list[int]:
        """The ids of the word's best split."""
        sizes = self._merged(word) if self._merge_order else self._viterbi(word)
        ids, end = [], len(word)
        while end:
            ids += reversed(self._spelled(word[end - sizes[end] : end]))
            end -= sizes[end]
        return ids[::-1]

    def _viterbi(self, word: str) -> array:
        """The length of the last piece on the cheapest path to each position."""
        sizes = array("i", [0])
        recent = deque([0], self._longest)
        for end in range(1, len(word) + 1):
            best = None
            for start, before in enumerate(recent, end - len(recent)):
                cost = self._costs.get(word[start:end])
                if cost is None and start == end - 1:
                    cost = self._unknown_cost
                if cost is not None and (best is None or before + cost < best):
                    best, size = before + cost, end - start
            recent.append(best)
            sizes.append(size)
        return sizes

    def _merged(self, word: str) -> array:
        """The length of the piece that ends at each position, merging best and leftmost first."""
        ending = array("i", [0] + [1] * len(word))
        starting = array("i", [1] * len(word) + [0])
        pairs = []

        def offer(cut: int) -> None:
            start = cut - ending[cut]
            end = cut + starting[cut]
            if (
                start < cut < end
                and (cost := self._costs.get(word[start:end])) is not None
            ):
                heapq.heappush(pairs, (cost, start, cut, end))

        for cut in range(1, len(word)):
            offer(cut)
        while pairs:
            _, start, cut, end = heapq.heappop(pairs)
            if (cut - ending[cut], cut + starting[cut]) == (start, end):
                ending[cut] = starting[cut] = 0
                starting[start] = ending[end] = end - start
                offer(start)
                offer(end)
        return ending

    def _spelled(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        if self._table.first_byte_id is None:
            return [self._table.unknown_id]
        return [self._table.first_byte_id + byte for byte in piece.encode()]
