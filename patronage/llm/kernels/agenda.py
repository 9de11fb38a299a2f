"""Byte-pair encoding (BPE): merge adjacent symbols into pieces, highest-scoring pair first."""

import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add

from patronage.llm.kernels import piece_vocabulary as kinds
from patronage.llm.kernels.piece_vocabulary import SPACE_MARK, Vocabulary

# Sentinel that stops a user-defined symbol from merging with a neighbor. It never occurs in text.
_FROZEN = "\ud800"


class BpeMerger:
    """Encodes normalized text as token ids in `O(n log n)` time for `n` characters."""

    def __init__(self, vocabulary: Vocabulary):
        mergeable = vocabulary.ids_of(kinds.NORMAL, kinds.USER_DEFINED, kinds.UNUSED)
        self.costs = {
            piece: -vocabulary.scores[token_id] for piece, token_id in mergeable.items()
        }
        user_defined = vocabulary.ids_of(kinds.USER_DEFINED)
        self.ids = mergeable | {
            piece + _FROZEN: token_id for piece, token_id in user_defined.items()
        }
        self.unused = vocabulary.ids_of(kinds.UNUSED).keys()
        self.unknown_id = vocabulary.kinds.index(kinds.UNKNOWN)
        self.byte_ids = [
            token_id for _, token_id in sorted(vocabulary.ids_of(kinds.BYTE).items())
        ]
        user_pattern = "|".join(
            map(re.escape, sorted(user_defined, key=len, reverse=True))
        )
        self.first_symbols = (
            re.compile(f"({user_pattern})|(.)", re.DOTALL) if user_defined else None
        )

    def encode(self, text: str) -> list[int]:
        """Return token ids. Unknown characters use byte fallback, or else one `<unk>` per run."""
        if self.first_symbols:
            symbols = [
                char or user_symbol + _FROZEN
                for user_symbol, char in self.first_symbols.findall(text)
            ]
        else:
            symbols = list(text)
        unused_splits = self._merge(symbols)
        ids = list(map(self.ids.get, filter(None, symbols)))
        if not unused_splits and None not in ids:
            return ids
        ids = [
            token_id
            for symbol in filter(None, symbols)
            for token_id in self._spelled(symbol, unused_splits)
        ]
        return [
            token_id
            for prev_id, token_id in pairwise([None, *ids])
            if not prev_id == token_id == self.unknown_id
        ]

    def _merge(self, symbols: list[str]) -> dict[str, tuple[str, str]]:
        """Merge in place, leaving empty strings. Return the source pair of each unused piece.

        A heap holds the adjacent pairs that form a piece, ordered by descending score and then left
        to right. Stale entries, whose symbols have since changed, are skipped when popped.
        """
        costs = self.costs
        end = len(symbols)
        unused_splits = {}
        pairs = enumerate(map(add, symbols, symbols[1:]))
        heap = [(costs[piece], left, piece) for left, piece in pairs if piece in costs]
        heapify(heap)
        prev_links = list(range(-1, end))
        next_links = list(range(1, end + 1))
        while heap:
            _, left, piece = heappop(heap)
            right = next_links[left]
            if right == end or symbols[left] + symbols[right] != piece:
                continue
            if piece in self.unused:
                unused_splits[piece] = symbols[left], symbols[right]
            prev_index = prev_links[left]
            next_index = next_links[right]
            symbols[left], next_links[left], prev_links[next_index] = (
                piece,
                next_index,
                left,
            )
            symbols[right], next_links[right] = "", end
            if prev_index >= 0 and (candidate := symbols[prev_index] + piece) in costs:
                heappush(heap, (costs[candidate], prev_index, candidate))
            if next_index < end and (candidate := piece + symbols[next_index]) in costs:
                heappush(heap, (costs[candidate], left, candidate))
        return unused_splits

    def _spelled(
        self, symbol: str, unused_splits: dict[str, tuple[str, str]]
    ) -> list[int]:
        if symbol in unused_splits:
            return [
                token_id
                for part in unused_splits[symbol]
                for token_id in self._spelled(part, unused_splits)
            ]
        if symbol in self.ids:
            return [self.ids[symbol]]
        if self.byte_ids:
            return [
                self.byte_ids[byte] for byte in symbol.replace(" ", SPACE_MARK).encode()
            ]
        return [self.unknown_id]
