"""Batched byte-pair encoding (BPE): tokenize greedily, verify, and fall back to exact merging.

A token sequence is the BPE encoding of its word if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, 2023). A cheap candidate can
therefore be verified without replaying the merges.
"""

import heapq
from functools import cached_property

import numpy as np
import pandas as pd

from cotally.llm.arrays import (
    row_indices_to_offsets,
    offsets_to_row_indices,
    run_start_mask,
)

NO_MERGE = np.iinfo(np.int32).max

# Maximum word length for vectorized encoding. Longer words would stall the batch and their greedy
# tokenization is rarely correct, so they are merged individually.
LOCKSTEP_SYMBOLS = 96


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class MergeTable:
    """A vocabulary's BPE merge rules: rows of left, right and merged token ids, ordered by rank."""

    def __init__(self, merges: np.ndarray, alphabet: list[int], n_tokens: int):
        self._left, self._right, self._merged = merges.astype(np.int32).T
        ranks = np.arange(len(merges), dtype=np.int32)
        self._born = np.full(n_tokens, -1, np.int32)
        self._born[self._merged] = ranks
        max_input_ranks = np.maximum(self._born[self._left], self._born[self._right])
        if (self._born[self._merged] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._pairs = pd.Index(_pair_keys(self._left, self._right))
        self._build_trie(
            merges[self.compatible(self._left, self._right, ranks)], alphabet
        )

    def _build_trie(self, merges: np.ndarray, alphabet: list[int]) -> None:
        """Build a trie of the tokens that re-encode to themselves. Edge i leads to node i + 1."""
        token_symbols = {symbol: (symbol,) for symbol in alphabet}
        for left, right, token in merges.tolist():
            if left in token_symbols and right in token_symbols:
                token_symbols[token] = token_symbols[left] + token_symbols[right]
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node << 32 | symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[terminal_nodes] = list(token_symbols)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words given as single-byte tokens, returning token ids and per-word offsets."""
        word_idx = offsets_to_row_indices(offsets)
        lengths = np.diff(offsets)
        is_long = lengths > LOCKSTEP_SYMBOLS
        is_short = (lengths > 0) & ~is_long
        encoded = self.propose(symbols, offsets[:-1][is_short], offsets[1:][is_short])

        starts = np.flatnonzero(encoded >= 0)
        pair_idx = np.flatnonzero(word_idx[starts[:-1]] == word_idx[starts[1:]])
        left_pos = starts[pair_idx]
        right_pos = starts[pair_idx + 1]
        failed = np.zeros(len(lengths), bool)
        failed[
            word_idx[left_pos[~self.compatible(encoded[left_pos], encoded[right_pos])]]
        ] = True

        fallback_pos = np.flatnonzero(failed[word_idx])
        encoded[fallback_pos] = self._merge_in_lockstep(
            symbols[fallback_pos], word_idx[fallback_pos]
        )
        for word in np.flatnonzero(is_long):
            span = slice(offsets[word], offsets[word + 1])
            encoded[span] = self._merge_by_heap(symbols[span].tolist())
        starts = np.flatnonzero(encoded >= 0)
        return encoded[starts], row_indices_to_offsets(word_idx[starts], len(lengths))

    def propose(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Tokenize by greedy longest match, returning the token starting at each symbol, or -1."""
        encoded = np.full(len(symbols), -1, np.int32)
        while len(starts):
            match_ends = starts + 1
            word_idx = np.arange(len(starts))
            nodes = np.zeros(len(starts), np.int64)
            pos = starts
            while len(word_idx):
                nodes = self._edges.get_indexer(_pair_keys(nodes, symbols[pos])) + 1
                tokens, pos = self._token_at[nodes], pos + 1
                hits = np.flatnonzero(tokens >= 0)
                encoded[starts[word_idx[hits]]], match_ends[word_idx[hits]] = (
                    tokens[hits],
                    pos[hits],
                )
                active = np.flatnonzero((nodes > 0) & (pos < stops[word_idx]))
                word_idx = word_idx[active]
                nodes = nodes[active]
                pos = pos[active]
            starts = match_ends[match_ends < stops]
            stops = stops[match_ends < stops]
        return encoded

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE,
    ) -> np.ndarray:
        """Check that no merge with a rank below `rank_limit` crosses each token pair's boundary.

        Undo the merges of both tokens, latest first. At each step, the pair at the boundary must
        not have a merge that precedes the one just undone. Merges of equal rank apply from left to
        right.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            ranks = np.maximum(self._born[left], self._born[right])
            active = np.flatnonzero(~crosses_boundary & (ranks >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            ranks = ranks[active]
            undo_right = self._born[right] == ranks
            left = np.where(undo_right, left, self._right[ranks])
            right = np.where(undo_right, self._left[ranks], right)
            rank_limit = ranks + undo_right
        return is_compatible

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_pair_keys(left, right))
        return np.where(ranks < 0, NO_MERGE, ranks)

    def _merge_in_lockstep(
        self, symbols: np.ndarray, word_idx: np.ndarray
    ) -> np.ndarray:
        """Run exact vectorized BPE, applying each word's leftmost lowest-rank merge per step."""
        encoded = symbols.copy()
        pos = np.arange(len(symbols))
        while len(pos):
            tokens = encoded[pos]
            is_word_start = run_start_mask(word_idx[pos])
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[np.roll(is_word_start, -1)] = NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(pos)), np.flatnonzero(is_word_start)
            )
            has_merge = best >> 32 != NO_MERGE
            rank, merge_idx = np.divmod(best[has_merge], 2**32)
            encoded[pos[merge_idx]], encoded[pos[merge_idx + 1]] = (
                self._merged[rank],
                -1,
            )
            pos = pos[has_merge[np.cumsum(is_word_start) - 1] & (encoded[pos] >= 0)]
        return encoded

    @cached_property
    def _rank_by_key(self) -> dict[int, int]:
        return {key: rank for rank, key in enumerate(self._pairs.tolist())}

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on one word of any length, using a min-heap and a linked list of tokens."""
        end, heap = len(tokens), []
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_merge_rank(pos: int) -> int | None:
            if pos < 0 or next_pos[pos] == end:
                return None
            return self._rank_by_key.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        def push_merge(pos: int) -> None:
            if (rank := get_merge_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(end):
            push_merge(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return tokens
