"""Vectorized byte-pair encoding (BPE): tokenize greedily, verify, and fall back to exact merging for words that fail.

Words are passed as a flat array of base symbol ids, along with the number of symbols in each word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from matchloom.llm.batches import counts_to_offsets

_NO_MERGE_RANK = np.iinfo(np.int64).max
_INSIDE_TOKEN = -1
_TOKENS_PER_BATCH = 4_096


class MergeTable:
    """A tokenizer's BPE merge rules, given in rank order as rows of (left id, right id, merged id)."""

    def __init__(self, merges: np.ndarray, vocab_size: int) -> None:
        left_ids, right_ids, self._merged = merges.T
        ranks = np.arange(len(merges))
        self._n_ids = vocab_size
        self._pairs = pd.Index(left_ids * vocab_size + right_ids)
        self._born, self._left, self._right = np.full((3, vocab_size), -1)
        (
            self._born[self._merged],
            self._left[self._merged],
            self._right[self._merged],
        ) = (ranks, left_ids, right_ids)
        if (self._born[self._merged] != ranks).any() or (
            self._born[merges[:, :2]] >= ranks[:, None]
        ).any():
            raise ValueError(
                "every token must come from one merge, ranked after those of its parts"
            )
        self._edges, self._token_at = self._build_trie()

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each word's offsets into it. Words must be non-empty."""
        tokens = self.propose(symbols, lengths)
        failed = self.refute(tokens, lengths)
        fallback_mask = np.repeat(failed, lengths)
        tokens[fallback_mask] = self.merge(symbols[fallback_mask], lengths[failed])
        starts = np.flatnonzero(tokens != _INSIDE_TOKEN)
        return tokens[starts], np.searchsorted(starts, counts_to_offsets(lengths))

    def propose(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokenize each word by greedy longest match. Each token id is stored at the position of its first symbol."""
        offsets = counts_to_offsets(lengths)
        remaining = np.repeat(offsets[1:], lengths) - np.arange(len(symbols))
        longest = symbols.copy()
        widths = np.ones(len(symbols), np.int64)
        positions = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(positions):
            active = remaining[positions] > depth
            positions = positions[active]
            nodes = nodes[active]
            edges = self._edges.get_indexer(
                nodes * self._n_ids + symbols[positions + depth]
            )
            positions = positions[edges >= 0]
            edges = edges[edges >= 0]
            nodes = edges + self._n_ids
            tokens = self._token_at[edges]
            depth = depth + 1
            is_terminal = tokens >= 0
            longest[positions[is_terminal]], widths[positions[is_terminal]] = (
                tokens[is_terminal],
                depth,
            )

        proposed = np.full(len(symbols), _INSIDE_TOKEN)
        positions = offsets[:-1]
        while len(positions):
            proposed[positions] = longest[positions]
            positions = (positions + widths[positions])[
                widths[positions] < remaining[positions]
            ]
        return proposed

    def refute(self, proposed: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose proposed tokenization differs from exact BPE.

        A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding of its own
        text (Berglund and van der Merwe, 2023). Each pair is checked by undoing its merges in reverse rank order. It is
        invalid if the subtokens at the boundary would have merged with each other before either's next merge.
        """
        starts = np.flatnonzero(proposed != _INSIDE_TOKEN)
        word_ids = np.repeat(np.arange(len(lengths)), lengths)[starts]
        pair_idx = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        word_ids = word_ids[pair_idx]
        left = proposed[starts[pair_idx]]
        right = proposed[starts[pair_idx + 1]]
        failed = np.zeros(len(lengths), bool)
        rank_limit = np.full(len(pair_idx), _NO_MERGE_RANK)
        while len(word_ids):
            failed[word_ids[self._ranks(left, right) < rank_limit]] = True
            active = ~failed[word_ids] & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            word_ids = word_ids[active]
            left = left[active]
            right = right[active]
            left_is_later = self._born[left] > self._born[right]
            # Merges of equal rank apply left to right, so a tie with the right token also invalidates the pair.
            rank_limit = np.where(
                left_is_later, self._born[left], self._born[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return failed

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Run exact BPE by repeatedly applying each word's lowest-rank merge. The output layout matches `propose`."""
        result = np.full(len(symbols), _INSIDE_TOKEN)
        tokens = symbols.copy()
        positions = np.arange(len(symbols))
        while len(lengths):
            offsets = counts_to_offsets(lengths)
            ranks = self._ranks(tokens, np.roll(tokens, -1))
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            min_ranks = np.repeat(np.minimum.reduceat(ranks, offsets[:-1]), lengths)
            active = min_ranks != _NO_MERGE_RANK
            result[positions[~active]] = tokens[~active]

            merge_idx = np.flatnonzero(active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_starts) % 2 == 0]
            tokens[merge_idx], active[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                False,
            )
            lengths = np.add.reduceat(active, offsets[:-1])
            tokens = tokens[active]
            positions = positions[active]
            lengths = lengths[lengths > 0]
        return result

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Clearing the sign bit maps the -1 of an unknown pair to `_NO_MERGE_RANK`."""
        return self._pairs.get_indexer(left * self._n_ids + right) & _NO_MERGE_RANK

    def _build_trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that encode to themselves. Return its edges and the token each completes, or -1.

        A base symbol's node id is its symbol id, and edge `e` leads to node `self._n_ids + e`.
        """
        symbols, lengths = self._spell(self._merged)
        starts = counts_to_offsets(lengths)[:-1]
        batches = zip(
            np.split(symbols, starts[_TOKENS_PER_BATCH::_TOKENS_PER_BATCH]),
            range(0, len(starts), _TOKENS_PER_BATCH),
        )
        encoded = np.concatenate(
            [
                self.merge(batch, lengths[i : i + _TOKENS_PER_BATCH])
                for batch, i in batches
            ]
        )
        reachable = encoded[starts] == self._merged
        tokens = self._merged[reachable]
        positions = starts[reachable]
        ends = (starts + lengths - 1)[reachable]

        nodes = symbols[positions]
        n_nodes = self._n_ids
        edges = []
        edge_tokens = []
        while len(positions):
            positions = positions + 1
            level_edges, edge_idx = np.unique(
                nodes * self._n_ids + symbols[positions], return_inverse=True
            )
            active = positions < ends
            edges.append(level_edges)
            edge_tokens.append(np.full(len(level_edges), -1))
            edge_tokens[-1][edge_idx[~active]] = tokens[~active]
            nodes = n_nodes + edge_idx[active]
            n_nodes = n_nodes + len(level_edges)
            tokens = tokens[active]
            positions = positions[active]
            ends = ends[active]
        return pd.Index(np.concatenate(edges)), np.concatenate(edge_tokens)

    def _spell(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expand tokens into a flat array of base symbols, and return it with the symbol count of each token."""
        symbols = tokens
        token_idx = np.arange(len(tokens))
        while (is_merged := self._born[symbols] >= 0).any():
            parents = symbols[is_merged]
            left_idx = counts_to_offsets(1 + is_merged)[:-1][is_merged]
            symbols = np.repeat(symbols, 1 + is_merged)
            token_idx = np.repeat(token_idx, 1 + is_merged)
            symbols[left_idx], symbols[left_idx + 1] = (
                self._left[parents],
                self._right[parents],
            )
        return symbols, np.bincount(token_idx)
