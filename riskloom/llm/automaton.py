"""Byte-pair encoding as a deterministic automaton over tokens (Berglund, Martens and van der Merwe, 2024).

The automaton accepts exactly the token sequences that BPE can produce, so it accepts one tokenization per word.
It starts as a single state that accepts any byte sequence. Each merge of ``u`` and ``v`` then adds an arc ``uv``
parallel to every path ``u``, ``v``, and a copy of the target state of ``u`` with its arc ``v`` removed.

All arcs with the same label lead to the same state. The transition table therefore stores a ``target`` per token
and one bit per (state, token) pair. Tokens that are allowed in the same states share a bit column.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import lengths_to_offsets

# A symbol is a byte value. This offset is added to a word's last byte if the vocabulary marks word ends.
WORD_END = 256
NO_TOKEN = -1
# Each symbol spans two trie levels, which keeps the branching factor small.
_BRANCHES = 23
_DEAD, _ROOT = 0, 1


class _SharedIndexMap:
    """Copy-on-write map from token to row or column index. Tokens share an index until a merge distinguishes them."""

    def __init__(self, num_tokens: int):
        # Index 0 has an extra reference because it is also the start state, which no merge may modify.
        self.number = [0] * num_tokens
        self.users = [num_tokens + 1]

    def follow(self, token: int, source_token: int) -> None:
        self.number[token] = self.number[source_token]
        self.users[self.number[source_token]] += 1

    def detach(self, token: int) -> tuple[int, int]:
        """Assign the token a new index if its current one is shared. Return the old and new indices."""
        old_index = self.number[token]
        if self.users[old_index] > 1:
            self.users[old_index] -= 1
            self.number[token] = len(self.users)
            self.users.append(1)
        return old_index, self.number[token]


def _apply_merges(
    num_tokens: int, merges: Sequence[tuple[int, int, int]]
) -> tuple[tuple[np.ndarray, ...], set[int]]:
    """Return the transition table and the unreachable tokens, whose merges are ruled out by earlier ones."""
    states = _SharedIndexMap(num_tokens)
    columns = _SharedIndexMap(num_tokens)
    updates = []
    for left, right, merged in merges:
        states.follow(merged, right)
        columns.follow(merged, left)
        # Merges apply left to right, so a token that merges with itself is never followed by the merged token.
        forbidden = (right, merged) if left == right else (right,)
        updates.append(
            (states.detach(left), [columns.detach(token) for token in forbidden])
        )

    arcs = np.full((len(columns.users) // 8 + 1, len(states.users)), 255, np.uint8)
    unreachable = set()
    for (left, right, merged), ((old_state, state), forbidden) in zip(
        merges, updates, strict=True
    ):
        byte, bit = divmod(forbidden[0][0], 8)
        if (
            left in unreachable
            or right in unreachable
            or not arcs[byte, old_state] >> bit & 1
        ):
            unreachable.add(merged)
        if state != old_state:
            arcs[:, state] = arcs[:, old_state]
        for old_column, column in forbidden:
            clear_mask = 255 ^ (1 << column % 8)
            if column != old_column:
                copied_bits = (
                    arcs[old_column // 8] >> old_column % 8 & 1
                ) << column % 8
                arcs[column // 8] = arcs[column // 8] & clear_mask | copied_bits
            arcs[column // 8, state] &= clear_mask
    return (
        np.array(states.number, np.int32),
        np.array(columns.number, np.int32),
        arcs,
    ), unreachable


def _build_trie(
    num_tokens: int, vocab: Mapping[int, Sequence[int]]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children = {}
    token_by_node = {}
    longest_prefix = np.full(num_tokens, NO_TOKEN, np.int32)
    for token in sorted(vocab, key=lambda token: len(vocab[token])):
        node = _ROOT
        for symbol in vocab[token]:
            if node in token_by_node:
                longest_prefix[token] = token_by_node[node]
            for branch in divmod(symbol, _BRANCHES):
                node = children.setdefault(node * _BRANCHES + branch, len(children) + 2)
        token_by_node[node] = token

    trie = np.full((len(children) + 2) * _BRANCHES, _DEAD, np.int32)
    trie[list(children)] = list(children.values())
    node_tokens = np.full(len(children) + 2, NO_TOKEN, np.int32)
    node_tokens[list(token_by_node)] = list(token_by_node.values())
    return trie, node_tokens, longest_prefix


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE transition table, with a trie for finding the tokens that match at each position in a word.

    ``shorter`` maps each token to the longest token that is a proper prefix of it.
    """

    target: np.ndarray
    column: np.ndarray
    arcs: np.ndarray
    trie: np.ndarray
    spelt: np.ndarray
    shorter: np.ndarray
    length: np.ndarray
    marks_word_ends: bool

    @classmethod
    def compile(
        cls, vocab: Mapping[int, Sequence[int]], merges: Sequence[tuple[int, int, int]]
    ) -> Self:
        """Build the automaton from a token-to-symbols mapping and (left, right, merged) triples in rank order."""
        known_tokens = {token for token, symbols in vocab.items() if len(symbols) == 1}
        marks_word_ends = any(symbols[-1] >= WORD_END for symbols in vocab.values())
        if len(known_tokens) != 256 + WORD_END * marks_word_ends:
            raise ValueError("The vocabulary must have a token for every byte.")
        for left, right, merged in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or merged in known_tokens
            ):
                raise ValueError(
                    "Each merge must make a new token from bytes or from tokens of earlier merges."
                )
            known_tokens.add(merged)

        # Reserve an extra entry so that NO_TOKEN is a valid index. Its target is the start state.
        num_tokens = max(vocab) + 2
        length = np.zeros(num_tokens, np.int32)
        length[list(vocab)] = [len(symbols) for symbols in vocab.values()]
        transitions, unreachable = _apply_merges(num_tokens, merges)
        reachable_vocab = {token: vocab[token] for token in known_tokens - unreachable}
        return cls(
            *transitions,
            *_build_trie(num_tokens, reachable_vocab),
            length,
            marks_word_ends
        )

    def allows(self, previous: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Return, element-wise, whether the target state of ``previous`` has an arc for ``token``."""
        column = self.column[token]
        return (
            self.arcs[column >> 3, self.target[previous]] >> (column & 7) & 1
        ).astype(bool)

    def _longest_tokens(
        self, symbols: np.ndarray, is_word_end: np.ndarray
    ) -> np.ndarray:
        high, low = np.divmod(symbols, _BRANCHES)
        longest = np.full(len(symbols), NO_TOKEN, np.int32)
        position = np.arange(len(symbols))
        node = np.full(len(symbols), _ROOT, np.int32)
        depth = 0
        while len(position):
            node = self.trie[
                self.trie[node * _BRANCHES + high[position]] * _BRANCHES + low[position]
            ]
            token = self.spelt[node]
            matched = np.flatnonzero(token != NO_TOKEN)
            longest[position[matched] - depth] = token[matched]
            active = np.flatnonzero((node != _DEAD) & ~is_word_end[position])
            position = position[active] + 1
            node = node[active]
            depth = depth + 1
        return longest

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word, vectorized across words. Words must be non-empty.

        Uses greedy longest match with backtracking. Each prefix of a word has only one accepted path, so no
        position is entered twice and the running time is linear in the word length.
        """
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        offsets = np.frombuffer(words.buffers()[1], np.int32)[
            words.offset : words.offset + len(words) + 1
        ]
        symbols = np.frombuffer(words.buffers()[2], np.uint8)[
            offsets[0] : offsets[-1]
        ].astype(np.int16)
        starts = offsets[:-1] - offsets[0]
        ends = offsets[1:] - offsets[0]
        is_word_end = np.zeros(len(symbols), bool)
        is_word_end[ends - 1] = True
        symbols[ends - 1] += WORD_END * self.marks_word_ends

        outgoing_arc = self._longest_tokens(symbols, is_word_end)
        incoming_arc = np.full(len(symbols), NO_TOKEN, np.int32)
        on_path = np.zeros(len(symbols), bool)
        position, end = starts.astype(np.int64), ends
        while len(position):
            token = outgoing_arc[position]
            previous = incoming_arc[position]
            must_backtrack = token == NO_TOKEN
            on_path[position] = can_advance = ~must_backtrack & self.allows(
                previous, token
            )
            position = (
                position
                + can_advance * self.length[token]
                - must_backtrack * self.length[previous]
            )
            retry_positions = position[~can_advance]
            outgoing_arc[retry_positions] = self.shorter[outgoing_arc[retry_positions]]
            active = position < end
            advanced = can_advance & active
            incoming_arc[position[advanced]] = token[advanced]
            position, end = position[active], end[active]
        token_counts = np.add.reduceat(on_path, starts, dtype=np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), pa.array(outgoing_arc[on_path])
        )
