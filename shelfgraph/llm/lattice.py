"""Batch Viterbi segmentation that reuses scores across common word prefixes.

Iterating over sorted words is a depth-first traversal of their trie. A node's forward score depends
only on its prefix, so advancing to the next word pops the nodes below the common prefix and scores
only the new ones.

A unigram model selects the highest-scoring path. A BPE model also restricts transitions: a piece may
follow another only if applying BPE to their concatenation reproduces the same two pieces. This leaves
exactly one path, which matches the result of applying BPE to the whole word.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

_NO_PIECE = -1
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_TRANSITIONS = 1_000_000


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which other model types do not support."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


class PieceLattice:
    """Segmentation lattice for a unigram or BPE model without user-defined symbols."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        self._pieces = [model.id_to_piece(i) for i in piece_ids]
        self._scores = [model.get_score(i) for i in piece_ids]
        self._ids = {
            self._pieces[i]: i
            for i in piece_ids
            if not any(check(i) for check in special_checks)
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError("The model has pieces that span words.")
        self._endings = {
            piece[start:]: _NO_PIECE
            for piece in self._ids
            for start in range(len(piece))
        } | self._ids
        self._unknown_id = model.unk_id()
        self._unknown_score = (
            min(self._scores[i] for i in self._ids.values()) - _UNKNOWN_PENALTY
        )
        self._byte_ids = [i for i in piece_ids if model.is_byte(i)]
        self._transitions: dict[int, bool] = {}
        self._is_unigram = _is_unigram(model)
        self.nodes_scored = 0

    def stands_alone(self, character: str) -> bool:
        """Return whether the character encodes independently of context, making it a safe split point."""
        return bool(self._byte_ids) and not any(
            character in piece for piece in self._ids
        )

    def segment(self, sorted_words: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word."""
        suffixes = self._endings
        scores = self._scores
        transitions = self._transitions
        vocab_size = len(scores)
        # Each trie node on the current path stores (forward score, last piece id, piece start offset).
        prev_word, path = "", [(0.0, _NO_PIECE, 0)]
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                is_known = suffixes.get(word[end - 1], _NO_PIECE) != _NO_PIECE
                best = (
                    -math.inf if is_known else path[-1][0] + self._unknown_score,
                    _NO_PIECE,
                    end - 1,
                )
                start = end - 1
                while (
                    start >= 0
                    and (piece_id := suffixes.get(word[start:end])) is not None
                ):
                    forward_score, left_id, _ = path[start]
                    if (
                        piece_id != _NO_PIECE
                        and (score := forward_score + scores[piece_id]) >= best[0]
                    ):
                        allowed = transitions.get(left_id * vocab_size + piece_id)
                        if (
                            allowed
                            or allowed is None
                            and self._may_follow(left_id, piece_id)
                        ):
                            best = (score, piece_id, start)
                    start -= 1
                path.append(best)
            self.nodes_scored += len(word) - prefix_len
            prev_word = word
            yield self._trace_back(word, path)

    def _trace_back(self, word: str, path: list[tuple]) -> list[int]:
        ids, end = [], len(word)
        while end:
            _, piece_id, end = path[end]
            if piece_id != _NO_PIECE:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += (self._byte_ids[byte] for byte in reversed(word[end].encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
        return ids[::-1]

    def _may_follow(self, left_id: int, right_id: int) -> bool:
        pair = [
            self._pieces[piece_id]
            for piece_id in (left_id, right_id)
            if piece_id != _NO_PIECE
        ]
        allowed = self._is_unigram or self._merged("".join(pair)) == pair
        if len(self._transitions) >= _MAX_CACHED_TRANSITIONS:
            self._transitions.clear()
        self._transitions[left_id * len(self._scores) + right_id] = allowed
        return allowed

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first, breaking ties by leftmost position."""
        symbols = list(text)
        while merges := [
            (-self._scores[piece_id], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if (piece_id := self._ids.get(left + right)) is not None
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols
