"""Batched Viterbi segmentation of words.

Words of equal length form the rows of a matrix and are processed together, one character at a time.
Rolling hashes of their substrings are looked up in the sorted piece keys, a vectorised argmax picks
the best piece ending at each position, and that piece's length is stored as the backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their
sum is meaningless. However, a segmentation matches the BPE output if and only if every pair of
adjacent pieces remains split when BPE is applied to that pair alone. A BPE transition therefore
scores zero if this holds and negative infinity otherwise, and the only valid path gives the BPE ids.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd

from cardsieve.llm.piece_model import HASH_FACTOR, HASH_SEED, NO_PIECE, PieceModel

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Segmenter:
    """Segments words into subword pieces using the given model."""

    model: PieceModel

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the piece id ending at each position of a code point matrix, or ``NO_PIECE``."""
        n_words, length = words.shape
        lattice = self._lattice(words)
        rows = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_ids = np.full((length + 1, n_words), self.model.unknown_id)
        backpointers = np.zeros((length + 1, n_words), np.int16)
        for end in range(1, length + 1):
            pieces = lattice[:end, end - 1][
                ::-1
            ]  # Longest first, so ties prefer the longer piece.
            lengths = np.arange(len(pieces), 0, -1)
            scores = best_scores[end - lengths] + self._step_scores(
                last_ids[end - lengths], pieces
            )
            best_idx = scores.argmax(axis=0)
            best_scores[end], last_ids[end] = (
                scores[best_idx, rows],
                pieces[best_idx, rows],
            )
            backpointers[end] = lengths[best_idx]

        piece_ids = np.full(words.shape, NO_PIECE)
        ends = np.full(n_words, length)
        while len(rows):
            piece_ids[rows, ends - 1] = last_ids[ends, rows]
            ends = ends - backpointers[ends, rows]
            rows, ends = rows[ends > 0], ends[ends > 0]
        return piece_ids

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build a lattice of piece ids (or ``NO_PIECE``) by piece length, end position and word.

        A substring is extended only while it is a prefix of some piece. A hash match is exact if
        the last character also matches, since it then extends the unique prefix with the prior hash.
        """
        keys = self.model.keys
        n_words = len(words)
        chars = words.T.ravel()
        positions = np.arange(words.size)
        hashes = np.full(words.size, HASH_SEED, np.uint64)
        layers = []
        while len(positions):
            hashes = hashes * HASH_FACTOR + chars[positions]
            idx = np.minimum(np.searchsorted(keys.hashes, hashes), len(keys.hashes) - 1)
            matched = (keys.hashes[idx] == hashes) & (
                keys.last_characters[idx] == chars[positions]
            )
            layers.append(np.full(words.size, NO_PIECE, np.int32))
            layers[-1][positions[matched]] = keys.ids[idx[matched]]
            matched &= positions + n_words < words.size
            positions = positions[matched] + n_words
            hashes = hashes[matched]
        layers[0][layers[0] == NO_PIECE] = self.model.unknown_id
        return np.reshape(layers, (len(layers), -1, n_words))

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if not self.model.is_bpe:
            return self._unigram_scores[pieces]
        has_piece = pieces != NO_PIECE
        codes, pairs = pd.factorize(prev_pieces[has_piece] << 32 | pieces[has_piece])
        scores = np.full(pieces.shape, -np.inf)
        scores[has_piece] = np.fromiter(map(self._pair_score, pairs.tolist()), float)[
            codes
        ]
        return scores

    @cached_property
    def _unigram_scores(self) -> np.ndarray:
        """Scores indexed by piece id, with an extra final entry for ``NO_PIECE``."""
        scores = np.append(self.model.scores, -np.inf)
        scores[self.model.unknown_id] = (
            min(self.model.score_of.values()) - _UNKNOWN_PENALTY
        )
        return scores

    @cached_property
    def _pair_score(self) -> Callable[[int], float]:
        @lru_cache(_PAIR_CACHE_SIZE)
        def score_pair(packed_pair: int) -> float:
            return (
                0.0 if self.model.stay_apart(*divmod(packed_pair, 1 << 32)) else -np.inf
            )

        return score_pair
