"""Optimal segmentation of words into pieces: a Viterbi pass driven by an Aho-Corasick automaton.

The automaton scans each word once. At each position its output links list the pieces that end
there, and each of them relaxes the best score of that position.

For a unigram model the score is the sum of the pieces' log probabilities. The scores of a BPE
model are merge priorities, and summing them would give ids that its language model never saw.
For BPE, a transition therefore has zero cost if running the merges on the two pieces' characters
reproduces those two pieces, and is disallowed otherwise. Exactly one path uses only allowed
transitions: the one that BPE merging produces.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd

from corater.llm.piece_model import NORMAL, PieceModel
from corater.llm.ragged import Ragged

# Words up to this length use the vectorized path; the rare longer ones are processed one by one.
MAX_VECTORIZED_LENGTH = 48

PAIR_CACHE_SIZE = 1 << 19

_ROOT, _NO_PIECE, _NEVER = 0, -1, -math.inf


@dataclass(frozen=True)
class PieceAutomaton:
    """An Aho-Corasick automaton with one state for each prefix of a piece.

    Per state, ``edges`` holds the parent state and character that lead to it, ``failures`` the
    state of its longest proper suffix and ``outputs`` its longest matching piece, which is the
    unknown piece at the root. Per piece, ``links`` holds the longest piece that is a proper suffix.
    """

    edges: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> "PieceAutomaton":
        """Build the automaton from a model's normal pieces."""
        ids = model.ids(NORMAL)
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: str, lookup: dict[str, int], default: int) -> int:
            while text and text not in lookup:
                text = text[1:]
            return lookup.get(text, default)

        links = np.full(len(model.pieces), _NO_PIECE)
        links[list(ids.values())] = [
            find_longest_suffix(piece[1:], ids, _NO_PIECE) for piece in ids
        ]
        return cls(
            np.array(
                [-1]
                + [states[text[:-1]] << 21 | ord(text[-1]) for text in prefixes[1:]]
            ),
            np.array(
                [find_longest_suffix(text[1:], states, _ROOT) for text in prefixes]
            ),
            np.array(
                [find_longest_suffix(text, ids, model.unknown) for text in prefixes]
            ),
            links,
        )


class Segmenter:
    """Segments batches of words. The unknown piece doubles as the start-of-word sentinel."""

    def __init__(self, model: PieceModel, automaton: PieceAutomaton):
        self._automaton = automaton
        self._edges = pd.Index(automaton.edges)
        self._unknown = model.unknown
        self._merges_pairs = model.merges_pairs
        self._priorities = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.ids(NORMAL).items()
        }
        self._spellings = [
            piece if piece in self._priorities else "" for piece in model.pieces
        ]
        self._lengths = np.array([max(len(piece), 1) for piece in self._spellings])
        self._scores = (
            np.zeros(len(model.scores))
            if model.merges_pairs
            else np.array(model.scores)
        )
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def __call__(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the piece ids of each word, and the last character of each of those pieces."""
        last_pieces = np.zeros(len(words.values), np.int64)
        self._relax_in_step(words, last_pieces)
        for word_index in np.flatnonzero(words.lengths > MAX_VECTORIZED_LENGTH):
            words.holding(last_pieces)[word_index][:] = self._relax_one(
                words[word_index].tolist()
            )
        on_path = np.zeros(len(last_pieces), bool)
        starts = words.offsets[:-1]
        ends = words.offsets[1:] - 1
        while len(ends):
            on_path[ends] = True
            ends = ends - self._lengths[last_pieces[ends]]
            starts, ends = starts[ends >= starts], ends[ends >= starts]
        return words.holding(last_pieces).keep(on_path), words.values[on_path]

    def _relax_in_step(self, words: Ragged, last_pieces: np.ndarray) -> None:
        """Run the vectorized Viterbi forward pass on short words, filling ``last_pieces`` in place."""
        best_scores = np.full(len(last_pieces), -np.inf)
        is_short = words.lengths <= MAX_VECTORIZED_LENGTH
        positions = words.offsets[:-1][is_short]
        stops = words.offsets[1:][is_short]
        states = np.full(len(positions), _ROOT)
        for step in range(words.lengths[is_short].max(initial=0)):
            states = self._next_states(states, words.values[positions])
            ends = positions
            pieces = self._automaton.outputs[states]
            while len(ends):
                lengths = self._lengths[pieces]
                is_first = lengths > step
                prev_ends = ends - lengths
                scores = (
                    np.where(is_first, 0, best_scores[prev_ends]) + self._scores[pieces]
                )
                improved = np.flatnonzero(scores > best_scores[ends])
                prev_pieces = np.where(
                    is_first[improved], self._unknown, last_pieces[prev_ends[improved]]
                )
                improved = improved[self._allowed(prev_pieces, pieces[improved])]
                best_scores[ends[improved]], last_pieces[ends[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = self._automaton.links[pieces]
                linked = np.flatnonzero(pieces != _NO_PIECE)
                ends, pieces = ends[linked], pieces[linked]
            active = np.flatnonzero(positions + 1 < stops)
            positions = positions[active] + 1
            stops = stops[active]
            states = states[active]

    def _next_states(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(states << 21 | characters)
        unmatched = np.flatnonzero((next_states < 0) & (states != _ROOT))
        if len(unmatched):
            failure_states = self._automaton.failures[states[unmatched]]
            next_states[unmatched] = self._next_states(
                failure_states, characters[unmatched]
            )
        return np.maximum(next_states, _ROOT)

    def _relax_one(self, characters: list[int]) -> list[int]:
        """Return the last piece of the best path to each character of a single word."""
        state = _ROOT
        best_scores = [0.0]
        last_pieces = [self._unknown]
        for character in characters:
            while (
                edge := state << 21 | character
            ) not in self._edges and state != _ROOT:
                state = int(self._automaton.failures[state])
            state = self._edges.get_loc(edge) if edge in self._edges else _ROOT
            best_score = _NEVER
            best_piece = _NO_PIECE
            piece = int(self._automaton.outputs[state])
            while piece != _NO_PIECE:
                prev_index = -self._lengths[piece]
                score = best_scores[prev_index] + self._scores[piece]
                if score > best_score and self._may_follow(
                    last_pieces[prev_index] << 32 | piece
                ):
                    best_score, best_piece = score, piece
                piece = int(self._automaton.links[piece])
            best_scores.append(best_score)
            last_pieces.append(best_piece)
        return last_pieces[1:]

    def _allowed(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        codes, pairs = pd.factorize(prev_pieces << 32 | pieces)
        return np.fromiter(map(self._may_follow, pairs.tolist()), bool)[codes]

    def _stay_apart(self, pair: int) -> bool:
        """Check that BPE reproduces both pieces from their characters. Always true for unigram."""
        left, right = (self._spellings[piece] for piece in divmod(pair, 1 << 32))
        if not (self._merges_pairs and right):
            return True
        symbols = list(left + right)
        get_priority = self._priorities.get
        scores = [get_priority(a + b, _NEVER) for a, b in pairwise(symbols)] + [_NEVER]
        boundary = len(left) - 1
        while (best_score := max(scores)) > _NEVER:
            if (index := scores.index(best_score)) == boundary:
                return False
            boundary -= index < boundary
            merged = symbols[index] = symbols[index] + symbols.pop(index + 1)
            del scores[index]
            if index + 1 < len(symbols):
                scores[index] = get_priority(merged + symbols[index + 1], _NEVER)
            if index:
                scores[index - 1] = get_priority(symbols[index - 1] + merged, _NEVER)
        return symbols == ([left, right] if left else [right])
