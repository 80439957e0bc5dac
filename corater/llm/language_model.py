"""A linear-chain conditional random field that labels each word with a language."""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from corater.llm.chain import Posterior
from corater.llm.ragged import CharacterLookupTable, Ragged, splitmix64

FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

# Training runs Adagrad on sequences built by concatenating word spans from random languages.
MIN_TRAINING_STEPS = 100
SPANS_PER_STEP = 256
SPANS_PER_CHAIN = 4
MEAN_SPAN_WORDS = 20
LEARNING_RATE = 0.2


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch of texts: lowercased runs of letters and marks.

    ``starts`` has one row of word offsets per text. ``codes`` gives each word's index in
    ``distinct``.
    """

    distinct: Ragged
    codes: np.ndarray
    starts: Ragged

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in characters."""
        return self.distinct.lengths[self.codes]


class WordTokenizer:
    """Splits a batch of texts into words, returning a ``TokenizedBatch``."""

    def __init__(self) -> None:
        self._lower = CharacterLookupTable(_lower_case_letter)

    def __call__(self, texts: pa.Array) -> TokenizedBatch:
        characters = Ragged.code_points(texts)
        lowered = self._lower(characters.values)
        words, starts = characters.holding(lowered).runs(lowered > 0)
        return TokenizedBatch(*words.distinct(), starts)


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with per-language ``weights`` for hashed word features and label ``transitions``.

    ``lexicon`` holds sorted word hashes, and ``listed_in`` encodes each word's set of languages.
    ``alphabet`` holds the letters seen in training.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    listed_in: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def untrained(
        cls,
        languages: Sequence[str],
        word_hashes: np.ndarray,
        codes: np.ndarray,
        alphabet: np.ndarray,
    ) -> "LanguageModel":
        """Create a zero-weight model with a lexicon of ``word_hashes`` and their ``codes``."""
        order = np.argsort(word_hashes)
        # Append a maximum-value sentinel so that binary searches always stay in bounds.
        return cls(
            tuple(languages),
            np.zeros((len(languages), 1 << FEATURE_BITS), np.float32),
            np.zeros((len(languages), len(languages))),
            np.append(word_hashes[order], np.uint64(2**64 - 1)),
            np.append(codes[order], np.uint64(0)),
            alphabet,
        )

    def parameters(self) -> np.ndarray:
        """Return one row per language: its feature weights followed by its transition weights."""
        return np.hstack([self.weights, self.transitions])

    def with_parameters(self, parameters: np.ndarray) -> "LanguageModel":
        """Return a copy of the model with the given ``parameters``."""
        weights, transitions = np.hsplit(parameters, [1 << FEATURE_BITS])
        return replace(
            self, weights=weights.astype(np.float32), transitions=transitions.copy()
        )

    def trained_on(
        self, texts: pa.Array, labels: np.ndarray, seed: int
    ) -> "LanguageModel":
        """Train a copy on all words of monolingual texts, spliced into code-switched sequences."""
        words = WordTokenizer()(texts)
        model = self.with_parameters(self.parameters())
        word_labels = words.starts.holding(np.repeat(labels, words.starts.lengths))
        if len(words.codes):
            model._train(words, word_labels, np.random.default_rng(seed))
        return model

    def known_letters(self, words: TokenizedBatch) -> np.ndarray:
        """Count the letters of each word that are in the model's alphabet."""
        is_known = np.isin(words.distinct.values, self.alphabet)
        return words.distinct.holding(is_known.astype(np.int64)).sums()[words.codes]

    def marginals(self, words: TokenizedBatch) -> np.ndarray:
        """Return the probability of each language (rows) per word (columns), given the full text."""
        scores = self._scores(*self._features(words.distinct)).take(words.codes, axis=1)
        return Posterior.infer(
            scores, self.transitions, words.starts.opens()
        ).marginals()

    def _features(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed index and word index of every n-gram, affix and lexicon feature."""
        ngrams = [splitmix64(words.values.astype(np.uint64))]
        shifted = words
        while len(ngrams) < max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH):
            shifted = shifted.shifted()
            ngrams.append(splitmix64(ngrams[-1] + shifted.values.astype(np.uint64)))
        starts = words.offsets[:-1]
        stops = words.offsets[1:]
        hashes = words.hashes()
        lexicon_indices = np.searchsorted(self.lexicon, hashes)
        word_features = [
            np.where(
                self.lexicon[lexicon_indices] == hashes,
                self.listed_in[lexicon_indices],
                0,
            )
        ]
        for size, ngram in enumerate(ngrams[:MAX_AFFIX_LENGTH], 1):
            word_features += [ngram[starts], ngram[np.maximum(stops - size, starts)]]
        word_features = [
            splitmix64(feature + np.uint64(i))
            for i, feature in enumerate(word_features, 1)
        ]
        feature_indices = np.concatenate(ngrams[:MAX_NGRAM_LENGTH] + word_features) >> (
            64 - FEATURE_BITS
        )
        word_indices = [words.owners()] * MAX_NGRAM_LENGTH + [
            np.arange(len(words))
        ] * len(word_features)
        return feature_indices.view(np.int64), np.concatenate(word_indices)

    def _scores(
        self, feature_indices: np.ndarray, word_indices: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(word_indices, weights[feature_indices])
                for weights in self.weights
            ]
        )

    def _train(
        self, words: TokenizedBatch, labels: Ragged, rng: np.random.Generator
    ) -> None:
        """Maximize the conditional log-likelihood in place with Adagrad.

        The gradient is the observed minus the expected feature counts.
        """
        weight_grad_sq, transition_grad_sq = map(
            np.ones_like, (self.weights, self.transitions)
        )
        for spans in _iter_training_batches(labels, rng):
            is_chain_start = Ragged(
                spans.values, spans.offsets[::SPANS_PER_CHAIN]
            ).opens()
            targets = np.eye(len(self.languages))[:, labels.values[spans.values]]
            feature_indices, word_indices = self._features(
                words.distinct.take(words.codes[spans.values])
            )
            posterior = Posterior.infer(
                self._scores(feature_indices, word_indices),
                self.transitions,
                is_chain_start,
            )

            active_features, inverse = np.unique(feature_indices, return_inverse=True)
            errors = targets - posterior.marginals()
            gradient = np.stack(
                [np.bincount(inverse, error[word_indices]) for error in errors]
            )
            weight_grad_sq[:, active_features] += gradient**2
            self.weights[:, active_features] += (
                LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_features])
            )

            gradient = np.roll(targets, 1, axis=1) @ (targets * ~is_chain_start).T
            gradient -= posterior.expected_transitions()
            transition_grad_sq += gradient**2
            self.transitions[:] += (
                LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
            )


def _iter_training_batches(
    labels: Ragged, rng: np.random.Generator
) -> Iterator[Ragged]:
    """Split texts into spans and yield the word indices of each mini-batch, using every span.

    Minority languages are oversampled so that every language has the same number of spans.
    """
    num_words = len(labels.values)
    starts = np.flatnonzero(
        labels.opens() | (rng.random(num_words) < 1 / MEAN_SPAN_WORDS)
    )
    stops = np.append(starts[1:], num_words)
    span_labels = labels.values[starts]
    spans_by_label = [
        rng.permutation(np.flatnonzero(span_labels == label))
        for label in np.unique(span_labels)
    ]
    max_spans = max(map(len, spans_by_label))
    order = rng.permutation(
        np.concatenate([np.resize(spans, max_spans) for spans in spans_by_label])
    )
    num_steps = max(MIN_TRAINING_STEPS, -(-len(order) // SPANS_PER_STEP))
    batches = np.resize(order, (num_steps, SPANS_PER_STEP))
    return (
        Ragged.ranges(starts[spans], stops[spans])
        for spans in rng.permuted(batches, axis=1)
    )


def _lower_case_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )
