"""Conditional random field (CRF) for word-level language identification.

A word's features are its prefixes, suffixes, character n-grams and membership in each language's lexicon.
Learned transition weights use neighbouring words to resolve ambiguous cases (following King and Abney, 2013).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskspark.llm.arrays import expand_ranges, splitmix64
from riskspark.llm.characters import Characters, Words
from riskspark.llm.crf import forward_backward

HASH_BUCKETS = 2**17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
LEXICON_WORDS = 1000

SPANS_PER_SEQUENCE = 4
SPANS_PER_UPDATE = 512
TRAINING_STEPS = 60
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5
L2_PENALTY = 0.05


@dataclass
class WordTagger:
    """CRF language tagger. ``weights`` has one row per language and one column per hashed feature, then per lexicon."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(cls, spans: pa.Array, languages: list[str], seed: int) -> "WordTagger":
        """Train a tagger on labelled monolingual spans.

        Random spans are concatenated into code-switched sequences with known word labels, and AdaGrad
        maximises the L2-regularised conditional likelihood of those labels.
        """
        language_names, labels = np.unique(
            np.array(languages, object), return_inverse=True
        )
        num_languages = len(language_names)
        rng = np.random.default_rng(seed)
        lexicons = [
            _build_lexicon(spans.filter(labels == label))
            for label in range(num_languages)
        ]
        tagger = cls(
            language_names.tolist(),
            lexicons,
            np.zeros((num_languages, HASH_BUCKETS + num_languages)),
            np.zeros((num_languages, num_languages)),
        )

        param_groups = (
            (tagger.weights, LEARNING_RATE),
            (tagger.transitions, TRANSITION_LEARNING_RATE),
        )
        accumulators = [np.full_like(params, 1e-2) for params, _ in param_groups]
        for _ in range(TRAINING_STEPS if num_languages > 1 else 0):
            sample_idx = rng.integers(len(labels), size=SPANS_PER_UPDATE)
            gradients = tagger._gradients(spans.take(sample_idx), labels[sample_idx])
            for (params, learning_rate), accumulator, gradient in zip(
                param_groups, accumulators, gradients
            ):
                gradient -= L2_PENALTY * params
                accumulator += gradient * gradient
                params += learning_rate * gradient / np.sqrt(accumulator)
        return tagger

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability for each language, given the full text."""
        return forward_backward(
            self._scores(words, *self._features(words)),
            words.text_bounds,
            self.transitions,
        )[0]

    def _features(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and weight column for every feature of every distinct word."""
        chars = words.spellings.astype(np.uint64)
        bounds = words.spelling_bounds
        lengths = np.diff(bounds)
        char_to_word, positions = expand_ranges(0, lengths)
        remaining_chars = lengths[char_to_word] - positions
        word_ids = []
        hashes = []
        ngram_hashes = np.zeros(len(chars) + 1, np.uint64)
        for size in range(1, MAX_AFFIX_LENGTH + 1):
            ngram_hashes = splitmix64(ngram_hashes[:-1] + chars[size - 1 :])
            eligible_words = np.flatnonzero(lengths >= size)
            word_ids += [eligible_words, eligible_words]
            # Prefixes, suffixes and n-grams use different hash bits so the same characters give distinct features.
            hashes += [
                ngram_hashes[bounds[eligible_words]] >> np.uint64(20),
                ngram_hashes[bounds[eligible_words + 1] - size] >> np.uint64(40),
            ]
            if size <= MAX_NGRAM_LENGTH:
                ngram_starts = np.flatnonzero(remaining_chars >= size)
                word_ids.append(char_to_word[ngram_starts])
                hashes.append(ngram_hashes[ngram_starts])
        feature_ids = [
            (np.concatenate(hashes) & np.uint64(HASH_BUCKETS - 1)).view(np.int64)
        ]

        word_hashes = _word_hashes(words)
        known_words = np.flatnonzero(
            _isin_sorted(word_hashes, np.unique(np.concatenate(self.lexicons)))
        )
        for lexicon_idx, lexicon in enumerate(self.lexicons):
            word_ids.append(
                known_words[_isin_sorted(word_hashes[known_words], lexicon)]
            )
            feature_ids.append(np.full(len(word_ids[-1]), HASH_BUCKETS + lexicon_idx))
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def _scores(
        self, words: Words, word_ids: np.ndarray, feature_ids: np.ndarray
    ) -> np.ndarray:
        """Return each word's emission score per language, summing feature weights once per distinct word."""
        distinct_scores = np.column_stack(
            [
                np.bincount(word_ids, weights.take(feature_ids))
                for weights in self.weights
            ]
        )
        return distinct_scores.take(words.entries, axis=0)

    def _gradients(
        self, spans: pa.Array, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the feature and transition gradients as observed minus expected counts."""
        words = Characters(spans).words()
        word_ids, feature_ids = self._features(words)
        sequence_bounds = words.text_bounds[::SPANS_PER_SEQUENCE]
        marginals, expected_transitions = forward_backward(
            self._scores(words, word_ids, feature_ids),
            sequence_bounds,
            self.transitions,
        )

        targets = np.eye(len(self.languages))[
            np.repeat(labels, np.diff(words.text_bounds))
        ]
        word_errors = [
            np.bincount(words.entries, error, len(words.spelling_bounds))
            for error in (targets - marginals).T
        ]
        feature_gradients = np.stack(
            [
                np.bincount(feature_ids, error[word_ids], self.weights.shape[1])
                for error in word_errors
            ]
        )
        transition_starts = np.delete(np.arange(len(targets)), sequence_bounds[1:] - 1)
        return (
            feature_gradients,
            targets[transition_starts].T @ targets[transition_starts + 1]
            - expected_transitions,
        )


def _build_lexicon(texts: pa.Array) -> np.ndarray:
    """Build a language's lexicon as the sorted hashes of its most frequent words."""
    words = Characters(texts).words()
    return np.sort(
        _word_hashes(words)[
            np.argsort(-np.bincount(words.entries), kind="stable")[:LEXICON_WORDS]
        ]
    )


def _word_hashes(words: Words) -> np.ndarray:
    _, positions = expand_ranges(0, np.diff(words.spelling_bounds))
    return np.add.reduceat(
        splitmix64((positions << 32 | words.spellings).view(np.uint64)),
        words.spelling_bounds[:-1],
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        np.append(sorted_values, np.uint64(0))[np.searchsorted(sorted_values, values)]
        == values
    )
