"""Document quality classification using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few text statistics, transformed to be approximately normal. Good
prose has low variance and low-quality text has high variance, so a linear classifier could not separate them.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.arrays import (
    as_matrix,
    lengths_to_bounds,
    to_list_array,
    chunk_by_bytes,
    run_bounds,
)
from riskspark.llm.characters import Characters
from riskspark.operators.validation import require_columns

THRESHOLD = 0.5
POOLING = 0.02
SHRINKAGE = 0.02
CHUNK_BYTES = 2**20
SHORT_WORD_LENGTH = 3

LOWER, UPPER, DIGIT, SPACE, LINE_BREAK, STOP, SYMBOL = KINDS = range(7)

# Common sentence punctuation in Latin, CJK, Arabic and Devanagari scripts.
STOP_PUNCTUATION = ".,;:?。，、،؟।"

# Ratio features and their typical values in prose. Each ratio is smoothed with a pseudocount of PRIOR_CHARACTERS
# characters or PRIOR_WORDS words of typical prose, so that very short texts do not produce extreme values.
CHARACTER_SHARES = {
    "upper": 0.02,
    "digit": 0.005,
    "line_break": 0.005,
    "stop": 0.02,
    "symbol": 0.005,
}
WORD_SHARES = {
    "short_word": 0.35,
    "distinct_word": 0.7,
    "commonest_word": 0.07,
    "doubled_word": 0.015,
}
PRIOR_CHARACTERS = 300
PRIOR_WORDS = 50

# Differences between ratios below this value are negligible, but the logit would otherwise amplify them.
SHARE_FLOOR = 0.01

STATISTICS = ("log_length", "log_word_length", *CHARACTER_SHARES, *WORD_SHARES)


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` features (log lengths and logit ratios) over the full, untruncated text.

    Null text is treated as empty, and empty text gets the features of very short, typical prose.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [_compute_statistics(chunk) for chunk in chunk_by_bytes(texts, CHUNK_BYTES)]
        )
        return to_list_array(
            np.arange(len(features) + 1) * len(STATISTICS), features.ravel()
        )

    return F.arrow_udf(extract_features, "array<double>")(text)


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution. Stores the covariance's inverse Cholesky factor so scoring needs no linear solve."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior
            + np.log(self.whitening.diagonal()).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """Binary quality classifier with one Gaussian per class: ``poor`` (label 0) and ``good`` (label 1)."""

    poor: Gaussian
    good: Gaussian

    @classmethod
    def fit(
        cls, labelled: DataFrame, pooling: float = POOLING, shrinkage: float = SHRINKAGE
    ) -> "QualityModel":
        """Fit the model on the ``statistics`` of all rows whose ``quality`` is 0 or 1, including duplicates.

        Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal
        of the overall covariance by ``shrinkage``. A class with no rows uses the other's mean and covariance,
        so the score becomes the smoothed proportion of label 1, or 0.5 if there are no rows at all. Tasks emit
        only partial sums.
        """
        require_columns(labelled, ["statistics", "quality"])
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError("Pooling must lie in [0, 1] and shrinkage in (0, 1]")
        moments = _class_moments(labelled)
        counts = moments[:, 0, 0]
        total_moments = moments.sum(axis=0)
        estimates = [
            _mean_and_covariance(sums if count else total_moments)
            for sums, count in zip(moments, counts)
        ]
        priors = (counts + 1) / (counts.sum() + 2)
        pooled = sum(
            prior * covariance for prior, (_, covariance) in zip(priors, estimates)
        )
        diagonal = np.diag(
            np.maximum(_mean_and_covariance(total_moments)[1].diagonal(), 1e-4)
        )

        classes = []
        for prior, (mean, covariance) in zip(priors, estimates):
            regularised = (1 - shrinkage) * (
                (1 - pooling) * covariance + pooling * pooled
            ) + shrinkage * diagonal
            classes.append(
                Gaussian(
                    mean,
                    np.linalg.inv(np.linalg.cholesky(regularised)),
                    math.log(prior),
                )
            )
        return cls(*classes)

    def classify(
        self, docs: DataFrame, statistics: Column | str | None = None
    ) -> DataFrame:
        """Add or replace the ``score`` and ``predicted`` columns. ``predicted`` is 1 if the score is at least 0.5.

        Preserves all rows and other columns without a shuffle, so empty input returns no rows. Features are
        computed from ``text`` unless ``statistics`` is provided.
        """
        scored = docs.withColumn(
            "score",
            self.score(text_statistics("text") if statistics is None else statistics),
        )
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def score(self, statistics: Column | str) -> Column:
        """Return the probability of label 1, given the output of ``text_statistics``."""
        good, poor = self.good, self.poor

        def predict_probability(values: pa.Array) -> pa.Array:
            features = as_matrix(values, len(STATISTICS))
            log_odds = good.log_density(features) - poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return F.arrow_udf(predict_probability, "double")(statistics)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if character.isspace():
        return LINE_BREAK if character == "\n" else SPACE
    return (
        DIGIT
        if category[0] == "N"
        else STOP if character in STOP_PUNCTUATION else SYMBOL
    )


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    characters = Characters(texts)
    text_idx = np.arange(len(texts))
    lengths = np.diff(characters.bounds)
    bins = np.repeat(text_idx * len(KINDS), lengths) + characters.map(
        _classify_character, np.uint8
    )
    kind_counts = np.bincount(bins, minlength=len(texts) * len(KINDS)).reshape(
        -1, len(KINDS)
    )

    words = characters.words()
    word_counts = np.diff(words.text_bounds)
    word_lengths = words.ends - words.starts
    word_keys = np.repeat(text_idx << 32, word_counts) | words.entries
    sorted_keys = np.sort(word_keys)
    runs = run_bounds(sorted_keys)
    max_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequency, sorted_keys[runs[:-1]] >> 32, np.diff(runs))

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_bounds(values)[words.text_bounds])

    character_stats = kind_counts[:, [UPPER, DIGIT, LINE_BREAK, STOP, SYMBOL]]
    n_distinct = np.diff(np.searchsorted(runs, words.text_bounds))
    n_doubled = sum_per_text(np.diff(word_keys, prepend=-1) == 0)
    word_stats = np.column_stack(
        [
            sum_per_text(word_lengths <= SHORT_WORD_LENGTH),
            n_distinct,
            max_frequency,
            n_doubled,
        ]
    )
    return np.column_stack(
        [
            np.log(lengths + PRIOR_CHARACTERS),
            np.log(
                (sum_per_text(word_lengths + 1) + PRIOR_CHARACTERS)
                / (word_counts + PRIOR_WORDS)
            ),
            _logit_shares(character_stats, lengths, CHARACTER_SHARES, PRIOR_CHARACTERS),
            _logit_shares(word_stats, word_counts, WORD_SHARES, PRIOR_WORDS),
        ]
    )


def _logit_shares(
    counts: np.ndarray, totals: np.ndarray, priors: dict[str, float], pseudocount: int
) -> np.ndarray:
    ratios = (counts + pseudocount * np.array(list(priors.values()))) / (
        totals[:, None] + pseudocount
    )
    return np.log((ratios + SHARE_FLOOR) / (1 - ratios + SHARE_FLOOR))


def _class_moments(labelled: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, statistics) per class, giving its count, sums and sums of cross-products."""
    size = len(STATISTICS) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            features = np.column_stack(
                [np.ones(len(batch)), as_matrix(batch["statistics"], size - 1)]
            )
            for label in (0, 1):
                class_features = features[batch["quality"].to_numpy() == label]
                sums[label] += class_features.T @ class_features
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})

    rows = labelled.select("statistics", "quality").filter(
        F.col("quality").isin(0, 1) & F.col("statistics").isNotNull()
    )
    moments = np.zeros((2, size, size))
    for cell, value in (
        rows.mapInArrow(accumulate_moments, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .collect()
    ):
        moments.flat[cell] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
