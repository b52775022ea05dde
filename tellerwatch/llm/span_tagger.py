"""Word-level conditional random field (CRF) for toxicity scoring, with training and calibration."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pandas as pd

from tellerwatch.llm import crf
from tellerwatch.llm.words import LETTER_OR_DIGIT, Words, segment_sums

_STEM_BYTES = 6
_STEPS = 200
_RATE = 1.0
_DECAY = 0.02
_DAMPING = 1.0
# Prior intercept and slope of the document score: one high-confidence toxic word pushes the score above 0.5.
_PRIOR_CALIBRATION = np.array([-3.0, 6.0])
_PRIOR_PRECISION = 0.5
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Tokens:
    """Word and stem (prefix) hashes for a batch of texts, with the token offsets of each text."""

    words: np.ndarray
    stems: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Self:
        """Hash words and stems. Stem hashes are inverted to distinguish them from identical whole words."""
        return cls(words.hashes(), ~words.hashes(_STEM_BYTES), words.bounds)

    def continues(self) -> np.ndarray:
        """Return a mask of the words that have a preceding word in the same text."""
        has_prev = np.ones(len(self.words) + 1, bool)
        has_prev[self.bounds] = False
        return has_prev[:-1]

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for all its words."""
        return np.repeat(text_values, np.diff(self.bounds))


def find_words(texts: Sequence[bytes]) -> Words:
    """Tokenize texts into runs of ASCII alphanumeric and non-ASCII characters."""
    return Words.of(texts, LETTER_OR_DIGIT)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class SpanTagger:
    """CRF tagger with four features per token: word, stem, previous word and next word.

    `weights` has one row per feature, one column per hash in `known`, and a final zero column for unknown hashes.
    """

    known: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float
    calibration: np.ndarray

    def features(self, tokens: Tokens) -> list[np.ndarray]:
        """Return each token's column index for every row of `weights`, or -1 for an unknown feature."""
        word_ids = self.known.get_indexer(tokens.words)
        has_prev = tokens.continues()
        prev_ids = np.where(has_prev, np.roll(word_ids, 1), -1)
        next_ids = np.roll(np.where(has_prev, word_ids, -1), -1)
        return [word_ids, self.known.get_indexer(tokens.stems), prev_ids, next_ids]

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return each token's log odds of being toxic, ignoring the tags of its neighbours."""
        return self.bias + sum(
            row[columns] for row, columns in zip(self.weights, features)
        )

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each word's marginal probability of being in a toxic span."""
        return crf.marginals(
            self.emissions(self.features(tokens)), self.coupling, tokens.continues()
        )[0]

    def scores(self, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each text's toxicity probability, rounded to make it independent of batch position."""
        intercept, slope = self.calibration
        return _sigmoid(intercept + slope * _evidence(marginals, bounds)).round(9)


def _evidence(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    # Squaring stops small marginals accumulating in long clean texts; summing avoids diluting toxic words by length.
    return np.log1p(segment_sums(marginals**2, bounds))


def fit_tagger(batches: Sequence[Tokens], tags: Sequence[np.ndarray]) -> SpanTagger:
    """Maximise the L2-penalised likelihood of `tags` with AdaGrad, using one batch per step.

    To keep the model small, the vocabulary is limited to words and stems in or adjacent to a toxic span.
    """
    vocab_hashes = [np.empty(0, np.uint64)]
    for tokens, is_toxic in zip(batches, tags):
        vocab_hashes += [
            tokens.stems[is_toxic],
            tokens.words[is_toxic | np.roll(is_toxic, 1) | np.roll(is_toxic, -1)],
        ]
    vocab = pd.Index(np.unique(np.concatenate(vocab_hashes)))
    shape = (4, len(vocab) + 1)

    def build_tagger(parameters: np.ndarray) -> SpanTagger:
        return SpanTagger(
            vocab, parameters[2:].reshape(shape), *parameters[:2], _PRIOR_CALIBRATION
        )

    parameters = np.zeros(2 + shape[0] * shape[1])
    parameters[0] = -8.0
    squared_gradient_sum = np.full_like(parameters, _DAMPING)
    for tokens, is_toxic in itertools.islice(
        itertools.cycle(zip(batches, tags)), max(_STEPS, len(batches))
    ):
        gradient = _gradient(build_tagger(parameters), tokens, is_toxic)
        gradient[1:] -= _DECAY / len(batches) * parameters[1:]
        squared_gradient_sum += gradient**2
        parameters += _RATE * gradient / np.sqrt(squared_gradient_sum)
    return build_tagger(parameters)


def _gradient(tagger: SpanTagger, tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gradient (observed minus expected counts) for the bias, coupling and weights."""
    features = tagger.features(tokens)
    has_prev = tokens.continues()
    expected, expected_pairs = crf.marginals(
        tagger.emissions(features), tagger.coupling, has_prev
    )
    residuals = is_toxic - expected
    weight_gradient = np.zeros_like(tagger.weights)
    for row, columns in zip(weight_gradient, features):
        row[:-1] = np.bincount(columns + 1, residuals, len(row))[1:]
    observed_pairs = np.count_nonzero(is_toxic & np.roll(is_toxic, 1) & has_prev)
    return np.concatenate(
        [[residuals.sum(), observed_pairs - expected_pairs], weight_gradient.ravel()]
    )


def calibrate(
    tagger: SpanTagger,
    batches: Sequence[Tokens],
    labels: np.ndarray,
    weights: np.ndarray,
) -> SpanTagger:
    """Calibrate document scores by logistic regression of `labels` on evidence, with per-text sample `weights`."""
    evidence = np.concatenate(
        [
            [],
            *(_evidence(tagger.marginals(tokens), tokens.bounds) for tokens in batches),
        ]
    )
    design = np.column_stack([np.ones(len(evidence)), evidence])
    coefs = _PRIOR_CALIBRATION.copy()
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ coefs)
        gradient = design.T @ (weights * (labels - probs)) - _PRIOR_PRECISION * (
            coefs - _PRIOR_CALIBRATION
        )
        hessian = (
            design.T * (weights * probs * (1 - probs))
        ) @ design + _PRIOR_PRECISION * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs += step / max(1.0, np.abs(step).max())
    return replace(tagger, calibration=coefs)
