"""Infer word-level tags from document-level labels (weak supervision).

A word in a toxic document is tagged if it or its stem is a toxic feature: one with a large, statistically
significant lift in toxic documents over clean ones. Feature selection is repeated on the toxic documents with no
tagged words yet, so that rare languages or types of abuse are not masked by common ones.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pandas as pd

from tellerwatch.llm.span_tagger import Tokens, find_words
from tellerwatch.llm.words import segment_sums

_MIN_LIFT = 10
_FALSE_DISCOVERY_RATE = 0.1
_SHINGLE_WORDS, _SKETCH_SIZE = 5, 8


def deduplicated_indices(texts: Sequence[bytes], labels: Sequence[bool]) -> list[int]:
    """Return the indices of texts that are not near-duplicates of an earlier text with the same label.

    Without deduplication, every rare word in a heavily duplicated toxic document would look like a toxic feature.
    """
    seen, unique_indices = set(), []
    for index, (text, label) in enumerate(zip(texts, labels)):
        shingles, _ = find_words([text]).shingle_hashes(_SHINGLE_WORDS)
        sketch = set(
            itertools.product([label], np.sort(shingles)[:_SKETCH_SIZE].tolist())
        )
        if 2 * len(sketch & seen) <= len(sketch):
            unique_indices.append(index)
        seen |= sketch
    return unique_indices


def _document_frequencies(
    batches: Sequence[Tokens], text_masks: Sequence[np.ndarray]
) -> pd.Series:
    """Return the document frequency of each word and stem hash among the texts selected by `text_masks`."""
    counts = []
    for tokens, text_mask in zip(batches, text_masks):
        text_ids = tokens.per_word(np.arange(len(text_mask)))
        word_mask = tokens.per_word(text_mask)
        for hashes in (tokens.words, tokens.stems):
            distinct_pairs = pd.DataFrame(
                {"hash": hashes[word_mask], "text": text_ids[word_mask]}
            ).drop_duplicates()
            counts.append(distinct_pairs["hash"].value_counts(sort=False))
    return pd.concat(counts).groupby("hash").sum()


def _select_toxic_features(
    toxic_freqs: pd.Series, clean_freqs: pd.Series
) -> np.ndarray:
    """Return the hashes that pass a Benjamini-Hochberg test on their toxic and clean document frequencies."""
    toxic_freqs, clean_freqs = toxic_freqs.align(clean_freqs, fill_value=0)
    n_toxic = toxic_freqs.to_numpy()
    n_clean = clean_freqs.to_numpy()
    if not (n_toxic.any() and n_clean.any()):
        return np.empty(0, np.uint64)

    base_rate = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
    n_total = n_toxic + n_clean
    log_likelihood_ratio = n_toxic * np.log(
        np.maximum(n_toxic, 1) / (n_total * base_rate)
    )
    log_likelihood_ratio += n_clean * np.log(
        np.maximum(n_clean, 1) / (n_total * (1 - base_rate))
    )
    has_min_lift = (n_toxic > 1) & (
        n_toxic / base_rate >= _MIN_LIFT * n_clean / (1 - base_rate)
    )
    p_values = np.where(has_min_lift, np.exp(-log_likelihood_ratio), 1.0)
    sorted_p = np.sort(p_values[has_min_lift])
    # Words too rare to reach a significance level do not count as tests at that level (Tarone, 1990).
    n_tests = np.searchsorted(
        np.sort(base_rate**n_total), sorted_p * (1 + 1e-9), "right"
    )
    significant_p = sorted_p[
        sorted_p * n_tests <= _FALSE_DISCOVERY_RATE * np.arange(1, len(sorted_p) + 1)
    ]
    return toxic_freqs.index[
        has_min_lift & (p_values <= significant_p.max(initial=-1.0))
    ].to_numpy()


def tags_from_labels(
    batches: Sequence[Tokens], labels: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Infer a mask of toxic words for each batch from its document labels."""
    tags = [np.zeros(len(tokens.words), bool) for tokens in batches]
    untagged_masks = labels
    if not batches:
        return tags
    clean_freqs = _document_frequencies(batches, [~is_toxic for is_toxic in labels])
    while len(
        features := _select_toxic_features(
            _document_frequencies(batches, untagged_masks), clean_freqs
        )
    ):
        for batch_tags, tokens, is_toxic in zip(tags, batches, labels):
            batch_tags |= tokens.per_word(is_toxic) & (
                np.isin(tokens.words, features) | np.isin(tokens.stems, features)
            )
        tag_counts = (
            segment_sums(batch_tags, tokens.bounds)
            for batch_tags, tokens in zip(tags, batches)
        )
        untagged_masks = [
            is_toxic & (count == 0) for is_toxic, count in zip(labels, tag_counts)
        ]
    return tags
