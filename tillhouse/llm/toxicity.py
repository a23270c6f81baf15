"""Multi-label toxicity classification with a logistic classifier chain (Read et al., 2011).

Each model uses text features and the probabilities of the preceding categories. Training uses
out-of-fold probabilities, so their uncertainty matches what the model sees at inference time.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.documents import apply_text_kernel, with_derived_columns
from tillhouse.llm.tokens import (
    WORDS_WITHOUT_PUNCTUATION,
    chunk_texts,
    hash_values,
    tokenize,
)
from tillhouse.llm.training import sigmoid

# English keywords that indicate the abuse category of a text already labelled toxic.
CATEGORY_KEYWORDS = {
    "name_calling": (
        "clown",
        "creep",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
}

_NUM_HASH_BUCKETS = 2**22
# Word prefixes of these byte lengths act as stems, so that inflected forms share features.
_STEM_BYTES = (4, 5, 6, 7)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. Each model uses its category's top ``features`` and an L2 ``penalty``."""

    folds: int = 3
    features: int = 256
    penalty: float = 0.1
    max_steps: int = 25


class CategoryModel(NamedTuple):
    """One category's model over hash buckets, length, an intercept and the preceding categories."""

    buckets: np.ndarray
    weights: np.ndarray


ClassifierChain = dict[str, CategoryModel]


class _BagsOfWords(NamedTuple):
    """Sparse hashed word and stem features per text, with the distinct word count of each bucket."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray


def add_weak_labels(
    examples: pa.Table,
    label: str = "toxic",
    keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
) -> pa.Table:
    """Add weak category labels to examples that have only an overall toxicity label.

    A toxic text gets every category with a matching keyword, or ``other_abuse`` if none match.
    """
    is_toxic = examples[label].to_numpy() > 0
    is_unmatched = is_toxic.copy()
    for category, words in keywords.items():
        pattern = rf"(?i)\b({'|'.join(map(re.escape, words))})\b"
        has_keyword = pc.match_substring_regex(examples["text"], pattern).to_numpy()
        examples = examples.append_column(
            category, pa.array((is_toxic & has_keyword).astype(int))
        )
        is_unmatched &= ~has_keyword
    return examples.append_column("other_abuse", pa.array(is_unmatched.astype(int)))


def fit(
    examples: pa.Table,
    categories: Sequence[str],
    training: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Fit the categories in order on a sample from :func:`tillhouse.llm.training.sample_examples`.

    Identical texts are assigned to the same fold. A category with no positive examples scores 0.
    """
    texts = examples["text"].combine_chunks()
    weights = examples["weight"].to_numpy()
    bags = [_build_bags_of_words(texts[chunk]) for chunk in chunk_texts(texts)] or [
        _build_bags_of_words(texts)
    ]
    fold_ids = hash_values(texts.cast(pa.binary())) % np.uint64(training.folds)
    chain, earlier = {}, np.empty((len(texts), 0))
    for category in categories:
        labels = examples[category].to_numpy() > 0
        chain[category] = _fit_link(bags, earlier, labels, weights, training)
        if len(chain) < len(categories):
            oof_probs = _predict_out_of_fold(
                bags, earlier, labels, weights, fold_ids, training
            )
            earlier = np.column_stack([earlier, oof_probs])
    return chain


def score(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``p_<category>`` probability column for each category in the chain.

    Null or empty text is scored as having no words. No shuffle is required.

    Long texts are not truncated, duplicate rows get identical results and empty input gives empty
    output. Other columns pass through unless their names collide with an output column.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        bags = [
            _build_bags_of_words(
                texts, only=np.concatenate([model.buckets for model in chain.values()])
            )
        ]
        probs = np.empty((len(texts), 0))
        for model in chain.values():
            probs = np.column_stack([probs, _predict(model, bags, probs)])
        return arrays.listed(probs.ravel(), np.arange(len(texts) + 1) * len(chain))

    def build_columns(probs: Column) -> dict[str, Column]:
        return {f"p_{category}": probs[i] for i, category in enumerate(chain)}

    return with_derived_columns(
        docs, apply_text_kernel(lambda: predict_batch, "array<double>"), build_columns
    )


def _build_bags_of_words(
    texts: pa.Array, only: np.ndarray | None = None
) -> _BagsOfWords:
    words = tokenize(pc.utf8_lower(texts), WORDS_WITHOUT_PUNCTUATION)
    vocab_size = max(len(words.vocabulary), 1)
    text_word_keys, _ = arrays.distinct(
        arrays.segment_ids(words.offsets) * vocab_size + words.codes
    )
    text_ids, codes = np.divmod(text_word_keys, vocab_size)

    data, bounds = arrays.unpack_column(words.vocabulary, np.uint8)
    padded = np.append(data, np.zeros(8, np.uint8))
    prefixes = padded[bounds[:-1, None] + np.arange(8)].view("<u8").ravel()
    word_forms = [(hash_values(words.vocabulary), 0)]
    word_forms += [
        (arrays.mix_hash(prefixes & np.uint64(256**n - 1)), n) for n in _STEM_BYTES
    ]
    feature_keys = []
    for hashes, min_bytes in word_forms:
        buckets = (hashes % np.uint64(_NUM_HASH_BUCKETS)).astype(np.int64)
        vocab_mask = np.diff(bounds) >= min_bytes
        if only is not None:
            vocab_mask &= np.isin(buckets, only, kind="table")
        word_mask = vocab_mask[codes]
        feature_keys.append(
            text_ids[word_mask] * _NUM_HASH_BUCKETS + buckets[codes[word_mask]]
        )

    unique_keys, counts = arrays.distinct(np.concatenate(feature_keys))
    return _BagsOfWords(
        offsets=np.searchsorted(
            unique_keys, np.arange(len(texts) + 1) * _NUM_HASH_BUCKETS
        ),
        buckets=(unique_keys % _NUM_HASH_BUCKETS).astype(np.int32),
        counts=counts.astype(np.min_scalar_type(counts.max(initial=0))),
        n_words=np.diff(words.offsets),
    )


def _build_feature_matrix(
    bags: Sequence[_BagsOfWords], buckets: np.ndarray, earlier: np.ndarray
) -> np.ndarray:
    is_selected = np.zeros(_NUM_HASH_BUCKETS, bool)
    is_selected[buckets] = True
    blocks = []
    for bag in bags:
        entries = np.flatnonzero(is_selected[bag.buckets])
        rows = np.searchsorted(bag.offsets, entries, "right") - 1
        counts = np.zeros((len(bag.n_words), len(buckets) + 1))
        counts[rows, np.searchsorted(buckets, bag.buckets[entries])] = bag.counts[
            entries
        ]
        counts[:, -1] = bag.n_words
        blocks.append(np.log1p(counts))
    return np.column_stack([np.concatenate(blocks), np.ones(len(earlier)), earlier])


def _predict(
    model: CategoryModel, bags: Sequence[_BagsOfWords], earlier: np.ndarray
) -> np.ndarray:
    if len(model.weights) == 0:
        return np.zeros(len(earlier))
    return sigmoid(_build_feature_matrix(bags, model.buckets, earlier) @ model.weights)


def _predict_out_of_fold(
    bags: Sequence[_BagsOfWords],
    earlier: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    fold_ids: np.ndarray,
    training: TrainingConfig,
) -> np.ndarray:
    """Predict each example's probability with a model trained on the other folds."""
    oof_probs = np.zeros(len(labels))
    for fold in range(training.folds):
        is_held_out = fold_ids == fold
        model = _fit_link(bags, earlier, labels, weights * ~is_held_out, training)
        oof_probs[is_held_out] = _predict(model, bags, earlier)[is_held_out]
    return oof_probs


def _fit_link(
    bags: Sequence[_BagsOfWords],
    earlier: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    training: TrainingConfig,
) -> CategoryModel:
    """Fit ridge logistic regression with Newton's method on the examples with a positive weight."""
    is_positive = labels & (weights > 0)
    is_negative = ~labels & (weights > 0)
    if not is_positive.any():
        return CategoryModel(np.empty(0, np.int64), np.empty(0))
    buckets = _select_feature_buckets(bags, is_positive, is_negative, training.features)
    features = _build_feature_matrix(bags, buckets, earlier)

    def compute_loss(trial_coefs: np.ndarray) -> float:
        margins = np.where(labels, 1, -1) * (features @ trial_coefs)
        return (
            weights @ np.logaddexp(0, -margins)
            + training.penalty / 2 * trial_coefs @ trial_coefs
        )

    coefs = np.zeros(features.shape[1])
    for _ in range(training.max_steps):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (weights * (probs - labels)) + training.penalty * coefs
        scaled = features * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + training.penalty * np.eye(len(coefs)), gradient
        )
        if gradient @ step < 1e-2:
            break
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs -= step
    return CategoryModel(buckets, coefs)


def _select_feature_buckets(
    bags: Sequence[_BagsOfWords],
    is_positive: np.ndarray,
    is_negative: np.ndarray,
    max_features: int,
) -> np.ndarray:
    """Select the buckets that are frequent in positive examples and much rarer in negative ones."""

    def collect_buckets(mask: np.ndarray) -> np.ndarray:
        bag_masks = np.split(mask, np.cumsum([len(bag.n_words) for bag in bags]))
        return np.concatenate(
            [
                bag.buckets[np.repeat(bag_mask, np.diff(bag.offsets))]
                for bag, bag_mask in zip(bags, bag_masks)
            ]
        )

    candidates, positive_counts = arrays.distinct(collect_buckets(is_positive))
    negative_counts = np.bincount(
        collect_buckets(is_negative), minlength=_NUM_HASH_BUCKETS
    )[candidates]
    expected = (negative_counts + 1) * is_positive.sum() / (is_negative.sum() + 1)
    scores = np.sqrt(positive_counts - 1) * np.log(positive_counts / expected)
    top_indices = np.argsort(-scores, kind="stable")[:max_features]
    return np.sort(candidates[top_indices[scores[top_indices] > 0]])
