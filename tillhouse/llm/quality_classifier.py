"""A quality classifier that learns which passages matter from labels of whole documents.

It is multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018). Each
passage x is encoded as h = tanh(Ex + e). Its attention is the softmax, within its document, of
w·(tanh(Vh) * sigmoid(Uh)). A logistic output scores the attention-weighted sum of the h.
"""

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm import arrays
from tillhouse.llm.documents import apply_text_kernel, with_derived_columns
from tillhouse.llm.tokens import PUNCTUATION, chunk_texts, tokenize
from tillhouse.llm.training import sigmoid

PASSAGE_WORDS = 64

_WORD_BUCKETS = 64
_REPEAT_LENGTHS = (1, 3, 8)
# Bytes are counted by these classes, plus a catch-all class for any other byte.
_BYTE_CLASSES = (
    *(
        chars.encode()
        for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    *(bytes([byte]) for byte in PUNCTUATION + b" \n"),
)
_BYTE_CLASS_TABLE = bytes(
    next(
        (index for index, byte_class in enumerate(_BYTE_CLASSES) if byte in byte_class),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_N_FEATURES = len(_BYTE_CLASSES) + 1 + _WORD_BUCKETS + len(_REPEAT_LENGTHS) + 2


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam hyperparameters, with an L2 ``penalty`` on all weights."""

    hidden: int = 32
    attention: int = 16
    steps: int = 1200
    batch_documents: int = 64
    learning_rate: float = 0.01
    penalty: float = 2e-4
    seed: int = 0


class Network(NamedTuple):
    """The network's weights, or their gradients."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _Activations(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def fit(
    examples: pa.Table,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train on a bounded sample from :func:`tillhouse.llm.training.sample_examples`.

    Training is deterministic. With no examples, the returned network scores every document 0.5.
    """
    rng = np.random.default_rng(training.seed)
    network = _init_network(rng, training)
    if len(examples) == 0:
        return network
    texts = examples["text"].combine_chunks()
    feature_chunks = [
        extract_passage_features(texts[chunk]) for chunk in chunk_texts(texts)
    ]
    bags = [
        bag
        for features, offsets in feature_chunks
        for bag in np.split(features, offsets[1:-1])
    ]
    labels = examples[label].to_numpy()
    weights = examples["weight"].to_numpy()

    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, training.steps + 1):
        batch = rng.integers(len(bags), size=training.batch_documents)
        features = np.concatenate([bags[index] for index in batch])
        offsets = arrays.lengths_to_offsets([len(bags[index]) for index in batch])
        grads = compute_gradient(
            network, features, offsets, labels[batch], weights[batch] / len(batch)
        )
        learning_rate = training.learning_rate * (1 - (step - 1) / training.steps)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad += training.penalty * param
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= learning_rate * update
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """Add each document's ``score`` (probability of label 1) and per-passage ``attention``.

    A null or empty text is scored as one empty passage. No shuffle is required.

    Long texts are not truncated, duplicate rows get identical results, and empty input gives empty
    output. Other columns are preserved unless they share a name with an output column.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features, offsets = extract_passage_features(texts)
        activations = forward(network, features, offsets)
        return arrays.records(
            score=activations.scores,
            attention=arrays.listed(activations.attention, offsets),
        )

    def build_columns(result: Column) -> dict[str, Column]:
        return {"score": result["score"], "attention": result["attention"]}

    predictions = apply_text_kernel(
        lambda: score_batch, "score double, attention array<double>"
    )
    return with_derived_columns(docs, predictions, build_columns)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into the fewest passages of at most :data:`PASSAGE_WORDS` words.
    The features are byte class and hashed word frequencies, passage length, the fraction of
    n-grams repeated within the text, and the fraction of words that repeat the previous word.
    """
    words = tokenize(texts, fold_case=True)
    hashes = words.hashes()
    text_ids = arrays.segment_ids(words.offsets)
    n_words = np.diff(words.offsets)
    n_passages = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    offsets = arrays.lengths_to_offsets(n_passages)
    local_passage_ids = (
        arrays.segment_positions(words.offsets)
        * n_passages[text_ids]
        // n_words[text_ids]
    )
    passage_ids = offsets[text_ids] + local_passage_ids

    def compute_sqrt_frequencies(
        passages: np.ndarray, categories: np.ndarray, n_categories: int
    ) -> np.ndarray:
        flat_counts = np.bincount(
            passages * n_categories + categories, minlength=offsets[-1] * n_categories
        )
        counts = flat_counts.reshape(-1, n_categories).astype(np.float32)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    data, bounds = arrays.unpack_column(texts, np.uint8)
    passage_lengths = np.bincount(passage_ids, minlength=offsets[-1])
    byte_offsets = np.append(words.starts, len(data))[
        arrays.lengths_to_offsets(passage_lengths)
    ]
    byte_offsets[offsets] = bounds
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    columns = [
        compute_sqrt_frequencies(
            arrays.segment_ids(byte_offsets), byte_classes, len(_BYTE_CLASSES) + 1
        ),
        compute_sqrt_frequencies(
            passage_ids,
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            _WORD_BUCKETS,
        ),
        np.log1p(passage_lengths, dtype=np.float32)
        / np.float32(np.log1p(PASSAGE_WORDS)),
    ]
    salted_hashes = hashes + arrays.mix_hash(text_ids)
    for n in _REPEAT_LENGTHS:
        keys, starts = arrays.ngrams(salted_hashes, words.offsets, n)
        columns.append(
            compute_sqrt_frequencies(
                passage_ids[starts], arrays.count_occurrences(keys) > 1, 2
            )[:, 1]
        )
    repeats_previous_word = np.diff(salted_hashes, prepend=np.uint64(0)) == 0
    columns.append(
        compute_sqrt_frequencies(passage_ids, repeats_previous_word, 2)[:, 1]
    )
    return np.column_stack(columns), offsets


def forward(
    network: Network, features: np.ndarray, offsets: np.ndarray
) -> _Activations:
    """Run the forward pass and return all activations. Each document needs at least one passage."""
    starts = offsets[:-1]
    text_ids = arrays.segment_ids(offsets)
    encoded = np.tanh(features @ network.encoder + network.encoder_bias)
    content = np.tanh(encoded @ network.content)
    gate = sigmoid(encoded @ network.gate)
    relevance = (content * gate) @ network.relevance
    attention = np.exp(relevance - np.maximum.reduceat(relevance, starts)[text_ids])
    attention /= np.add.reduceat(attention, starts)[text_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    scores = sigmoid(pooled @ network.output + network.output_bias)
    return _Activations(encoded, content, gate, attention, pooled, scores)


def compute_gradient(
    network: Network,
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> Network:
    """Compute the gradient of the documents' weighted cross-entropy loss."""
    activations = forward(network, features, offsets)
    text_ids = arrays.segment_ids(offsets)
    grad_logit = (activations.scores - labels) * weights
    grad_passage_logit = grad_logit[text_ids] * activations.attention
    grad_relevance = grad_passage_logit * (
        (activations.encoded - activations.pooled[text_ids]) @ network.output
    )
    grad_product = np.outer(grad_relevance, network.relevance)
    grad_content = grad_product * activations.gate * (1 - activations.content**2)
    grad_gate = (
        grad_product * activations.content * activations.gate * (1 - activations.gate)
    )
    grad_encoded = np.outer(grad_passage_logit, network.output)
    grad_encoded += grad_content @ network.content.T + grad_gate @ network.gate.T
    grad_preactivation = grad_encoded * (1 - activations.encoded**2)
    return Network(
        encoder=features.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        content=activations.encoded.T @ grad_content,
        gate=activations.encoded.T @ grad_gate,
        relevance=(activations.content * activations.gate).T @ grad_relevance,
        output=activations.pooled.T @ grad_logit,
        output_bias=grad_logit.sum(keepdims=True),
    )


def _init_network(rng: np.random.Generator, training: TrainingConfig) -> Network:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape)

    return Network(
        encoder=init_weights(_N_FEATURES, training.hidden),
        encoder_bias=np.zeros(training.hidden),
        content=init_weights(training.hidden, training.attention),
        gate=init_weights(training.hidden, training.attention),
        relevance=init_weights(training.attention),
        output=np.zeros(training.hidden),
        output_bias=np.zeros(1),
    )
