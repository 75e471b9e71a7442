"""Toxicity scoring with a bag-of-subwords classifier.

Each word and its character n-grams, including word boundary markers, are hashed to embeddings.
A text is represented by its mean embedding and classified by a linear softmax layer. Both layers
are trained jointly. Unseen misspellings still share most of their n-grams with the known word.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.arrays import to_struct_array, sizes_to_parent_indices
from tickloom.llm.columns import (
    ArrowTransform,
    apply_in_chunks,
    iter_chunk_slices,
    with_struct_fields,
)
from tickloom.llm.sampling import collect_stratified_sample
from tickloom.llm.words import (
    HASH_BASE,
    LETTERS_AND_DIGITS,
    WordTokenizer,
    TokenizedTexts,
    rolling_hashes,
)

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_CHARS = 8_000_000

_NGRAM_LENGTHS = range(3, 7)
_BUCKET_BITS = 21

# Critical value at p = 0.001 for the G-test of independence between a subword and the label.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """Softmax weights and ``embeddings`` for selected ``buckets``; other embeddings are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each embedding's toxic logit minus its non-toxic logit, excluding the bias.

        Mean pooling and the output layer are both linear, so a text's margin is the mean of these.
        """
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])


class _SubwordMatrix(NamedTuple):
    """Sparse COO matrix of the relative frequency (``share``) of each ``bucket`` per ``text``."""

    text: np.ndarray
    bucket: np.ndarray
    share: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 16,
    steps: int = 300,
    max_rows: int = MAX_TRAINING_ROWS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic) using a sample of untruncated texts.

    The sample is limited to ``max_rows`` texts and ``max_chars`` characters in total. Labels other
    than 0 and 1, labels without a document, and empty texts are ignored. A text with both labels
    counts once for each. Without training data, every score is near 0.
    """
    int_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    sample = collect_stratified_sample(
        docs, int_labels.filter("label IN (0, 1)"), max_rows, max_chars
    )
    return _train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), dimensions, steps
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the full text's toxicity probability, and ``predicted`` (1 if score >= 0.5).

    Each score depends only on the row's ``text``. Text that is null or has no words maps to the
    zero vector, so its score is determined by the bias alone.
    """
    scorer_factory = partial(_make_scorer, model)
    return with_struct_fields(
        docs, apply_in_chunks("text", scorer_factory, "score double, predicted int")
    )


def _make_scorer(model: ToxicityModel) -> ArrowTransform:
    margins = np.zeros(2**_BUCKET_BITS, np.float32)
    margins[model.buckets] = model.margins()
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)

    def score_texts(texts: pa.Array) -> pa.Array:
        text_idx, bucket_ids = _hash_subwords(tokenizer.split(texts))
        subword_counts = np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
        scores = _toxic_probability(
            np.bincount(text_idx, margins[bucket_ids], len(texts)) / subword_counts,
            model.bias,
        )
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    return score_texts


def _toxic_probability(margins: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the logit difference."""
    return (1 + np.tanh((margins + bias[1] - bias[0]) / 2)) / 2


def _hash_subwords(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word and its boundary-marked n-grams."""
    code_points = words.points
    char_to_text = sizes_to_parent_indices(np.diff(words.origins))
    text_indices = [sizes_to_parent_indices(np.diff(words.firsts))]
    hashes = [words.hashes()]
    starts = np.flatnonzero(code_points[1:] > 0)
    ngram_hashes = rolling_hashes(code_points + 1, _NGRAM_LENGTHS.start - 1)[starts]
    for length in _NGRAM_LENGTHS:
        last_chars = code_points[starts + length - 1]
        ngram_hashes = (ngram_hashes + last_chars + 1) * HASH_BASE
        text_indices.append(char_to_text[starts])
        hashes.append(ngram_hashes)
        starts = starts[last_chars > 0]
        ngram_hashes = ngram_hashes[last_chars > 0]
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> (64 - _BUCKET_BITS)
    ).view(np.int64)


def _build_subword_matrices(texts: pa.Array) -> list[_SubwordMatrix]:
    tokenizer = WordTokenizer(LETTERS_AND_DIGITS)
    matrices = []
    for chunk_slice in iter_chunk_slices(texts, 1 << 17):
        text_idx, bucket_ids = _hash_subwords(tokenizer.split(texts[chunk_slice]))
        cells, counts = np.unique(text_idx << 32 | bucket_ids, return_counts=True)
        frequencies = (counts / np.bincount(text_idx)[cells >> 32]).astype(np.float32)
        matrices.append(
            _SubwordMatrix(
                (cells >> 32).astype("i4") + chunk_slice.start,
                cells.astype("i4"),
                frequencies,
            )
        )
    return matrices


def _compute_g_statistics(
    matrices: list[_SubwordMatrix], labels: np.ndarray
) -> np.ndarray:
    """Compute the G statistic between each bucket's presence in a text and the text's label."""
    doc_counts = np.zeros((2, 2**_BUCKET_BITS), np.float32)
    for matrix in matrices:
        np.add.at(doc_counts, (labels[matrix.text], matrix.bucket), np.float32(1))
    class_sizes = np.bincount(labels, minlength=2).astype(np.float32)[:, None]
    g_stats = 0
    for observed in (doc_counts, class_sizes - doc_counts):
        expected = observed.sum(axis=0) * class_sizes / len(labels)
        g_stats += 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(
            axis=0
        )
    return g_stats


def _train(
    texts: pa.Array, labels: np.ndarray, dimensions: int, steps: int
) -> ToxicityModel:
    """Minimise cross-entropy on the sample with full-batch Adam.

    Toxic terms are only a few words among hundreds, so training every embedding would overfit to
    the rest. Only subwords significantly associated with the label are trained, with learning
    rates proportional to their G statistics. All other embeddings stay zero.
    """
    output = np.random.default_rng(0).normal(size=(dimensions, 2))
    if not labels.any():
        return ToxicityModel(
            np.empty(0, int), np.empty((0, dimensions)), output, np.array([9, 0])
        )
    matrices = _build_subword_matrices(texts)
    g_stats = _compute_g_statistics(matrices, labels)
    is_significant = g_stats > _G_TEST_CRITICAL_VALUE
    filtered = (
        [column[is_significant[matrix.bucket]] for column in matrix]
        for matrix in matrices
    )
    text_idx, bucket_ids, frequencies = map(np.concatenate, zip(*filtered))
    buckets, embedding_idx = np.unique(bucket_ids, return_inverse=True)

    model = ToxicityModel(
        buckets, np.zeros((len(buckets), dimensions)), output, np.zeros(2)
    )
    learning_rates = 2 * g_stats[buckets, None] / g_stats.max(initial=1), 0.1, 0.1
    optimizers = list(
        map(
            _AdamOptimizer, (model.embeddings, model.output, model.bias), learning_rates
        )
    )
    for _ in range(steps):
        margins = np.bincount(
            text_idx, frequencies * model.margins()[embedding_idx], len(labels)
        )
        errors = (_toxic_probability(margins, model.bias) - labels) / len(labels)
        logit_grads = np.outer(
            np.bincount(embedding_idx, frequencies * errors[text_idx], len(buckets)),
            [-1, 1],
        )
        gradients = (
            logit_grads @ output.T,
            model.embeddings.T @ logit_grads,
            errors.sum() * np.array([-1, 1]),
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return model


class _AdamOptimizer:
    """Adam optimizer that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: np.ndarray | float):
        self.parameters = parameters
        self.pace = learning_rate
        self.mean = self.square = self.steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        self.mean = 0.9 * self.mean + 0.1 * gradient
        self.square = 0.99 * self.square + 0.01 * gradient**2
        gradient_rms = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-15
        self.parameters -= self.pace * self.mean / (1 - 0.9**self.steps) / gradient_rms
