"""Language identification using a string kernel and kernel ridge regression.

The kernel is a presence-based blended spectrum kernel: the number of distinct character n-grams of
length 1 to 4 that two texts share, normalized so that self-similarity is 1. A small set of landmark
texts defines its Nystroem approximation, on which one-vs-rest ridge regressions are fitted, one per
language.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickloom.llm.arrays import to_struct_array, sizes_to_parent_indices
from tickloom.llm.columns import ArrowTransform, apply_in_chunks, with_struct_fields
from tickloom.llm.sampling import collect_stratified_sample
from tickloom.llm.words import HASH_BASE, LETTERS, WordTokenizer, decode_strings

UNDETERMINED = "und"

# Slightly below the regressions' 0.5 decision boundary, so that mixed-language texts are kept.
MIN_SCORE = 0.4

MAX_TRAINING_ROWS = 2000
MAX_TRAINING_CHARS = 8_000_000

_MAX_NGRAM_LENGTH = 4
_MATMUL_BATCH_SIZE = 16
_EXCERPT_WORD_COUNTS = (1, 2, 4, 8, 16)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``weights`` is the landmarks' feature matrix multiplied by their dual coefficients. Multiplying
    a text's feature vector by it is equivalent to evaluating the kernel against every landmark and
    applying those coefficients, so inference cost is independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_languages(
    docs: DataFrame,
    num_landmarks: int = 384,
    reg_param: float = 0.05,
    feature_bits: int = 15,
    max_rows: int = MAX_TRAINING_ROWS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Trains on at most ``max_rows`` full texts and ``max_chars`` characters in total. The sample is
    augmented with a short excerpt of each text, so that the model also handles short inputs.
    N-grams are hashed to ``2**feature_bits`` features; increase that and ``num_landmarks`` for
    dozens of languages. Rows with a null id, a null language or no letters are ignored.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = collect_stratified_sample(docs, labels, max_rows, max_chars)
    sample = sample.filter(_has_letter(sample["text"]))
    if not len(sample):
        return LanguageModel((), np.zeros((2**feature_bits, 0), np.float32))
    full_texts = sample["text"].combine_chunks()
    texts = pa.concat_arrays([full_texts, _extract_excerpts(full_texts)])
    languages, classes = np.unique(sample["label"].to_pylist() * 2, return_inverse=True)

    featurize = partial(_iter_ngram_features, WordTokenizer(LETTERS), bits=feature_bits)
    # The sample is ordered round-robin by language, so its first texts cover the languages evenly.
    landmark_idx = np.arange(min(len(full_texts), -(-num_landmarks // 2)))
    basis = np.vstack(
        list(
            featurize(
                texts.take(np.append(landmark_idx, landmark_idx + len(full_texts)))
            )
        )
    )
    kernel = np.vstack([batch @ basis.T for batch in featurize(texts)]).astype(float)

    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(float))
    above_cutoff = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    features = kernel @ whitening
    gram = features.T @ features + reg_param * np.eye(features.shape[1])
    dual_coef = whitening @ np.linalg.solve(
        gram, features.T @ np.eye(len(languages))[classes]
    )
    return LanguageModel(
        tuple(languages.tolist()), basis.T @ dual_coef.astype(np.float32)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, based only on each row's full ``text``.

    The score is the highest regression output. It is near 1 for a typical text and near 0 for one
    unlike any training language. Ties are broken alphabetically by language. Texts that are null or
    have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    """
    return with_struct_fields(docs, _prediction_column(model))


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose text scores at least ``min_score`` for one of the model's languages.

    Rows are returned unchanged. Texts without letters are always dropped. If the model has no
    languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    prediction = _prediction_column(model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _prediction_column(model: LanguageModel) -> Column:
    return apply_in_chunks(
        "text", partial(_make_predictor, model), "lang_pred string, score double"
    )


def _make_predictor(model: LanguageModel) -> ArrowTransform:
    tokenizer = WordTokenizer(LETTERS)
    labels = pa.array([UNDETERMINED, *model.languages])
    bits = len(model.weights).bit_length() - 1

    def predict(texts: pa.Array) -> pa.Array:
        outputs = np.vstack(
            [
                batch @ model.weights
                for batch in _iter_ngram_features(tokenizer, texts, bits)
            ]
        )
        outputs[~_has_letter(texts).to_numpy(zero_copy_only=False)] = -np.inf
        outputs = np.column_stack([np.full(len(texts), -np.inf), outputs])
        scores = outputs.max(axis=1).clip(0, 1)
        return to_struct_array(
            lang_pred=labels.take(outputs.argmax(axis=1)), score=scores
        )

    return predict


def _iter_ngram_features(
    splitter: WordTokenizer, texts: pa.Array, bits: int
) -> Iterator[np.ndarray]:
    """Yield batches of L2-normalized, hashed n-gram presence vectors, with one row per text."""
    for start in range(0, len(texts), _MATMUL_BATCH_SIZE):
        code_points, text_offsets = splitter.fold(
            texts[start : start + _MATMUL_BATCH_SIZE]
        )
        num_texts = len(text_offsets) - 1
        # A text's n-grams start at the zero separator before it. N-grams that cross into the next
        # text are written to an extra row, which is discarded.
        row_offsets = sizes_to_parent_indices(np.diff(text_offsets)) << bits
        is_present = np.zeros((num_texts + 1) << bits, bool)
        hashes = np.ones(len(row_offsets), np.uint64)
        padded = np.append(code_points, np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
        for char_offset in range(_MAX_NGRAM_LENGTH):
            if char_offset > 1:
                row_offsets[np.maximum(text_offsets[1:] - char_offset, 0)] = (
                    num_texts << bits
                )
            hashes += padded[char_offset : char_offset + len(row_offsets)]
            hashes *= HASH_BASE
            is_present[row_offsets + (hashes >> (64 - bits)).view(np.int64)] = True
        features = is_present.reshape(num_texts + 1, -1)[:num_texts].astype(np.float32)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        yield features


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\p{L}").fill_null(False)


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    """Extract a few words from the middle of each text."""
    lengths = np.random.default_rng(0).choice(_EXCERPT_WORD_COUNTS, len(texts))
    word_lists = map(str.split, decode_strings(texts))
    return pa.array(
        [" ".join(w[len(w) // 2 :][:n]) for w, n in zip(word_lists, lengths)],
        texts.type,
    )
