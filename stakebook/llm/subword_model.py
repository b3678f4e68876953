"""A text classifier that averages character n-gram embeddings and feeds them to a linear softmax layer.

Each word is represented as a bag of n-grams, so an unseen misspelling shares most embeddings with the correct word.
See Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from stakebook.llm.batches import sizes_to_offsets

SHORTEST, LONGEST = 3, 6

_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FILTER_BITS = 20

# Word characters: letters, marks and digits in the Basic Multilingual Plane, plus everything beyond it (e.g. emoji).
_IS_WORD_CHAR = np.array(
    [*(unicodedata.category(chr(code))[0] in "LMN" for code in range(0xFFFF)), True]
)


class NgramBags(NamedTuple):
    """Sparse COO matrix of text index (`text`), vocabulary index (`slot`) and relative n-gram frequency (`share`)."""

    text: np.ndarray
    slot: np.ndarray
    share: np.ndarray


def ngram_hashes(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hashes over the concatenated `texts`, a within-word mask and the text offsets.

    Words are lowercased, and an n-gram may include the leading and trailing word boundaries.
    """
    padded = [f" {text.lower()}{' ' * LONGEST}" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_word_char = _IS_WORD_CHAR.take(code_points, mode="clip")
    code_points = np.where(is_word_char, code_points, _SPACE)
    offsets = sizes_to_offsets([len(text) for text in padded])[:-1]

    hashes = code_points * _HASH_MULTIPLIER
    is_valid = np.ones(len(code_points), bool)
    for length in range(2, LONGEST + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
        is_valid = (
            is_valid[:-1] & is_word_char[length - 2 : -1]
            if length > 2
            else is_valid[:-1]
        )
        if length >= SHORTEST:
            yield hashes, is_valid, offsets


def distinct_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, n-gram hash) pairs as two parallel arrays."""
    pairs = []
    for hashes, is_valid, offsets in ngram_hashes(texts):
        text_indices = np.repeat(
            np.arange(len(texts)), np.add.reduceat(is_valid, offsets, dtype=np.int64)
        )
        pairs.append(text_indices << 32 | hashes[is_valid])
    pairs = np.sort(np.concatenate(pairs))
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << 32)


def build_ngram_bags(texts: list[str], vocabulary: np.ndarray) -> NgramBags:
    """Build bag-of-n-grams features over a sorted `vocabulary` of hashes.

    Out-of-vocabulary n-grams map to the zero vector but still count toward the average.
    """
    # Prefiltering on the leading hash bits rejects most n-grams and is much faster than a binary search.
    shift = np.uint32(32 - _FILTER_BITS)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocabulary >> shift] = True
    totals = np.zeros(len(texts), np.int64)
    matches = []
    for hashes, is_valid, offsets in ngram_hashes(texts):
        totals += np.add.reduceat(is_valid, offsets, dtype=np.int64)
        positions = np.flatnonzero(prefilter.take(hashes >> shift) & is_valid)
        slots = np.searchsorted(vocabulary, hashes[positions])
        in_vocab = vocabulary.take(slots, mode="clip") == hashes[positions]
        matches.append(
            (np.searchsorted(offsets, positions[in_vocab], side="right") - 1) << 32
            | slots[in_vocab]
        )
    pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    text_indices, vocab_indices = np.divmod(pairs, 1 << 32)
    return NgramBags(text_indices, vocab_indices, counts / totals[text_indices])


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier with one embedding per `vocabulary` n-gram and a softmax layer over the mean embedding."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        vocabulary: np.ndarray,
        confidence: np.ndarray,
        bags: NgramBags,
        labels: np.ndarray,
        embedding_dim: int = 8,
        steps: int = 200,
        learning_rate: float = 10.0,
    ) -> Self:
        """Jointly train the embeddings and softmax layer with Adam, using 0/1 labels and balanced class weights.

        Updates to each n-gram's embedding are scaled by its `confidence`, from 0 to 1. There are far more n-grams than
        examples, so without this scaling the rare ones would overfit the training set.
        """
        rng = np.random.default_rng(0)
        embeddings = (
            rng.uniform(-1, 1, (len(vocabulary), embedding_dim)) * confidence[:, None]
        )
        model = cls(
            vocabulary, embeddings, rng.normal(0, 0.1, (embedding_dim, 2)), np.zeros(2)
        )
        parameters = [model.embeddings, model.output, model.bias]
        step_sizes = [learning_rate * confidence[:, None], 0.02, 0.02]
        moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
        targets = np.eye(2)[labels]
        sample_weights = 1 / np.bincount(labels)[labels, None]

        for step in range(1, steps + 1):
            error = (model._softmax(bags, len(labels)) - targets) * sample_weights
            ngram_error = _sparse_dense_matmul(
                bags.slot, bags.text, bags.share, error, len(vocabulary)
            )
            gradients = [
                ngram_error @ model.output.T,
                model.embeddings.T @ ngram_error,
                error.sum(axis=0),
            ]
            for parameter, gradient, (mean, mean_square), step_size in zip(
                parameters, gradients, moments, step_sizes
            ):
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                parameter -= (
                    step_size
                    * mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-12)
                )
        return model

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts without words map to the zero vector."""
        return self._softmax(build_ngram_bags(texts, self.vocabulary), len(texts))[:, 1]

    def _softmax(self, bags: NgramBags, num_texts: int) -> np.ndarray:
        # The output layer is linear, so it can be applied to the embeddings before averaging.
        logits = (
            _sparse_dense_matmul(*bags, self.embeddings @ self.output, num_texts)
            + self.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sparse_dense_matmul(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply the sparse COO matrix (`rows`, `columns`, `values`) by `dense`."""
    return np.stack(
        [
            np.bincount(rows, values * column.take(columns), num_rows)
            for column in dense.T
        ],
        axis=1,
    )
