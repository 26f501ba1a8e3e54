"""Inputs for a recurrent text classifier: overlapping word windows with word and character n-gram features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from twotrack.llm.gru import PADDING, Weights
from twotrack.llm.hash_table import hash_to_buckets
from twotrack.llm.pieces import (
    Pieces,
    as_list,
    get_bytes_and_offsets,
    concat_ranges,
    hash_pieces,
    lengths_to_offsets,
    split_words,
)

WINDOW_WORDS = 48
WINDOW_STRIDE = 36
NGRAM_LENGTHS = (4, 6, 8)
EMBEDDING_SIZE = 8
N_EVIDENCE_INPUTS = len(NGRAM_LENGTHS) + 2

_EMBEDDING_BITS = 14
_MAX_WORD_BYTES = 40
# Whitespace and punctuation. Digits and symbols such as @, $ and * are excluded because they may replace letters.
_SEPARATORS = bytes(range(0x21)) + b'!"#%&(),./:;<>?[]{|}'


@dataclass(frozen=True)
class Windows:
    """Sliding windows covering all ``words`` in a batch of texts. The windows of text i start at ``offsets[i]``."""

    words: Pieces
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Windows":
        """Tokenize texts into windows. Texts without words produce no windows, and words over 40 bytes are split."""
        words = split_words(pc.utf8_lower(texts), _SEPARATORS, _MAX_WORD_BYTES)
        lengths = np.diff(words.offsets)
        counts = np.maximum((lengths - WINDOW_WORDS - 1) // WINDOW_STRIDE + 2, 1) * (
            lengths > 0
        )
        starts = np.repeat(words.offsets[:-1], counts) + WINDOW_STRIDE * concat_ranges(
            counts
        )
        return cls(
            words,
            starts,
            np.repeat(words.offsets[1:], counts),
            lengths_to_offsets(counts),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def codes(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the padded word codes of the windows at ``indices``, one window per column."""
        positions = self.starts[indices] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self.stops[indices],
            self.words.codes.take(positions, mode="clip"),
            PADDING,
        )

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the windows at ``indices`` as strings of space-separated words."""
        tokens = (
            self.words.distinct.take(codes[codes != PADDING]).to_pylist()
            for codes in self.codes(indices).T
        )
        return pa.array(
            [b" ".join(words).decode(errors="replace") for words in tokens], pa.string()
        )

    def best_per_text(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has windows."""
        counts = np.diff(self.offsets)
        return np.lexsort((-scores, np.repeat(np.arange(len(counts)), counts)))[
            self.offsets[:-1][counts > 0]
        ]


class WordFeatures:
    """Features of a batch of words as 64-bit ``keys``: all word hashes, followed by all character n-grams.

    N-grams are taken over the UTF-8 bytes of each space-padded word. Those that would run past the word have key 0.
    """

    def __init__(self, words: pa.Array) -> None:
        space = pa.scalar(b" ", words.type)
        empty = pa.scalar(b"", words.type)
        data, offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(space, words, space, empty)
        )
        self._starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        remaining_bytes = np.repeat(offsets[1:], self.lengths) - np.arange(len(data))
        keys = [hash_pieces(as_list(words))]
        ngrams = np.zeros(len(data), np.uint64)
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            ngrams = ngrams << np.uint64(8) | np.roll(data, 1 - length)
            if length in NGRAM_LENGTHS:
                keys.append(ngrams * (remaining_bytes >= length))
        self.keys = np.concatenate(keys)

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values[: len(self.lengths)], values[len(self.lengths) :].reshape(
            len(NGRAM_LENGTHS), -1
        )

    def places_of(self, words: np.ndarray) -> np.ndarray:
        """Return the positions in ``keys`` of all features for the given word indices."""
        byte_indices = np.repeat(
            self._starts[words], self.lengths[words]
        ) + concat_ranges(self.lengths[words])
        n_bytes = (len(self.keys) - len(self.lengths)) // len(NGRAM_LENGTHS)
        ngram_indices = (
            len(self.lengths) + i * n_bytes + byte_indices
            for i in range(len(NGRAM_LENGTHS))
        )
        return np.concatenate([words, *ngram_indices])

    def pool(self, evidence: np.ndarray) -> np.ndarray:
        """Pool per-key evidence into one row per word: word value, max per n-gram length, log1p of the n-gram sum."""
        word_values, ngram_values = self._split(evidence)
        total = np.add.reduceat(ngram_values.sum(axis=0), self._starts)
        return np.column_stack(
            [
                word_values,
                *np.maximum.reduceat(ngram_values, self._starts, axis=1),
                np.log1p(total),
            ]
        )

    def embed(self, weights: Weights) -> np.ndarray:
        """Return one row per word: its word embedding concatenated with its mean n-gram embedding."""
        word_ids, ngram_ids = self._split(hash_to_buckets(self.keys, _EMBEDDING_BITS))
        byte_embeddings = sum(weights["grams"].take(ids, axis=0) for ids in ngram_ids)
        return np.hstack(
            [
                weights["words"][word_ids],
                np.add.reduceat(byte_embeddings, self._starts) * self._shares(),
            ]
        )

    def embedding_gradients(self, d_embedded: np.ndarray) -> Weights:
        """Backpropagate gradients from the output of ``embed`` to both embedding tables."""
        word_ids, ngram_ids = self._split(hash_to_buckets(self.keys, _EMBEDDING_BITS))
        d_words, d_mean = np.hsplit(d_embedded, 2)
        d_bytes = np.repeat(d_mean * self._shares(), self.lengths, axis=0)
        return {
            "words": _sum_by_bucket(word_ids, d_words),
            "grams": sum(_sum_by_bucket(ids, d_bytes) for ids in ngram_ids),
        }

    def _shares(self) -> np.ndarray:
        return (1 / self.lengths[:, None]).astype(np.float32)


def initial_embeddings() -> Weights:
    """Create embedding tables for hashed words and n-grams, zero-initialized so unseen features have no effect."""
    return {
        name: np.zeros((1 << _EMBEDDING_BITS, EMBEDDING_SIZE), np.float32)
        for name in ("words", "grams")
    }


def _sum_by_bucket(buckets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    sums = [np.bincount(buckets, column, 1 << _EMBEDDING_BITS) for column in rows.T]
    return np.column_stack(sums).astype(rows.dtype)
