"""A classifier that judges a text by its worst window, and learns that from labels of whole texts.

Each word enters the recurrent network with a learnt embedding of itself and one of its character n-grams. Beside
these stands its evidence: how much more often the word and its n-grams were seen in positive than in negative texts.
That shows the network from the first step which few words of a long text a label may be about.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from twotrack.llm.gru import (
    PADDING,
    Adam,
    ForwardPass,
    Weights,
    initial_weights,
    sigmoid,
)
from twotrack.llm.hash_table import HashTable
from twotrack.llm.pieces import iter_chunks
from twotrack.llm.word_inputs import (
    EMBEDDING_SIZE,
    N_EVIDENCE_INPUTS,
    WordFeatures,
    Windows,
    initial_embeddings,
)

_N_HIDDEN = 16
_N_EMBEDDED = 2 * EMBEDDING_SIZE
# So many words and windows at a time keep the working arrays in the processor's cache.
_SCORING_BATCH_WORDS = 2048
_SCORING_BATCH_WINDOWS = 512
_WINDOWS_PER_LABEL = 32
_PASSES = 3
_STEPS_PER_PASS = 80
_LEARNING_RATE = 0.02
# Embeddings learn slowly, or they would memorise the texts before the network has learnt to weigh the evidence.
_EMBEDDING_LEARNING_RATE = 0.0001
# Log-odds up to this size are what chance gives to countless features, and count as no evidence.
_NOISE_FLOOR = 0.5


@dataclass(frozen=True)
class WindowClassifier:
    """The ``weights`` of a network, and the ``evidence`` of the features that have any."""

    weights: Weights
    evidence: HashTable

    def score(self, texts: pa.Array) -> np.ndarray:
        """For each text, the highest probability that any of its windows gets, or 0 if it has no words."""
        windows = Windows.of(texts)
        scores = np.zeros(len(texts))
        if len(windows):
            logits = self.logits(windows)
            scores[np.diff(windows.offsets) > 0] = sigmoid(
                logits[windows.best_per_text(logits)].astype(float)
            )
        return scores

    def logits(self, windows: Windows) -> np.ndarray:
        """What the network makes of each window."""
        words = windows.words.distinct
        portions = (
            words.slice(first, _SCORING_BATCH_WORDS)
            for first in range(0, len(words), _SCORING_BATCH_WORDS)
        )
        inputs = np.vstack([self.inputs(WordFeatures(portion)) for portion in portions])
        logits = []
        for first in range(0, len(windows), _SCORING_BATCH_WINDOWS):
            rows, codes = _reindex_words(
                windows.codes(slice(first, first + _SCORING_BATCH_WINDOWS))
            )
            logits.append(ForwardPass(self.weights, inputs[rows], codes).logits)
        return np.concatenate(logits)

    def inputs(self, spellings: WordFeatures) -> np.ndarray:
        """A row for each word: its embeddings, and then its evidence."""
        return np.hstack(
            [
                spellings.embed(self.weights),
                spellings.pool(self.evidence.get(spellings.keys, 0)),
            ]
        )

    def to_bytes(self) -> bytes:
        """The model as an .npz file."""
        file, (keys, values) = io.BytesIO(), self.evidence.items()
        np.savez(file, evidence_keys=keys, evidence_values=values, **self.weights)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "WindowClassifier":
        """The model that ``to_bytes`` wrote."""
        arrays = dict(np.load(io.BytesIO(content)))
        evidence = HashTable(arrays.pop("evidence_keys"), arrays.pop("evidence_values"))
        return cls(arrays, evidence)


def _reindex_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of some windows, and the windows as places among those words."""
    is_used = np.zeros(codes.max() + 1, bool)
    is_used[codes[codes != PADDING]] = True
    return np.flatnonzero(is_used), np.append(np.cumsum(is_used) - 1, PADDING)[codes]


def fit(
    negatives: Sequence[str],
    positives: Sequence[str],
    positive_share: float,
    seed: int = 0,
) -> WindowClassifier:
    """Train on texts of both kinds, for use where ``positive_share`` of all texts are positive.

    In each pass, every text is represented by the window that looks most positive so far: at first by its evidence,
    and then to the network. Texts without words are ignored. Without both kinds there is nothing to learn, and the
    model gives ``positive_share`` to every text with words.
    """
    random = np.random.default_rng(seed)
    network = initial_weights(_N_EMBEDDED + N_EVIDENCE_INPUTS, _N_HIDDEN, random)
    embeddings = initial_embeddings()
    weights = network | embeddings
    examples = [_chunked_windows(negatives), _chunked_windows(positives)]
    if not all(examples):
        weights["output"][:], weights["bias"][:] = 0, _log_odds(positive_share)
        return WindowClassifier(
            weights, HashTable(np.empty(0, np.uint64), np.empty(0, np.float32))
        )

    counts = _FeatureCounts(*examples)
    # A text is shown with the evidence of all other texts. Otherwise every rare word of a positive text would look
    # like its cause during training, as it never will afterwards.
    views = [
        WindowClassifier(weights, counts.evidence(*left_out))
        for left_out in ((1, 0), (0, 1))
    ]
    optimisers = [
        (Adam(network, decay=0.01), _LEARNING_RATE),
        (Adam(embeddings, decay=1.0), _EMBEDDING_LEARNING_RATE),
    ]
    for n_done in range(_PASSES):
        worst = [
            _top_scoring_windows(view, chunks, is_trained=n_done > 0)
            for view, chunks in zip(views, examples)
        ]
        for _ in range(_STEPS_PER_PASS):
            halves = [
                Windows.of(
                    texts.take(random.integers(len(texts), size=_WINDOWS_PER_LABEL))
                )
                for texts in worst
            ]
            gradients = _compute_gradients(views, halves)
            for optimiser, rate in optimisers:
                optimiser.step(gradients, rate * (1 - n_done / _PASSES))
    # The batches were half positive, so the real odds are still to be added.
    weights["bias"] += _log_odds(positive_share)
    return WindowClassifier(weights, counts.evidence())


def _chunked_windows(texts: Sequence[str]) -> list[Windows]:
    return [
        windows
        for windows in map(Windows.of, iter_chunks(pa.array(texts, pa.string())))
        if len(windows)
    ]


class _FeatureCounts:
    """In how many negative and positive texts each feature is, of those features that recur among positive texts."""

    def __init__(self, negatives: list[Windows], positives: list[Windows]) -> None:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int32)
        for found, n_texts in map(self._in_chunk, positives):
            places, is_known = self._locate(keys, found)
            counts[places[is_known]] += n_texts[is_known]
            keys = np.insert(keys, places[~is_known], found[~is_known])
            counts = np.insert(counts, places[~is_known], n_texts[~is_known])
        self._keys = keys[counts > 1]
        self._positive = counts[counts > 1]
        self._negative = np.zeros_like(self._positive)
        negative_total = 0
        for found, n_texts in map(self._in_chunk, negatives):
            places, is_known = self._locate(self._keys, found)
            self._negative[places[is_known]] += n_texts[is_known]
            negative_total += n_texts.sum()
        self._balance = counts.sum() / negative_total

    def evidence(self, fewer_negative: int = 0, fewer_positive: int = 0) -> HashTable:
        """Smoothed log-odds beyond the noise, with so many texts left out of every count."""
        negative = np.maximum(self._negative - fewer_negative, 0)
        positive = self._positive - fewer_positive
        values = np.log1p(positive) - np.log1p(self._balance * negative) - _NOISE_FLOOR
        kept = (values > 0) & (positive > 1)
        return HashTable(self._keys[kept], values[kept].astype(np.float32))

    @staticmethod
    def _in_chunk(chunk: Windows) -> tuple[np.ndarray, np.ndarray]:
        words = chunk.words
        spellings = WordFeatures(chunk.words.distinct)
        features = pa.array(spellings.keys).dictionary_encode()
        numbers = features.indices.to_numpy()
        keys = features.dictionary.to_numpy()
        n_texts = np.zeros(len(keys), np.int32)
        order = np.argsort(keys)
        for first, stop in zip(words.offsets, words.offsets[1:]):
            n_texts[numbers[spellings.places_of(words.codes[first:stop])]] += 1
        return keys[order], n_texts[order]

    @staticmethod
    def _locate(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        places = np.searchsorted(keys, wanted)
        return places, np.searchsorted(keys, wanted, side="right") > places


def _top_scoring_windows(
    view: WindowClassifier, chunks: list[Windows], is_trained: bool
) -> pa.Array:
    """The most suspicious window of each text, as a text of its own."""

    def strongest_evidence(windows: Windows) -> np.ndarray:
        per_word = view.inputs(WordFeatures(windows.words.distinct))[
            :, _N_EMBEDDED:
        ].sum(axis=1)
        return np.append(per_word, 0)[windows.codes(slice(None))].max(axis=0)

    suspicion = view.logits if is_trained else strongest_evidence
    return pa.concat_arrays(
        [windows.texts(windows.best_per_text(suspicion(windows))) for windows in chunks]
    )


def _compute_gradients(views: list[WindowClassifier], halves: list[Windows]) -> Weights:
    """The gradients of the mean cross-entropy of some negative and some positive windows."""
    spellings = [WordFeatures(half.words.distinct) for half in halves]
    inputs = [view.inputs(spelt) for view, spelt in zip(views, spellings)]
    negative, positive = (half.codes(slice(None)) for half in halves)
    codes = np.hstack(
        [negative, np.where(positive == PADDING, PADDING, positive + len(inputs[0]))]
    )
    labels = np.repeat(np.float32([0, 1]), list(map(len, halves)))
    run = ForwardPass(views[0].weights, np.vstack(inputs), codes, training=True)
    gradients, d_inputs = run.gradients((sigmoid(run.logits) - labels) / len(labels))
    d_embedded = np.split(d_inputs[:, :_N_EMBEDDED], [len(inputs[0])])
    first, second = map(WordFeatures.embedding_gradients, spellings, d_embedded)
    return gradients | {name: first[name] + second[name] for name in first}


def _log_odds(share: float) -> float:
    share = min(max(share, 1e-6), 1 - 1e-6)
    return float(np.log(share / (1 - share)))
