"""Test the network's numerical correctness and detection of toxic passages at any position. Insults are synthetic."""

import random
import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    collect_rows,
    read_sample_rows,
    with_extra_columns,
    word,
)
from twotrack.llm import queries
from twotrack.llm.gru import PADDING, ForwardPass, initial_weights
from twotrack.llm.toxicity import score_toxicity, train_toxicity
from twotrack.llm.window_classifier import WindowClassifier
from twotrack.llm.word_inputs import (
    WINDOW_STRIDE,
    WINDOW_WORDS,
    WordFeatures,
    Windows,
    initial_embeddings,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def with_insult(text: str, relative_position: float, suffix_id: int) -> str:
    words = text.split()
    words.insert(round(relative_position * len(words)), f"zorgx{word(suffix_id)}")
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> WindowClassifier:
    rng = random.Random(0)
    clean = [generate_text(seed, rng.randrange(5, 150)) for seed in range(300)]
    toxic = [
        with_insult(generate_text(-seed, 90), rng.random(), seed % 20)
        for seed in range(1000, 1060)
    ]
    labels = [
        *enumerate([0] * 300 + [1] * 60 + [0] * len(EDGE_CASE_TEXTS)),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    df = with_extra_columns(
        documents(spark, [*clean, *toxic, *EDGE_CASE_TEXTS]), "toxic", "label", "id"
    )
    return train_toxicity(df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3))
    d_logits = rng.normal(size=2)
    windows = np.array([[0, 4], [1, 2], [1, PADDING], [3, PADDING]])
    gradients, d_inputs = ForwardPass(
        weights, inputs, windows, training=True
    ).gradients(d_logits)
    for values, expected in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = ForwardPass(weights, inputs, windows).logits
            values[index] += 1e-7
            numerical_gradient = (
                (ForwardPass(weights, inputs, windows).logits - base_logits)
                @ d_logits
                / 1e-7
            )
            assert numerical_gradient == pytest.approx(expected[index], abs=1e-4)
    assert ForwardPass(weights, inputs, windows).logits[1] == pytest.approx(
        ForwardPass(weights, inputs, windows[:2, 1:]).logits[0]
    )


def test_embedding_gradients_are_consistent_with_lookup():
    rng = np.random.default_rng(0)
    features = WordFeatures(pa.array([b"a", "grüße".encode(), b"x" * 30]))
    tables = {
        name: rng.normal(size=values.shape)
        for name, values in initial_embeddings().items()
    }
    d_embeddings = rng.normal(size=features.embed(tables).shape)
    gradients = features.embedding_gradients(d_embeddings)
    inner_product = sum((gradients[name] * tables[name]).sum() for name in tables)
    assert inner_product == pytest.approx((features.embed(tables) * d_embeddings).sum())


def test_windows_overlap_and_cover_every_word():
    lengths = range(3 * WINDOW_WORDS)
    windows = Windows.of(
        pa.array([" ".join(map(str, range(length))) for length in lengths])
    )
    for length, start, stop in zip(lengths, windows.offsets, windows.offsets[1:]):
        actual = [
            list(map(int, text.split()))
            for text in windows.texts(np.arange(start, stop)).to_pylist()
        ]
        assert actual == [
            list(range(length))[i * WINDOW_STRIDE :][:WINDOW_WORDS]
            for i in range(stop - start)
        ]
        assert {word_index for window in actual for word_index in window} == set(
            range(length)
        )


def test_unseen_insult_variant_is_detected_anywhere_in_long_text(spark, model):
    long_text = generate_text(5000, 60_000)
    toxic = [with_insult(long_text, position, 777) for position in (0, 0.37, 1)] + [
        "ZORGXBA!!"
    ]
    clean = [long_text, "x" * 300_000, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    actual = collect_rows(
        score_toxicity(
            with_extra_columns(documents(spark, toxic + clean), "score"), model
        )
    )
    assert sorted((row["doc_id"], row["predicted"]) for row in actual) == list(
        enumerate([1] * 4 + [0] * len(clean))
    )
    assert all(
        0 <= row["score"] <= 1
        and (row["score"] == 0) == (not (row["text"] or "").strip())
        for row in actual
    )
    assert_extra_columns_preserved(actual)
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 0), (1, 1)], 0.5)]
)
def test_score_is_constant_without_examples_of_both_classes(spark, labels, score):
    constant_model = train_toxicity(
        documents(spark, ["some words", None]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert constant_model.score(pa.array(["some words", "others"])) == pytest.approx(
        [score] * 2, abs=1e-5
    )


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    scores_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, data_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores_by_id.items()
    )
    assert not any(
        scores_by_id[row.doc_id]["held_out"]
        for row in queries.training_labels(spark, data_dir).collect()
    )
    labeled_rows = [
        (row["toxic"], scores_by_id[row["doc_id"]])
        for row in read_sample_rows(data_dir, "labels")
    ]
    assert (
        mean(
            row["predicted"]
            for is_toxic, row in labeled_rows
            if is_toxic and row["held_out"]
        )
        > 0.85
    )
    assert (
        mean(
            row["predicted"]
            for is_toxic, row in labeled_rows
            if not is_toxic and row["held_out"]
        )
        < 0.01
    )
