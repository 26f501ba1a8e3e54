"""Tests for the ML models: accuracy on held-out calls, no label leakage, and handling of missing labels."""

import random
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.awkward_tables import START
from tests.support.compare import assert_rows
from tests.support.shuffles import measure_shuffle_bytes
from twotrack.learning.calls import classify_topics, detect_agent_sides
from twotrack.learning.themes import discover_themes
from twotrack.learning.word_error import estimate_error_rates
from twotrack.queries import learning
from twotrack.queries.learning import TEST_SPLIT_START
from twotrack.sources.tables import load_table

CLASSIFIERS = [
    (learning.classify_call_topic, "topic"),
    (learning.detect_agent_side, "agent_side"),
]


def load_call_log(data_dir: str) -> dict[str, dict]:
    return {row["path"]: row for row in plain.table(data_dir, "call_log")}


@pytest.mark.parametrize("report, label", CLASSIFIERS)
def test_classifiers_are_accurate_on_test_split(spark, sample_dir, report, label):
    call_log = load_call_log(sample_dir("sf0.1"))
    rows = report(spark, sample_dir("sf0.1")).collect()
    assert (
        mean(
            predicted == call_log[path][label]
            for path, split, predicted in rows
            if split == "test"
        )
        > 0.88
    )


@pytest.mark.parametrize("report, label", CLASSIFIERS)
def test_every_call_gets_a_split_and_a_known_label(spark, awkward_dir, report, label):
    call_log = {
        path: row
        for path, row in load_call_log(awkward_dir).items()
        if row[label] is not None
    }
    splits = {
        row["path"]: "unlabelled" for row in plain.table(awkward_dir, "call_segments")
    }
    splits |= {
        path: "train" if call_log[path]["logged_at"] < TEST_SPLIT_START else "test"
        for path in splits
        if path in call_log
    }
    rows = report(spark, awkward_dir).collect()
    assert sorted((path, split) for path, split, _ in rows) == sorted(splits.items())
    assert {predicted for _, _, predicted in rows} <= {
        call_log[path][label] for path in splits if splits[path] == "train"
    }


def test_predicted_wer_beats_mean_baseline_on_test_split(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    references = plain.load_human_transcript_words(data_dir)
    results = {row["path"]: row for row in plain.table(data_dir, "stored_results")}
    wer_by_split = defaultdict(list)
    for row in learning.predict_word_error(spark, data_dir).collect():
        assert (row.split != "unlabelled") == bool(
            reference := references.get((row.path, row.who))
        )
        if reference:
            hypothesis = plain.words(
                plain.transcript(results[row.path], row.who).get("text")
            )
            wer_by_split[row.split].append(
                (
                    min(1, plain.edits(reference, hypothesis) / len(reference)),
                    row.predicted_wer,
                )
            )
    baseline = mean(wer for wer, _ in wer_by_split["train"])
    mae = mean(abs(wer - predicted) for wer, predicted in wer_by_split["test"])
    assert mae < 0.75 * mean(abs(wer - baseline) for wer, _ in wer_by_split["test"])


def test_predicted_wer_stays_in_range_for_edge_case_scores(spark, awkward_dir):
    results = plain.table(awkward_dir, "stored_results")
    expected_keys = [
        (row["path"], side)
        for row in results
        for side in plain.SIDES
        if (plain.transcript(row, side) or {}).get("segments")
    ]
    rows = learning.predict_word_error(spark, awkward_dir).collect()
    assert sorted((row.path, row.who) for row in rows) == sorted(expected_keys)
    assert all(0 <= row.predicted_wer <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    table_names = ("call_segments", "call_log", "stored_results", "human_transcripts")
    segments_df, call_log_df, results_df, references_df = (
        load_table(spark, awkward_dir, name) for name in table_names
    )

    def replace_non_null(column: str, condition, value: str):
        return F.when(condition & F.col(column).isNotNull(), value).otherwise(
            F.col(column)
        )

    is_held_out = F.col("logged_at") >= TEST_SPLIT_START
    call_log_df = call_log_df.withColumns(
        {
            "topic": replace_non_null("topic", is_held_out, "other"),
            "agent_side": replace_non_null("agent_side", is_held_out, "left"),
        }
    )
    held_out_paths = [
        row.path
        for row in results_df.filter(
            F.col("modification_time") >= TEST_SPLIT_START
        ).collect()
    ]
    references_df = references_df.withColumn(
        "typed_text",
        replace_non_null(
            "typed_text", F.col("path").isin(held_out_paths), "something else"
        ),
    )
    for predictions_df, report in (
        (
            classify_topics(segments_df, call_log_df, str(tmp_path), TEST_SPLIT_START),
            learning.classify_call_topic,
        ),
        (
            detect_agent_sides(segments_df, call_log_df, TEST_SPLIT_START),
            learning.detect_agent_side,
        ),
        (
            estimate_error_rates(results_df, references_df, TEST_SPLIT_START),
            learning.predict_word_error,
        ),
    ):
        assert_rows(
            predictions_df.drop("split"),
            report(spark, awkward_dir).drop("split").toArrow(),
        )


@pytest.mark.parametrize(
    "report",
    [
        learning.classify_call_topic,
        learning.detect_agent_side,
        learning.predict_word_error,
    ],
)
def test_predictions_are_null_without_training_rows(spark, awkward_dir, report):
    rows = report(spark, awkward_dir, test_from=START).collect()
    assert rows and all(row[-1] is None for row in rows)


def test_unsupervised_themes_align_with_topic_labels(spark, sample_dir):
    data_dir = sample_dir("sf0.1")
    call_log = load_call_log(data_dir)
    rows = learning.discover_call_themes(spark, data_dir).collect()
    assert sorted(row.path for row in rows) == sorted(
        {row["path"] for row in plain.table(data_dir, "call_segments")}
    )
    segments = plain.table(data_dir, "call_segments")
    paths_with_words = {
        row["path"] for row in segments if plain.words((row["trans"] or {}).get("text"))
    }
    assert {row.path for row in rows if row.theme_id is not None} == paths_with_words
    topic_counts = defaultdict(Counter)
    theme_sizes = Counter(row.theme_id for row in rows)
    for row in rows:
        assert row.theme_id is None or (
            row.n_calls == theme_sizes[row.theme_id] and row.theme_words
        )
        if topic := call_log.get(row.path, {}).get("topic"):
            topic_counts[row.theme_id][topic] += 1
    purity = sum(max(counts.values()) for counts in topic_counts.values()) / sum(
        map(Counter.total, topic_counts.values())
    )
    assert purity > 0.75


def make_random_transcripts(spark, n_calls: int, n_words: int, vocab_size: int):
    # Synthetic calls of numbered words. The second channel may have a different or null language, or null text.
    rng, rows = random.Random(0), []
    for call_id in range(n_calls):
        left, right = (
            " ".join(
                f"w{word_id}" for word_id in rng.sample(range(vocab_size), n_words)
            )
            for _ in range(2)
        )
        rows += [
            (f"{call_id}.wav", "en", (left,)),
            (f"{call_id}.wav", rng.choice(["de", "en", None]), (right,)),
        ]
        rows += [(f"{call_id}.wav", "fr", (None,))] * (call_id % 3)
    return spark.createDataFrame(
        rows, "path string, lang string, trans struct<text string>"
    )


def test_clustering_iterations_do_not_shuffle_call_terms(spark):
    segments_df = make_random_transcripts(spark, 2000, 40, 200)
    baseline_bytes, one_iteration_bytes = (
        measure_shuffle_bytes(spark, lambda: discover_themes(segments_df, iterations=n))
        for n in (0, 1)
    )
    assert one_iteration_bytes - baseline_bytes < 2 * (2000 * 2 * 40)


def test_themes_do_not_depend_on_broadcast_term_limit(spark):
    segments_df = make_random_transcripts(spark, 150, 3, 60)
    expected = discover_themes(segments_df, iterations=1).collect()
    assert len({row.theme_id for row in expected}) == 16
    for n_terms in (0, 80):
        assert_rows(
            discover_themes(segments_df, iterations=1, broadcast_terms=n_terms),
            list(map(tuple, expected)),
        )
