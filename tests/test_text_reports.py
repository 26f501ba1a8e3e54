"""Tests for text reports that can't be verified in SQL: edit distances, JSON round trips and sketch error bounds."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force as plain
from tests.support.compare import assert_rows
from twotrack.functions.text import word_edit_distance
from twotrack.operators.sketches import find_frequent_phrases
from twotrack.plans.exports import export_dialogues
from twotrack.queries import accuracy, dialogue, sketches


def segments(data_dir: str) -> list[dict]:
    return [
        row
        for row in plain.deduplicate_by(
            plain.table(data_dir, "call_segments"), "segment_id"
        )
        if row["trans"]
    ]


def test_word_edit_distance_matches_reference(spark):
    rng = random.Random(3)
    lengths = [0, 1, 2, 5, 29, 30, 31, 64, 65, 400]
    pairs = [
        [
            rng.choices("abcde"[: rng.randint(1, 5)], k=rng.choice(lengths))
            for _ in range(2)
        ]
        for _ in range(400)
    ]
    df = spark.createDataFrame(
        [(" ".join(left), " ".join(right)) for left, right in pairs],
        "one string, other string",
    )
    expected = [
        (" ".join(left), " ".join(right), plain.edits(left, right))
        for left, right in pairs
    ]
    assert_rows(df.select("*", word_edit_distance("one", "other")), expected)


def test_word_error_rate(spark, data_dir):
    results = {row["path"]: row for row in plain.table(data_dir, "stored_results")}
    expected = []
    for (path, channel), reference in plain.load_human_transcript_words(
        data_dir
    ).items():
        if path in results:
            hypothesis = plain.words(
                (plain.transcript(results[path], channel) or {}).get("text")
            )
            edits = plain.edits(reference, hypothesis)
            expected.append(
                (
                    path,
                    channel,
                    len(reference),
                    len(hypothesis),
                    edits,
                    edits / len(reference) if reference else None,
                )
            )
    assert_rows(accuracy.word_error_rate(spark, data_dir), expected)


def test_model_accuracy(spark, data_dir):
    model_sizes = {
        row["model_uri"]: row["model_size"]
        for row in plain.table(data_dir, "model_versions")
    }
    references = plain.load_human_transcript_words(data_dir)
    totals = defaultdict(Counter)
    for result in plain.deduplicate_by(
        plain.table(data_dir, "rerun_results"), "result_id"
    ):
        for channel in plain.SIDES:
            reference = references.get((result["path"], channel))
            transcript = plain.transcript(result, channel)
            if reference is not None and transcript is not None:
                edits = plain.edits(reference, plain.words(transcript.get("text")))
                totals[model_sizes.get(result["model_uri"])].update(
                    sides=1, words=len(reference), edits=edits
                )
    expected = [
        (
            size,
            stats["sides"],
            stats["words"],
            stats["edits"],
            stats["edits"] / stats["words"] if stats["words"] else None,
        )
        for size, stats in totals.items()
    ]
    assert_rows(accuracy.model_accuracy(spark, data_dir), expected)


def test_compare_model_runs(spark, data_dir):
    reruns = plain.table(data_dir, "rerun_results")
    sorted_reruns = sorted(
        reruns,
        key=lambda row: (
            row["modification_time"],
            row["transcribed_at"],
            row["result_id"],
        ),
    )
    latest_by_path = {row["path"]: row for row in sorted_reruns}
    expected = []
    for stored in plain.table(data_dir, "stored_results"):
        for channel in plain.SIDES if stored["path"] in latest_by_path else []:
            latest = latest_by_path[stored["path"]]
            old = plain.transcript(stored, channel)
            new = plain.transcript(latest, channel)
            if old is not None and new is not None:
                old_words = plain.words(old.get("text"))
                new_words = plain.words(new.get("text"))
                edits = plain.edits(old_words, new_words)
                metrics = (
                    len(old_words),
                    len(new_words),
                    edits,
                    edits / max(len(old_words), len(new_words), 1),
                )
                same_lang = old.get("language") == new.get("language")
                expected.append(
                    (stored["path"], channel, latest["result_id"], *metrics, same_lang)
                )
    assert_rows(accuracy.compare_model_runs(spark, data_dir), expected)


def test_transcripts_round_trip_through_json(spark, data_dir):
    segments_by_channel = defaultdict(list)
    for row in segments(data_dir):
        segments_by_channel[row["path"], row["who"]].append(row)
    rows = dialogue.transcript_to_json(spark, data_dir).collect()
    assert sorted((row.path, row.who) for row in rows) == sorted(segments_by_channel)
    for row in rows:
        sorted_segments = sorted(
            segments_by_channel[row.path, row.who],
            key=lambda seg: (
                seg["trans"]["id"] is None,
                seg["trans"]["id"] or 0,
                seg["segment_id"],
            ),
        )
        expected = {
            "text": "".join(seg["trans"]["text"] or "" for seg in sorted_segments),
            "language": min(
                (seg["lang"] for seg in sorted_segments if seg["lang"] is not None),
                default=None,
            ),
            "segments": [seg["trans"] for seg in sorted_segments],
        }
        assert (row.n_segments, row.text, row.lang) == (
            len(sorted_segments),
            expected["text"],
            expected["language"],
        )
        assert json.dumps(
            json.loads(row.transcript_json), sort_keys=True
        ) == json.dumps(expected, sort_keys=True)


def test_export_does_not_truncate_large_dialogues(spark, tmp_path):
    trans_expr = "struct(0d AS start, 1d AS end, repeat(concat('abc', id), 1700000) AS text) AS trans"
    segments_df = spark.range(3).selectExpr(
        "id AS segment_id", "'call' AS path", "'left' AS who", trans_expr
    )
    exported_df = export_dialogues(segments_df, str(tmp_path))
    assert_rows(
        exported_df.select("n_lines", F.length("dialog")),
        [(3, 3 * (len("left: ") + 4 * 1_700_000) + 2)],
    )


@pytest.fixture(params=["awkward", "sf0.1"])
def large_dir(request, awkward_dir, sample_dir) -> str:
    """Return the path to the edge-case dataset or to one large enough to make sketch results approximate."""
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def test_approx_quantile_rank_error_is_within_one_percent(spark, large_dir):
    scores = defaultdict(list)
    for row in segments(large_dir):
        if (score := row["trans"]["avg_logprob"]) is not None and math.isfinite(score):
            scores[row["line_id"]].append(score)
    rows = sketches.approx_confidence_quantiles(spark, large_dir).collect()
    assert {row.line_id: row.n_segments for row in rows} == {
        line_id: len(values) for line_id, values in scores.items()
    }
    for row in rows:
        values, tolerance = sorted(scores[row.line_id]), 0.01 * row.n_segments + 1
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.n_segments
                <= max_rank + tolerance
            )


def test_approx_vocabulary_error_is_within_five_percent(spark, large_dir):
    daily_words = defaultdict(list)
    for row in segments(large_dir):
        if row["recorded_at"] and (words := plain.words(row["trans"]["text"])):
            daily_words[row["lang"], row["recorded_at"].date()] += words
    rows = sketches.approx_vocabulary(spark, large_dir).orderBy("call_day").collect()
    assert {(row.lang, row.call_day): row.n_words for row in rows} == {
        key: len(words) for key, words in daily_words.items()
    }
    cumulative_vocab = defaultdict(set)
    for row in rows:
        daily_vocab = set(daily_words[row.lang, row.call_day])
        cumulative_vocab[row.lang] |= daily_vocab
        assert row.distinct_words == pytest.approx(len(daily_vocab), rel=0.05, abs=2)
        assert row.distinct_so_far == pytest.approx(
            len(cumulative_vocab[row.lang]), rel=0.05, abs=2
        )


def assert_frequent_phrase_counts(rows: list, counts: Counter) -> None:
    n_total = counts.total()
    assert {phrase for phrase, count in counts.items() if count > 0.002 * n_total} <= {
        row.phrase for row in rows
    }
    for row in rows:
        assert row.n_total == n_total and counts[row.phrase] >= 0.001 * n_total
        assert abs(row.n_segments - counts[row.phrase]) <= 0.001 * n_total


def test_frequent_phrase_counts_are_within_error_bounds(spark, large_dir):
    segment_words = (plain.words(row["trans"]["text"]) for row in segments(large_dir))
    counts = Counter(" ".join(words) for words in segment_words if len(words) >= 3)
    assert_frequent_phrase_counts(
        sketches.approx_stock_phrases(spark, large_dir).collect(), counts
    )


def test_frequent_phrases_near_support_thresholds_with_long_tail(spark):
    row_id = F.col("id")
    phrase_id = (
        F.when(row_id < 80_200, row_id % 200)
        .when(row_id < 100_100, 1000 + row_id % 100)
        .otherwise(row_id)
    )
    text = F.format_string("so very %d", phrase_id)
    segments_df = spark.range(200_000).select(
        row_id.alias("segment_id"), F.struct(text.alias("text")).alias("trans")
    )
    counts = Counter(segments_df.select("trans.text").toArrow().column(0).to_pylist())
    rows = find_frequent_phrases(segments_df).collect()
    assert len(rows) == 200
    assert_frequent_phrase_counts(rows, counts)
