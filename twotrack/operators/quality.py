"""Detect common speech model failures in the segment archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.functions.text import phrase_word_count, normalize_phrase
from twotrack.functions.transcripts import MIN_LOGPROB, classify_segment_quality
from twotrack.operators.archive import length_ms, side_timeline, timed_segments
from twotrack.operators.groups import top_per_group, with_column_evaluated_once
from twotrack.operators.timeline import running_max, previous


def with_verdicts(archive: DataFrame) -> DataFrame:
    """Deduplicate segments and add a quality ``verdict`` based on the model's scores."""
    return archive.distinct().withColumn(
        "verdict", classify_segment_quality(F.col("trans"))
    )


def find_repetition_loops(archive: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Find runs of at least ``min_repeats`` consecutive segments on one side with the same normalised text."""
    phrase = F.col("phrase")
    is_repeat = phrase.eqNullSafe(F.col("phrase_before"))
    timeline = side_timeline(archive, "trans.text").with_columns(
        phrase=normalize_phrase("text")
    )
    # The current run starts at the most recent segment where the text changed.
    run_start = running_max(
        F.when(~is_repeat, F.struct("start_ms", "end_ms", "segment_id"))
    )
    segments = (
        timeline.looking_back(phrase_before=previous(phrase))
        .looking_back(opener=run_start)
        .rows
    )
    runs = segments.filter(is_repeat & (phrase != "")).groupBy(
        "path", "who", "opener", "phrase"
    )
    run_stats = runs.agg(
        (F.count("*") + 1).alias("n_segments"), F.max("end_ms").alias("last_end")
    )
    return run_stats.filter(F.col("n_segments") >= min_repeats).select(
        "path",
        "who",
        "opener.segment_id",
        "n_segments",
        "opener.start_ms",
        F.greatest("opener.end_ms", "last_end").alias("end_ms"),
        "phrase",
    )


def find_echoes(
    archive: DataFrame, max_lag_ms: int = 500, min_words: int = 3
) -> DataFrame:
    """Find left/right segment pairs with the same normalised text that start within ``max_lag_ms`` of each other.

    The join key includes both the text and a time bucket, to avoid a quadratic join on repeated phrases.
    """
    bucket_ms = 2 * max_lag_ms + 1
    normalised = with_column_evaluated_once(
        timed_segments(archive, "path", "who", "trans.text"),
        "phrase",
        normalize_phrase("text"),
    )
    candidates = normalised.filter(phrase_word_count("phrase") >= min_words)

    def bucket_side(who: str, tolerance_ms: int) -> DataFrame:
        first, last = (
            F.floor((F.col("start_ms") + offset) / bucket_ms)
            for offset in (-tolerance_ms, tolerance_ms)
        )
        return candidates.filter(F.col("who") == who).select(
            "path",
            "phrase",
            F.explode(F.sequence(first, last)).alias("stretch"),
            F.col("segment_id").alias(f"{who}_id"),
            F.col("start_ms").alias(f"{who}_start"),
        )

    lag = F.col("right_start") - F.col("left_start")
    pairs = bucket_side("left", max_lag_ms).join(
        bucket_side("right", 0), ["path", "stretch", "phrase"]
    )
    return pairs.filter(F.abs(lag) <= max_lag_ms).select(
        "path",
        "left_id",
        "right_id",
        lag.alias("lag_ms"),
        F.when(lag > 0, "right").when(lag < 0, "left").alias("echo_side"),
        phrase_word_count("phrase").alias("n_words"),
    )


def lowest_confidence_calls(archive: DataFrame, per_line: int = 10) -> DataFrame:
    """Return the top calls per line by total duration of low-confidence speech."""
    segments = timed_segments(
        archive,
        "line_id",
        "path",
        (F.col("trans.avg_logprob") < MIN_LOGPROB).alias("doubtful"),
    )
    calls = segments.groupBy("line_id", "path").agg(
        F.sum(F.when(F.col("doubtful"), length_ms())).alias("doubtful_ms"),
        F.sum(length_ms()).alias("speech_ms"),
    )
    ranked = top_per_group(
        calls.filter(F.col("doubtful_ms") > 0),
        ["line_id"],
        [F.desc("doubtful_ms"), "path"],
        per_line,
    )
    return ranked.select("line_id", "place", "path", "doubtful_ms", "speech_ms")
