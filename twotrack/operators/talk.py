"""Turn-taking metrics for archived calls: talk time, overlap, silence and response delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.operators.archive import ORDER_BY_START, call_timeline, timed_segments
from twotrack.operators.groups import join_null_safe
from twotrack.operators.timeline import Timeline, running_max, previous, total
from twotrack.runtime import materialize

# The overlap range join uses time buckets of 2^12 ms, roughly the length of a sentence.
_TIME_BUCKET_BITS = 12


def talk_time(archive: DataFrame) -> DataFrame:
    """Compute each call's talk time per side, overlap time and silence time."""
    end_cols = {
        "left": F.when(F.col("who") == "left", F.col("end_ms")),
        "right": F.when(F.col("who") == "right", F.col("end_ms")),
        "either": F.col("end_ms"),
    }

    def sum_talk_time(speaker: str) -> Column:
        """Compute the length of the interval union: in start order, each segment adds only time not yet covered."""
        added_ms = end_cols[speaker] - F.greatest("start_ms", f"{speaker}_reach")
        return F.sum(F.greatest(added_ms, F.lit(0))).alias(f"{speaker}_ms")

    running_max_ends = {
        f"{speaker}_reach": running_max(end) for speaker, end in end_cols.items()
    }
    segments = (
        call_timeline(archive, ORDER_BY_START).looking_back(**running_max_ends).rows
    )
    calls = segments.groupBy("path").agg(
        F.max("end_ms").alias("duration_ms"), *map(sum_talk_time, end_cols)
    )
    total_talk_ms = F.col("left_ms") + F.col("right_ms")
    return calls.select(
        "path",
        "duration_ms",
        "left_ms",
        "right_ms",
        (total_talk_ms - F.col("either_ms")).alias("overlap_ms"),
        (F.col("duration_ms") - F.col("either_ms")).alias("silence_ms"),
        F.try_divide("left_ms", total_talk_ms).alias("left_share"),
    )


def find_interruptions(archive: DataFrame) -> DataFrame:
    """Find segment pairs in which one starts strictly inside a segment from the other side.

    Uses a bucketed range join: each start time is compared only with segments overlapping its bucket, once each.
    """
    segments = timed_segments(archive, "path", "who")
    # The join keys are non-nullable, so Spark infers no null filters and both sides reuse one scan and shuffle.
    start_bucket, end_bucket = (
        F.shiftright(name, _TIME_BUCKET_BITS) for name in ("start_ms", "end_ms")
    )
    is_left = F.col("who").eqNullSafe("left")
    bucketed_starts = segments.withColumns(
        {"stretch": start_bucket, "left_interrupts": is_left}
    )
    bucketed_intervals = segments.select(
        "path",
        F.explode(F.sequence(start_bucket, end_bucket)).alias("stretch"),
        (~is_left).alias("left_interrupts"),
        F.col("segment_id").alias("interrupted_id"),
        F.col("start_ms").alias("other_start"),
        F.col("end_ms").alias("other_end"),
    )
    starts_inside = (F.col("start_ms") > F.col("other_start")) & (
        F.col("start_ms") < F.col("other_end")
    )
    pairs = bucketed_starts.join(
        bucketed_intervals, ["path", "stretch", "left_interrupts"]
    ).filter(starts_inside)
    return pairs.select(
        "path",
        "segment_id",
        "interrupted_id",
        "who",
        "start_ms",
        (F.least("end_ms", "other_end") - F.col("start_ms")).alias("overlap_ms"),
        F.when(F.col("end_ms") > F.col("other_end"), "takeover")
        .otherwise("interjection")
        .alias("kind"),
    )


def long_silences(archive: DataFrame, min_gap_ms: int = 5000) -> DataFrame:
    """Return silences of at least ``min_gap_ms`` within calls, with the side that speaks next."""
    segments = (
        call_timeline(archive, ORDER_BY_START)
        .looking_back(from_ms=running_max(F.col("end_ms")))
        .rows
    )
    gap = F.col("start_ms") - F.col("from_ms")
    return segments.filter(gap >= min_gap_ms).select(
        "path",
        "from_ms",
        F.col("start_ms").alias("to_ms"),
        gap.alias("gap_ms"),
        F.col("who").alias("ended_by"),
    )


def response_delays(archive: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile of response delay per phone line and side.

    Percentiles are derived from a histogram of delay values, which avoids sorting all of a line's rows.
    """
    timeline = call_timeline(archive, ORDER_BY_START, "line_id").looking_back(
        before=previous(F.struct("who", "end_ms"))
    )
    responses = timeline.rows.filter(F.col("who") != F.col("before.who"))
    keys = ["line_id", "who"]
    delay = (F.col("start_ms") - F.col("before.end_ms")).alias("delay")
    histogram = materialize(responses.groupBy(*keys, delay).count(), "delays")
    response_counts = histogram.groupBy(*keys).agg(F.sum("count").alias("n_responses"))
    cumulative_counts = (
        Timeline.of(histogram, keys, ["delay"])
        .looking_back(shorter=total(F.col("count")))
        .rows
    )

    def percentile(percent: int) -> Column:
        reaches_rank = 100 * (F.col("shorter") + F.col("count")) >= percent * F.col(
            "n_responses"
        )
        return F.min(F.when(reaches_rank, F.col("delay")))

    by_side = join_null_safe(cumulative_counts, response_counts, keys).groupBy(
        *keys, "n_responses"
    )
    return by_side.agg(
        (F.sum(F.col("delay").cast("double") * F.col("count")) / F.sum("count")).alias(
            "mean_ms"
        ),
        percentile(50).alias("median_ms"),
        percentile(90).alias("p90_ms"),
    )
