"""Reports per phone line. Call volume can be skewed by line, so each report first aggregates segments to calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twotrack.functions.times import utc_date
from twotrack.operators.archive import length_ms, timed_rows, timed_segments
from twotrack.operators.groups import join_null_safe, top_per_group
from twotrack.operators.timeline import Timeline, total
from twotrack.runtime import materialize


def volume_rollup(archive: DataFrame, phone_lines: DataFrame) -> DataFrame:
    """Roll up calls, segments and speech time at each ``grain``: 'day' (per line), 'line', 'site' and 'all'."""
    segments = timed_segments(
        archive, "path", "line_id", utc_date("recorded_at").alias("call_day")
    )
    calls = segments.groupBy("path", "line_id", "call_day").agg(
        F.count("*").alias("n_segments"), F.sum(length_ms()).alias("speech_ms")
    )
    calls_with_site = calls.join(
        phone_lines.select("line_id", "site"), "line_id", "left"
    )
    totals = calls_with_site.rollup("site", "line_id", "call_day").agg(
        F.get(
            F.lit(["day", "line", "site", "all"]), F.bit_count(F.grouping_id())
        ).alias("grain"),
        F.count_distinct("path").alias("n_calls"),
        F.sum("n_segments").alias("n_segments"),
        F.sum("speech_ms").alias("speech_ms"),
    )
    return totals.select(
        "grain", "site", "line_id", "call_day", "n_calls", "n_segments", "speech_ms"
    )


def peak_concurrency(archive: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent calls per line and the time it is first reached."""
    segments = timed_rows(
        archive, "path", "line_id", F.unix_micros("recorded_at").alias("begins")
    )
    calls = (
        segments.dropna(subset=["line_id", "begins"])
        .filter(F.col("end_ms") > 0)
        .groupBy("path", "line_id", "begins")
    )
    intervals = calls.agg((F.col("begins") + 1000 * F.max("end_ms")).alias("ends"))
    endpoints = F.stack(F.lit(2), "begins", F.lit(1), "ends", F.lit(-1))
    events = intervals.select("line_id", endpoints.alias("instant", "change"))
    # End events sort before start events at the same timestamp, so back-to-back calls don't count as concurrent.
    timeline = Timeline.of(
        materialize(events, "call-events"), ["line_id"], ["instant", "change"]
    )
    start_events = timeline.looking_back(others=total(F.col("change"))).rows.filter(
        F.col("change") == 1
    )
    return start_events.groupBy("line_id").agg(
        F.count("*").alias("n_calls"),
        (F.max("others") + 1).alias("peak_calls"),
        F.timestamp_micros(
            F.min_by("instant", F.struct(-F.col("others"), "instant"))
        ).alias("peak_at"),
    )


def language_mix(archive: DataFrame, phone_lines: DataFrame) -> DataFrame:
    """Compute each detected language's ``share`` of a line's call sides, and flag whether it is ``expected``."""
    sides = archive.select("line_id", "lang", "path", "who").distinct()
    counts = sides.groupBy("line_id", "lang").agg(F.count("*").alias("n_sides"))
    return counts.join(
        phone_lines.select("line_id", F.col("lang").alias("line_lang")),
        "line_id",
        "left",
    ).select(
        "line_id",
        "lang",
        "n_sides",
        (F.col("n_sides") / F.sum("n_sides").over(Window.partitionBy("line_id"))).alias(
            "share"
        ),
        (F.col("lang") == F.col("line_lang")).alias("expected"),
    )


def stratified_sample_calls(
    archive: DataFrame, per_line: int = 5, seed: str = "review:"
) -> DataFrame:
    """Draw a deterministic sample of calls per line. ``weight`` is the number of calls each sampled call represents.

    A call's sort key is a hash of ``seed`` and its path, so the key is stable as the archive grows.
    """
    calls = archive.select("line_id", "path").distinct()
    sampled_calls = top_per_group(
        calls, ["line_id"], [F.sha2(F.concat(F.lit(seed), "path"), 256)], per_line
    )
    call_counts = calls.groupBy("line_id").agg(F.count("*").alias("n_calls"))
    weight = F.col("n_calls") / F.least("n_calls", F.lit(per_line))
    sample_with_counts = join_null_safe(sampled_calls, call_counts, ["line_id"])
    return sample_with_counts.select(
        "line_id", "place", "path", "n_calls", weight.alias("weight")
    )
