"""Format the segment archive as ordered conversations, speaker turns, dialogues, subtitles and transcripts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.functions.text import collapse_whitespace
from twotrack.functions.times import seconds_to_millis
from twotrack.functions.transcripts import transcript_as_json
from twotrack.operators.archive import (
    ORDER_BY_END,
    ORDER_BY_START,
    call_timeline,
    timed_rows,
)
from twotrack.operators.timeline import Timeline, previous, total


def ordered_conversation(archive: DataFrame) -> DataFrame:
    """Number every raw archive row within its call as ``seq``, ordered by end, start, side and text."""
    segments = archive.select(
        "path",
        "who",
        F.col("trans.start").alias("start_s"),
        F.col("trans.end").alias("end_s"),
        "trans.text",
    )
    timeline = Timeline.of(segments, ["path"], ["end_s", "start_s", "who", "text"])
    return timeline.numbered("seq").select(
        "path", "seq", "who", "start_s", "end_s", "text"
    )


def merge_speaker_turns(archive: DataFrame) -> DataFrame:
    """Merge consecutive segments from the same speaker into turns, regardless of the gaps between them."""
    speaker_changed = (~F.col("who").eqNullSafe(F.col("who_before"))).cast("long")
    timeline = call_timeline(archive, ORDER_BY_END, "trans.text").looking_back(
        who_before=previous(F.col("who"))
    )
    segments = timeline.looking_back(turns_before=total(speaker_changed)).rows
    return segments.groupBy(
        "path", (F.col("turns_before") + speaker_changed).alias("turn_no"), "who"
    ).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.count("*").alias("n_segments"),
        F.array_join(_collect_sorted_distinct(ORDER_BY_END, "text")["text"], "").alias(
            "text"
        ),
    )


def dialogues(archive: DataFrame) -> DataFrame:
    """Format each call as a single ``dialog`` string, with one ``who: text`` line per non-blank segment."""
    line = F.concat("who", F.lit(": "), collapse_whitespace("trans.text")).alias("line")
    segments = timed_rows(_filter_nonblank_text(archive), "path", "who", line)
    calls = segments.groupBy("path").agg(
        _collect_sorted_distinct(ORDER_BY_END, "line")["line"].alias("lines")
    )
    return calls.select(
        "path",
        F.size("lines").cast("long").alias("n_lines"),
        F.array_join("lines", "\n").alias("dialog"),
    )


def subtitle_cues(archive: DataFrame) -> DataFrame:
    """Build a SubRip cue (``cue_no``, ``timing``, ``text``) for each non-blank segment with a positive duration."""
    has_duration = seconds_to_millis(F.col("trans.start")) < seconds_to_millis(
        F.col("trans.end")
    )
    cues = call_timeline(
        _filter_nonblank_text(archive).filter(has_duration),
        ORDER_BY_START,
        "trans.text",
    ).numbered("cue_no")
    return cues.select(
        "path",
        "cue_no",
        F.concat_ws(
            " --> ",
            _format_srt_timestamp(F.col("start_ms")),
            _format_srt_timestamp(F.col("end_ms")),
        ).alias("timing"),
        F.concat(F.lit("["), "who", F.lit("] "), collapse_whitespace("text")).alias(
            "text"
        ),
    )


def side_transcripts(archive: DataFrame) -> DataFrame:
    """Reassemble each side's segments into one transcript and serialise it as ``transcript_json``."""
    segments = archive.filter(F.col("trans").isNotNull())
    order = [F.col("trans.id").isNull(), "trans.id", "segment_id"]
    by_side = segments.groupBy("path", "who").agg(
        F.min("lang").alias("lang"),
        _collect_sorted_distinct(order, "trans")["trans"].alias("segments"),
    )
    transcript = F.struct("text", "segments", F.col("lang").alias("language"))
    return by_side.withColumn("text", F.array_join("segments.text", "")).select(
        "path",
        "who",
        F.size("segments").alias("n_segments"),
        "text",
        "lang",
        transcript_as_json(transcript).alias("transcript_json"),
    )


def _filter_nonblank_text(archive: DataFrame) -> DataFrame:
    return archive.filter(F.col("trans.text").rlike("[^ \t\r\n]"))


def _collect_sorted_distinct(
    order: Sequence[Column | str], value_column: str
) -> Column:
    """Collect a group's distinct rows into a sorted array. Use only where the group becomes one output value anyway."""
    return F.sort_array(F.collect_set(F.struct(*order, value_column)))


def _format_srt_timestamp(milliseconds: Column) -> Column:
    """Format milliseconds as HH:MM:SS,mmm without wrapping the hours."""

    def format_component(unit_ms: int, modulus: int, width: int) -> Column:
        return F.lpad(
            (F.floor(milliseconds / unit_ms) % modulus).cast("string"), width, "0"
        )

    hours = F.floor(milliseconds / 3_600_000)
    padded_hours = F.concat(F.when(hours < 10, "0").otherwise(""), hours.cast("string"))
    hh_mm_ss = F.concat_ws(
        ":",
        padded_hours,
        format_component(60_000, 60, 2),
        format_component(1000, 60, 2),
    )
    return F.concat_ws(",", hh_mm_ss, format_component(1, 1000, 3))
