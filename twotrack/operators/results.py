"""Flatten a results table into sides, segments and conversations using only built-in expressions.

A results table has a ``transcription`` array, [left, right], whose elements are transcript structs or JSON strings.
Each call is stored in a single row, so flattening and ordering it requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from twotrack.functions.transcripts import (
    has_valid_times,
    get_side,
    transcript_as_json,
    transcript_from_json,
)
from twotrack.operators.groups import newest
from twotrack.schemas import SEGMENT_FIELDS, SIDES, TRANSCRIPT, segment_type

# Sort keys for selecting the latest result per path: file modification time first, then the latest run.
RESULT_VERSION_COLUMNS = ("modification_time", "transcribed_at", "result_id")

# Pruned schemas let the JSON parser skip unused fields, especially the tokens.
TEXT_ONLY_SCHEMA = "struct<text: string, language: string>"
SPEECH_ONLY_SCHEMA = (
    f"struct<segments: array<{segment_type('start', 'end', 'text')}>, language: string>"
)

_COLUMN_NAMES = {"id": "seg_id", "start": "start_s", "end": "end_s"}


def _has_json_transcripts(results: DataFrame) -> bool:
    return isinstance(results.schema["transcription"].dataType.elementType, StringType)


def _get_transcript(results: DataFrame, side: str, schema: str) -> Column:
    transcript = get_side("transcription", side)
    return (
        transcript_from_json(transcript, schema)
        if _has_json_transcripts(results)
        else transcript
    )


def with_json_pairs(results: DataFrame) -> DataFrame:
    """Serialise ``transcription`` as a pair of JSON strings, the interchange format used by other systems."""
    if _has_json_transcripts(results):
        return results
    return results.withColumn(
        "transcription",
        F.transform("transcription", lambda side: transcript_as_json(side)),
    )


def with_side_columns(results: DataFrame) -> DataFrame:
    """Add the front-left and front-right transcripts as ``fl`` and ``fr``, in their stored format."""
    return results.withColumns(
        {
            "fl": get_side("transcription", "left"),
            "fr": get_side("transcription", "right"),
        }
    )


def with_side_texts(results: DataFrame) -> DataFrame:
    """Add ``left_text`` and ``right_text``, which are null for a side that is missing or malformed."""
    return results.withColumns(
        {
            f"{side}_text": _get_transcript(results, side, TEXT_ONLY_SCHEMA)["text"]
            for side in SIDES
        }
    )


def with_segment_counts(results: DataFrame) -> DataFrame:
    """Add ``left_segments`` and ``right_segments``, which are null for a side that is missing or malformed."""
    counts = {
        f"{side}_segments": F.array_size(
            _get_transcript(results, side, SPEECH_ONLY_SCHEMA)["segments"]
        )
        for side in SIDES
    }
    return results.withColumns(counts)


def has_both_sides(results: DataFrame) -> Column:
    """Return a predicate that is true when neither side of a result is missing or malformed."""
    has_left, has_right = (
        _get_transcript(results, side, TEXT_ONLY_SCHEMA).isNotNull() for side in SIDES
    )
    return has_left & has_right


def sides(results: DataFrame, schema: str = TRANSCRIPT) -> DataFrame:
    """Explode each result into one row per side, adding ``who`` and ``transcript`` (null if missing or malformed)."""
    structs = [
        F.struct(
            F.lit(side).alias("who"),
            _get_transcript(results, side, schema).alias("transcript"),
        )
        for side in SIDES
    ]
    return results.select("*", F.inline(F.array(*structs)))


def _sides_with_raw_text(results: DataFrame, schema: str) -> DataFrame:
    raw_text = F.when(F.col("who") == "left", F.col("fl")).otherwise(F.col("fr"))
    return with_side_columns(sides(with_json_pairs(results), schema)).withColumn(
        "raw_text", raw_text
    )


def summarise_sides(results: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``who``, ``lang``, ``n_segments`` and ``text`` for each side that has a transcript."""
    return (
        sides(results)
        .filter(F.col("transcript").isNotNull())
        .select(
            *keep_cols,
            "who",
            F.col("transcript.language").alias("lang"),
            F.array_size("transcript.segments").alias("n_segments"),
            "transcript.text",
        )
    )


def parse_sides(results: DataFrame) -> DataFrame:
    """Parse each non-null side into text, language and counts. Anything but a JSON object goes to ``corrupt_text``."""
    segments = F.col("transcript.segments")
    n_tokens = F.aggregate(
        segments,
        F.lit(0).cast("long"),
        lambda acc, segment: acc + F.zeroifnull(F.array_size(segment["tokens"])),
    )
    non_null_sides = _sides_with_raw_text(results, TRANSCRIPT).filter(
        F.col("raw_text").isNotNull()
    )
    return non_null_sides.select(
        "path",
        "who",
        "transcript.text",
        F.col("transcript.language").alias("lang"),
        F.array_size(segments).alias("n_segments"),
        n_tokens.alias("n_tokens"),
        F.when(F.col("transcript").isNull(), F.col("raw_text")).alias("corrupt_text"),
    )


def validate_sides(results: DataFrame) -> DataFrame:
    """Validate each side's transcript for use in building a conversation.

    ``status`` is 'ok', 'silent', or one of the errors 'missing', 'malformed', 'no_segments' and 'bad_times'.
    """
    segments = F.col("transcript.segments")
    invalid_segments = F.filter(
        segments, lambda segment: ~has_valid_times(segment).eqNullSafe(True)
    )
    status = (
        F.when(F.col("raw_text").isNull(), "missing")
        .when(F.col("transcript").isNull(), "malformed")
        .when(F.col("n_segments").isNull(), "no_segments")
        .when(F.col("n_segments") == 0, "silent")
        .when(F.col("n_bad") > 0, "bad_times")
        .otherwise("ok")
    )
    parsed = _sides_with_raw_text(
        results, f"struct<segments: array<{segment_type('start', 'end')}>>"
    )
    with_counts = parsed.withColumns(
        {"n_segments": F.array_size(segments), "n_bad": F.array_size(invalid_segments)}
    )
    return with_counts.select(
        "path", "who", status.alias("status"), "n_segments", "n_bad", "raw_text"
    )


def explode_segments(
    results: DataFrame, *keep_cols: str, fields: tuple[str, ...] = tuple(SEGMENT_FIELDS)
) -> DataFrame:
    """Return one row per segment, with ``keep_cols``, ``who``, ``pos``, ``lang`` and the segment's ``fields``.

    Segments are not filtered or cleaned. Both sides are read in a single table scan.
    """
    parsed = sides(
        results, f"struct<segments: array<{segment_type(*fields)}>, language: string>"
    )
    explode_expr = F.posexplode("transcript.segments").alias("pos", "segment")
    segments = parsed.select(*keep_cols, "who", "transcript.language", explode_expr)
    columns = [
        F.col("segment")[field].alias(_COLUMN_NAMES.get(field, field))
        for field in fields
    ]
    return segments.select(
        *keep_cols, "who", "pos", F.col("language").alias("lang"), *columns
    )


def conversation(results: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per utterance, with ``keep_cols``, ``seq``, ``who``, ``start_s``, ``end_s`` and ``text``.

    ``seq`` orders a call by end time, then start time, so an interjection precedes the sentence that contains it.
    Streaming DataFrames are supported.
    """

    def get_utterances(side: str) -> Column:
        return F.transform(
            _get_transcript(results, side, SPEECH_ONLY_SCHEMA)["segments"],
            lambda segment: F.struct(
                segment["end"].alias("end_s"),
                segment["start"].alias("start_s"),
                F.lit(side).alias("who"),
                segment["text"].alias("text"),
            ),
        )

    sorted_utterances = F.sort_array(
        F.flatten(F.array_compact(F.array(*map(get_utterances, SIDES))))
    )
    seq = (F.col("pos") + 1).cast("long").alias("seq")
    exploded = results.select(
        *keep_cols, F.posexplode(sorted_utterances).alias("pos", "said")
    )
    return exploded.select(
        *keep_cols, seq, "said.who", "said.start_s", "said.end_s", "said.text"
    )


def latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result for each path."""
    return newest(results, ["path"], RESULT_VERSION_COLUMNS)


def select_superseding_results(results: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest result for each path, unless ``current`` already has the same or a newer version.

    Rows in ``current`` without run metadata are superseded by any run for the same file version.
    """
    version_cols = [
        F.col(name) if name in current.columns else F.lit(None)
        for name in RESULT_VERSION_COLUMNS
    ]
    typed_cols = [
        col.cast(results.schema[name].dataType).alias(name)
        for col, name in zip(version_cols, RESULT_VERSION_COLUMNS)
    ]
    current_versions = current.select(
        F.col("path").alias("held_path"), F.struct(*typed_cols).alias("held_version")
    )
    is_stale = (F.col("path") == F.col("held_path")) & (
        F.struct(*RESULT_VERSION_COLUMNS) <= F.col("held_version")
    )
    return latest_results(results).join(current_versions, is_stale, "left_anti")
