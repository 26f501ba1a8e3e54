"""Built-in column expressions for transcripts and their segments: JSON parsing, serialization and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twotrack.functions.text import has_letter_or_number
from twotrack.schemas import SEGMENT_FIELDS, SIDES, TRANSCRIPT

# No recording is this long, so larger timestamps are model errors.
MAX_SECONDS = 1_000_000

# The thresholds at which the speech model itself treats a segment as failed or silent.
MIN_LOGPROB = -1.0
MAX_COMPRESSION_RATIO = 2.4
MAX_NO_SPEECH_PROB = 0.6


def get_side(pair: Column | str, side: str) -> Column:
    """Return the 'left' or 'right' element of a pair, or null if the array is null or too short."""
    return F.get(pair, SIDES.index(side))


def transcript_from_json(json_text: Column | str, schema: str = TRANSCRIPT) -> Column:
    """Parse a JSON transcript into a struct. Return null unless the input is exactly one JSON object.

    ``from_json`` returns partial results for truncated input and ignores trailing content. To detect both, the input
    is wrapped in an array between two sentinels, which must parse as the first and third elements.
    The sentinel is the input's own hash, so the input cannot contain it in practice.
    """
    sentinel = F.xxhash64(json_text)
    sentinel_json = F.concat(F.lit('{"seal":'), sentinel.cast("string"), F.lit("}"))
    envelope = F.from_json(
        F.concat(
            F.lit('{"parts":['),
            sentinel_json,
            F.lit(","),
            json_text,
            F.lit(","),
            sentinel_json,
            F.lit("]}"),
        ),
        f"parts array<{schema.removesuffix('>')}, seal: bigint>>",
        {"allowSingleQuotes": "false"},
    )

    def extract_payload(parsed: Column) -> Column:
        before, payload, after = (F.get(parsed["parts"], index) for index in range(3))
        return F.when(
            (before["seal"] == sentinel) & (after["seal"] == before["seal"]),
            payload.dropFields("seal"),
        )

    return F.transform(F.array(envelope), extract_payload)[0]


def transcript_as_json(transcript: Column | str) -> Column:
    """Serialize a transcript to JSON. NaN and infinite values, which Spark would quote, are written unquoted."""
    double_fields_pattern = "|".join(
        name for name, data_type in SEGMENT_FIELDS.items() if data_type == "double"
    )
    json_text = F.to_json(transcript, {"ignoreNullFields": "false"})
    unquoted = F.regexp_replace(
        json_text, f'"({double_fields_pattern})":"(NaN|-?Infinity)"', '"$1":$2'
    )
    return F.when(
        json_text.contains("NaN") | json_text.contains("Infinity"), unquoted
    ).otherwise(json_text)


def has_valid_times(segment: Column) -> Column:
    """Check that ``0 <= start <= end < MAX_SECONDS``. NaN fails the check, and null times follow SQL null semantics."""
    return (
        (segment["start"] >= 0)
        & (segment["start"] <= segment["end"])
        & (segment["end"] < MAX_SECONDS)
    )


def is_finite(score: Column) -> Column:
    """Check that a double is neither NaN nor infinite."""
    return (score > float("-inf")) & (score < float("inf"))


def classify_segment_quality(segment: Column) -> Column:
    """Classify a segment as 'ok', or flag it as 'blank', 'unscored', 'no_speech', 'repetitive' or 'low_confidence'."""
    scores = F.array(
        segment["avg_logprob"], segment["compression_ratio"], segment["no_speech_prob"]
    )
    is_low_confidence = segment["avg_logprob"] < MIN_LOGPROB
    return (
        F.when(~has_letter_or_number(segment["text"]), "blank")
        .when(
            F.exists(scores, lambda score: score.isNull() | score.isNaN()), "unscored"
        )
        .when(
            is_low_confidence & (segment["no_speech_prob"] > MAX_NO_SPEECH_PROB),
            "no_speech",
        )
        .when(segment["compression_ratio"] > MAX_COMPRESSION_RATIO, "repetitive")
        .when(is_low_confidence, "low_confidence")
        .otherwise("ok")
    )
