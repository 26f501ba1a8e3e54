"""Explicit schemas for audio, transcripts and call tables. The library never uses schema inference."""

SIDES = ("left", "right")

# Fields that the speech model outputs for each timestamped segment.
SEGMENT_FIELDS = {
    "id": "int",
    "seek": "int",
    "start": "double",
    "end": "double",
    "text": "string",
    "tokens": "array<int>",
    "temperature": "double",
    "avg_logprob": "double",
    "compression_ratio": "double",
    "no_speech_prob": "double",
}


def segment_type(*fields: str) -> str:
    """Return the DDL string for a segment struct containing only ``fields``."""
    return (
        "struct<"
        + ", ".join(f"{name}: {SEGMENT_FIELDS[name]}" for name in fields)
        + ">"
    )


SEGMENT = segment_type(*SEGMENT_FIELDS)
TRANSCRIPT = f"struct<text: string, segments: array<{SEGMENT}>, language: string>"

# Mono samples in [-1, 1). If status is not 'ok', error describes the failure and the remaining fields are null.
WAVEFORM = "struct<status: string, error: string, source_rate: int, sample_rate: int, samples: array<float>>"

CONVERSATION = (
    "path string, seq bigint, who string, start_s double, end_s double, text string"
)

# Schema of Spark's binaryFile data source.
AUDIO_FILE = "path string, modificationTime timestamp, length bigint, content binary"

_RECORDING = "path string, modification_time timestamp, length bigint, line_id bigint, content binary"

TABLES = {
    "recordings": _RECORDING,
    "coded_recordings": _RECORDING,
    "pcm_buffers": (
        "buffer_id bigint, call_id bigint, who string, offset_ms bigint, sample_rate int, "
        "received_at timestamp, pcm binary"
    ),
    "download_manifest": "file_name string, base_url string",
    "folder_listing": "path string, size_bytes bigint, modification_time timestamp, listed_at timestamp",
    "stored_results": (
        "path string, modification_time timestamp, length bigint, line_id bigint, transcription array<string>"
    ),
    "rerun_results": (
        "result_id bigint, path string, modification_time timestamp, length bigint, line_id bigint, "
        "model_uri string, transcribed_at timestamp, transcription array<string>"
    ),
    "call_segments": (
        "segment_id bigint, path string, line_id bigint, recorded_at timestamp, who string, lang string, "
        f"trans {SEGMENT}"
    ),
    "human_transcripts": "review_id bigint, path string, who string, typed_at timestamp, typed_text string",
    "call_log": "path string, previous_path string, logged_at timestamp, topic string, agent_side string",
    "phone_lines": "line_id bigint, site string, lang string",
    "model_versions": (
        "model_uri string, model_version bigint, model_size string, run_status string, threshold double, lang string"
    ),
    "watch_phrases": "phrase_id bigint, phrase string",
}
