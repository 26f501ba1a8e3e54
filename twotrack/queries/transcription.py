"""Reports that transcribe the audio tables with a caller-supplied ``model``, such as 'large-v2'."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack.functions.speech import register_sql_functions
from twotrack.functions.times import seconds_to_millis
from twotrack.models import SpeechModel
from twotrack.models.registry import (
    ModelFactory,
    latest_models_by_size,
    pretrained_model,
    store_latest_model,
)
from twotrack.operators import transcription
from twotrack.operators.buffers import buffer_transcripts
from twotrack.operators.results import with_json_pairs, with_side_texts
from twotrack.operators.speakers import mono_conversations
from twotrack.plans import audio_files
from twotrack.plans.backfill import backfill, daily_totals
from twotrack.plans.escalation import transcribe_with_escalation
from twotrack.plans.redaction import mute_numbers
from twotrack.runtime import scratch_folder
from twotrack.sources.tables import load_recordings, load_table


def transcribe_mix(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Transcribe each recording's mono mix into segments, without speaker labels."""
    return transcription.channel_segments(
        load_recordings(spark, data_dir), model, "mix"
    ).drop("who")


def transcribe_one_side(
    spark: SparkSession, data_dir: str, model: SpeechModel | str, side: str = "right"
) -> DataFrame:
    """Transcribe one channel of each call into segments, at half the cost of transcribing both."""
    return transcription.channel_segments(load_recordings(spark, data_dir), model, side)


def transcribe_stereo(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Transcribe each stereo call into a pair of JSON transcripts, matching the ``stored_results`` schema."""
    results = transcription.transcribe_recordings(
        load_recordings(spark, data_dir), model
    )
    calls = with_json_pairs(results.filter(F.col("status") == "ok"))
    return calls.select(
        "path", "modification_time", "length", "line_id", "transcription"
    )


def transcribe_waveform(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Transcribe each valid live buffer from raw PCM samples, with no container format."""
    transcripts = buffer_transcripts(load_table(spark, data_dir, "pcm_buffers"), model)
    speech_ms = F.aggregate(
        "transcript.segments",
        F.lit(0).cast("long"),
        lambda acc, segment: acc + seconds_to_millis(segment["end"] - segment["start"]),
    )
    return transcripts.select(
        "buffer_id",
        F.size("transcript.segments").alias("n_segments"),
        (speech_ms / 1000).alias("speech_s"),
        "transcript.text",
    )


def sql_functions(
    spark: SparkSession,
    data_dir: str,
    model: SpeechModel | str,
    model_factory: ModelFactory = pretrained_model,
) -> DataFrame:
    """Run all five SQL transcription UDFs on each recording in one statement, and return their transcript text."""
    versions = load_table(spark, data_dir, "model_versions")
    stored_model = store_latest_model(
        versions, scratch_folder(spark, "models"), model_factory
    )
    register_sql_functions(spark, model, stored_model)
    stored_model_expr = (
        "transcribe_from_model(content)"
        if stored_model
        else "CAST(NULL AS ARRAY<STRING>)"
    )
    statement = f"""
        SELECT path,
               get_json_object(mix, '$.text') AS mix_text,
               get_json_object(left_side, '$.text') AS left_text,
               get_json_object(right_side, '$.text') AS right_text,
               get_json_object(pair[0], '$.text') AS lr_left_text,
               get_json_object(pair[1], '$.text') AS lr_right_text,
               get_json_object(model_pair[0], '$.text') AS model_left_text,
               get_json_object(model_pair[1], '$.text') AS model_right_text
        FROM (
            SELECT path, transcribe_udf(content) AS mix, transcribe_left(content) AS left_side,
                   transcribe_right(content) AS right_side, transcribe_lr(content) AS pair,
                   {stored_model_expr} AS model_pair
            FROM {{recordings}}
        )"""
    return spark.sql(statement, recordings=load_recordings(spark, data_dir))


def transcribe_distinct_audio(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Return the text of every stereo call, deduplicating byte-identical uploads before transcription."""
    results = transcription.transcribe_deduplicated(
        load_table(spark, data_dir, "recordings"), model
    )
    calls = with_side_texts(results.filter(F.col("status") == "ok"))
    return calls.select("path", "first_path", "n_copies", "left_text", "right_text")


def transcribe_long_in_pieces(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Return each channel's segments, transcribed in chunks so that long calls don't become straggler tasks."""
    return transcription.transcribe_in_chunks(
        load_table(spark, data_dir, "recordings"), model
    )


def conversation_from_split_files(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Build conversations from calls delivered as separate left and right mono files."""
    conversations = transcription.conversations_from_channel_files(
        load_recordings(spark, data_dir), model
    )
    return conversations.select(
        "call_path", "seq", "who", "start_s", "end_s", "text", "paired"
    )


def transcribe_backfill_by_day(
    spark: SparkSession,
    data_dir: str,
    model: SpeechModel | str,
    first_run_days: int = 14,
) -> DataFrame:
    """Backfill transcripts in two runs, the second resuming where the first stopped, and return daily totals."""
    recordings = load_recordings(spark, data_dir)
    output_dir = scratch_folder(spark, "backfill")
    backfill(recordings, output_dir, model, stop_after_days=first_run_days)
    return daily_totals(backfill(recordings, output_dir, model))


def cut_phrase_clips(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Transcribe the calls, and extract an audio clip of each watchlist phrase match for manual review."""
    recordings = load_table(spark, data_dir, "recordings")
    phrases = load_table(spark, data_dir, "watch_phrases")
    return audio_files.cut_phrase_clips(
        recordings, phrases, model, scratch_folder(spark, "clips")
    ).drop("name")


def transcribe_with_model_fallback(
    spark: SparkSession, data_dir: str, model_factory: ModelFactory = pretrained_model
) -> DataFrame:
    """Transcribe each channel with the smallest registered model, falling back to larger ones on low confidence."""
    models = latest_models_by_size(
        load_table(spark, data_dir, "model_versions"), model_factory
    )
    results = transcribe_with_escalation(load_recordings(spark, data_dir), models)
    return results.select(
        "*", F.size("transcript.segments").alias("n_segments"), "transcript.text"
    ).drop("transcript")


def separate_mono_speakers(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Build conversations from mono recordings, using signal level for speaker diarization."""
    return mono_conversations(load_recordings(spark, data_dir), model)


def decode_compressed_audio(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Return the codec, duration and text of each file in both audio tables, including telephony and float formats."""
    recordings, coded_recordings = (
        load_recordings(spark, data_dir, name)
        for name in ("recordings", "coded_recordings")
    )
    return transcription.transcribe_any_format(
        recordings.union(coded_recordings), model
    )


def mute_spoken_numbers(
    spark: SparkSession, data_dir: str, model: SpeechModel | str
) -> DataFrame:
    """Write copies of the calls with spoken card and account numbers redacted, and return a summary per channel."""
    output_dir = scratch_folder(spark, "muted")
    quarantine_dir = scratch_folder(spark, "set-aside")
    return mute_numbers(
        load_recordings(spark, data_dir), model, output_dir, quarantine_dir
    ).drop("name")
