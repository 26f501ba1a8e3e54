"""Model-dependent reports bound to the tone model, for tone-encoded speech such as the sample tables."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.models import TONES
from twotrack.models.registry import tone_model
from twotrack.queries import transcription, upserts


def transcribe_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_mix(spark, data_dir, TONES)


def transcribe_one_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_one_side(spark, data_dir, TONES)


def transcribe_stereo(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_stereo(spark, data_dir, TONES)


def transcribe_waveform(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_waveform(spark, data_dir, TONES)


def sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.sql_functions(spark, data_dir, TONES, tone_model)


def transcribe_distinct_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_distinct_audio(spark, data_dir, TONES)


def transcribe_long_in_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_long_in_pieces(spark, data_dir, TONES)


def conversation_from_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.conversation_from_split_files(spark, data_dir, TONES)


def transcribe_backfill_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_backfill_by_day(spark, data_dir, TONES)


def cut_phrase_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.cut_phrase_clips(spark, data_dir, TONES)


def escalate_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.transcribe_with_model_fallback(spark, data_dir, tone_model)


def separate_mono_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.separate_mono_speakers(spark, data_dir, TONES)


def decode_compressed_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.decode_compressed_audio(spark, data_dir, TONES)


def mute_spoken_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return transcription.mute_spoken_numbers(spark, data_dir, TONES)


def transcribe_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return upserts.transcribe_incremental(spark, data_dir, TONES)
