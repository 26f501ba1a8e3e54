"""Word-level comparison of transcripts with what people typed, and with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.functions.text import (
    phrase_word_count,
    normalize_phrase,
    word_edit_distance,
)
from twotrack.operators.groups import newest
from twotrack.operators.results import TEXT_ONLY_SCHEMA, latest_results, sides
from twotrack.runtime import materialize


def typed_sides(human_transcripts: DataFrame) -> DataFrame:
    """The latest ``typed_text`` of each side that anybody typed."""
    typed = human_transcripts.filter(F.col("typed_text").isNotNull())
    return newest(typed, ["path", "who"], ["typed_at", "review_id"]).select(
        "path", "who", "typed_text"
    )


def word_error_rates(results: DataFrame, human_transcripts: DataFrame) -> DataFrame:
    """The word error rate of each typed side. A missing or malformed transcript counts as having heard nothing."""
    heard = sides(results, TEXT_ONLY_SCHEMA).select("path", "who", "transcript.text")
    scored = _with_edit_distance(
        heard.join(typed_sides(human_transcripts), ["path", "who"]),
        ref="typed_text",
        hyp="text",
    )
    rate = F.try_divide("edits", "ref_words")
    return scored.select(
        "path", "who", "ref_words", "hyp_words", "edits", rate.alias("wer")
    )


def accuracy_by_model_size(
    reruns: DataFrame, human_transcripts: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """The pooled word error rate of each model size over all typed sides that it transcribed."""
    heard = (
        _sides_with_transcript(reruns)
        .select("result_id", "model_uri", "path", "who", "transcript.text")
        .distinct()
    )
    # Stored apart, the typed sides can be broadcast or matched in pieces against a call with very many reruns.
    typed = materialize(typed_sides(human_transcripts), "typed-sides")
    scored = _with_edit_distance(
        heard.join(typed, ["path", "who"]), ref="typed_text", hyp="text"
    )
    counts = ("n_sides", "ref_words", "edits")
    sums = [F.sum(name).alias(name) for name in counts]
    by_model = scored.withColumn("n_sides", F.lit(1)).groupBy("model_uri").agg(*sums)
    sized = by_model.join(
        model_versions.select("model_uri", "model_size"), "model_uri", "left"
    )
    return (
        sized.groupBy("model_size")
        .agg(*sums)
        .withColumn("wer", F.try_divide("edits", "ref_words"))
    )


def compare_runs(results: DataFrame, reruns: DataFrame) -> DataFrame:
    """How much each side changed between its stored result and the winning rerun."""
    old = _sides_with_transcript(results).select(
        "path", "who", F.col("transcript").alias("old")
    )
    new = _sides_with_transcript(latest_results(reruns)).select(
        "path", "who", "result_id", F.col("transcript").alias("new")
    )
    scored = _with_edit_distance(
        old.join(new, ["path", "who"]), old="old.text", new="new.text"
    )
    return scored.select(
        "path",
        "who",
        "result_id",
        "old_words",
        "new_words",
        "edits",
        (F.col("edits") / F.greatest("old_words", "new_words", F.lit(1))).alias(
            "changed_share"
        ),
        F.col("old.language").eqNullSafe(F.col("new.language")).alias("same_lang"),
    )


def _sides_with_transcript(results: DataFrame) -> DataFrame:
    return sides(results, TEXT_ONLY_SCHEMA).filter(F.col("transcript").isNotNull())


def _with_edit_distance(pairs: DataFrame, **texts: str) -> DataFrame:
    """Add ``LABEL_words`` for each of two labelled text columns, and the word ``edits`` between them."""
    phrases = {
        f"{label}_phrase": normalize_phrase(text) for label, text in texts.items()
    }
    lengths = {
        f"{label}_words": phrase_word_count(f"{label}_phrase").cast("long")
        for label in texts
    }
    return pairs.withColumns(phrases).withColumns(
        {**lengths, "edits": word_edit_distance(*phrases)}
    )
