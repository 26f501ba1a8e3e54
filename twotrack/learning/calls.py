"""Call topic and agent side classifiers, trained on labels from the phone system's call log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.functions.text import words
from twotrack.learning.splits import split_by_time
from twotrack.learning.word_model import WordModel
from twotrack.operators.archive import timed_rows
from twotrack.runtime import materialize
from twotrack.schemas import SIDES

# Special tokens that pass side metadata to the classifier as features. They cannot collide with transcribed words.
_FIRST_SPEAKER_TOKEN = "<opens>"
_CHANNEL_TOKEN_FORMAT = "<%s>"


def classify_topics(
    archive: DataFrame, call_log: DataFrame, model_folder: str, test_from: datetime
) -> DataFrame:
    """Train a topic classifier on calls logged before ``test_from``, save it, and predict the topic of every call."""
    calls = _labelled_calls(archive, call_log, "topic", test_from)
    WordModel.fit(
        _tokenize_segments(archive), calls.filter(F.col("split") == "train"), ["path"]
    ).save(model_folder)
    return predict_topics(
        WordModel.load(archive.sparkSession, model_folder),
        calls.select("path", "split"),
        archive,
    )


def predict_topics(model: WordModel, calls: DataFrame, archive: DataFrame) -> DataFrame:
    """Add a ``predicted_topic`` column to ``calls``, based on the words of their segments in ``archive``."""
    # Among topics with no word evidence, only the one with the highest prior can be predicted.
    majority_label = F.lit(model.likeliest_label()).cast("string")
    fallback = calls.select(
        "path", majority_label.alias("label"), F.lit(0.0).alias("weight")
    )
    evidence = model.evidence(_tokenize_segments(archive), ["path"]).unionByName(
        fallback
    )
    scores = (
        evidence.groupBy("path", "label")
        .agg(F.sum("weight").alias("evidence"))
        .join(model.priors, "label")
    )
    sort_key = F.struct(F.round(F.col("evidence") + F.col("weight"), 9), "label")
    return calls.join(
        scores.groupBy("path").agg(
            F.max_by("label", sort_key).alias("predicted_topic")
        ),
        "path",
        "left",
    )


def detect_agent_sides(
    archive: DataFrame, call_log: DataFrame, test_from: datetime
) -> DataFrame:
    """Train an agent/caller classifier on calls logged before ``test_from`` and predict every call's agent side.

    The features of a side are its words, its channel and whether it speaks first.
    """
    calls = _labelled_calls(archive, call_log, "agent_side", test_from)
    sides = calls.withColumn("who", F.explode(F.lit(list(SIDES))))
    first_speaker = F.min_by("who", F.struct("start_ms", "segment_id"))
    first_speakers = (
        timed_rows(archive, "path", "who")
        .groupBy("path")
        .agg(first_speaker.alias("who"))
    )
    documents = (
        _tokenize_segments(archive)
        .union(
            sides.select(
                "path", "who", F.array(F.format_string(_CHANNEL_TOKEN_FORMAT, "who"))
            )
        )
        .union(
            materialize(first_speakers, "openers").select(
                "path", "who", F.lit([_FIRST_SPEAKER_TOKEN])
            )
        )
    )

    role = F.when(F.col("who") == F.col("label"), "agent").otherwise("caller")
    train_df = sides.filter(F.col("split") == "train").withColumn("label", role)
    if train_df.isEmpty():
        return calls.select(
            "path", "split", F.lit(None).cast("string").alias("predicted_side")
        )
    evidence = (
        WordModel.fit(documents, train_df, ["path", "who"])
        .stored()
        .evidence(documents, ["path", "who"])
    )
    supports_left = (F.col("who") == "left") == (F.col("label") == "agent")
    signed_weight = F.when(supports_left, F.col("weight")).otherwise(-F.col("weight"))
    left_scores = evidence.groupBy("path").agg(F.sum(signed_weight).alias("to_left"))
    side = F.when(F.round("to_left", 9) > 0, "left").otherwise("right")
    return calls.join(left_scores, "path", "left").select(
        "path", "split", side.alias("predicted_side")
    )


def _tokenize_segments(archive: DataFrame) -> DataFrame:
    return archive.select("path", "who", words("trans.text").alias("words"))


def _labelled_calls(
    archive: DataFrame, call_log: DataFrame, label_col: str, test_from: datetime
) -> DataFrame:
    calls = archive.select("path").distinct().join(call_log, "path", "left")
    split = split_by_time(label_col, "logged_at", test_from)
    return materialize(
        calls.select("path", F.col(label_col).alias("label"), split.alias("split")),
        "labelled-calls",
    )
