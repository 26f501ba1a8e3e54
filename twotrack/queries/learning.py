"""Reports that fit a model and apply it to every call."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from twotrack.learning.calls import classify_topics, detect_agent_sides
from twotrack.learning.themes import discover_themes
from twotrack.learning.word_error import estimate_error_rates
from twotrack.runtime import scratch_folder
from twotrack.sources.tables import load_table

# Labels at or after this timestamp are held out for model evaluation.
TEST_SPLIT_START = datetime(2025, 3, 22, tzinfo=UTC)


def classify_call_topic(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Train a classifier on staff-labelled calls, and predict the topic of every archived call."""
    archive, call_log = (
        load_table(spark, data_dir, name) for name in ("call_segments", "call_log")
    )
    return classify_topics(
        archive, call_log, scratch_folder(spark, "topic-model"), test_from
    )


def detect_agent_side(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Train a model to predict the agent's channel, so that each side can be labelled as agent or caller."""
    archive, call_log = (
        load_table(spark, data_dir, name) for name in ("call_segments", "call_log")
    )
    return detect_agent_sides(archive, call_log, test_from)


def predict_word_error(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_SPLIT_START
) -> DataFrame:
    """Estimate each stored side's word error rate from the speech model's own output."""
    results, references = (
        load_table(spark, data_dir, name)
        for name in ("stored_results", "human_transcripts")
    )
    return estimate_error_rates(results, references, test_from)


def discover_call_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived calls by theme, and label each cluster with its most representative terms."""
    return discover_themes(load_table(spark, data_dir, "call_segments"))
