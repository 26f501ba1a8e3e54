"""Reports on word-level transcript accuracy."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators import accuracy
from twotrack.sources.tables import load_table


def word_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored side's word error rate against its human reference transcript."""
    results, references = (
        load_table(spark, data_dir, name)
        for name in ("stored_results", "human_transcripts")
    )
    return accuracy.word_error_rates(results, references)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model sizes by word error rate over all reruns, to help choose the most cost-effective size."""
    table_names = ("rerun_results", "human_transcripts", "model_versions")
    return accuracy.accuracy_by_model_size(
        *(load_table(spark, data_dir, name) for name in table_names)
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each side's word-level changes between the stored result and the latest rerun."""
    results, reruns = (
        load_table(spark, data_dir, name)
        for name in ("stored_results", "rerun_results")
    )
    return accuracy.compare_runs(results, reruns)
