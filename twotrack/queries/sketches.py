"""Reports that use approximate aggregations where exact results would be too expensive."""

from pyspark.sql import DataFrame, SparkSession

from twotrack.operators import sketches
from twotrack.sources.tables import load_table


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model confidence quantiles per phone line, to set review thresholds."""
    return sketches.confidence_quantiles(load_table(spark, data_dir, "call_segments"))


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct word counts per language, to size a search index."""
    return sketches.vocabulary_growth(load_table(spark, data_dir, "call_segments"))


def approx_stock_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent sentences, such as those the model hallucinates during silence."""
    return sketches.find_frequent_phrases(load_table(spark, data_dir, "call_segments"))
