"""Approximate aggregations over the segment archive, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twotrack.functions.text import words
from twotrack.functions.times import utc_date
from twotrack.functions.transcripts import is_finite
from twotrack.operators.archive import distinct_segments
from twotrack.operators.groups import with_column_evaluated_once

# Limits the rank error to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# Top-k sketches are pre-aggregated into this many groups, so no single task merges a sketch from every partition.
_MERGE_GROUPS = 64


def confidence_quantiles(archive: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the model's mean log-probability per phone line."""
    scored = distinct_segments(
        archive.filter(is_finite(F.col("trans.avg_logprob"))),
        "line_id",
        "trans.avg_logprob",
    )
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    quantiles = F.percentile_approx(
        "avg_logprob", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return scored.groupBy("line_id").agg(
        F.count("*").alias("n_segments"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities))
    )


def vocabulary_growth(archive: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts per language."""
    dated = archive.filter(F.col("recorded_at").isNotNull())
    segments = distinct_segments(
        dated, "lang", utc_date("recorded_at").alias("call_day"), "trans.text"
    )
    exploded_words = segments.select(
        "lang", "call_day", F.explode(words("text")).alias("word")
    )
    daily_sketches = exploded_words.groupBy("lang", "call_day").agg(
        F.count("*").alias("n_words"),
        F.hll_sketch_agg("word", _HLL_BITS).alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("lang").orderBy("call_day")
    )
    return daily_sketches.select(
        "lang",
        "call_day",
        "n_words",
        F.hll_sketch_estimate("sketch").alias("distinct_words"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def find_frequent_phrases(
    archive: DataFrame, min_support: float = 0.002, min_words: int = 3
) -> DataFrame:
    """Find unusually frequent phrases (heavy hitters) among segments with at least ``min_words`` words.

    Returns every phrase with a relative frequency above ``min_support``, and none below half that threshold. The
    sketch tracks ``32 / min_support`` phrases, which limits each count's error to ``min_support * n_total / 8``.
    """
    max_tracked = int(32 / min_support)
    top_k = int(2 / min_support)
    segments = with_column_evaluated_once(
        distinct_segments(archive, "trans.text"), "words", words("text")
    )
    phrases = segments.filter(F.size("words") >= min_words).select(
        F.array_join("words", " ").alias("phrase"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
    )
    partial_sketches = phrases.groupBy("group").agg(
        F.count("*").alias("size"),
        F.call_function(
            "approx_top_k_accumulate", F.col("phrase"), F.lit(max_tracked)
        ).alias("sketch"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit(True).alias("everything")).agg(
        F.sum("size").alias("n_total"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
        ).alias("sketch"),
    )
    top_phrases = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(top_k)
    )
    estimates = merged_sketch.select(
        F.inline(top_phrases).alias("phrase", "n_segments"), "n_total"
    )
    return estimates.filter(F.col("n_segments") > 0.75 * min_support * F.col("n_total"))
