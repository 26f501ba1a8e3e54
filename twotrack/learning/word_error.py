"""Word error rate (WER) estimation from speech model output, for call sides without a human transcript."""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.learning.splits import split_by_time
from twotrack.operators.accuracy import word_error_rates
from twotrack.operators.results import sides
from twotrack.runtime import materialize
from twotrack.schemas import segment_type

# (min, max, default) per score: values are clamped to the range, and missing ones are imputed with a typical default.
_SCORE_BOUNDS_AND_DEFAULTS = {
    "avg_logprob": (-3.0, 0.0, -0.4),
    "compression_ratio": (0.0, 6.0, 1.5),
    "no_speech_prob": (0.0, 1.0, 0.1),
    "temperature": (0.0, 1.0, 0.0),
}
_FEATURES = [*_SCORE_BOUNDS_AND_DEFAULTS, "repeated_share"]

# Just enough L2 regularization to keep the fit well-defined with constant features or few training rows.
_RIDGE_PENALTY = 1e-4


def estimate_error_rates(
    results: DataFrame, human_transcripts: DataFrame, test_from: datetime
) -> DataFrame:
    """Fit a linear model on labelled sides of files from before ``test_from`` and return ``predicted_wer`` per side."""
    error_rates = word_error_rates(results, human_transcripts).select(
        "path", "who", "wer"
    )
    labelled = side_features(results).join(error_rates, ["path", "who"], "left")
    split = split_by_time("wer", "modification_time", test_from)
    dataset = materialize(labelled.withColumn("split", split), "side-features")
    train_df = dataset.filter(F.col("split") == "train").withColumn(
        "label", F.least("wer", F.lit(1.0))
    )
    prediction = (
        F.lit(None).cast("double")
        if train_df.isEmpty()
        else _clamp(_fit(train_df), 0.0, 1.0)
    )
    # Round for reproducibility, since floating-point sums depend on the order in which task results are combined.
    return dataset.select(
        "path", "who", "split", F.round(prediction, 6).alias("predicted_wer")
    )


def side_features(results: DataFrame) -> DataFrame:
    """Compute text-length-weighted mean scores and the fraction of repeated text for each side with segments."""
    segments = F.col("transcript.segments")

    def weighted_mean(value_fn: Callable[..., Column]) -> Column:
        weights = F.transform(
            segments, lambda segment: F.zeroifnull(F.length(segment["text"])) + 1
        )
        return _array_sum(
            F.zip_with(
                F.transform(segments, value_fn),
                weights,
                lambda value, weight: value * weight,
            )
        ) / _array_sum(weights)

    def mean_score(name: str) -> Column:
        low, high, default = _SCORE_BOUNDS_AND_DEFAULTS[name]
        return weighted_mean(
            lambda segment: _clamp(
                F.nanvl(F.coalesce(segment[name], F.lit(default)), F.lit(default)),
                low,
                high,
            )
        )

    repeated_fraction = weighted_mean(
        lambda segment, index: (segment["text"] == F.get(segments, index - 1)["text"])
        .eqNullSafe(True)
        .cast("double")
    )
    non_empty_sides = sides(
        results,
        f"struct<segments: array<{segment_type('text', *_SCORE_BOUNDS_AND_DEFAULTS)}>>",
    ).filter(F.size(segments) > 0)
    features = {name: mean_score(name) for name in _SCORE_BOUNDS_AND_DEFAULTS} | {
        "repeated_share": repeated_fraction
    }
    return non_empty_sides.withColumns(features).select(
        "path", "who", "modification_time", *_FEATURES
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit a ridge regression and return it as a column expression over the feature columns."""
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(vectors)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
