"""Estimate the RMS threshold that separates speech from background noise on each phone line."""

import math
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.audio import signal, wav
from twotrack.functions.arrow import batch_udf
from twotrack.operators.groups import join_null_safe
from twotrack.runtime import materialize, materialize_and_count

_BLOCKS_PER_SECOND = 50

# Bin width grows with distance from the threshold. Levels are at most 1, so a line has at most 5,122 bins.
_BINS_PER_OCTAVE = 64
_MIN_BIN_DISTANCE = 2.0**-40

_SPLIT_SCHEMA = (
    "struct<settled: boolean, n_blocks: bigint, n_speech: bigint, threshold: double, "
    "speech_level: double, background_level: double>"
)


def speech_thresholds(recordings: DataFrame) -> DataFrame:
    """Compute each line's speech/background threshold from 20 ms audio blocks; see ``split_levels``."""
    levels = batch_udf(_block_levels, "array<double>")("content")
    return split_levels(
        materialize(recordings.select("line_id", levels.alias("levels")), "levels")
    )


def _block_levels(source: wav.Source) -> np.ndarray | None:
    if (audio := wav.read_or_none(source)) is None:
        return None
    block_size = math.ceil(audio.sample_rate / _BLOCKS_PER_SECOND)
    return np.concatenate(
        [
            signal.block_rms(wav.to_waveform(channel), block_size)
            for channel in audio.samples.T
        ]
    )


def split_levels(blocks: DataFrame) -> DataFrame:
    """Compute each line's threshold from its ``levels`` arrays using Ridler-Calvard iterative thresholding (1978).

    Starting at the mean level, the threshold is set to the midpoint of the two class means until it converges.
    To avoid a full scan per iteration, each pass builds a histogram that is finest around the current threshold
    and runs as many iterations as its resolution allows. A few passes give the exact result.
    """
    pending_blocks = blocks.withColumn("threshold", F.lit(None).cast("double"))
    pass_results = []
    while True:
        splits, n_unconverged = materialize_and_count(
            _refine_thresholds(pending_blocks), "thresholds", ~F.col("settled")
        )
        pass_results.append(splits)
        if not n_unconverged:
            return (
                reduce(DataFrame.unionByName, pass_results)
                .filter("settled")
                .drop("settled")
            )
        unconverged = splits.filter(~F.col("settled")).select("line_id", "threshold")
        pending_blocks = join_null_safe(blocks, unconverged, ["line_id"])


def _refine_thresholds(blocks: DataFrame) -> DataFrame:
    levels = blocks.select("line_id", "threshold", F.explode("levels").alias("level"))
    distance = F.col("level") - F.zeroifnull("threshold")
    bin_index = F.floor(
        _BINS_PER_OCTAVE * F.log2(F.greatest(F.abs(distance), F.lit(_MIN_BIN_DISTANCE)))
    )
    bin_stats = F.struct(
        F.min("level"), F.max("level"), F.count("*"), F.sum("level")
    ).alias("bin")
    bins = levels.groupBy("line_id", "threshold", distance > 0, bin_index).agg(
        bin_stats
    )
    histograms = bins.groupBy("line_id", "threshold").agg(
        F.sort_array(F.collect_list("bin")).alias("bins")
    )
    refined = histograms.withColumn(
        "split", batch_udf(_advance, _SPLIT_SCHEMA)("bins", "threshold")
    )
    return refined.select("line_id", "split.*")


def _advance(bins: list[dict], threshold: float | None) -> dict:
    """Iterate the threshold as far as the histogram's resolution allows.

    The midpoint is non-decreasing in the threshold. For a threshold inside a bin, assigning the whole bin to either
    class therefore bounds the true next value, and moving to the nearer bound can't overshoot the fixed point.
    """
    mins, maxes, counts, sums = np.array(
        [list(bin_stats.values()) for bin_stats in bins]
    ).T
    n_blocks = int(counts.sum())
    if mins[0] == maxes[-1]:
        return {
            "settled": True,
            "n_blocks": n_blocks,
            "n_speech": 0,
            "threshold": mins[0],
            "background_level": mins[0],
        }
    if threshold is None:
        threshold = np.clip(
            sums.sum() / n_blocks, mins[0], np.nextafter(maxes[-1], -np.inf)
        )
    speech_counts = counts[::-1].cumsum()[-2::-1]
    background_means = sums.cumsum()[:-1] / counts.cumsum()[:-1]
    speech_means = sums[::-1].cumsum()[-2::-1] / speech_counts
    midpoints = np.clip(
        (background_means + speech_means) / 2, mins[0], np.nextafter(maxes[-1], -np.inf)
    )
    midpoints = np.maximum.accumulate([-np.inf, *midpoints, np.inf])
    while True:
        lower_index = maxes.searchsorted(threshold, "right")
        upper_index = mins.searchsorted(threshold, "right")
        next_threshold = np.clip(
            threshold, midpoints[lower_index], midpoints[upper_index]
        )
        if next_threshold == threshold:
            break
        threshold = next_threshold
    if lower_index != upper_index:
        return {"settled": False, "threshold": threshold}
    return {
        "settled": True,
        "n_blocks": n_blocks,
        "n_speech": int(speech_counts[lower_index - 1]),
        "threshold": threshold,
        "speech_level": speech_means[lower_index - 1],
        "background_level": background_means[lower_index - 1],
    }
