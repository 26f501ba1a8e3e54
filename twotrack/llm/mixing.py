"""Temperature sampling: flatten the token distribution across sources and sample a training mix with those weights.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 leaves the shares
unchanged, and 0 weights all sources equally.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twotrack.llm.columns import (
    WORD_PATTERN,
    document_key,
    text_or_empty,
    unique_column_name,
)
from twotrack.runtime import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a training mix.

    Source shares are flattened just enough to reach ``entropy``, given as a fraction of the entropy of uniform
    weights, but never so far that a source exceeds ``max_epochs`` epochs. ``budget`` is the size of the mix as a
    multiple of the corpus token count.
    """

    entropy: float = 0.99
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy must be from 0 to 1, and the budget above 0 and at most max_epochs."
            )


def source_weights(sources: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a DataFrame with a positive ``tokens`` count per source.

    Only distinct token counts are collected to the driver. For T total tokens there are fewer than sqrt(2T) of them,
    regardless of the number of sources.
    """
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, counts = (
        histogram[name].to_numpy().astype(float) for name in ("tokens", "count")
    )
    exponent = _choose_exponent(sizes, counts, target) if len(sizes) > 1 else 1.0
    weight = F.pow("tokens", F.lit(exponent)) / float(counts @ sizes**exponent)
    budget = F.round(weight * target.budget * float(counts @ sizes)).cast("long")
    max_budget = F.floor(F.col("tokens") * target.max_epochs)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.least(budget, max_budget),
        }
    )


def _choose_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Find the exponent that reaches the target entropy, subject to the epoch limit.

    The entropy and the smallest source's epoch count both decrease as the exponent grows, so each can be bisected.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def compute_entropy(exponent: float) -> float:
        return -(
            counts @ (compute_weights(exponent) * np.log(compute_weights(exponent)))
        ) / np.log(counts.sum())

    def compute_max_epochs(exponent: float) -> float:
        return (
            target.budget * (counts @ sizes) * (compute_weights(exponent) / sizes).max()
        )

    return max(
        _bisect_threshold(lambda exponent: compute_entropy(exponent) <= target.entropy),
        _bisect_threshold(
            lambda exponent: compute_max_epochs(exponent) <= target.max_epochs
        ),
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] that satisfies the monotonic ``predicate``, or 1 if there is none."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    seed: int = 0,
    blocks_per_source: int = 4096,
    source: str = "source",
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Sample a training mix, returning one row per occurrence of a document.

    Each source is hashed into blocks, which are read in a new permutation every epoch until the source's token budget
    is exhausted. A document is included if its midpoint falls within the budget. Each source therefore deviates from
    its budget by at most half a document, and the sample counts of any two of its documents differ by at most one.
    Running totals are computed over blocks per source and over documents per block, so a dominant source does not
    cause skew.

    Adds ``n_tokens``, a zero-based ``epoch``, the source's ``weight``, the ``exponent``, and a ``position`` from 0 to 1.
    Sorting by ``position`` interleaves the sources by weight. The same ``seed`` gives the same mix on any cluster.

    ``tokens`` gives the document length and defaults to the word count. Lengths that are null or below 1 count as 1,
    so empty texts are sampled like any other. A null source is treated as its own source, and duplicate rows as
    separate documents. Empty input produces an empty mix.
    """
    length = (
        F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN))
        if tokens is None
        else tokens
    )
    length = F.greatest(length.cast("long"), F.lit(1))
    doc_hash = F.xxhash64(F.lit(seed), document_key(id_column, text))
    block = F.struct(
        F.col(source).alias("source"),
        F.pmod(doc_hash, F.lit(blocks_per_source)).alias("number"),
    )
    blocks = materialize(
        documents.groupBy(block.alias("block")).agg(F.sum(length).alias("tokens")),
        "blocks",
    )

    block_col, plan_col, hash_col, end_col, sample_col = (
        unique_column_name(documents, name)
        for name in ("block", "plan", "draw", "end", "use")
    )
    keyed_df = documents.withColumns(
        {block_col: block, hash_col: doc_hash, "n_tokens": length}
    )
    planned_df = keyed_df.join(
        _plan_blocks(blocks, target, seed).toDF(block_col, plan_col), block_col
    )
    cumulative_window = (
        Window.partitionBy(block_col)
        .orderBy(hash_col, "n_tokens")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    samples_df = planned_df.withColumn(
        end_col, F.sum("n_tokens").over(cumulative_window)
    ).withColumn(sample_col, F.explode(plan_col))
    midpoint = F.col(sample_col)["start"] + F.col(end_col) - F.col("n_tokens") / 2
    sample_columns = {
        name: F.col(sample_col)[name] for name in ("epoch", "weight", "exponent")
    }
    mixed_df = samples_df.withColumns(
        sample_columns | {"position": midpoint / F.col(sample_col)["budget"]}
    )
    return mixed_df.filter(F.col("position") < 1).drop(
        block_col, plan_col, hash_col, end_col, sample_col
    )


def _plan_blocks(blocks: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return the epochs of each sampled block, each with the block's start offset in its source's token stream."""
    # Wrap the source in a struct to make the join key null-safe.
    blocks = blocks.select(
        "block",
        F.struct("block.source").alias("source"),
        F.col("tokens").alias("block_tokens"),
    )
    sources = source_weights(
        blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens")), target
    )
    epochs = F.sequence(F.lit(0), F.expr("(budget - 1) div tokens").cast("int"))
    block_epochs = blocks.join(sources.filter("budget > 0"), "source").withColumn(
        "epoch", F.explode(epochs)
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "epoch", "block"), "block"
    )
    start = (
        F.col("epoch") * F.col("tokens")
        + F.sum("block_tokens").over(epoch_window)
        - F.col("block_tokens")
    )
    within_budget = block_epochs.withColumn("start", start).filter("start < budget")
    return within_budget.groupBy("block").agg(
        F.collect_list(F.struct("epoch", "start", "budget", "weight", "exponent"))
    )
