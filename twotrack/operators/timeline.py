"""Skew-tolerant running aggregates that avoid sorting a large group in a single task.

A window partitioned by call or phone line sends each group to one task. A timeline instead range-partitions large
groups into time slices, evaluates the window within each slice, and merges in the partial aggregates of preceding
slices (one row per slice). The results match those of a regular window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from twotrack.operators.groups import heavy_keys, join_null_safe
from twotrack.runtime import materialize, repartition_by_keys, get_task_count

_SLICE = "_slice"
_SLICES_PER_TASK = 16
_MAX_SLICES = 2048


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, defined by a window function, a per-slice aggregate and a merge function."""

    value: Column
    earlier: Callable[[Column, WindowSpec], Column]
    of_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def total(value: Column) -> RunningAggregate:
    """Build a running sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value,
        earlier=lambda column, window: F.coalesce(
            F.sum(column).over(_preceding(window)), F.lit(0)
        ),
        of_slice=lambda column, _: F.sum(column),
        combine=lambda local_sum, prefix_sum: local_sum
        + F.coalesce(prefix_sum, F.lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows, which is null if there are none."""
    return RunningAggregate(
        value,
        earlier=lambda column, window: F.max(column).over(_preceding(window)),
        of_slice=lambda column, _: F.max(column),
        combine=F.greatest,
    )


def previous(value: Column) -> RunningAggregate:
    """Build a one-row lag, which is null for the first row. ``value`` must not be null."""
    return RunningAggregate(
        value,
        lambda column, window: F.lag(column).over(window),
        of_slice=F.max_by,
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``, whose first column is numeric, such as a time.

    Groups in ``small`` use regular windows. Only the skewed groups in ``large`` incur the overhead of slicing.
    """

    keys: Sequence[str]
    order: Sequence[str]
    small: DataFrame
    large: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        identity: str | None = None,
    ) -> Self:
        """Build a timeline, detecting skew from row counts on the first key and splitting large groups into slices.

        If ``identity`` is given, rows are deduplicated on that column, which must be part of ``order``.
        """
        skewed_keys, large = heavy_keys(df, keys[0]), None
        if not skewed_keys.isEmpty():
            skewed_keys = materialize(skewed_keys, "heavy-keys")
            large, df = (
                join_null_safe(df, skewed_keys, keys[:1], how)
                for how in ("left_semi", "left_anti")
            )
            large = _with_slices(
                materialize(large.distinct(), "large-groups") if identity else large,
                order[0],
            )
        if identity:
            # Duplicates are adjacent in sort order, so deduplication reuses the window's shuffle and sort.
            is_duplicate = (
                F.lag(identity)
                .over(Window.partitionBy(*keys).orderBy(*order))
                .eqNullSafe(F.col(identity))
            )
            df = (
                df.withColumn("_is_copy", is_duplicate)
                .filter(~F.col("_is_copy"))
                .drop("_is_copy")
            )
        return cls(keys, order, df, large)

    @property
    def rows(self) -> DataFrame:
        """The union of the small and large groups."""
        return (
            self.small
            if self.large is None
            else self.small.unionByName(self.large.drop(_SLICE))
        )

    def looking_back(self, **aggs: RunningAggregate) -> Self:
        """Add a column for each aggregate, computed over all preceding rows in the group."""
        return self._apply(
            lambda df: self._within(df, self.keys, aggs),
            lambda df: self._across(df, aggs),
        )

    def with_columns(self, **columns: Column) -> Self:
        """Add columns that depend only on the current row."""
        return self._apply(
            lambda df: df.withColumns(columns), lambda df: df.withColumns(columns)
        )

    def numbered(self, name: str) -> DataFrame:
        """Return all rows with their 1-based row number within the group in column ``name``."""
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*self.keys).orderBy(*self.order))
            .cast("long")
        )
        return self._apply(
            lambda df: df.withColumn(name, row_number),
            lambda df: self._number(df, name),
        ).rows

    def _apply(
        self,
        small_fn: Callable[[DataFrame], DataFrame],
        large_fn: Callable[[DataFrame], DataFrame],
    ) -> Self:
        return replace(
            self,
            small=small_fn(self.small),
            large=None if self.large is None else large_fn(self.large),
        )

    def _within(
        self, df: DataFrame, keys: Sequence[str], aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return df.withColumns(
            {name: agg.earlier(agg.value, window) for name, agg in aggs.items()}
        )

    def _across(self, df: DataFrame, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Merge each running aggregate within a slice with the partial aggregates of preceding slices."""
        slice_keys = [*self.keys, _SLICE]
        partials = df.groupBy(*slice_keys).agg(
            *(
                agg.of_slice(agg.value, F.struct(*self.order)).alias(name)
                for name, agg in aggs.items()
            )
        )
        by_slice = Window.partitionBy(*self.keys).orderBy(_SLICE)
        prefix = F.struct(
            *(
                agg.earlier(F.col(name), by_slice).alias(name)
                for name, agg in aggs.items()
            )
        )
        prefix_aggs = materialize(
            partials.select(*slice_keys, prefix.alias("_carried")), "carried"
        )
        joined = join_null_safe(
            self._within(df, slice_keys, aggs), prefix_aggs, slice_keys
        )
        combined = {
            name: agg.combine(F.col(name), F.col("_carried")[name])
            for name, agg in aggs.items()
        }
        return joined.withColumns(combined).drop("_carried")

    def _number(self, df: DataFrame, name: str) -> DataFrame:
        """Assign row numbers in large groups.

        Slicing can't split identical rows, so each partition's duplicates are collapsed into one row before the
        shuffle and then exploded into a range of row numbers.
        """
        row_counts = df.groupBy(*df.columns, F.spark_partition_id().alias("_task")).agg(
            F.count("*").alias("_copies")
        )
        with_offsets = self._across(
            materialize(row_counts, "bundles"), {"_earlier": total(F.col("_copies"))}
        )
        row_numbers = F.sequence(
            F.col("_earlier") + 1, F.col("_earlier") + F.col("_copies")
        )
        return repartition_by_keys(with_offsets, "_task", _SLICE).select(
            *df.columns, F.explode(row_numbers).alias(name)
        )


def _with_slices(df: DataFrame, column: str) -> DataFrame:
    """Bucket rows by the quantiles of ``column``, so slices are roughly equal in size regardless of its distribution.

    Slice IDs follow Spark's sort order: null first and NaN last.
    """
    n_slices = min(_SLICES_PER_TASK * get_task_count(df.sparkSession), _MAX_SLICES)
    # Adding zero normalises -0.0 to 0.0, since Spark sorts the two as equal.
    normalised = df.withColumn("_place", F.col(column) + 0.0)
    quantiles = normalised.approxQuantile(
        "_place", [i / n_slices for i in range(1, n_slices)], 0.25 / n_slices
    )
    splits = sorted({-math.inf, 0.0, *quantiles, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_place", outputCol=_SLICE, handleInvalid="keep"
    )
    return bucketizer.transform(normalised).drop("_place")
