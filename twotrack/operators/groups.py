"""Relational helpers that tolerate skewed keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_GROUP_ROWS = "spark.twotrack.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000


def heavy_keys(df: DataFrame, key: str) -> DataFrame:
    """Return skewed ``key`` values with more than ``spark.twotrack.maxGroupRows`` rows, too many for one task."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    return df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the window group limit in each task before the shuffle, so large groups don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def newest(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``version_columns`` descending with nulls last."""
    return top_per_group(
        df, keys, [F.desc_nulls_last(name) for name in version_columns], 1
    ).drop("place")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def with_column_evaluated_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but prevent filter pushdown from evaluating ``expression`` a second time."""
    return df.withColumn(name, F.explode(F.array(expression)))
