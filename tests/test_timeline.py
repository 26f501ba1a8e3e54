"""Tests that Timeline matches native window functions regardless of which groups are split into slices."""

import random
from math import inf, nan

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_rows
from twotrack.operators.groups import MAX_GROUP_ROWS
from twotrack.operators.timeline import Timeline, running_max, previous, total
from twotrack.runtime import session_settings

TIMES = {
    "odd": [None, nan, inf, -inf, -0.0, 0.0, -3.0, 0.5, 7.0, 1e300],
    "equal": [1.0],
    "absent": [None],
}


@pytest.fixture(params=TIMES)
def rows(spark, request):
    """Yield a DataFrame with two large groups (one with a null key), one small group and many duplicate rows."""
    rng = random.Random(1)
    keys = ["hot"] * 60 + [None] * 40 + ["small"] * 3
    data = [
        (key, rng.choice(TIMES[request.param]), id_, rng.choice([None, -2, 5, 9]))
        for id_, key in enumerate(keys)
    ]
    with session_settings(spark, {MAX_GROUP_ROWS: "20"}):
        yield spark.createDataFrame(
            data + data[:1] * 50 + data[::3],
            "key string, time double, id int, value long",
        )


def test_running_aggregates_match_native_window_functions(rows):
    timeline = Timeline.of(rows, ["key"], ["time", "id"], identity="id")
    assert_rows(timeline.small.select("key").distinct(), [("small",)])
    actual = timeline.looking_back(
        sum=total(F.col("value")),
        max=running_max(F.col("value")),
        last=previous(F.col("id")),
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_cols = [
        F.zeroifnull(F.sum("value").over(preceding)),
        F.max("value").over(preceding),
        F.lag("id").over(window),
    ]
    assert_rows(actual.rows, rows.distinct().select("*", *expected_cols).toArrow())


def test_duplicates_get_consecutive_row_numbers(rows):
    numbered_df = Timeline.of(rows, ["key"], ["time", "id"]).numbered("number")
    expected_col = F.row_number().over(Window.partitionBy("key").orderBy("time", "id"))
    assert_rows(numbered_df, rows.select("*", expected_col).toArrow())


def test_handles_many_large_groups(spark):
    df = spark.range(4501).select(
        (F.col("id") / 3).cast("int").alias("key"), F.col("id").alias("time")
    )
    with session_settings(spark, {MAX_GROUP_ROWS: "2"}):
        assert_rows(Timeline.of(df, ["key"], ["time"]).small, [(1500, 4500)])


def test_slices_are_balanced_with_skewed_times(spark):
    df = spark.range(30_000).select(
        F.lit("hot").alias("key"), F.exp(F.col("id") / 100).alias("time")
    )
    with session_settings(spark, {MAX_GROUP_ROWS: "1000"}):
        large_df = Timeline.of(df, ["key"], ["time"]).large
    assert large_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 1500
