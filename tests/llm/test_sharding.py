"""Test that shard assignment is balanced, stable and computed without a shuffle."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    get_query_plan,
    generate_text,
    collect_rows,
    with_extra_columns,
)
from tests.support.compare import assert_rows
from twotrack.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)


@pytest.mark.parametrize("n_shards, size", [(1, 2), (7, 7), (5, 101), (64, 65_537)])
def test_lookup_table_is_balanced_and_independent_of_shard_order(n_shards, size):
    table = build_lookup_table(shard_names(n_shards), size)
    assert table == build_lookup_table(shard_names(n_shards)[::-1], size)
    assert len(set(table)) == n_shards and set(Counter(table).values()) <= {
        size // n_shards,
        size // n_shards + 1,
    }


def test_adding_shard_reassigns_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(20))
    after = build_lookup_table(shard_names(21))
    assert sum(
        old != new != "shard-00020" for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    "shards, size",
    [([], 7), (["a", "a"], 7), (["a"], 9), ([*"abc"], 2), (["a"], 2**31 - 1)],
)
def test_lookup_table_rejects_invalid_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_rows_are_distributed_evenly_without_shuffle(spark, capsys):
    sharded_df = assign_shards(spark.range(0, 160_000, 8), shard_names(8), key="id")
    assert "Exchange hashpartitioning" not in get_query_plan(sharded_df, capsys)
    assert all(
        2300 < count < 2700
        for _, count in sharded_df.groupBy("shard").count().collect()
    )


def test_every_row_is_written_to_its_shard_partition(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
        "twice",
        "twice",
        "no id",
        "none either",
    ]
    df = documents(spark, texts, [*range(len(texts) - 4), 99, 99, None, None])
    written_df = write_shards(
        with_extra_columns(df, "shard", "SLOT"),
        str(tmp_path),
        shard_names(3),
        table_size=101,
    )
    assert_rows(written_df.select("doc_id", "text"), df.toArrow())
    actual = collect_rows(written_df.withColumn("file", F.input_file_name()))
    table = build_lookup_table(shard_names(3), 101)
    assert all(f"shard={table[row['slot']]}/" in row["file"] for row in actual)
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == len(texts) - 2
    assert_extra_columns_preserved(actual)
    assert (
        write_shards(
            df.limit(0), str(tmp_path), shard_names(3), table_size=101
        ).collect()
        == []
    )
