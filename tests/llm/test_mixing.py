"""Test that source weights meet their targets and that the mixed output follows those weights."""

from collections import Counter
from math import log

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    collect_rows,
    with_extra_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_rows
from twotrack.llm.mixing import MixTarget, mix_sources, source_weights

SOURCE_TOKEN_COUNTS = {"web": 9000, "books": 600, "news": 600, None: 50}


def collect_source_weights(spark, target: MixTarget) -> list[dict]:
    return collect_rows(
        source_weights(
            spark.createDataFrame(
                list(SOURCE_TOKEN_COUNTS.items()), "source string, tokens long"
            ),
            target,
        )
    )


def test_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(spark, MixTarget(entropy=0.8, max_epochs=100))
    assert -sum(row["weight"] * log(row["weight"]) for row in rows) == pytest.approx(
        0.8 * log(len(SOURCE_TOKEN_COUNTS))
    )
    total = sum(row["tokens"] ** row["exponent"] for row in rows)
    assert all(
        row["weight"] == pytest.approx(row["tokens"] ** row["exponent"] / total)
        for row in rows
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = collect_source_weights(spark, MixTarget(entropy=1, max_epochs=3, budget=0.5))
    assert max(row["budget"] / row["tokens"] for row in rows) == 3
    assert sum(row["budget"] for row in rows) == pytest.approx(
        sum(SOURCE_TOKEN_COUNTS.values()) / 2, abs=2
    )


def test_proportions_are_unchanged_when_target_entropy_is_already_met(spark):
    assert all(
        (row["exponent"], row["budget"]) == (1, row["tokens"])
        for row in collect_source_weights(spark, MixTarget(0.1))
    )
    with pytest.raises(ValueError):
        MixTarget(max_epochs=1, budget=2)


def test_mixing_fills_token_budgets_evenly_and_deterministically(spark):
    source = (
        F.when(F.col("id") < 40, None)
        .when(F.col("id") < 300, "books")
        .otherwise("web")
        .alias("source")
    )
    df = spark.range(3000).select(
        F.col("id").alias("doc_id"), source, F.lit("made up").alias("text")
    )
    target = MixTarget(entropy=0.8, max_epochs=20)
    options = {
        "target": target,
        "tokens": F.col("doc_id") % 9 + 1,
        "blocks_per_source": 16,
    }
    mixed = mix_sources(df, **options).toArrow()
    total_tokens = sum(doc_id % 9 + 1 for doc_id in range(3000))
    for name, doc_ids in (
        (None, range(40)),
        ("books", range(40, 300)),
        ("web", range(300, 3000)),
    ):
        samples = sorted(
            (row for row in mixed.to_pylist() if row["source"] == name),
            key=lambda row: row["position"],
        )
        counts, budget = (
            Counter(row["doc_id"] for row in samples),
            samples[0]["weight"] * total_tokens,
        )
        assert max(counts.values()) - min(counts[doc_id] for doc_id in doc_ids) == 1
        for fraction in (0.25, 1):
            sampled_tokens = sum(
                row["n_tokens"] for row in samples if row["position"] < fraction
            )
            assert sampled_tokens == pytest.approx(fraction * budget, abs=5)
        epoch_orders = [
            [row["doc_id"] for row in samples if row["epoch"] == epoch]
            for epoch in (0, 1)
        ]
        assert epoch_orders[0][:20] != epoch_orders[1][:20] and len(
            {(row["doc_id"], row["epoch"]) for row in samples}
        ) == len(samples)
    assert_rows(mix_sources(df.repartition(7), **options), mixed)
    assert set(mix_sources(df, seed=1, **options).toArrow()["doc_id"]) != set(
        mixed["doc_id"]
    )


def test_single_source_of_edge_case_rows_is_repeated_in_full(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    df = with_extra_columns(
        documents(spark, texts, [None] * len(texts)),
        "source",
        "epoch",
        "n_tokens",
        "tokens",
        "block",
    )
    actual = collect_rows(mix_sources(df, MixTarget(budget=2)))
    expected = Counter(
        (text, max(1, len(split_on_whitespace(text))), epoch)
        for text in texts
        for epoch in (0, 1)
    )
    assert (
        Counter((row["text"], row["n_tokens"], row["epoch"]) for row in actual)
        == expected
    )
    assert_extra_columns_preserved(actual)
    assert mix_sources(df.limit(0)).collect() == []
