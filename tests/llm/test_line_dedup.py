"""Test that line deduplication removes common lines and leaves all other content unchanged."""

from collections import Counter

import pytest

from tests.llm.support import (
    WHITESPACE,
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    collect_rows,
    with_extra_columns,
)
from tests.support.compare import assert_rows
from twotrack.llm.line_dedup import drop_common_lines


def reference_line_dedup(rows, min_documents: int, min_length: int) -> list[tuple]:
    def normalize_lines(text: str | None) -> list[str]:
        return [
            ascii_lower(line.strip(WHITESPACE)) for line in (text or "").split("\n")
        ]

    doc_counts = Counter(
        key for _, text in set(rows) for key in set(normalize_lines(text))
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line, key in zip(lines, normalize_lines(text))
            if len(key) < min_length or doc_counts[key] < min_documents
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_drops_common_lines_from_small_corpus(spark):
    texts = [
        "Menu\nfirst\n\nMENU\r",
        " menu\t\nsecond\n",
        "menu",
        "first\nÉ\nÉ\nÉ",
        "é\n menu",
        "é",
    ]
    expected = [
        ("first\n", 4, 2),
        ("second\n", 3, 1),
        ("", 1, 1),
        (texts[3], 4, 0),
        (texts[4], 2, 0),
        ("é", 1, 0),
    ]
    assert_rows(
        drop_common_lines(documents(spark, texts), min_documents=3).drop("doc_id"),
        expected,
    )


@pytest.mark.parametrize("min_documents, min_length", [(3, 1), (2, 4)])
def test_edge_case_rows_match_reference(spark, min_documents, min_length):
    very_long = "\n".join(f"line {i % 30_000}" for i in range(60_000))
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(f"{text}\nhot\nin {i % 5}" for i, text in enumerate(EDGE_CASE_TEXTS)),
        very_long,
    ]
    rows = [
        *enumerate(texts),
        *[(90, "repeated row")] * 5,
        (90, "line 7"),
        (None, "LINE 7\nhot"),
        (None, "line 8"),
    ]
    ids, texts = zip(*rows)
    cleaned_df = drop_common_lines(
        with_extra_columns(documents(spark, texts, ids), "n_lines", "line"),
        min_documents,
        min_length,
    )
    assert_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows, min_documents, min_length),
    )
    assert_extra_columns_preserved(collect_rows(cleaned_df))


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
