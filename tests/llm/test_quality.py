"""Test that quality metrics match a reference and that the rules remove junk but keep prose. All junk is synthetic."""

from collections import Counter
from statistics import mean

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    get_query_plan,
    generate_text,
    collect_rows,
    read_sample_rows,
    with_extra_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_rows
from twotrack.llm import queries
from twotrack.llm.quality import QualityRules, assess_quality

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
PARAGRAPH = f"{generate_text(1, 60)}."


def reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_on_edge_case_rows(spark):
    at_threshold = [
        f"{generate_text(2, 15)} {generate_text(3, n_filler)} {generate_text(2, 15)}"
        for n_filler in (69, 70)
    ]
    repetitive = [generate_text(seed, 40, vocabulary=2) for seed in range(30)] + [
        "x " * count for count in (7, 8, 9)
    ]
    very_long = [
        generate_text(4, 100_000, vocabulary=5),
        "a.\n" * 30_000,
        "#" * 500_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *at_threshold,
        *repetitive,
        *very_long,
        generate_text(5, 19),
        generate_text(5, 20),
        "a\n \na\n \na \n<&>",
    ]
    actual = collect_rows(
        assess_quality(
            with_extra_columns(
                documents(spark, texts, [None] * len(texts)), "kept", "N_WORDS"
            )
        )
    )
    assert len(actual) == len(texts)
    for row in actual:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            row["text"]
        )
        assert not (row["kept"] and row["base_failed"])
    assert_extra_columns_preserved(actual)
    assert assess_quality(documents(spark, [])).collect() == []


def test_each_rule_removes_matching_lines(spark):
    expected_counts = {
        "Home | News | Contact us.": (1, 0, 0),
        " Read more » ": (1, 0, 0),
        "This site USES COOKIES.": (0, 1, 0),
        "buy now": (0, 0, 1),
        "WIN!! BIG!! $$$ NOW!!": (0, 0, 1),
        "": (0, 0, 0),
        'He asked: "Why?"\r': (0, 0, 0),
        "これは文です。": (0, 0, 0),
        f"{generate_text(2, 40)} wrote about the privacy policy.": (0, 0, 0),
    }
    assessed_df = assess_quality(
        documents(spark, [f"{PARAGRAPH}\n{line}\nThe end." for line in expected_counts])
    )
    assert_rows(
        assessed_df.select(
            "clean_text",
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "kept",
        ),
        [
            (
                "\n".join([PARAGRAPH, *[line] * (not any(counts)), "The end."]),
                *counts,
                True,
            )
            for line, counts in expected_counts.items()
        ],
    )


def test_document_is_rejected_when_removed_text_exceeds_limit(spark):
    df = documents(
        spark,
        [
            f"{PARAGRAPH}\n{'x' * (len(PARAGRAPH) + extra_chars)}"
            for extra_chars in (0, 1)
        ],
    )
    assert_rows(
        assess_quality(df).select("doc_id", "base_failed", "kept"),
        [(0, False, True), (1, False, False)],
    )
    assert (
        assess_quality(df, QualityRules(max_lost_percent=60, boilerplate_phrases=()))
        .filter("kept")
        .count()
        == 2
    )


def test_verdicts_match_labels_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    verdicts_df = queries.quality_verdicts(spark, sample_dir("sf0.01"))
    plan = get_query_plan(verdicts_df, capsys)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    verdicts_by_id = {row["doc_id"]: row for row in collect_rows(verdicts_df)}
    for row in read_sample_rows(sample_dir("sf0.01"), "documents"):
        assert tuple(
            verdicts_by_id[row["doc_id"]][name] for name in METRIC_COLUMNS
        ) == reference_metrics(row["text"])
    labeled_rows = [
        (row["quality"], verdicts_by_id[row["doc_id"]])
        for row in read_sample_rows(sample_dir("sf0.01"), "labels")
    ]
    assert (
        mean(
            row["kept"]
            for is_good, row in labeled_rows
            if is_good and not row["base_failed"]
        )
        > 0.97
    )
    assert mean(row["kept"] for is_good, row in labeled_rows if not is_good) < 0.25
