"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All rules are built-in row-level expressions, so they need no shuffle and no Python worker.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")
WINDOW_WORDS = 8

# A line consisting only of one of these labels is classified as site navigation.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_SYMBOL = r"[#*$%&|<>]"
_NOISE = r"[#*$%&|<>!?{}=~^\\]"
_MENU_SEPARATOR = r" [|>»›·•] "
_SENTENCE_END = r"[.!?…:;][\"'”’»)\]]*+(?:\s|\z)|[。！？؟।]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. A line is removed by the first rule that matches:

    - navigation: it is one of ``NAVIGATION_LABELS``, or a menu of three or more items that are no longer than
      ``max_menu_item_chars`` on average;
    - boilerplate: it contains one of ``boilerplate_phrases`` and is no longer than ``max_notice_chars``;
    - punctuation: it has no sentence terminator, or symbols, exclamation marks and question marks make up more than
      three characters and more than ``max_noise_percent`` of the line.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 50
    max_menu_item_chars: int = 25
    max_notice_chars: int = 200
    max_noise_percent: int = 10
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and pass/fail flags to each document.

    - Original text metrics: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words covered by 8-grams that occur more than once).
    - Cleaning results: ``clean_text``, the number of lines removed by each rule (``n_navigation_lines`` and so on),
      and ``lost_share``, the fraction of line characters removed. Blank lines are always retained.
    - Flags: ``base_failed`` if the text is too short or too repetitive; ``kept`` unless ``base_failed`` is true or
      more than ``rules.max_lost_percent`` was removed. A metric equal to its threshold passes.

    Rows are evaluated independently, so duplicate rows get the same result. A null or empty text has zero for every
    metric and is rejected. Runtime is O(n log n) in the word count, for texts of any length.
    """
    full_text = text_or_empty(text)
    metrics_df = with_struct_fields(
        with_struct_fields(documents, let(full_text, _compute_text_metrics)),
        _clean_lines(F.split(full_text, "\n"), rules),
    )
    too_short = F.col("n_words") < rules.min_words
    base_failed = too_short | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    passes_checks = ~base_failed & (F.col("lost_share") <= rules.max_lost_percent / 100)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_checks})


def _failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that a trimmed line fails, or null if it passes."""
    length = F.length(line)
    is_label = line.rlike(rf"(?iu)\A(?:{_any_of(NAVIGATION_LABELS)})\W*+\z")
    n_items = F.regexp_count(line, F.lit(_MENU_SEPARATOR)).cast("long") + 1
    is_menu = n_items >= F.greatest(F.lit(3), length / rules.max_menu_item_chars)
    is_boilerplate = (length <= rules.max_notice_chars) & line.rlike(
        f"(?iu){_any_of(rules.boilerplate_phrases)}"
    )
    is_noisy = F.regexp_count(line, F.lit(_NOISE)) > F.greatest(
        F.lit(3), length / 100 * rules.max_noise_percent
    )
    return (
        F.when(line == "", None)
        .when(is_label | is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _any_of(phrases: tuple[str, ...]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        rule = let(
            F.btrim(line, F.lit(WHITESPACE)),
            lambda trimmed: _failed_rule(trimmed, rules),
        )
        return F.struct(
            line.alias("line"), F.length(line).alias("chars"), rule.alias("rule")
        )

    def count_chars(classified_lines: Column) -> Column:
        return F.aggregate(
            classified_lines["chars"], F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    def count_removed_lines(classified_lines: Column, rule: str) -> Column:
        return _array_size(
            F.filter(classified_lines, lambda line: line["rule"] == rule)
        ).alias(f"n_{rule}_lines")

    def summarise(classified_lines: Column) -> Column:
        passed = F.filter(classified_lines, lambda line: line["rule"].isNull())
        failed = F.filter(classified_lines, lambda line: line["rule"].isNotNull())
        return F.struct(
            F.array_join(passed["line"], "\n").alias("clean_text"),
            *(count_removed_lines(classified_lines, rule) for rule in LINE_RULES),
            F.coalesce(
                F.try_divide(count_chars(failed), count_chars(classified_lines)),
                F.lit(0.0),
            ).alias("lost_share"),
        )

    return let(F.transform(lines, classify_line), summarise)


def _compute_text_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)) != ""
    )
    return let(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            _array_size(words).alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
            let(non_blank_lines, _count_duplicates).alias("n_dup_lines"),
            let(_windows(words), _count_repeated_words).alias("n_repeat_words"),
        ),
    )


def _array_size(items: Column) -> Column:
    return F.size(items).cast("long")


def _count_duplicates(items: Column) -> Column:
    return _array_size(items) - _array_size(F.array_distinct(items))


def _windows(ngrams: Column, width: int = 1) -> Column:
    """Build all sliding windows of ``WINDOW_WORDS`` words in text order by repeatedly doubling the n-gram ``width``."""
    if width == WINDOW_WORDS:
        return F.array_compact(ngrams)
    doubled = F.zip_with(
        ngrams,
        F.slice(ngrams, width + 1, F.size(ngrams)),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return let(doubled, lambda wider_ngrams: _windows(wider_ngrams, 2 * width))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Windows are sorted so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            return item["window"].isin(
                F.get(sorted_windows, index - 1)["window"],
                F.get(sorted_windows, index + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(word_counts, F.lit(0).cast("long"), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    return F.when(_count_duplicates(windows) == 0, 0).otherwise(
        let(
            let(F.sort_array(indexed_windows), find_duplicate_starts),
            count_covered_words,
        )
    )
