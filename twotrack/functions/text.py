"""Column functions for transcribed text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twotrack.functions.arrow import batch_udf


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters, marks and numbers, dropping whitespace and punctuation."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def normalize_phrase(text: Column | str) -> Column:
    """Normalize text to lowercase words joined by single spaces."""
    return F.array_join(words(text), " ")


def phrase_word_count(phrase: Column | str) -> Column:
    """Count the words in a phrase produced by ``normalize_phrase``."""
    n_spaces = F.octet_length(phrase) - F.octet_length(F.replace(phrase, F.lit(" ")))
    return F.when(F.octet_length(phrase) > 0, n_spaces + 1).otherwise(0)


def has_letter_or_number(text: Column) -> Column:
    """Check whether the text contains a letter or number. Return false for null."""
    return F.coalesce(text.rlike(r"[\p{L}\p{N}]"), F.lit(False))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of spaces, tabs and line breaks with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, "[ \t\r\n]{2,}|[\t\r\n]", " "))


def word_edit_distance(first: Column | str, second: Column | str) -> Column:
    """Compute the word-level Levenshtein distance between two phrases produced by ``normalize_phrase``."""
    return batch_udf(_edit_distance, "bigint")(first, second)


def _edit_distance(first: str, second: str) -> int:
    """Compute edit distance with Myers' bit-parallel algorithm (1999), storing a DP column as two delta bit vectors."""
    shorter, longer = sorted((first.split(), second.split()), key=len)
    if not shorter:
        return len(longer)
    match_masks: dict[str, int] = dict.fromkeys(shorter, 0)
    for position, word in enumerate(longer):
        if word in match_masks:
            match_masks[word] |= 1 << position
    full_mask = (1 << len(longer)) - 1
    vertical_pos, vertical_neg = full_mask, 0
    for word in shorter:
        matches = match_masks[word] | vertical_neg
        diagonal_zero = (
            ((matches & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | matches
        horizontal_pos = (vertical_neg | ~(diagonal_zero | vertical_pos)) << 1 | 1
        horizontal_neg = (vertical_pos & diagonal_zero) << 1
        vertical_pos = (horizontal_neg | ~(diagonal_zero | horizontal_pos)) & full_mask
        vertical_neg = horizontal_pos & diagonal_zero & full_mask
    return len(shorter) + vertical_pos.bit_count() - vertical_neg.bit_count()
