"""Search transcripts for watch list phrases and rank calls by relevance.

Phrases are matched using their words as join keys. Spark broadcasts the watch list if it is below the broadcast
threshold, and otherwise uses a shuffle join.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twotrack.functions.text import words
from twotrack.operators.archive import distinct_segments, side_timeline
from twotrack.operators.groups import top_per_group, with_column_evaluated_once
from twotrack.operators.timeline import total
from twotrack.runtime import materialize

# Standard BM25 parameters.
_BM25_K1 = 1.2
_BM25_B = 0.75


def match_segment_phrases(
    segments: DataFrame,
    watch_phrases: DataFrame,
    join: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Return one row per segment and ``phrase_id`` whose words appear consecutively in ``text``. Supports streaming.

    For rows that contain audio, pass ``join_wanted`` as ``join``.
    """
    padded_text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    # Use each phrase's longest word as the join key, since it tends to be the most selective.
    longest_word = F.array_max(
        F.transform("words", lambda word: F.struct(F.length(word), word.alias("word")))
    )["word"]
    phrases = watch_phrases.withColumn("words", words("phrase"))
    lookup = phrases.select(
        "phrase_id", longest_word.alias("word"), padded_text.alias("wanted")
    )
    tokenised = with_column_evaluated_once(segments, "words", words("text"))
    tokens = tokenised.withColumn("word", F.explode(F.array_distinct("words")))
    return (
        join(tokens, lookup, "word")
        .filter(padded_text.contains(F.col("wanted")))
        .select(*segments.columns, "phrase_id")
    )


def find_phrase_occurrences(archive: DataFrame, watch_phrases: DataFrame) -> DataFrame:
    """Find every occurrence of a watch list phrase in each call side, including across segment boundaries.

    Matching words are grouped by the phrase start position they imply.
    A position is a match when its word count equals the number of words in the phrase.
    """
    timeline = side_timeline(archive, "trans.text").with_columns(words=words("text"))
    segments = timeline.looking_back(words_before=total(F.size("words"))).rows
    tokens = segments.select("*", F.posexplode("words").alias("pos", "word"))
    phrase_tokens = watch_phrases.select(
        "phrase_id",
        F.size(words("phrase")).alias("n_words"),
        F.posexplode(words("phrase")).alias("index", "word"),
    )
    word_pos = (F.col("words_before") + F.col("pos") - F.col("index") + 1).alias(
        "word_pos"
    )
    candidates = tokens.join(phrase_tokens, "word").groupBy(
        "phrase_id", "path", "who", word_pos, "n_words"
    )
    match_counts = candidates.agg(
        F.count("*").alias("votes"),
        F.min("start_ms").alias("start_ms"),
        F.max_by("end_ms", "index").alias("end_ms"),
    )
    return match_counts.filter(F.col("votes") == F.col("n_words")).drop(
        "votes", "n_words"
    )


def rank_calls_by_bm25(
    archive: DataFrame, search_phrases: DataFrame, per_phrase: int = 10
) -> DataFrame:
    """Return the top calls for each phrase by BM25 score, treating each call as one document."""
    terms = search_phrases.select(
        "phrase_id", F.explode(F.array_distinct(words("phrase"))).alias("term")
    )
    counts = materialize(_term_counts(archive, terms), "term-counts")
    n_calls, n_words = counts.agg(F.count_if("is_first"), F.sum("tf")).first()
    avg_doc_length = n_words / n_calls if n_calls else 1.0

    matched = counts.filter(F.col("term").isNotNull())
    doc_freq = F.count("*")
    idf = matched.groupBy("term").agg(
        F.log1p((n_calls - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    weighted_terms = materialize(terms.join(idf, "term"), "term-weights")
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * F.col("length") / avg_doc_length)
    term_score = (
        F.col("idf") * (_BM25_K1 + 1) * F.col("tf") / (F.col("tf") + length_norm)
    )
    scores = (
        matched.join(weighted_terms, "term")
        .groupBy("phrase_id", "path")
        .agg(F.sum(term_score).alias("score"))
    )
    top_calls = top_per_group(
        scores, ["phrase_id"], [F.round("score", 6).desc(), "path"], per_phrase
    )
    return top_calls.select("phrase_id", "place", "path", "score")


def _term_counts(archive: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute search term frequencies per call. A call's other words are counted in one row with a null ``term``."""
    tokens = distinct_segments(archive, "path", "trans.text").select(
        "path", F.explode(words("text")).alias("word")
    )
    joined = tokens.join(
        terms.select("term").distinct(), F.col("word") == F.col("term"), "left"
    )
    window = Window.partitionBy("path")
    return (
        joined.groupBy("path", "term")
        .agg(F.count("*").alias("tf"))
        .withColumns(
            {
                "length": F.sum("tf").over(window),
                "is_first": F.row_number().over(window.orderBy("term")) == 1,
            }
        )
    )
