"""Remove boilerplate lines shared by many documents, such as headers, footers and notices."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twotrack.llm.columns import (
    WHITESPACE,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from twotrack.runtime import materialize, scratch_tables, get_task_count


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove from ``text`` every line whose normalized form appears in at least ``min_documents`` documents.

    Lines are split on line feeds and normalized by trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    ``min_length`` code points after normalization are never removed. The remaining lines keep their content and
    order. Adds ``n_lines``, counted before removal, and ``n_dropped``.

    Every row is returned, with '' if all its lines are removed. A null text counts as one empty line and becomes ''.
    A line counts once per document regardless of repeats, and duplicate rows count as one document.
    Lines are shuffled as 128-bit hashes and positions; texts are shuffled at most once, to join the positions to drop.
    """
    key = unique_column_name(documents, "document")
    dropped_column = unique_column_name(documents, "dropped")
    with scratch_tables(documents.sparkSession, "lines") as store:
        line_hashes = store(_hash_lines(documents, min_length, text, id_column))
        common_lines = line_hashes.join(
            _find_common_hashes(line_hashes, min_documents),
            ["high", "low", "salt"],
            "left_semi",
        )
        positions = materialize(
            common_lines.groupBy("document").agg(
                F.collect_set("position").alias("dropped")
            ),
            "dropped",
        )
    joined = documents.withColumn(key, document_key(id_column, text)).join(
        positions.toDF(key, dropped_column), key, "left"
    )
    reassembled = let(
        _lines(text),
        lambda lines: _reassemble(lines, F.coalesce(dropped_column, F.array()), text),
    )
    return with_struct_fields(joined, reassembled).drop(key, dropped_column)


def _lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _hash_lines(
    documents: DataFrame, min_length: int, text: str, id_column: str
) -> DataFrame:
    """Return the hash and position of each line eligible for removal. ``salt`` spreads hot keys across all tasks."""
    lines = documents.select(
        document_key(id_column, text).alias("document"),
        F.posexplode(_lines(text)).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(WHITESPACE))
    # ``lower`` is much faster than ``translate``, but it also changes non-ASCII letters, so use it only on ASCII lines.
    is_ascii = F.octet_length("line") == F.length("line")
    normalized = F.when(is_ascii, F.lower(trimmed)).otherwise(
        F.translate(trimmed, ascii_uppercase, ascii_lowercase)
    )
    keyed = lines.filter(F.length(trimmed) >= min_length).withColumn("key", normalized)
    return keyed.select(
        "document",
        "position",
        F.xxhash64(F.lit(0), "key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
        F.pmod(
            F.xxhash64("document"), F.lit(get_task_count(documents.sparkSession))
        ).alias("salt"),
    )


def _find_common_hashes(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per common hash and salt. Each document has a single salt, so the distinct counts are additive."""
    counts = line_hashes.groupBy("high", "low", "salt").agg(
        F.count_distinct("document").alias("n_documents")
    )
    total = F.sum("n_documents").over(Window.partitionBy("high", "low"))
    return counts.withColumn("total", total).filter(F.col("total") >= min_documents)


def _reassemble(lines: Column, dropped_positions: Column, text: str) -> Column:
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_positions
    )
    return F.struct(
        F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        ).alias(text),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
    )
