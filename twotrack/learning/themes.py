"""Unsupervised clustering of calls into themes.

Naively clustering a multilingual archive just separates the languages, so words are weighted and calls are clustered
per language. The vocabulary and centroids are DataFrames, so neither has to fit in memory.

Each call is one row of term ids, where a term is a (language, word) pair. Centroid weights for the most frequent
terms are broadcast, so an iteration assigns calls map-side and shuffles only partial sums. Centroid weights for the
remaining terms are joined only to the calls that contain them.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twotrack.functions.text import words
from twotrack.operators.groups import top_per_group
from twotrack.runtime import Store, materialize, scratch_tables, ship_package

# Words above this document frequency in a language are treated as stop words. They get the minimum weight, so they
# matter only when a call has no other words.
_MAX_DOC_FREQUENCY = 0.12
_MIN_WEIGHT = 0.001

# Smoothing added to each language's call count, so that languages with few calls don't inflate document frequencies.
_DAMPING_CALLS = 20

_THEME_KEY = ["lang", "slot"]

_CALLS_PER_BATCH = 1000


def discover_themes(
    archive: DataFrame,
    themes_per_language: int = 8,
    iterations: int = 6,
    name_length: int = 5,
    broadcast_terms: int = 1 << 17,
) -> DataFrame:
    """Cluster calls by their words with spherical k-means, and name each theme after its highest-weighted words.

    Returns every call's ``path`` with its ``theme_id`` and the theme's ``n_calls`` and ``theme_words``. These are
    null only for calls without words. Each call is assigned to its dominant language, however rare that language is.
    ``broadcast_terms`` limits memory use on the driver and in each task, and does not affect the result.
    """
    with scratch_tables(archive.sparkSession, "themes") as store:
        call_words = store(_collect_call_words(archive))
        terms = store(
            _assign_term_ids(
                store(_compute_term_stats(call_words)), broadcast_terms, store
            )
        )
        calls = _encode_calls(call_words.filter(F.size("parts") > 0), terms, store)
        rare_terms = calls.select(
            "call", "lang", F.explode("rare_words").alias("word")
        ).join(terms, ["lang", "word"])
        assigner = _KMeansAssigner(
            store(rare_terms.select("call", "term")), themes_per_language, store
        )

        seeds = store(_sample_seed_calls(calls, themes_per_language))
        sums = assigner.sums(
            seeds,
            terms.select(
                "term", "rarity", F.lit([0.0] * themes_per_language).alias("centres")
            ),
        )
        for _ in range(iterations + 1):
            centroids = store(_compute_centroids(terms, sums, themes_per_language))
            sums = assigner.sums(calls, centroids)
        assignments = assigner.slots(calls, centroids).join(seeds, "lang", "left_semi")

        members = assignments.join(
            store(_describe(assignments, terms.join(sums, "term"), name_length)),
            _THEME_KEY,
        )
        call_themes = call_words.select("path").join(members, "path", "left")
        return materialize(
            call_themes.select("path", "theme_id", "n_calls", "theme_words"), "themes"
        )


def _flatten_distinct(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(arrays))


def _collect_call_words(archive: DataFrame) -> DataFrame:
    """Return one row per call with its dominant ``lang`` and, in ``parts``, its distinct ``words`` per language."""
    lang = F.coalesce("lang", F.lit("")).alias("lang")
    segments = archive.select(
        "path", lang, "trans.text", F.spark_partition_id().alias("split")
    )
    # Pre-aggregate per input partition, so that only the distinct words of a very long call are shuffled to one task.
    partition_texts = segments.groupBy("path", "lang", "split").agg(
        F.collect_set("text").alias("texts")
    )
    partition_words = partition_texts.select(
        "path",
        "lang",
        F.array_distinct(words(F.array_join("texts", " "))).alias("words"),
    )
    lang_words = (
        partition_words.repartition("path")
        .groupBy("path", "lang")
        .agg(_flatten_distinct(F.collect_list("words")).alias("words"))
    )
    has_words = F.size("words") > 0
    lang_sort_key = F.when(
        has_words & (F.col("lang") != ""), F.struct(-F.size("words"), "lang")
    )
    return lang_words.groupBy("path").agg(
        F.coalesce(F.min(lang_sort_key)["lang"], F.lit("")).alias("lang"),
        F.collect_list(F.when(has_words, F.struct("lang", "words"))).alias("parts"),
    )


def _compute_term_stats(call_words: DataFrame) -> DataFrame:
    """Compute the call ``count`` and IDF-based weight (``rarity``) for each ``lang`` and ``word``."""
    lang_words = call_words.select("path", F.inline("parts"))
    lang_totals = lang_words.groupBy("lang").agg(
        (F.count("path") + _DAMPING_CALLS).alias("n_calls")
    )
    doc_counts = (
        lang_words.select("lang", F.explode("words").alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    doc_frequency = F.max(F.col("count") / F.col("n_calls"))
    # A word that occurs in only one call carries no signal for clustering.
    adjusted_idf = F.when(
        doc_frequency <= _MAX_DOC_FREQUENCY,
        -F.log(doc_frequency) * (1 - 1 / F.sum("count")) ** 2,
    )
    idf_weight = F.greatest(adjusted_idf, F.lit(_MIN_WEIGHT)).alias("rarity")
    term_counts = (
        call_words.select(
            "lang", F.explode(_flatten_distinct("parts.words")).alias("word")
        )
        .groupBy("lang", "word")
        .count()
    )
    return term_counts.join(
        doc_counts.join(lang_totals, "lang").groupBy("word").agg(idf_weight), "word"
    )


def _assign_term_ids(terms: DataFrame, n_frequent: int, store: Store) -> DataFrame:
    """Add a ``term`` id, which is sequential from 0 for the most frequent terms and negative for the rest."""
    order = [F.desc("count"), "lang", "word"]
    rank = F.row_number().over(Window.orderBy(*order)) - 1
    frequent_terms = store(
        terms.orderBy(*order)
        .limit(n_frequent)
        .select("lang", "word", rank.alias("term"))
    )
    term_id = F.coalesce("term", -1 - F.monotonically_increasing_id()).alias("term")
    return terms.join(frequent_terms, ["lang", "word"], "left").select(
        term_id, "lang", "word", "rarity"
    )


@contextmanager
def _broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    ship_package(spark.sparkContext)
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def _encode_calls(call_words: DataFrame, terms: DataFrame, store: Store) -> DataFrame:
    """Encode each call as a ``call`` id, the ids of its frequent ``terms`` and its remaining ``rare_words``."""
    frequent_terms = terms.filter("term >= 0").select(
        "term", F.concat_ws(" ", "lang", "word").alias("name")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_words, row_indices = (
                batch["words"].flatten(),
                batch["words"].value_parent_indices(),
            )
            term_keys = pc.binary_join_element_wise(
                batch["lang"].take(row_indices),
                flat_words,
                pa.scalar(" ", flat_words.type),
            )
            term_ids, positions = pc.index_in(term_keys, vocabulary.value), np.arange(
                len(batch) + 1
            )
            list_arrays = [
                pa.ListArray.from_arrays(
                    np.searchsorted(row_indices.filter(mask), positions),
                    values.filter(mask),
                )
                for values, mask in (
                    (term_ids, term_ids.is_valid()),
                    (flat_words, term_ids.is_null()),
                )
            ]
            yield pa.record_batch(
                [batch["path"], batch["lang"], *list_arrays],
                ["path", "lang", "terms", "rare_words"],
            )

    with _broadcast(
        call_words.sparkSession,
        frequent_terms.toArrow().sort_by("term")["name"].combine_chunks(),
    ) as vocabulary:
        calls = call_words.select(
            "path", "lang", _flatten_distinct("parts.words").alias("words")
        )
        encoded = calls.mapInArrow(
            encode,
            "path string, lang string, terms array<int>, rare_words array<string>",
        )
        return store(encoded.withColumn("call", F.monotonically_increasing_id()))


def _sample_seed_calls(calls: DataFrame, n_clusters: int) -> DataFrame:
    """Sample up to ``n_clusters`` calls per language by path hash, assigning each its own cluster (``slot``)."""
    sampled = top_per_group(
        calls.select("path", "lang"), ["lang"], [F.xxhash64("path"), "path"], n_clusters
    )
    return calls.join(
        sampled.select("path", (F.col("place") - 1).alias("slot")), "path"
    )


def _compute_centroids(terms: DataFrame, sums: DataFrame, n_clusters: int) -> DataFrame:
    """Return each term's ``rarity`` and its weights (``centres``) in its language's centroids, of L2 norm 1 or 0."""
    term_sums = terms.join(sums, "term", "left")
    sums_col = F.col("sums")
    clusters = range(n_clusters)
    norms = F.array(
        *(F.sqrt(F.sum(sums_col[cluster] ** 2)) for cluster in clusters)
    ).alias("lengths")
    centroids = F.array(
        *(
            F.zeroifnull(F.try_divide(sums_col[cluster], F.col("lengths")[cluster]))
            for cluster in clusters
        )
    )
    return term_sums.join(term_sums.groupBy("lang").agg(norms), "lang").select(
        "term", "rarity", centroids.alias("centres")
    )


class _ClusterAssignments(NamedTuple):
    """Calls with their cluster ids (``slots``) and sparse unit vectors. ``owners`` holds each entry's row index."""

    calls: pa.RecordBatch
    slots: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class _KMeansAssigner(NamedTuple):
    """Assigns calls to their nearest centroids. ``rare`` has one row per ``call`` and rare ``term`` in that call."""

    rare: DataFrame
    n_slots: int
    store: Store

    def slots(self, calls: DataFrame, centroids: DataFrame) -> DataFrame:
        """Return the ``path``, ``lang`` and assigned cluster (``slot``) of each call."""

        def add_cluster_ids(
            batches: Iterator[_ClusterAssignments], _: int
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch.calls.append_column("slot", pa.array(batch.slots))
                for batch in batches
            )

        return self._run(
            calls,
            centroids,
            add_cluster_ids,
            "path string, lang string, slot long",
            lambda df: df,
        )

    def sums(self, calls: DataFrame, centroids: DataFrame) -> DataFrame:
        """Return the per-cluster weight ``sums`` of each ``term`` in the calls."""
        n_clusters = self.n_slots

        def compute_partial_sums(
            batches: Iterator[_ClusterAssignments], n_frequent: int
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(n_frequent * n_clusters)
            column_names = ["term", "slot", "weight"]
            for _, call_clusters, row_indices, term_ids, weights in batches:
                clusters, is_frequent = call_clusters[row_indices], term_ids >= 0
                np.add.at(
                    totals,
                    (term_ids * n_clusters + clusters)[is_frequent],
                    weights[is_frequent],
                )
                yield pa.record_batch(
                    [column[~is_frequent] for column in (term_ids, clusters, weights)],
                    column_names,
                )
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                [*np.divmod(nonzero_indices, n_clusters), totals[nonzero_indices]],
                column_names,
            )

        def aggregate_by_term(df: DataFrame) -> DataFrame:
            sums = (
                F.sum(F.when(F.col("slot") == cluster, F.col("weight")).otherwise(0))
                for cluster in range(n_clusters)
            )
            return df.groupBy("term").agg(F.array(*sums).alias("sums"))

        return self._run(
            calls,
            centroids,
            compute_partial_sums,
            "term long, slot long, weight double",
            aggregate_by_term,
        )

    def _run(
        self,
        calls: DataFrame,
        centroids: DataFrame,
        map_assignments: Callable[
            [Iterator[_ClusterAssignments], int], Iterator[pa.RecordBatch]
        ],
        schema: str,
        finalize: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        rare_entries = F.collect_list(F.struct("term", "rarity", "centres")).alias(
            "rare"
        )
        calls_with_rare_terms = calls.filter(F.size("rare_words") > 0).join(
            self.rare.join(centroids.filter("term < 0"), "term")
            .groupBy("call")
            .agg(rare_entries),
            "call",
        )
        all_calls = calls.filter(F.size("rare_words") == 0).unionByName(
            calls_with_rare_terms, allowMissingColumns=True
        )
        frequent_matrix = _build_centroid_matrix(
            centroids.filter("term >= 0").toArrow().sort_by("term"), self.n_slots
        )

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(offset, _CALLS_PER_BATCH)
                for batch in batches
                for offset in range(0, len(batch), _CALLS_PER_BATCH)
            )
            return map_assignments(
                (_place(chunk, broadcast_matrix.value) for chunk in chunks),
                broadcast_matrix.value.shape[1],
            )

        with _broadcast(calls.sparkSession, frequent_matrix) as broadcast_matrix:
            return self.store(
                finalize(
                    all_calls.drop("call", "rare_words").mapInArrow(
                        assign_partition, schema
                    )
                )
            )


def _build_centroid_matrix(
    centroids: pa.Table | pa.RecordBatch, n_clusters: int
) -> np.ndarray:
    """Build a matrix with one column per term: its IDF weight, followed by its weight in each centroid."""
    centroid_weights = (
        pc.list_flatten(centroids["centres"]).to_numpy().reshape(-1, n_clusters)
    )
    return np.vstack([centroids["rarity"].to_numpy(), *centroid_weights.T])


def _place(calls: pa.RecordBatch, frequent_matrix: np.ndarray) -> _ClusterAssignments:
    """Assign each call to its existing ``slot``, if any, or to the nearest centroid. Ties go to the lowest index."""
    term_ids = calls["terms"].flatten().to_numpy()
    rare_entries = pa.RecordBatch.from_struct_array(calls["rare"].flatten())
    row_indices = np.concatenate(
        [calls[name].value_parent_indices() for name in ("terms", "rare")]
    )
    rare_matrix = _build_centroid_matrix(rare_entries, len(frequent_matrix) - 1)
    matrix_rows = (
        np.append(frequent_row[term_ids], rare_row)
        for frequent_row, rare_row in zip(frequent_matrix, rare_matrix)
    )
    idf_weights = next(matrix_rows)
    weights = (
        idf_weights / np.sqrt(np.bincount(row_indices, idf_weights**2))[row_indices]
    )
    if "slot" in calls.column_names:
        clusters = calls["slot"].to_numpy().astype(np.int64)
    else:
        clusters = np.round(
            [np.bincount(row_indices, weights * centroid) for centroid in matrix_rows],
            9,
        ).argmax(axis=0)
    return _ClusterAssignments(
        calls.select(["path", "lang"]),
        clusters,
        row_indices,
        np.append(term_ids, rare_entries["term"]),
        weights,
    )


def _describe(
    assignments: DataFrame, term_sums: DataFrame, name_length: int
) -> DataFrame:
    """Return the id, call count and name of each theme."""
    word_weights = term_sums.select(
        "lang", "word", F.posexplode("sums").alias("slot", "weight")
    ).filter("weight > 0")
    top_words = top_per_group(
        word_weights, _THEME_KEY, [F.round("weight", 9).desc(), "word"], name_length
    ).groupBy(*_THEME_KEY)
    name = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "word")))["word"], " "
    ).alias("theme_words")
    themes = top_words.agg(name).join(
        assignments.groupBy(*_THEME_KEY).agg(F.count("*").alias("n_calls")), _THEME_KEY
    )
    return themes.withColumn(
        "theme_id", F.row_number().over(Window.orderBy(*_THEME_KEY)) - 1
    )
