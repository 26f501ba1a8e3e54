"""A naive Bayes classifier backed by two DataFrames, so neither the vocabulary nor a call has to fit in memory."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.runtime import materialize
from twotrack.sources.tables import overwrite_table

# Pseudo-count of documents added for each word, distributed across labels according to the prior.
_SMOOTHING = 4.0

# Feature selection keeps a word if its chi-squared statistic exceeds _MIN_SURPRISE times the value expected by chance,
# plus _MIN_EFFECT per document containing it. The second term drops common words, whose weak label associations
# become statistically significant in a large archive.
_MIN_SURPRISE = 3.0
_MIN_EFFECT = 0.05


@dataclass(frozen=True)
class WordModel:
    """Naive Bayes model. ``priors`` has a ``weight`` per ``label``, and ``weights`` one per observed word-label pair.

    Word weights are relative to a label that the word never occurred with, so unobserved pairs need no row.
    A document is any number of rows with the same ``keys`` and an array of ``words``. Words are deduplicated per
    document, so duplicate rows and speech model repetition loops have no effect.
    """

    priors: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, keys: Sequence[str]) -> Self:
        """Train on the ``documents`` that have a ``label`` in ``labels``.

        Uninformative words are dropped, since their noise would outweigh the few informative ones.
        """
        n_documents, n_labels = labels.agg(
            F.count("*"), F.count_distinct("label")
        ).first()
        priors = labels.groupBy("label").agg(
            F.try_divide(F.count("*"), F.lit(n_documents)).alias("share")
        )
        labelled_words = documents.join(labels, list(keys)).select(
            *keys, "label", F.explode("words").alias("word")
        )
        counts = (
            labelled_words.distinct()
            .groupBy("word", "label")
            .count()
            .join(priors, "label")
        )
        word_window = Window.partitionBy("word")
        doc_count = F.sum("count").over(word_window)
        chi_squared = (
            F.sum(F.pow("count", 2) / F.col("share")).over(word_window) / doc_count
            - doc_count
        )
        is_informative = (
            chi_squared > _MIN_SURPRISE * (n_labels - 1) + _MIN_EFFECT * doc_count
        )
        informative_words = counts.withColumn("is_telling", is_informative).filter(
            "is_telling"
        )
        return cls(
            priors.select("label", F.log("share").alias("weight")),
            informative_words.select(
                "word",
                "label",
                F.log1p(F.col("count") / (_SMOOTHING * F.col("share"))).alias("weight"),
            ),
        )

    def save(self, folder: str) -> None:
        """Overwrite the weights and priors tables under ``folder``."""
        overwrite_table(self.weights, storage.join(folder, "weights"))
        overwrite_table(self.priors, storage.join(folder, "priors"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in ``folder``."""
        return cls(
            spark.read.schema("label string, weight double").parquet(
                storage.join(folder, "priors")
            ),
            spark.read.schema("word string, label string, weight double").parquet(
                storage.join(folder, "weights")
            ),
        )

    def stored(self) -> Self:
        """Return a copy with materialized weights, to avoid recomputing them when ``save`` is not used."""
        return replace(self, weights=materialize(self.weights, "word-weights"))

    def evidence(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join each document's distinct words to the model weights, returning ``keys``, ``label`` and ``weight``."""
        document_words = documents.select(*keys, F.explode("words").alias("word"))
        return (
            document_words.join(self.weights, "word", "left_semi")
            .distinct()
            .join(self.weights, "word")
            .drop("word")
        )

    def likeliest_label(self) -> str | None:
        """Return the label with the highest prior, or None if the model had no training data."""
        return self.priors.agg(F.max_by("label", F.struct("weight", "label"))).first()[
            0
        ]
