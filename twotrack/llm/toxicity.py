"""Toxicity scoring with a bidirectional recurrent network trained on labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.llm.columns import document_key, text_or_empty, with_struct_fields
from twotrack.llm.pieces import release_freed_memory, text_udf
from twotrack.llm.window_classifier import WindowClassifier, fit
from twotrack.runtime import scratch_tables, ship_package


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 5000,
    bytes_per_label: int = 8 << 20,
    seed: int = 0,
    label: str = "toxic",
    text: str = "text",
    id_column: str = "doc_id",
) -> WindowClassifier:
    """Train a toxicity classifier on documents labelled 0 or 1 in ``labels``, using text as the only feature.

    Training runs in a single task on a sample of at most ``rows_per_label`` full texts per label. Sampling for a label
    also stops after the text that reaches ``bytes_per_label``. Shorter texts are sampled more often because their
    labels carry more signal per word. The sample and the model depend on ``seed``, but not on partitioning.

    Null ids, labels other than 0 or 1, and labels with no matching document are ignored. Identical texts are
    deduplicated and take the majority label, with ties resolving to 1. If either class is missing, every text with
    words is scored as the fraction of toxic examples, or close to 0 if there are no labels at all.
    """
    ship_package(documents.sparkSession.sparkContext)
    texts_df = documents.select(
        document_key(id_column, text).alias("document"),
        text_or_empty(text).alias("text"),
    )
    typed_labels_df = labels.select(
        F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
    )
    sizes_df = texts_df.select(
        "document", "document.*", F.octet_length("text").alias("n_bytes")
    )
    deduplicated_df = (
        sizes_df.join(typed_labels_df.filter("label IN (0, 1)").distinct(), "id")
        .groupBy("text_hash", "n_bytes")
        .agg(
            F.min("document").alias("document"),
            F.round(F.avg("label")).cast("int").alias("label"),
        )
    )
    with scratch_tables(documents.sparkSession, "toxicity") as store:
        labelled_df = store(deduplicated_df)
        toxic_fraction = labelled_df.agg(F.avg("label")).first()[0] or 0.0

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            release_freed_memory()
            examples = sorted(
                (row["text"], row["label"])
                for batch in batches
                for row in batch.to_pylist()
            )
            clean, toxic = (
                [example for example, target in examples if target == class_id]
                for class_id in (0, 1)
            )
            yield pa.record_batch(
                {"model": [fit(clean, toxic, toxic_fraction, seed).to_bytes()]}
            )

        sampled_labels_df = F.broadcast(
            _priority_sample(labelled_df, rows_per_label, bytes_per_label, seed)
        )
        train_df = (
            texts_df.join(sampled_labels_df, "document")
            .select("text", "label")
            .distinct()
            .repartition(1)
        )
        model_rows = train_df.mapInArrow(train, "model binary").collect()
    # Spark launches no task for an empty sample, so there may be no model row.
    return (
        WindowClassifier.from_bytes(model_rows[0].model)
        if model_rows
        else fit([], [], toxic_fraction, seed)
    )


def _priority_sample(
    labelled_df: DataFrame, rows_per_label: int, bytes_per_label: int, seed: int
) -> DataFrame:
    """Draw a priority sample for each label, weighted by inverse text length."""
    priority = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text_hash"), 1).cast(
        "double"
    ) * F.col("n_bytes")
    samples = []
    for label in (0, 1):
        candidates = (
            labelled_df.filter(F.col("label") == label)
            .orderBy(priority, "text_hash")
            .limit(rows_per_label)
            .toArrow()
        )
        n_within_budget = np.searchsorted(
            np.cumsum(candidates["n_bytes"].to_numpy()), bytes_per_label
        )
        samples.append(
            candidates.slice(0, n_within_budget + 1).select(["document", "label"])
        )
    return labelled_df.sparkSession.createDataFrame(pa.concat_tables(samples))


def score_toxicity(
    documents: DataFrame,
    model: WindowClassifier,
    threshold: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a ``score`` column in [0, 1] and a ``predicted`` column that is 1 if ``score >= threshold``, otherwise 0.

    A document's score is the maximum over sliding windows of 48 words with a 12-word overlap, so a toxic passage can
    be detected anywhere in a text of any length. Null texts and texts with no words score 0. Rows are scored
    independently, so all are preserved, including duplicates. The model is broadcast, and no shuffle is needed.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_toxicity(texts: pa.Array) -> pa.Array:
        scores = broadcast_model.value.score(texts)
        return pa.record_batch(
            {"score": scores, "predicted": (scores >= threshold).astype(np.int32)}
        ).to_struct_array()

    return with_struct_fields(
        documents,
        text_udf(predict_toxicity, "score double, predicted int")(text_or_empty(text)),
    )
