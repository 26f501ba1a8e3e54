"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents for training.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns. See the operators in ``twotrack.llm`` for how nulls, empty texts and duplicate rows are
handled. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twotrack.llm.bpe import encode_texts
from twotrack.llm.columns import WORD_PATTERN, apply_preserving_columns
from twotrack.llm.jaccard import drop_near_duplicates
from twotrack.llm.line_dedup import drop_common_lines
from twotrack.llm.mixing import mix_sources
from twotrack.llm.pieces import use_small_batches
from twotrack.llm.queries import ENCODING_RANKS, read_corpus_table, training_labels
from twotrack.llm.toxicity import score_toxicity, train_toxicity
from twotrack.llm.vocabularies import tokenizer_file
from twotrack.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on labeled documents and drop all documents predicted toxic. Those without words are kept."""
    use_small_batches(spark)
    model = train_toxicity(docs, training_labels(spark, sf_dir))
    return apply_preserving_columns(
        docs, ["text"], lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    Documents that lose all their words are dropped. Those that never had any are kept, with null text replaced by ''.
    """

    def deduplicate_lines(df: DataFrame) -> DataFrame:
        return drop_common_lines(df).filter(
            (F.col("n_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
        )

    return apply_preserving_columns(
        docs, ["doc_id", "text"], deduplicate_lines
    ).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID in each group. Documents without words are kept."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones, preserving the total size."""
    return apply_preserving_columns(docs, ["doc_id", "text", "source"], mix_sources)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and whether they decode to the original text, treating null text as ''."""
    use_small_batches(spark)
    encoded_df = encode_texts(docs, tokenizer_file(ENCODING_RANKS), decoded=True)
    round_trip = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded_df.select(
        "doc_id", "source", "n_tokens", "token_ids", round_trip.alias("round_trip")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet before the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
