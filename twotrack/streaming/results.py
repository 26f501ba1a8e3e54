"""Streaming jobs over transcription results, which may be redelivered or arrive days late."""

from typing import Unpack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from twotrack.operators.results import conversation, has_both_sides
from twotrack.plans.upserts import merge_results
from twotrack.sources.keyed_table import KeyedTable
from twotrack.streaming.streams import StreamOptions, append_stream, start_foreach_batch


def append_conversations(
    results: DataFrame, output: str, checkpoint: str, **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Deduplicate by ``result_id`` and append each conversation to ``output``. Only the IDs are kept in state."""
    utterances = conversation(
        results.dropDuplicates(["result_id"]), "result_id", "path"
    )
    output_rows = utterances.select(
        "result_id", "seq", "path", "who", "start_s", "end_s", "text"
    )
    return append_stream(output_rows, output, checkpoint, **options)


def upsert_latest_results(
    results: DataFrame,
    target: KeyedTable,
    quarantine: KeyedTable,
    checkpoint: str,
    **options: Unpack[StreamOptions]
) -> StreamingQuery:
    """Upsert the latest result for each call into ``target``, keyed by path.

    Results with a missing or malformed side go to ``quarantine``, keyed by ``result_id``. Each batch is compared
    directly with the target, so the stream is stateless and replays are idempotent.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        batch_df.persist()
        try:
            quarantine.upsert(
                batch_df.filter(~F.col("usable")).drop("usable").distinct()
            )
            merge_results(batch_df.filter("usable").drop("usable"), target)
        finally:
            batch_df.unpersist()

    return start_foreach_batch(
        results.withColumn("usable", has_both_sides(results)),
        merge_batch,
        checkpoint,
        **options
    )
