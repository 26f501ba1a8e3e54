"""Separate valid from invalid data. Each job routes every row to exactly one table; see ``write_by_destination``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.operators.quality import with_verdicts
from twotrack.operators.recordings import with_validation
from twotrack.operators.results import validate_sides
from twotrack.sources.tables import overwrite_table, write_by_destination


def route_recordings(recordings: DataFrame, output: str) -> DataFrame:
    """Route valid stereo calls to the table 'accepted', and all others with their status to 'quarantine'."""
    destination = F.when(F.col("status") == "ok", "accepted").otherwise("quarantine")
    return write_by_destination(with_validation(recordings), destination, output)


def route_results(results: DataFrame, output: str, rerun_list_path: str) -> DataFrame:
    """Route invalid sides with their raw text to 'quarantine', and list their calls at ``rerun_list_path``."""
    is_valid = F.col("status").isin("ok", "silent")
    validated_df = validate_sides(results).withColumn(
        "raw_text", F.when(~is_valid, F.col("raw_text"))
    )
    routed_df = write_by_destination(
        validated_df, F.when(is_valid, "accepted").otherwise("quarantine"), output
    )
    overwrite_table(
        routed_df.filter(F.col("destination") == "quarantine")
        .select("path")
        .distinct(),
        rerun_list_path,
    )
    return routed_df


def route_segments(archive: DataFrame, output: str) -> DataFrame:
    """Route segments that pass quality checks to the table 'clean', and all others with their verdict to 'review'."""
    destination = F.when(F.col("verdict") == "ok", "clean").otherwise("review")
    return write_by_destination(with_verdicts(archive), destination, output)
