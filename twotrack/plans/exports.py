"""Export the segment archive as JSON Lines dialogues and SubRip subtitles."""

import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.arrow import batch_udf, map_rows
from twotrack.functions.files import load_file, resolve_location
from twotrack.functions.paths import unique_stem
from twotrack.operators.dialogue import dialogues, subtitle_cues
from twotrack.runtime import materialize
from twotrack.sources.tables import overwrite_table


def export_dialogues(archive: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with JSON Lines files containing one readable dialogue per call, and read them back."""
    calls = overwrite_table(dialogues(archive), output, "json")
    # Spark writes JSON strings of any length, but its JSON reader rejects strings over 20 million characters.
    record = batch_udf(json.loads, calls.schema.simpleString())("value")
    return (
        archive.sparkSession.read.text(output)
        .select(record.alias("record"))
        .select("record.*")
    )


def export_subtitles(archive: DataFrame, output: str) -> DataFrame:
    """Write one SubRip file per call under ``output``, and return each call's ``path`` with its file's ``name``.

    Cues are streamed to each file in order, without buffering the whole call in memory.
    """
    sorted_cues = (
        subtitle_cues(archive)
        .repartition("path")
        .sortWithinPartitions("path", "cue_no")
    )
    cues = sorted_cues.select(
        "path",
        F.when(
            F.col("cue_no") == 1, F.concat(unique_stem("path"), F.lit(".srt"))
        ).alias("name"),
        F.concat_ws(
            "\n", F.col("cue_no").cast("string"), "timing", "text", F.lit("\n")
        ).alias("cue"),
    )
    with storage.publishing(output) as writer:
        files = map_rows(
            cues,
            lambda rows: _write_subtitles(rows, writer),
            "path string, name string",
        )
        return materialize(files, "subtitle-files")


def _write_subtitles(
    cues: Iterator[dict], writer: storage.StagedFileWriter
) -> Iterator[dict]:
    for path, call_cues in groupby(cues, itemgetter("path")):
        first_cue = next(call_cues)
        with writer.create(first_cue["name"]) as file:
            file.write(first_cue["cue"].encode())
            file.writelines(row["cue"].encode() for row in call_cues)
        yield {"path": path, "name": first_cue["name"]}


def read_subtitles(files: DataFrame, folder: str) -> DataFrame:
    """Parse the ``cue_no``, ``timing`` and ``text`` of every cue in the files written by ``export_subtitles``."""
    document = F.btrim(
        load_file(resolve_location(folder, "name")).cast("string"), F.lit("\n")
    )
    cues = files.select("path", F.explode(F.split(document, "\n\n")).alias("cue"))
    lines = F.split("cue", "\n", 3)
    return cues.select(
        "path",
        lines[0].cast("long").alias("cue_no"),
        lines[1].alias("timing"),
        lines[2].alias("text"),
    )
