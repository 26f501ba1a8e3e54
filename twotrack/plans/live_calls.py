"""Assemble the raw PCM buffers of live calls into stereo recordings.

Calls are built in blocks of a fixed number of frames. A task holds one block in memory at a time, regardless of
call length or buffer count.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.audio import wav
from twotrack.functions.arrow import batch_udf, map_rows
from twotrack.functions.files import resolve_location
from twotrack.operators.buffers import buffer_rate, valid_buffers
from twotrack.operators.groups import newest
from twotrack.runtime import materialize, repartition_by_keys
from twotrack.schemas import SIDES

_BLOCK_FRAMES = 1 << 17
_FRAME_BYTES = 4

_CALL_COLUMNS = ("call_id", "rate", "n_buffers", "frames")
_FILLED_BLOCK_SCHEMA = (
    "call_id long, rate int, n_buffers long, frames long, block long, samples binary"
)
_WRITTEN_FILE_SCHEMA = "call_id long, n_buffers long, name string"


def assemble_calls(buffers: DataFrame, output: str) -> DataFrame:
    """Write ``CALL_ID.wav`` to ``output`` for each call, and return metadata read back from the files.

    Each call uses the highest sample rate among its buffers; buffers at other rates are dropped. Where buffers on
    one side overlap, the higher ``buffer_id`` takes precedence. Gaps are filled with silence.
    """
    positioned_df = _place(valid_buffers(buffers).filter(F.octet_length("pcm") > 0))
    chunks = _split_into_blocks(positioned_df).join(
        materialize(_call_formats(positioned_df), "call-formats"), ["call_id", "rate"]
    )
    with storage.publishing(output) as writer:
        written_files = repartition_by_keys(
            materialize(_write(chunks, writer), "assembled"), "call_id"
        )
    describe_udf = batch_udf(
        _read_back, "struct<sample_rate: int, frames: bigint, digest: string>"
    ).asNondeterministic()
    return written_files.withColumn(
        "audio", describe_udf(resolve_location(output, "name"))
    ).select(
        "call_id", "audio.sample_rate", "n_buffers", "audio.frames", "audio.digest"
    )


def _read_back(location: str) -> dict:
    """Return the metadata of a file written by ``_write_calls``, without loading it into memory."""
    with storage.open_file(location) as file:
        rate = wav.read_header_sample_rate(file.read(wav.HEADER_BYTES))
        frames = (file.size() - wav.HEADER_BYTES) // _FRAME_BYTES
    return {
        "sample_rate": rate,
        "frames": frames,
        "digest": storage.sha256(location, skip=wav.HEADER_BYTES),
    }


def _write(pieces: DataFrame, writer: storage.StagedFileWriter) -> DataFrame:
    """Fill each call's blocks in parallel, then shuffle only the completed blocks to the task that writes its file."""
    sorted_chunks = repartition_by_keys(
        pieces.distinct(), "call_id", "block"
    ).sortWithinPartitions("call_id", "block", "buffer_id")
    blocks = repartition_by_keys(
        map_rows(sorted_chunks, _fill_blocks, _FILLED_BLOCK_SCHEMA), "call_id"
    ).sortWithinPartitions("call_id", "block")
    return map_rows(
        blocks, lambda rows: _write_calls(rows, writer), _WRITTEN_FILE_SCHEMA
    )


def _place(buffers: DataFrame) -> DataFrame:
    """Add each buffer's sample ``rate`` and its frame range, from ``first`` to ``stop`` (exclusive)."""
    start_frame = F.floor(F.col("offset_ms") * buffer_rate() / 1000)
    n_samples = F.shiftright(F.octet_length("pcm"), 1)
    return buffers.withColumns(
        {"rate": buffer_rate(), "first": start_frame, "stop": start_frame + n_samples}
    )


def _call_formats(positioned_df: DataFrame) -> DataFrame:
    stats_by_rate = positioned_df.groupBy("call_id", "rate").agg(
        F.count_distinct("buffer_id").alias("n_buffers"), F.max("stop").alias("frames")
    )
    return newest(stats_by_rate, ["call_id"], ["rate"])


def _split_into_blocks(positioned_df: DataFrame) -> DataFrame:
    """Split buffers into chunks at block boundaries, and add each chunk's ``position`` within its block."""
    block_ids = F.sequence(
        F.floor(F.col("first") / _BLOCK_FRAMES),
        F.floor((F.col("stop") - 1) / _BLOCK_FRAMES),
    )
    block_start = F.col("block") * _BLOCK_FRAMES
    start_frame = F.greatest("first", block_start)
    end_frame = F.least("stop", block_start + _BLOCK_FRAMES)
    chunk = F.substring(
        "pcm",
        (2 * (start_frame - F.col("first")) + 1).cast("int"),
        (2 * (end_frame - start_frame)).cast("int"),
    )
    return positioned_df.withColumn("block", F.explode(block_ids)).select(
        "call_id",
        "rate",
        "block",
        "buffer_id",
        "who",
        (start_frame - block_start).alias("position"),
        chunk.alias("pcm"),
    )


def _fill_blocks(pieces: Iterator[dict]) -> Iterator[dict]:
    for (*call_values, block_id), chunks in groupby(
        pieces, itemgetter(*_CALL_COLUMNS, "block")
    ):
        metadata = dict(zip(_CALL_COLUMNS, call_values), block=block_id)
        samples = np.zeros(
            (
                min(_BLOCK_FRAMES, metadata["frames"] - block_id * _BLOCK_FRAMES),
                len(SIDES),
            ),
            "<i2",
        )
        for chunk in chunks:
            values = np.frombuffer(chunk["pcm"], "<i2")
            samples[
                chunk["position"] : chunk["position"] + len(values),
                SIDES.index(chunk["who"]),
            ] = values
        yield metadata | {"samples": samples.tobytes()}


def _write_calls(
    blocks: Iterator[dict], writer: storage.StagedFileWriter
) -> Iterator[dict]:
    silence = bytes(_BLOCK_FRAMES * _FRAME_BYTES)
    for (call_id, rate, n_buffers, frames), call_blocks in groupby(
        blocks, itemgetter(*_CALL_COLUMNS)
    ):
        name = f"{call_id}.wav"
        with writer.create(name) as file:
            file.write(wav.header(rate, len(SIDES), frames))
            next_block_id = 0
            for row in call_blocks:
                file.writelines(
                    [silence] * (row["block"] - next_block_id) + [row["samples"]]
                )
                next_block_id = row["block"] + 1
        yield {"call_id": call_id, "n_buffers": n_buffers, "name": name}
