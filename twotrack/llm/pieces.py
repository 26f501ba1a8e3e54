"""Cutting batches of texts into words or other pieces, so that Python works once per distinct piece of a batch."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from twotrack.runtime import session_settings, ship_package

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1 << 20
_LARGEST_REUSED_BLOCK = 31 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Have the session send texts to Python a few megabytes at a time, unless it has a limit of its own.

    Spark's default of 64 MB is buffered several times over in every task. Results are the same either way.
    """
    spark.conf.set(_MAX_BATCH_BYTES_KEY, _get_max_batch_bytes(spark))


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """``use_small_batches`` for the duration of a context."""
    return session_settings(spark, {_MAX_BATCH_BYTES_KEY: _get_max_batch_bytes(spark)})


def _get_max_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(_MAX_BATCH_BYTES_KEY, str(3 * _CHUNK_BYTES))


def text_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """A UDF over texts that are not null. It gets ``chunks_of`` each batch, which bounds its working memory."""
    ship_package(SparkSession.active().sparkContext)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        for batch in batches:
            yield from map(function, iter_chunks(batch))
        release_freed_memory()

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about 1 MB, or more by their last text."""
    _keep_freed_memory()
    numbers = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // _CHUNK_BYTES
    )
    _, firsts, counts = np.unique(numbers, return_index=True, return_counts=True)
    return map(texts.slice, firsts, counts)


@cache
def _keep_freed_memory() -> None:
    """Let each chunk reuse the memory of the one before, since mapping it anew can cost more than the work itself.

    The C library's allocator keeps freed memory up to twice the size of the largest block that it has seen freed.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    np.empty(_LARGEST_REUSED_BLOCK, np.uint8)


def release_freed_memory() -> None:
    """Give kept memory back between tasks, or a worker would add up the peaks of all the operators that it runs."""
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class Pieces:
    """Text number i consists of the ``distinct`` pieces numbered ``codes[offsets[i] : offsets[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per distinct piece over each text."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.offsets])


def split_words(
    texts: pa.Array, separators: bytes, max_bytes: int | None = None
) -> Pieces:
    """The runs of bytes between ``separators``. A run beyond ``max_bytes`` continues as further words."""
    data, bounds = get_bytes_and_offsets(texts)
    inside = ~_byte_mask(data, separators)
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = bounds[bounds < len(data)]
    starts[firsts] = inside[firsts]
    offsets = np.searchsorted(np.flatnonzero(starts), bounds)
    data = data[inside]
    cuts = np.flatnonzero(starts[inside])
    if max_bytes:
        parts = (np.diff(cuts, append=len(data)) - 1) // max_bytes + 1
        cuts = np.repeat(cuts, parts) + max_bytes * concat_ranges(parts)
        offsets = lengths_to_offsets(parts)[offsets]
    return _build_pieces(data, cuts, offsets)


def split_before_spaces(texts: pa.Array) -> Pieces:
    """Pieces that make up the whole texts, cut before each space that is followed by something other than white space.

    The usual pre-tokenizers all split at these places, so the pieces can be encoded one by one.
    """
    data, bounds = get_bytes_and_offsets(texts)
    starts = leading_spaces(data, bounds)
    starts[bounds[bounds < len(data)]] = True
    cuts = np.flatnonzero(starts)
    return _build_pieces(data, cuts, np.searchsorted(cuts, bounds))


def split_at_word_ends(texts: pa.Array) -> Pieces:
    """Pieces without the one space that ends each word, for tokenizers that put a space before whatever they encode.

    Further spaces stay with the next piece, and a space at the very end of a text stays with the last.
    """
    data, bounds = get_bytes_and_offsets(texts)
    firsts = bounds[bounds < len(data)]
    lasts = bounds[bounds > 0] - 1
    # Such tokenizers write a space as U+2581, and so read that character as one. Its last byte is 0x81.
    is_cut = (data == ord(" ")) & ~np.roll(_byte_mask(data, b" \x81"), 1)
    is_cut[firsts] = is_cut[lasts] = False
    starts = np.roll(is_cut, 1)
    starts[firsts] = True
    return _build_pieces(
        data[~is_cut],
        np.flatnonzero(starts[~is_cut]),
        np.searchsorted(np.flatnonzero(starts), bounds),
    )


def leading_spaces(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the ``bytes_of`` some texts are a space that is sure not to be followed by white space or the end."""
    # In UTF-8, any white space starts with a control character, a space or one of these four bytes.
    may_be_blank = _byte_mask(data, bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
    leading = np.zeros(len(data), bool)
    leading[:-1] = (data[:-1] == ord(" ")) & ~may_be_blank[1:]
    leading[bounds[bounds > 0] - 1] = False
    return leading


def _build_pieces(data: np.ndarray, cuts: np.ndarray, offsets: np.ndarray) -> Pieces:
    encoded = pack(data, np.append(cuts, len(data))).dictionary_encode()
    return Pieces(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts or binary values, and the offsets at which the values start and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the runs of ``values`` between consecutive ``offsets``, as binary values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_list(values: pa.Array) -> list:
    """``values.to_pylist()`` for texts or binary values, several times faster."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_pieces(pieces: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each piece."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, pieces), np.uint64, len(pieces))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ..., n - 1 for each length n, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
