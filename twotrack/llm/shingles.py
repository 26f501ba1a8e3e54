"""Word n-gram (shingle) sets, represented as sorted 64-bit hashes."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from twotrack.llm.pieces import (
    get_bytes_and_offsets,
    iter_chunks,
    hash_pieces,
    lengths_to_offsets,
    text_udf,
)

# Any large odd number works, since multiplication by it is invertible modulo 2^64.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

# Words up to this many bytes are hashed in vectorized 8-byte steps. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle of all its words. A text with no words yields none.
    """
    sets = []
    for chunk in iter_chunks(texts):
        word_hashes, offsets = _hash_words(pc.ascii_lower(chunk))
        ngram_hashes = [word_hashes]
        for n in range(1, width):
            prefix_hashes = ngram_hashes[-1][:-1]
            ngram_hashes.append(
                (prefix_hashes ^ (prefix_hashes >> np.uint64(32))) * _HASH_MULTIPLIER
                + word_hashes[n:]
            )
        for start, n_words in zip(offsets.tolist(), np.diff(offsets).tolist()):
            n = max(1, min(width, n_words))
            sets.append(
                _distinct(
                    ngram_hashes[n - 1][start : start + n_words - n + 1].view(np.int64)
                )
            )
    return sets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the offsets that delimit each text within it."""
    data, text_offsets = get_bytes_and_offsets(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    lengths, pending = ends - starts, slice(None)
    hashes = lengths.view(np.uint64) * _HASH_MULTIPLIER
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0).view(np.uint64)
        hashes[pending] = _mix_bits(
            hashes[pending] ^ (uint64_windows[starts[pending] + offset] << excess_bits)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    hashes[pending] = hash_pieces(
        [data[starts[i] : ends[i]].tobytes() for i in pending]
    )
    return hashes, np.searchsorted(starts, text_offsets)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which each output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty list of sets to an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(list(map(len, sets))), np.concatenate(sets)
    )


def shingle_summary(
    text: Column | str,
    width: int,
    prefix_length: Callable[[int], int] = lambda size: size,
) -> Column:
    """Summarize a text's shingle set as a struct of ``n_shingles``, a 128-bit ``fingerprint`` and ``shingles``.

    ``shingles`` holds the smallest ``prefix_length(n_shingles)`` hashes, which is all of them by default.
    """

    def summarize_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_hexdigest, sets), pa.string()),
            "shingles": to_list_array(
                [shingles[: prefix_length(len(shingles))] for shingles in sets]
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    return text_udf(
        summarize_shingles, "n_shingles long, fingerprint string, shingles array<long>"
    )(text)
