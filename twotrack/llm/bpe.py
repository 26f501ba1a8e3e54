"""Map-side byte-level BPE encoding and decoding of a corpus.

The merge ranks are broadcast, and each worker builds its transducer from them lazily. No shuffle is required.
"""

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.llm.columns import text_or_empty, with_struct_fields
from twotrack.llm.pieces import (
    get_bytes_and_offsets,
    leading_spaces,
    lengths_to_offsets,
    pack,
    split_before_spaces,
    text_udf,
)
from twotrack.llm.transducer import MergeTransducer
from twotrack.llm.utf8 import Utf8StreamDecoder
from twotrack.llm.vocabularies import parse_ranks, split_pattern
from twotrack.runtime import ship_package

_CACHE_MAX_ENTRIES = 340_000
_CACHE_MAX_MATCH_BYTES = 32
_DECODE_STEP = 4096


class _EncodingCache(dict[str, bytes]):
    """Bounded cache from split pattern matches to packed 32-bit token ids. Only short matches are cached."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks
        self._transducer = MergeTransducer(ranks)

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        # In tiktoken, a match that is in the vocabulary encodes as one token, even if no merge sequence produces it.
        ids = array(
            "i",
            (
                [self._ranks[data]]
                if data in self._ranks
                else self._transducer.encode(data)
            ),
        ).tobytes()
        if len(self) >= _CACHE_MAX_ENTRIES:
            self.clear()
        if len(data) <= _CACHE_MAX_MATCH_BYTES:
            self[match] = ids
        return ids


class BytePairCodec:
    """BPE encoder and decoder built from the contents of a .tiktoken file. Special tokens are not supported."""

    def __init__(self, ranks_file: bytes) -> None:
        self._ranks_file = ranks_file
        self._splitter = re.compile(split_pattern())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return parse_ranks(self._ranks_file)

    @cached_property
    def _encodings(self) -> _EncodingCache:
        return _EncodingCache(self._ranks)

    @cached_property
    def _tokens(self) -> np.ndarray:
        """Lookup table from token id to bytes, with U+FFFD for unused ids and in an extra final entry."""
        tokens = np.full(max(self._ranks.values()) + 2, "�".encode(), object)
        for token, rank in self._ranks.items():
            tokens[rank] = token
        return tokens

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Words repeated across ``texts`` are split and encoded only once."""
        pieces = split_before_spaces(texts)
        data, offsets = get_bytes_and_offsets(pieces.distinct)
        # A piece with a leading space splits the same way after any piece, so the regex can process long runs of them.
        runs = np.split(
            data, offsets[:-1][~leading_spaces(data, offsets)[offsets[:-1]]]
        )
        matches = [
            match
            for run in runs
            for match in self._splitter.findall(run.tobytes().decode())
        ]
        encoded = list(map(self._encodings.__getitem__, matches))
        ids, id_offsets = get_bytes_and_offsets(pa.array(encoded, pa.binary()))
        first_match_indices = np.searchsorted(
            get_bytes_and_offsets(pa.array(matches, pa.string()))[1], offsets
        )
        ids_per_piece = pa.ListArray.from_arrays(
            id_offsets[first_match_indices] // 4, ids.view(np.int32)
        ).take(pieces.codes)
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(pieces.offsets), ids_per_piece.values
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode chunks of token ids incrementally, then flush the decoder. Unknown ids decode to U+FFFD."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            yield decoder.feed(
                b"".join(
                    self._tokens[
                        np.asarray(chunk, np.int64).clip(-1, unknown_id)
                    ].tolist()
                )
            )
        yield decoder.finish()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, preserving nulls."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_pylist()
        texts = []
        for start, stop in zip(offsets, offsets[1:]):
            chunks = (
                ids[offset : min(offset + _DECODE_STEP, stop)]
                for offset in range(start, stop, _DECODE_STEP)
            )
            texts.append("".join(self.decode_stream(chunks)))
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def encode_texts(
    documents: DataFrame,
    ranks_path: str,
    packed: bool = False,
    decoded: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full with the .tiktoken file at ``ranks_path``, adding ``n_tokens`` and ``token_ids``.

    The ids are an array or, with ``packed``, one binary value of little-endian 32-bit integers, as trainers expect.
    With ``decoded``, a column of that name holds the decoded text, for a round-trip check in the same pass.

    Special token strings are treated as ordinary text. Null or empty text has no tokens and decodes to ''. Rows are
    encoded independently and all are kept, including duplicates. Encoding takes linear time, even for very long words.
    """
    codec = _broadcast_codec(documents, ranks_path)
    schema = (
        f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * decoded
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "token_ids": _pack_token_ids(ids) if packed else ids,
        }
        if decoded:
            columns["decoded"] = codec.value.decode(ids)
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        documents, text_udf(encode, schema)(text_or_empty(text_col))
    )


def decode_tokens(
    df: DataFrame, ranks_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column from token ids in the array or packed format of ``encode_texts``.

    Null input returns null. Null or unknown ids and invalid UTF-8 sequences decode to U+FFFD.
    """
    codec = _broadcast_codec(df, ranks_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(
            ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids)
        )

    return df.withColumn("decoded", decode(token_ids_col))


def _broadcast_codec(df: DataFrame, ranks_path: str) -> Broadcast:
    sc = df.sparkSession.sparkContext
    ship_package(sc)
    return sc.broadcast(BytePairCodec(storage.read_bytes(ranks_path)))


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return pack(
        ids.flatten().to_numpy().astype("<u4"),
        lengths_to_offsets(ids.value_lengths().to_numpy()),
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    ids = [
        None if data is None else np.frombuffer(data, "<i4", len(data) // 4)
        for data in packed.to_pylist()
    ]
    return pa.array(ids, pa.list_(pa.int32()))
