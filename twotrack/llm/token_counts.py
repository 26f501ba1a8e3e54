"""Map-side token counting, with caching to avoid re-encoding repeated words.

Texts are split into pre-tokens (words with any attached punctuation) at spaces where the tokenizer also splits. Each
pre-token's token count is looked up in a broadcast hash table of frequent pre-tokens, then in a worker-local cache,
before falling back to the tokenizer. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator, Sized
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from twotrack import storage
from twotrack.llm.columns import text_or_empty, with_struct_fields
from twotrack.llm.hash_table import HashTable
from twotrack.llm.pieces import (
    as_list,
    iter_chunks,
    hash_pieces,
    split_at_word_ends,
    split_before_spaces,
    text_udf,
)
from twotrack.runtime import ship_package

_UNKNOWN_LENGTH = -1
_ENCODE_BATCH_SIZE = 4096
# Detects tokenizers that don't split before spaces: pre-splitting this text changes their token count.
_PROBE_TEXT = "Of the New York of the  1 000 000 . . . it 's\n a , b \t c"


class TokenCounter:
    """Counts tokens using a JSON tokenizer ``definition`` and precomputed ``frequent_lengths``.

    The cache has two generations of ``cache_size`` hashes each. Entries unused for a full generation are evicted.
    ``n_encoded`` counts the pre-tokens that missed both the lookup table and the cache.
    """

    split = staticmethod(split_before_spaces)

    def __init__(
        self,
        definition: bytes,
        frequent_lengths: HashTable | None = None,
        cache_size: int = 300_000,
    ) -> None:
        self._definition = definition
        self._cache_size = cache_size
        self._frequent = frequent_lengths or HashTable(
            np.empty(0, np.uint64), np.empty(0, np.int32)
        )
        self._recent: dict[int, int] = {}
        self._older: dict[int, int] = {}
        self.n_encoded = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pieces = self.split(texts)
        pre_tokens = as_list(pieces.distinct)
        keys = hash_pieces(pre_tokens)
        lengths = self._frequent.get(keys, _UNKNOWN_LENGTH)
        table_misses = np.flatnonzero(lengths == _UNKNOWN_LENGTH)
        cache_keys = keys[table_misses].tolist()
        lengths[table_misses] = [
            self._recent.get(key, self._older.get(key, _UNKNOWN_LENGTH))
            for key in cache_keys
        ]
        cache_misses = np.flatnonzero(lengths == _UNKNOWN_LENGTH)
        lengths[cache_misses] = self.encoded_lengths(
            [pre_tokens[i] for i in cache_misses]
        )
        if len(self._recent) >= self._cache_size:
            self._recent, self._older = {}, self._recent
        self._recent.update(zip(cache_keys, lengths[table_misses].tolist()))
        return pieces.sum_per_text(lengths)

    def encoded_lengths(self, texts: list[bytes]) -> list[int]:
        """Return token counts directly from the tokenizer, bypassing the lookup table and cache."""
        self.n_encoded += len(texts)
        lengths: list[int] = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = [
                text.decode() for text in texts[start : start + _ENCODE_BATCH_SIZE]
            ]
            lengths += map(len, self._encode(batch))
        return lengths

    def _encode(self, texts: list[str]) -> list[Sized]:
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


class SentencePieceCounter(TokenCounter):
    """A ``TokenCounter`` whose ``definition`` is a serialized SentencePiece model."""

    split = staticmethod(split_at_word_ends)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _encode(self, texts: list[str]) -> list[Sized]:
        return self._processor.encode(texts, num_threads=1)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_entries: int = 250_000,
    sample_bytes: int = 32 << 20,
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns for the full text of each document.

    ``tokenizer_path`` points to a SentencePiece .model file or a Hugging Face tokenizers .json file. No special tokens
    are added, special token strings in the text follow the library's behaviour, and truncation and padding are off.
    Raises ``ValueError`` if the tokenizer doesn't split before spaces. Null or empty texts have zero bytes and zero
    tokens. Rows are counted independently, so all are preserved, including duplicates.

    The broadcast lookup table holds at most ``table_entries`` pre-tokens, taken from a corpus-wide sample of about
    ``sample_bytes`` bytes. It only reduces cache misses: counts are exact regardless of its contents.
    """
    counter_cls = (
        SentencePieceCounter if tokenizer_path.endswith(".model") else TokenCounter
    )
    definition = storage.read_bytes(tokenizer_path)
    probe_counter = counter_cls(definition)
    if (
        probe_counter.count(pa.array([_PROBE_TEXT]))[0]
        != probe_counter.encoded_lengths([_PROBE_TEXT.encode()])[0]
    ):
        raise ValueError(
            f"The tokenizer {tokenizer_path} doesn't split texts before spaces."
        )
    text_col = text_or_empty(text)
    frequent_lengths = build_frequent_length_table(
        documents.select(text_col.alias("text")),
        definition,
        table_entries,
        sample_bytes,
        counter_cls,
    )
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        counter_cls(definition, frequent_lengths)
    )

    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_counter.value.count(texts))

    n_bytes = F.octet_length(text_col).cast("long")
    n_tokens = text_udf(token_count, "long")(text_col)
    return with_struct_fields(
        documents, F.struct(n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
    )


def build_frequent_length_table(
    texts_df: DataFrame,
    definition: bytes,
    max_entries: int,
    sample_bytes: int,
    counter_cls: type[TokenCounter] = TokenCounter,
) -> HashTable:
    """Build a hash-to-token-count table for the most frequent repeated pre-tokens in a sample of ``text``."""
    ship_package(texts_df.sparkSession.sparkContext)

    def compute_frequent_lengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies: Counter[bytes] = Counter()
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                pieces = counter_cls.split(chunk)
                frequencies.update(
                    dict(
                        zip(
                            as_list(pieces.distinct), np.bincount(pieces.codes).tolist()
                        )
                    )
                )
        top_pre_tokens = [
            pre_token
            for pre_token, count in frequencies.most_common(max_entries)
            if count > 1
        ]
        lengths = pa.array(
            counter_cls(definition).encoded_lengths(top_pre_tokens), pa.int32()
        )
        yield pa.record_batch(
            {"key": hash_pieces(top_pre_tokens).view(np.int64), "length": lengths}
        )

    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sample_df = texts_df.sample(
        min(1.0, sample_bytes / total_bytes), seed=0
    ).repartition(1)
    table = sample_df.mapInArrow(
        compute_frequent_lengths, "key long, length int"
    ).toArrow()
    return HashTable(
        table["key"].to_numpy().view(np.uint64), table["length"].to_numpy()
    )
