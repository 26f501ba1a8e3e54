"""Join large rows, such as recordings or documents, to a lookup table without shuffling unmatched rows.

A Bloom filter built from the join keys is applied before the shuffle. The filter is a table of at most
``BLOOM_FILTER_WORDS`` 64-bit words regardless of key count, so it is safe to broadcast. Its false positive rate is
about 3% at eight million keys and rises beyond that; an exact join follows, so this affects only performance.

The keys are scanned more than once, so pass a materialized table rather than an expensive query plan.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 20
_HASH_BIT_OFFSETS = (32, 38, 44, 50)


def join_wanted(
    rows: DataFrame, wanted: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run ``rows.join(wanted, key, how)`` with Bloom filter pruning. For inner and semi joins only."""
    return _apply_bloom_filter(rows, wanted, key, "left_semi").join(wanted, key, how)


def join_sparse(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join a ``lookup`` that matches a minority of ``rows``. Scans ``rows`` twice to avoid shuffling the rest."""
    joined = _apply_bloom_filter(rows, lookup, key, "left_semi").join(
        lookup, key, "left"
    )
    return joined.unionByName(
        _apply_bloom_filter(rows, lookup, key, "left_anti"), allowMissingColumns=True
    )


def anti_join_sparse(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti join to remove a minority of ``rows``. Scans ``rows`` twice to avoid shuffling the rest."""
    candidates = _apply_bloom_filter(rows, excluded, key, "left_semi")
    return _apply_bloom_filter(rows, excluded, key, "left_anti").unionByName(
        candidates.join(excluded, key, "left_anti")
    )


def _apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Return the rows that may match ``lookup`` (left_semi), or those that definitely don't (left_anti)."""
    word_index, mask = _word_and_mask(F.xxhash64(key))
    bloom = lookup.groupBy(word_index.alias("number")).agg(F.bit_or(mask).alias("bits"))
    word_index, mask = _word_and_mask(F.xxhash64(rows[key]))
    return rows.join(
        F.broadcast(bloom),
        (word_index == bloom["number"]) & (bloom["bits"].bitwiseAND(mask) == mask),
        how,
    )


def _word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_OFFSETS
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    return F.pmod(key_hash, F.lit(BLOOM_FILTER_WORDS)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
