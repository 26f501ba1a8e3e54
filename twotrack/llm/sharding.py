"""Shard assignment by consistent hashing with a lookup table (Eisenbud et al., "Maglev", 2016).

Each shard has a preference list over the slots of a prime-sized table, derived only from its name. Shards claim their
most preferred free slot in round-robin order. As a result, slot counts differ by at most one, and adding or removing
a shard reassigns very few of the other slots and their rows.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.sources.tables import overwrite_table

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def shard_names(n_shards: int) -> list[str]:
    """Return ``n_shards`` shard names. Existing names are stable as the count grows, which limits data movement."""
    return [f"shard-{i:05d}" for i in range(n_shards)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``.

    To keep shards balanced to within 1%, choose a prime ``size`` of at least 100 times the number of shards.
    """
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("Shards need distinct names, and there must be at least one.")
    if not max(2, len(shards)) <= size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime between the number of shards and {MAX_TABLE_SIZE}."
        )
    preferences = {shard: _slot_permutation(shard, size) for shard in sorted(shards)}
    slot_to_shard: dict[int, str] = {}
    for shard in islice(cycle(preferences), size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. ``size`` is prime, so any step visits each slot once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns based on the hash of each row's ``key``.

    The lookup table has at most ``MAX_TABLE_SIZE`` rows and is broadcast, so assignment needs no shuffle.
    Assignment depends only on the key: rows with equal keys share a shard, as do all rows with a null key. All rows
    are preserved, and empty input produces empty output.
    """
    slot_to_shard = build_lookup_table(shards, table_size)
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"slot": range(table_size), "shard": slot_to_shard})
    )
    hashed_df = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(table_size))).drop(
        "shard"
    )
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(
    df: DataFrame,
    location: str,
    shards: Sequence[str],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Assign shards, overwrite the table at ``location`` partitioned by shard, and return the written table.

    Rows are rebalanced by shard, so a small shard becomes one file and a large one is written by multiple tasks.
    """
    sharded_df = assign_shards(df, shards, key, table_size).hint("rebalance", "shard")
    return overwrite_table(sharded_df, location, partition_by=["shard"])
