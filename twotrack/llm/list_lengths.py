"""Compute posting list lengths for a corpus in which each set of ``shingles`` has a numeric ``owner`` ID.

Shingles are shuffled as packed arrays, one per task and bucket, which is much cheaper than one row per shingle.
Results are shuffled back by owner in the same format. ``n_shingles``, the approximate total shingle count, determines
the number of buckets and therefore bounds the bucket size.
"""

from collections.abc import Callable, Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack.llm.pieces import get_bytes_and_offsets, pack
from twotrack.runtime import ship_package

_BATCH_SHINGLES = 1 << 18
_BUCKET_SHINGLES = 1 << 20

# A shingle is a hot key if it occurs at least this many times in a bucket-sized sample.
_HOT_COUNT = 16
_SIEVE_MASK = (1 << 20) - 1

# Within a task, entries are stored as matrix columns. These lists name the matrix rows.
_LIST = ["key", "first_member", "length"]
_POSTING = ["shingle", "owner"]
_ANSWER = ["owner", "length", "first_owner"]


def count_unshared_shingles(shingle_sets: DataFrame, n_shingles: int) -> DataFrame:
    """Count the ``shingles`` unique to each ``owner`` as ``n_lonely``, omitting owners that have none.

    An owner may span multiple rows. Shingles are pre-aggregated per batch before the shuffle, so even a line that
    appears in a third of all documents does not cause skew.
    """
    n_buckets = _bucket_count(shingle_sets, n_shingles)

    def combine_and_partition(postings: np.ndarray) -> pa.RecordBatch:
        lists = _merge_posting_lists(np.vstack([postings, np.ones_like(postings[0])]))
        return _pack_by_bucket(lists, _LIST, lists[0], n_buckets)

    def count_by_owner(lists: np.ndarray) -> pa.RecordBatch:
        """Count this bucket's unshared shingles per owner, using an arbitrary shingle from it as ``first_member``."""
        owners, counts = np.unique(lists[1, lists[2] == 1], return_counts=True)
        return _pack_by_bucket(
            [owners, np.full_like(owners, lists[0, 0]), counts],
            _LIST,
            owners,
            n_buckets,
        )

    def to_counts_batch(lists: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"owner": lists[0], "n_lonely": lists[2]})

    partial_counts = _reduce_buckets(
        _map_shingle_batches(
            shingle_sets, combine_and_partition, _packed_schema(_LIST)
        ),
        n_buckets,
        count_by_owner,
        _packed_schema(_LIST),
        _merge_posting_lists,
    )
    return _reduce_buckets(
        partial_counts,
        n_buckets,
        to_counts_batch,
        "owner long, n_lonely long",
        _merge_posting_lists,
    )


def find_shared_posting_lists(shingle_sets: DataFrame, n_shingles: int) -> DataFrame:
    """Return the ``first_owners`` of the shared posting lists of each ``owner``, longest list first.

    Each owner must have one input row. Lists with the same length and first owner are collapsed into one entry, and
    ``places`` holds the cumulative list count up to and including each entry.
    The postings of a hot shingle are never grouped into one task. Its list length and first owner are estimated from
    a sample, so all of its owners see the same values and order their common lists consistently.
    """
    n_buckets = _bucket_count(shingle_sets, n_shingles)
    hot_shingles, hot_lengths, hot_first_owners = _estimate_hot_shingles(
        shingle_sets, n_buckets
    )

    def partition_postings(postings: np.ndarray) -> pa.RecordBatch:
        shingles, owners = postings
        return _pack_by_bucket(
            postings,
            _POSTING,
            np.where(_is_hot_shingle(shingles, hot_shingles), owners, shingles),
            n_buckets,
        )

    def compute_list_stats(postings: np.ndarray) -> pa.RecordBatch:
        shingles, owners = postings.take(np.argsort(postings[0]), axis=1)
        is_hot = _is_hot_shingle(shingles, hot_shingles)
        is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
        is_shared = is_hot | is_duplicate | np.roll(is_duplicate, -1)
        shingles = shingles[is_shared]
        owners = owners[is_shared]
        is_hot = is_hot[is_shared]
        bounds = _run_bounds(shingles)
        sizes = np.diff(bounds)
        lengths = np.repeat(sizes, sizes)
        first_owners = np.repeat(np.minimum.reduceat(owners, bounds[:-1]), sizes)
        hot_indices = np.searchsorted(hot_shingles, shingles[is_hot])
        lengths[is_hot], first_owners[is_hot] = (
            hot_lengths[hot_indices],
            hot_first_owners[hot_indices],
        )
        return _pack_by_bucket(
            [owners, lengths, first_owners], _ANSWER, owners, n_buckets
        )

    def rank_lists(stats: np.ndarray) -> pa.RecordBatch:
        owners, lengths, first_owners = stats.take(
            np.lexsort((stats[2], -stats[1], stats[0])), axis=1
        )
        owner_bounds = _run_bounds(owners)
        group_bounds = _run_bounds(owners, lengths, first_owners)
        offsets = np.searchsorted(group_bounds, owner_bounds)
        cumulative_counts = group_bounds[1:] - np.repeat(
            owner_bounds[:-1], np.diff(offsets)
        )
        lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (first_owners[group_bounds[:-1]], cumulative_counts)
        ]
        return pa.record_batch(
            [owners[owner_bounds[:-1]], *lists], ["owner", "first_owners", "places"]
        )

    list_stats = _reduce_buckets(
        _map_shingle_batches(
            shingle_sets, partition_postings, _packed_schema(_POSTING)
        ),
        n_buckets,
        compute_list_stats,
        _packed_schema(_ANSWER),
    )
    return _reduce_buckets(
        list_stats,
        n_buckets,
        rank_lists,
        "owner long, first_owners array<long>, places array<long>",
    )


def _bucket_count(df: DataFrame, n_shingles: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(n_shingles / _BUCKET_SHINGLES),
    )


def _estimate_hot_shingles(shingle_sets: DataFrame, n_buckets: int) -> list[np.ndarray]:
    """Return the sorted hot shingles, their estimated posting list lengths, and their first owners in the sample."""
    sample = shingle_sets.filter(F.pmod(F.xxhash64("owner"), F.lit(n_buckets)) == 0)
    postings = sample.select("owner", F.explode_outer("shingles").alias("shingle"))
    lists = postings.groupBy("shingle").agg(
        (F.count("shingle") * n_buckets).alias("length"), F.min("owner")
    )
    hot_lists = lists.filter(F.col("length") >= _HOT_COUNT * n_buckets).orderBy(
        F.desc("length"), "shingle"
    )
    return [
        column.to_numpy()
        for column in hot_lists.limit(_BUCKET_SHINGLES // _HOT_COUNT)
        .toArrow()
        .sort_by("shingle")
    ]


def _is_hot_shingle(shingles: np.ndarray, hot_shingles: np.ndarray) -> np.ndarray:
    prefilter = np.zeros(_SIEVE_MASK + 1, bool)
    prefilter[hot_shingles & _SIEVE_MASK] = True
    is_hot = prefilter[shingles & _SIEVE_MASK]
    candidates = np.flatnonzero(is_hot)
    is_hot[candidates] = (
        hot_shingles.take(
            np.searchsorted(hot_shingles, shingles[candidates]), mode="clip"
        )
        == shingles[candidates]
    )
    return is_hot


def _run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _map_shingle_batches(
    shingle_sets: DataFrame, map_fn: Callable[[np.ndarray], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each task's (shingle, owner) postings, in batches large enough to fill the buckets."""

    def iter_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        pending, size = [], 0
        for batch in batches:
            owners = np.repeat(
                batch["owner"].to_numpy(), batch["shingles"].value_lengths().to_numpy()
            )
            pending.append([batch["shingles"].flatten().to_numpy(), owners])
            if (size := size + len(owners)) >= _BATCH_SHINGLES:
                yield from np.array_split(
                    np.hstack(pending), size // _BATCH_SHINGLES, axis=1
                )
                pending, size = [], 0
        if size:
            yield np.hstack(pending)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(map_fn, iter_postings(batches))

    ship_package(shingle_sets.sparkSession.sparkContext)
    return shingle_sets.select("owner", "shingles").mapInArrow(map_partition, schema)


def _reduce_buckets(
    packed: DataFrame,
    n_buckets: int,
    finalize_fn: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
    merge_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Shuffle each bucket to its own partition, merge its entries, and apply ``finalize_fn`` to the result."""
    names = packed.columns[1:]

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_unmerged = [], 0
        for batch in batches:
            pending.append(
                [get_bytes_and_offsets(batch[name])[0].view(np.int64) for name in names]
            )
            # A hot key arrives once per input batch, so merge oversized buckets incrementally.
            if (n_unmerged := n_unmerged + len(pending[-1][0])) > 2 * _BUCKET_SHINGLES:
                pending = [merge_fn(np.hstack(pending))]
                n_unmerged = 0
        if pending:
            yield finalize_fn(merge_fn(np.hstack(pending)))

    return packed.repartitionById(n_buckets, "bucket").mapInArrow(
        reduce_partition, schema
    )


def _packed_schema(names: Sequence[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in names)])


def _pack_by_bucket(
    arrays: Sequence[np.ndarray], names: Sequence[str], keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    # A stable sort preserves runs of the same owner within a bucket, which compress well.
    order = np.argsort(buckets, kind="stable")
    bounds = _run_bounds(buckets := buckets[order])
    columns = [pack(array[order], bounds) for array in arrays]
    return pa.record_batch(
        [buckets[bounds[:-1]].astype(np.int32), *columns], ["bucket", *names]
    )


def _merge_posting_lists(lists: np.ndarray) -> np.ndarray:
    """Merge entries with the same key, preserving input order. A list with one distinct member keeps length 1."""
    order = np.argsort(lists[0])
    sorted_keys = lists[0, order]
    is_duplicate = np.zeros(len(order), bool)
    is_duplicate[1:] = sorted_keys[1:] == sorted_keys[:-1]
    needs_merge = is_duplicate | np.roll(is_duplicate, -1)
    merge_indices = order[needs_merge]
    starts = np.flatnonzero(~is_duplicate[needs_merge])
    members = lists[1, merge_indices]
    lengths = lists[2, merge_indices]
    min_member = np.minimum.reduceat(members, starts)
    max_member = np.maximum.reduceat(members, starts)
    is_unshared = (min_member == max_member) & (
        np.maximum.reduceat(lengths, starts) == 1
    )
    lists[1:, merge_indices[starts]] = min_member, np.where(
        is_unshared, 1, np.add.reduceat(lengths, starts)
    )
    return np.delete(lists, order[is_duplicate], axis=1)
