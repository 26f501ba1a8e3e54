"""Exact self-join of documents on the Jaccard similarity of their word n-grams, using T-occurrence search.

A set of n shingles can only match sets that appear in at least T = ceil(threshold * n) of its posting lists.

1. Documents with identical sets are collapsed into one node, so exact duplicates add no further cost.
2. Prefix filtering: matching sets share several of their lowest hashes. A node is assigned to one block per first node
   of its prefix's posting lists, excluding the longest few. Most nodes get no block, and most near-duplicates get one
   or two small ones.
3. Members of large or heavily overlapping blocks are reassigned using their full sets. A match must appear in one of a
   node's posting lists other than the T - 1 longest, so very common lines and passages add no work.
4. DivideSkip finds the links (similar pairs) within each block. Large blocks are split first; see ``tiles``.
5. Tasks emit a count and one spanning edge per node instead of all pairs. Connected components are built from those.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes; nothing else is approximate.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twotrack.llm.columns import document_key, text_or_empty, unique_column_name
from twotrack.llm.components import connected_components
from twotrack.llm.divide_skip import OverlapIndex
from twotrack.llm.list_lengths import count_unshared_shingles, find_shared_posting_lists
from twotrack.llm.pieces import small_batches
from twotrack.llm.shingles import shingle_sets, shingle_summary
from twotrack.llm.tiles import plan_tiles
from twotrack.operators.lookups import join_sparse, join_wanted
from twotrack.runtime import Store, materialize, scratch_tables, repartition_by_keys

# Extend the prefix by one shingle per this many shingles of required overlap. Longer prefixes cost more to count, but
# prune more of the documents that only share a few lines.
_OVERLAP_PER_WITNESS = 12

# Coalesce narrow tables to avoid small files, since the shuffle partition count is sized for the full texts.
_LIGHT_ROWS_PER_FILE = 500_000

# A block is complex if it exceeds the member limit, or if a member's text would be replicated to too many blocks.
_MAX_SIMPLE_BLOCK_MEMBERS = 500
_MAX_SIMPLE_BLOCKS = 8

# Minimum number of skipped pairs that justifies building another index.
_MIN_SAVED_PAIRS = 2000

_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least ``min_percent`` percent over shingles of ``width`` words."""

    min_percent: int = 80
    width: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100 or self.width < 1:
            raise ValueError(
                "The threshold must be from 1 to 100 percent, and a shingle needs at least one word."
            )

    def least_overlap(self, size: int | Column) -> int | Column:
        """Return the minimum overlap between a set of ``size`` and a match, which is also the match's minimum size."""
        return _floor_div(self.min_percent * size + 99, 100)

    def witnesses(self, size: int | Column) -> int | Column:
        """Return how many of the lowest shared shingles are guaranteed to be in the prefix of a set of ``size``."""
        return _floor_div(self.least_overlap(size), _OVERLAP_PER_WITNESS) + 1

    def prefix_length(self, size: int | Column) -> int | Column:
        """Return how many of the lowest shingle hashes form the prefix of a set of ``size``."""
        return size - self.least_overlap(size) + self.witnesses(size)


def _floor_div(value: int | Column, divisor: int) -> int | Column:
    return F.floor(value / divisor) if isinstance(value, Column) else value // divisor


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    slice_shingles: int = 500_000,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Cluster similar documents and return each row's id, ``n_shingles``, ``component_id`` and ``n_links``.

    ``n_links`` is the number of other rows it matches, and ``component_id`` is the smallest id in its connected
    component, including its own. The similarity threshold is inclusive. ``slice_shingles`` limits the work per task
    and does not affect the result.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle width produces a
    single shingle of all its words. A text that is null or has no words matches nothing. Duplicate rows are treated as
    exact copies. A null id is only used as ``component_id`` if the component has no non-null id.
    """
    components = _assign_components(
        documents, similarity, slice_shingles, text, id_column
    )
    return components.select(
        F.col("document.id").alias(id_column),
        "n_shingles",
        F.col("first.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    slice_shingles: int = 500_000,
    text: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each ``jaccard_join`` component. Columns are unchanged.

    All unmatched rows, including those without words, are kept, and few of them are shuffled.
    """
    key = unique_column_name(documents, "document")
    is_first = unique_column_name(documents, "is_first")
    matched = _assign_components(
        documents, similarity, slice_shingles, text, id_column
    ).filter("n_links > 0")
    keep_flags = matched.select(
        F.col("document").alias(key),
        (F.col("document") == F.col("first")).alias(is_first),
    )
    keyed = documents.withColumn(key, document_key(id_column, text))
    unmatched = (
        join_sparse(keyed, keep_flags.distinct(), key)
        .filter(F.col(is_first).isNull())
        .drop(is_first)
    )
    representatives = join_wanted(
        keyed, keep_flags.filter(is_first), key, "left_semi"
    ).dropDuplicates([key])
    return unmatched.drop(key).union(representatives.drop(key))


def _assign_components(
    documents: DataFrame,
    similarity: Similarity,
    slice_shingles: int,
    text: str,
    id_column: str,
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles``, ``n_links`` and component representative (``first``)."""
    texts = documents.select(
        document_key(id_column, text).alias("document"),
        text_or_empty(text).alias("text"),
    )
    with small_batches(documents.sparkSession), scratch_tables(
        documents.sparkSession, "jaccard"
    ) as store:
        summaries, prefix_lists = _describe(texts, similarity, store)
        n_files = max(
            summaries.sparkSession.sparkContext.defaultParallelism,
            summaries.count() // _LIGHT_ROWS_PER_FILE,
        )

        def store_coalesced(df: DataFrame) -> DataFrame:
            return store(df.coalesce(n_files))

        by_fingerprint = summaries.filter("n_shingles > 0").groupBy(
            "fingerprint", "n_shingles"
        )
        nodes = store_coalesced(
            by_fingerprint.agg(
                _first_document().alias("document"),
                F.count("*").alias("copies"),
                F.min("owner").alias("node"),
            )
        )

        min_overlap = similarity.witnesses(
            similarity.least_overlap(F.col("n_shingles"))
        )
        candidate_nodes = _assign_simple_blocks(
            _assign_blocks(nodes.drop("fingerprint"), prefix_lists, min_overlap),
            store_coalesced,
        )
        candidates = store(
            join_wanted(texts, candidate_nodes, "document")
            .dropDuplicates(["document"])
            .drop("document")
        )
        members = _block_members(candidates, similarity, store)
        tiles, cliques = plan_tiles(
            members, similarity.width, similarity.min_percent, slice_shingles, store
        )
        links = store(_search_tiles(tiles, similarity).unionByName(cliques))

        labelled = summaries.join(
            _label_nodes(nodes, links, store_coalesced), "fingerprint", "left"
        ).select(
            "document",
            "n_shingles",
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("first", "document").alias("first"),
        )
        return materialize(labelled, "near-duplicates")


def _first_document() -> Column:
    return F.min_by("document", F.struct(F.col("document.id").isNull(), "document"))


def _describe(
    texts: DataFrame, similarity: Similarity, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Compute each row's set size, fingerprint, ``owner`` id and prefix posting lists in one pass over the texts."""
    summaries = texts.select(
        "document",
        shingle_summary("text", similarity.width, similarity.prefix_length).alias(
            "set"
        ),
    )
    with scratch_tables(texts.sparkSession, "prefixes") as store_temp:
        prefixes = store_temp(
            summaries.select(
                "document", "set.*", F.monotonically_increasing_id().alias("owner")
            )
        )
        n_postings = _sum_column(
            prefixes, similarity.prefix_length(F.col("n_shingles"))
        )
        return store(prefixes.drop("shingles")), store(
            find_shared_posting_lists(prefixes, n_postings)
        )


def _sum_column(df: DataFrame, column: Column | str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _assign_blocks(
    nodes: DataFrame, posting_lists: DataFrame, min_overlap: Column
) -> DataFrame:
    """Return the nodes assigned to any ``blocks``. Two that share ``min_overlap`` lists share the shortest one's block."""
    candidates = nodes.join(
        posting_lists.withColumnRenamed("owner", "node"), "node"
    ).filter(F.array_max("places") >= min_overlap)
    block_ids = F.filter("first_owners", lambda _, i: F.col("places")[i] >= min_overlap)
    return candidates.select(
        *nodes.columns, F.array_distinct(block_ids).alias("blocks")
    )


def _assign_simple_blocks(nodes: DataFrame, store: Store) -> DataFrame:
    """Return nodes that share a block, with their simple ``blocks``. ``is_tangled`` flags members of complex blocks."""
    nodes = store(nodes)
    memberships = nodes.select(
        "node", F.size("blocks").alias("n_blocks"), F.explode("blocks").alias("block")
    )
    is_simple = (F.count("*") <= _MAX_SIMPLE_BLOCK_MEMBERS) & (
        F.max("n_blocks") <= _MAX_SIMPLE_BLOCKS
    )
    block_stats = memberships.groupBy("block").agg(
        F.count("*").alias("n_members"), is_simple.alias("is_plain")
    )
    by_node = memberships.join(
        store(block_stats.filter("n_members > 1")), "block"
    ).groupBy("node")
    simple_blocks = F.collect_list(F.when(F.col("is_plain"), F.col("block"))).alias(
        "blocks"
    )
    return store(
        nodes.drop("blocks").join(
            by_node.agg(
                simple_blocks, F.bool_or(~F.col("is_plain")).alias("is_tangled")
            ),
            "node",
        )
    )


def _block_members(
    candidates: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Reassign members of complex blocks using their full sets, and return the candidates that have any ``blocks``."""
    simple_nodes, complex_nodes = (
        candidates.filter(F.col("is_tangled") == flag).drop("is_tangled")
        for flag in (False, True)
    )
    set_columns = F.col("node").alias("owner"), shingle_summary(
        "text", similarity.width
    )["shingles"].alias("shingles")
    min_overlap = similarity.least_overlap(F.col("n_shingles"))
    # Most of these nodes share little beyond one passage. Pruning them by count is cheaper than building posting lists.
    unshared_counts = store(
        count_unshared_shingles(
            complex_nodes.select(*set_columns), _sum_column(complex_nodes, "n_shingles")
        )
    )
    with_counts = complex_nodes.join(
        unshared_counts.withColumnRenamed("owner", "node"), "node", "left"
    )
    eligible = store(
        with_counts.filter(
            F.col("n_shingles") - F.zeroifnull("n_lonely") >= min_overlap
        )
    )
    posting_lists = store(
        find_shared_posting_lists(
            eligible.select(*set_columns), _sum_column(eligible, "n_shingles")
        )
    )
    extra_blocks = _assign_blocks(
        eligible.select("node", "n_shingles"), posting_lists, min_overlap
    ).selectExpr("node", "blocks AS further")
    blocks = F.coalesce(F.array_union("blocks", "further"), "blocks")
    reassigned = (
        complex_nodes.join(store(extra_blocks), "node", "left")
        .withColumn("blocks", blocks)
        .drop("further")
    )
    return simple_nodes.unionByName(store(reassigned.filter(F.size("blocks") > 0)))


class _TileMember(NamedTuple):
    """A tile row and the shingle set of its text."""

    tile: str
    node: int
    copies: int
    is_probe: bool
    is_indexed: bool
    tags: list[int]
    shingles: np.ndarray


def _search_tiles(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``n_links`` and the tile-local component ``root`` for each linked node in each tile."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for batch in batches:
            fields = (batch[name].to_pylist() for name in _TileMember._fields[:-1])
            yield from map(
                _TileMember, *fields, shingle_sets(batch["text"], similarity.width)
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(iter_members(batches), attrgetter("tile"))
        links = (
            link for _, tile in by_tile for link in _search_tile(list(tile), similarity)
        )
        for link_batch in batched(links, _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(link_batch).T), ["node", "root", "n_links"]
            )

    # Most tiles contain a single pair, so process many tiles per Arrow batch.
    return (
        repartition_by_keys(tiles, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(search_partition, "node long, root long, n_links long")
    )


def _search_tile(tile: list[_TileMember], similarity: Similarity) -> np.ndarray:
    nodes = np.array([member.node for member in tile])
    copies = np.array([member.copies for member in tile])
    roots = nodes.copy()
    n_links = np.zeros(len(tile), np.int64)
    probes = [row for row, member in enumerate(tile) if member.is_probe]
    indexed = [row for row, member in enumerate(tile) if member.is_indexed]
    for partition in _partition_by_tags(tile, probes, indexed):
        for query, matches in _find_tile_links(tile, *partition, similarity):
            n_links[query] += copies[matches].sum()
            n_links[matches] += copies[query]
            if len(other_roots := roots[matches][roots[matches] != roots[query]]):
                roots_to_merge = np.append(other_roots, roots[query])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return np.column_stack([nodes, roots, n_links])[n_links > 0]


def _partition_by_tags(
    tile: list[_TileMember], probes: list[int], indexed: list[int]
) -> Iterator[tuple[list[int], list[int]]]:
    """Partition the probe and indexed rows so that every pair without a common tag is covered by one partition.

    A large cluster recurs in many blocks. Splitting off the rows that share a tag avoids searching its pairs each time.
    """
    probe_counts, indexed_counts = (
        Counter(tag for row in rows for tag in tile[row].tags)
        for rows in (probes, indexed)
    )
    n_skipped_pairs, tag = max(
        ((count * indexed_counts[tag], tag) for tag, count in probe_counts.items()),
        default=(0, None),
    )
    if not (n_remaining_pairs := len(probes) * len(indexed) - n_skipped_pairs):
        return
    if n_skipped_pairs < max(n_remaining_pairs, _MIN_SAVED_PAIRS):
        yield probes, indexed
        return
    tagged = {row for row in probes if tag in tile[row].tags}
    yield from _partition_by_tags(
        tile, sorted(tagged), [row for row in indexed if tag not in tile[row].tags]
    )
    yield from _partition_by_tags(
        tile,
        *([row for row in rows if row not in tagged] for rows in (probes, indexed)),
    )


def _find_tile_links(
    tile: list[_TileMember],
    probes: list[int],
    indexed: list[int],
    similarity: Similarity,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with its matching indexed rows. Pairs that share a tag are counted elsewhere."""
    if not _may_have_links(
        [tile[row].shingles for row in {*probes, *indexed}], similarity
    ):
        return
    positions_by_tag = defaultdict(list)
    for position, row in enumerate(indexed):
        for tag in tile[row].tags:
            positions_by_tag[tag].append(position)
    positions_by_tag, rows = {
        tag: np.array(positions) for tag, positions in positions_by_tag.items()
    }, np.array(indexed)
    index = OverlapIndex(
        [tile[row].shingles for row in indexed], similarity.min_percent
    )
    # A probe row that is also indexed only searches the rows before it, so each pair is found once.
    rank_by_row = dict(zip(rows[index.order].tolist(), range(len(rows))))
    for query in probes:
        is_eligible = np.ones(len(rows), bool)
        for tag in positions_by_tag.keys() & tile[query].tags:
            is_eligible[positions_by_tag[tag]] = False
        if is_eligible[index.order[: rank_by_row.get(query)]].any():
            matches = index.search(tile[query].shingles, rank_by_row.get(query))
            yield query, rows[matches[is_eligible[matches]]]


def _may_have_links(sets: list[np.ndarray], similarity: Similarity) -> bool:
    """Return whether the number of duplicate shingles across the sets reaches the smallest set's minimum overlap."""
    shingles = np.sort(np.concatenate(sets))
    return np.count_nonzero(shingles[1:] == shingles[:-1]) >= similarity.least_overlap(
        min(map(len, sets))
    )


def _label_nodes(nodes: DataFrame, links: DataFrame, store: Store) -> DataFrame:
    """Return the ``fingerprint``, ``n_links`` and representative (``first``) of each node with duplicates or links."""
    roots = connected_components(links.select("node", "root"), store)
    counts_and_roots = links.drop("root").unionByName(roots, allowMissingColumns=True)
    totals = counts_and_roots.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    )
    with_counts = nodes.join(totals, "node", "left").select(
        "fingerprint",
        "document",
        (F.col("copies") - 1 + F.zeroifnull("n_links")).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    matched = store(with_counts.filter("n_links > 0"))
    representatives = store(
        matched.groupBy("root").agg(_first_document().alias("first"))
    )
    return matched.join(representatives, "root").select(
        "fingerprint", "n_links", "first"
    )
