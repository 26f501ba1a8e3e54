"""Partitioning of similarity join blocks into tiles, each a bounded unit of work.

A block that fits in one slice is a single tile. An oversized block is usually a cluster of near-duplicates. By the
triangle inequality, members within half the distance threshold of the block's consensus set all match each other, so
they form a clique whose edges are counted without pairwise comparison. The other members are hash-partitioned into
slices. Each of these is paired with itself and every later slice, including the clique's, giving one tile per pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twotrack.llm.divide_skip import required_overlap_term
from twotrack.llm.shingles import shingle_summary
from twotrack.runtime import Store

# Minimum load per member, in shingles. This bounds the row count of a slice even when its texts are short.
_MIN_LOAD = 500


def plan_tiles(
    members_df: DataFrame,
    width: int,
    min_percent: int,
    slice_shingles: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Build tile and clique DataFrames from rows of ``node``, ``text``, ``n_shingles``, ``copies`` and ``blocks``.

    The first holds the rows of each ``tile``, where ``is_probe`` rows are matched against ``is_indexed`` rows. Nodes
    that share any ``tags`` are in the same clique or co-occur in an earlier block, so the tile must skip their edge.
    The second holds each clique ``node`` with the clique's ``root`` and ``n_links``, its edge count within the clique.
    """
    load = F.greatest("n_shingles", F.lit(_MIN_LOAD)) / slice_shingles
    members_df = members_df.withColumn("load", F.least(load, F.lit(0.5)))
    cliques_df = store(
        _clique_members(
            members_df.withColumn("block", F.explode("blocks")),
            width,
            min_percent,
            store,
        )
    )
    block_members_df = members_df.join(
        cliques_df.drop("copies"), "node", "left"
    ).withColumn("block", F.explode("blocks"))
    # Join the text column last to avoid shuffling it through the tile assignment joins.
    tiles_df = _assign_tiles(
        block_members_df.join(store(_plan_slices(block_members_df)), "block")
    ).join(members_df.select("node", "text"), "node")
    return tiles_df, _clique_links(cliques_df, store)


def _clique_members(
    block_members_df: DataFrame, width: int, min_percent: int, store: Store
) -> DataFrame:
    """Return nodes close to an oversized block's consensus set, with the lowest such block id as their ``clique``."""
    sizes_df = block_members_df.groupBy("block").agg(
        F.count("*").alias("n_members"), F.sum("load").alias("total_load")
    )
    oversized_df = store(
        block_members_df.join(store(sizes_df.filter("total_load > 1")), "block")
    )
    shingles_df = oversized_df.withColumn(
        "shingles", shingle_summary("text", width)["shingles"]
    )
    exploded_df = shingles_df.select(
        "block", "n_members", F.explode_outer("shingles").alias("shingle")
    )
    majority_df = (
        exploded_df.groupBy("block", "n_members", "shingle")
        .count()
        .filter("2 * count > n_members")
    )
    # The collected list is bounded: majority shingles number less than twice the average shingle count per member.
    consensus_df = store(
        majority_df.groupBy("block").agg(F.collect_list("shingle").alias("consensus"))
    )
    overlap = F.size(
        F.array_intersect(shingle_summary("text", width)["shingles"], "consensus")
    )
    distance = F.col("n_shingles") + F.size("consensus") - 2 * overlap
    similar_df = oversized_df.join(consensus_df, "block").filter(
        required_overlap_term(distance, F.col("n_shingles"), min_percent) <= 0
    )
    return similar_df.groupBy("node", "copies").agg(F.min("block").alias("clique"))


def _clique_links(cliques_df: DataFrame, store: Store) -> DataFrame:
    stats_df = cliques_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_rows")
    )
    return cliques_df.join(store(stats_df), "clique").selectExpr(
        "node", "root", "n_rows - copies AS n_links"
    )


def _plan_slices(block_members_df: DataFrame) -> DataFrame:
    """For each block with pairs to compare, return its ``largest`` clique and slice counts inside and outside it."""
    groups_df = block_members_df.groupBy("block", "clique").agg(
        F.sum("load").alias("load"), F.count("*").alias("n_members")
    )
    clique_load = F.when(F.col("clique").isNotNull(), F.col("load"))
    with_largest_df = groups_df.withColumn(
        "largest", F.max_by("clique", clique_load).over(Window.partitionBy("block"))
    )
    blocks_df = with_largest_df.groupBy("block", "largest").agg(
        F.ceil(
            F.sum(F.when(_is_in_largest_clique(), F.col("load")).otherwise(0))
        ).alias("n_inner"),
        F.ceil(
            F.sum(F.when(_is_in_largest_clique(), 0).otherwise(F.col("load")))
        ).alias("n_outer"),
        F.sum("n_members").alias("n_members"),
    )
    return blocks_df.filter("n_members > 1 AND n_outer > 0").drop("n_members")


def _is_in_largest_clique() -> Column:
    return F.col("clique") == F.col("largest")


def _assign_tiles(df: DataFrame) -> DataFrame:
    """Assign rows to tiles, each pairing an outer slice with itself or a later one. Outer slices are numbered first."""
    n_outer = F.col("n_outer")
    n_inner = F.col("n_inner")
    node_hash = F.xxhash64("node")
    slice_id = F.when(
        _is_in_largest_clique(), n_outer + F.pmod(node_hash, n_inner)
    ).otherwise(F.pmod(node_hash, n_outer))
    n_paired_slices = F.when(_is_in_largest_clique(), n_outer).otherwise(
        n_outer + n_inner
    )
    earlier_blocks = F.filter("blocks", lambda block: block < F.col("block"))
    tags = F.array_compact(F.array_append(earlier_blocks, -1 - F.col("clique")))
    paired_id = F.explode(F.sequence(F.lit(0), n_paired_slices - 1))
    pairs_df = df.select(
        "block",
        "node",
        "copies",
        tags.alias("tags"),
        slice_id.alias("own"),
        paired_id.alias("other"),
    )
    return pairs_df.withColumns(
        {
            "tile": F.concat_ws(
                "/", "block", F.least("own", "other"), F.greatest("own", "other")
            ),
            "is_probe": F.col("own") <= F.col("other"),
            "is_indexed": F.col("own") >= F.col("other"),
        }
    ).drop("block", "own", "other")
