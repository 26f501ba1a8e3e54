"""Test that the Jaccard join finds exactly the same links as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    WHITESPACE,
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    collect_rows,
    with_extra_columns,
    split_on_whitespace,
)
from tests.support.compare import assert_rows
from tests.support.shuffles import measure_shuffle_bytes
from twotrack.llm import jaccard, list_lengths
from twotrack.llm.components import connected_components
from twotrack.llm.divide_skip import InvertedList, OverlapIndex, divide_skip
from twotrack.llm.jaccard import Similarity, drop_near_duplicates, jaccard_join
from twotrack.llm.shingles import shingle_sets
from twotrack.llm.tiles import plan_tiles
from twotrack.runtime import scratch_tables, session_settings


def brute_force_jaccard_join(ids, texts, similarity: Similarity) -> list[tuple]:
    sets, width = [], similarity.width
    for words in (split_on_whitespace(ascii_lower(text or "")) for text in texts):
        sets.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{node} for node in range(len(ids))]
    n_links = [0] * len(ids)
    for a, b in combinations(range(len(ids)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity.min_percent * len(
            sets[a] | sets[b]
        ):
            n_links[a] += 1
            n_links[b] += 1
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    component_ids = [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
    return list(zip(ids, map(len, sets), component_ids, n_links))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(2)] = [f"edit{rng.randrange(30)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Build a corpus with near-duplicate clusters around the threshold, a chain, shared passages, ties and edge cases."""
    rng = random.Random(0)
    words = generate_text(1, 900).split()
    clusters = [
        apply_random_edits(generate_text(seed, 110), rng.randrange(6), rng)
        for seed in (2, 2, 2, 3)
        for _ in range(50)
    ]
    chain = [" ".join(words[i : i + 100]) for i in range(0, 400, 8)]
    shared_prefix = [
        f"{generate_text(4, 80)} {generate_text(100 + i, i)}" for i in range(30)
    ]
    at_threshold = [" ".join(words[600:stop]) for stop in (612, 614, 617)]
    very_long = [
        generate_text(5, 30_000),
        apply_random_edits(generate_text(5, 30_000), 200, rng),
    ]
    short = ["a b c", "A  b\nC", "a b", "a b c d e", "x " * 50, "x x x x x", "É", "é"]
    texts = (
        clusters
        + chain
        + shared_prefix
        + at_threshold
        + very_long
        + short
        + EDGE_CASE_TEXTS * 2
        + [generate_text(2, 110)] * 20
    )
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity, slice_shingles", [(Similarity(), 20_000), (Similarity(50, 2), 4000)]
)
def test_join_matches_brute_force_regardless_of_slice_size(
    spark, similarity, slice_shingles
):
    texts = make_near_duplicate_corpus()
    ids = [*range(-5, len(texts) - 5), -5, -4, 7, None, None]
    texts += [
        texts[0],
        texts[1],
        "another text under a used id",
        generate_text(2, 110),
        "alone without an id",
    ]
    df = with_extra_columns(
        documents(spark, texts, ids), "node", "n_shingles", "component_id", "document"
    )
    assert_rows(
        jaccard_join(df, similarity, slice_shingles),
        brute_force_jaccard_join(ids, texts, similarity),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    base = generate_text(1, 200)
    rows = [
        (5, base),
        (3, f"{base} more"),
        (3, f"{base} more"),
        (None, base),
        (8, generate_text(2, 50)),
        (9, None),
        (10, ""),
    ]
    ids, texts = zip(*rows)
    deduplicated = collect_rows(
        drop_near_duplicates(with_extra_columns(documents(spark, texts, ids)))
    )
    assert sorted((row["doc_id"], row["text"]) for row in deduplicated) == [
        rows[1],
        *rows[4:],
    ]
    assert_extra_columns_preserved(deduplicated)


def test_documents_without_words_have_no_links(spark):
    assert_rows(
        jaccard_join(documents(spark, [None, " "])), [(0, 0, 0, 0), (1, 0, 1, 0)]
    )


def test_cluster_close_to_its_consensus_needs_no_tiles(spark):
    rows = [
        (node, f"{generate_text(1, 100)} visitor{node}", 97, 2, [0])
        for node in range(300)
    ]
    members_df = spark.createDataFrame(
        rows, "node long, text string, n_shingles long, copies long, blocks array<long>"
    )
    with scratch_tables(spark, "tiles") as store:
        tiles_df, cliques_df = plan_tiles(members_df, 5, 80, 10_000, store)
        assert tiles_df.isEmpty()
        assert_rows(cliques_df, [(node, 0, 598) for node in range(300)])


def test_unshared_shingles_are_counted_across_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(list_lengths, "_BUCKET_SHINGLES", 5)
    rows = [
        (owner, [-1, 1000 + owner // 2, *range(10 * owner, 10 * owner + owner % 4)])
        for owner in range(40)
    ]
    shingles_df = spark.createDataFrame(
        rows + rows[::3], "owner long, shingles array<long>"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_rows(
            list_lengths.count_unshared_shingles(shingles_df, 1),
            [(owner, owner % 4) for owner in range(40) if owner % 4],
        )


def test_near_duplicate_pairs_are_found_without_shuffling_all_shingles(spark):
    texts = [
        f"{generate_text(seed, 600)} {suffix}"
        for seed in range(150)
        for suffix in ("this", "that")
    ]
    results = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: results.append(jaccard_join(documents(spark, texts)))
    )
    assert_rows(
        results[0], [(doc_id, 597, doc_id - doc_id % 2, 1) for doc_id in range(300)]
    )
    assert shuffle_bytes < 45 * 300 * 597


def test_pairs_sharing_an_earlier_block_are_not_compared_again(monkeypatch):
    candidate_counts = []
    original_search = OverlapIndex.search

    def search_spy(index, query, among_first=None):
        candidate_counts.append(len(index.order[:among_first]))
        return original_search(index, query, among_first)

    monkeypatch.setattr(OverlapIndex, "search", search_spy)
    sets = [np.append(np.arange(50), 100 + node) for node in range(300)]
    tile = [
        jaccard._TileMember("1/0/0", node, 1, True, True, [0] * (node >= 2), sets[node])
        for node in range(300)
    ]
    links = jaccard._search_tile(tile, Similarity())
    assert links.tolist() == [[node, 0, 299 if node < 2 else 2] for node in range(300)]
    assert sum(candidate_counts) == 2 * 298 + 1


def test_same_hot_posting_list_ranks_first_for_all_owners(spark):
    rows = [
        (
            owner,
            [-2, -1, owner, 1000 + owner // 2, 2000 + owner // 2, 3000 + owner // 4],
        )
        for owner in range(400)
    ]
    posting_lists = list_lengths.find_shared_posting_lists(
        spark.createDataFrame(rows, "owner long, shingles array<long>"), 2400
    ).collect()
    hot_list_id = posting_lists[0].first_owners[0]
    assert sorted(posting_lists) == [
        (owner, [hot_list_id, owner - owner % 4, owner - owner % 2], [2, 3, 5])
        for owner in range(400)
    ]


def test_word_hash_depends_on_every_byte_and_ignores_context():
    words = sorted(
        {
            "x" * n_before + char + "x" * n_after
            for n_before in range(40)
            for n_after in range(40)
            for char in "xy\0é"
        }
    )
    word_hashes = np.concatenate(shingle_sets(pa.array(words), 1))
    assert len(set(word_hashes)) == len(word_hashes) == len(words)
    for text_hashes in shingle_sets(
        pa.array([separator.join(words) for separator in WHITESPACE]), 1
    ):
        assert text_hashes.tolist() == sorted(word_hashes)


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 200) for node in range(100, 130)),
        (300, 300),
        (101, 200),
    ]
    with scratch_tables(spark, "components") as store:
        roots_df = connected_components(
            spark.createDataFrame(edges, "a long, b long"), store
        )
        assert_rows(
            roots_df,
            [
                *((node, 0) for node in range(1, 40)),
                *((node, 100) for node in (*range(101, 130), 200)),
            ],
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 19), min_size=1), st.integers(1, 4)),
        max_size=12,
    ),
    st.lists(st.integers(1, 12), min_size=20, max_size=20).map(sorted),
    st.builds(range, st.integers(0, 10), st.integers(8, 20)),
)
def test_divide_skip_matches_brute_force_counts(posting_lists, thresholds, candidates):
    actual = divide_skip(
        [InvertedList(sorted(members), weight) for members, weight in posting_lists],
        thresholds,
        candidates,
    )
    counts = [
        sum(weight for members, weight in posting_lists if candidate in members)
        for candidate in range(20)
    ]
    assert list(actual) == [
        candidate
        for candidate in candidates
        if counts[candidate] >= thresholds[candidate]
    ]


@pytest.mark.parametrize(
    "n_sets, min_percent", [(5, 80), (120, 80), (120, 60), (120, 100)]
)
def test_index_finds_similar_sets_with_and_without_consensus(n_sets, min_percent):
    rng = random.Random(n_sets)
    sets = [
        set(range(30)) ^ set(rng.sample(range(45), rng.randrange(12)))
        for _ in range(n_sets + 20)
    ]
    index = OverlapIndex(
        [np.array(sorted(members)) for members in sets[:n_sets]], min_percent
    )
    for query in sets:
        expected = [
            i
            for i in range(n_sets)
            if 100 * len(query & sets[i]) >= min_percent * len(query | sets[i])
        ]
        assert sorted(index.search(np.array(sorted(query)))) == expected
