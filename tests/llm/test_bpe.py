"""Test that the transducer matches reference BPE merging and that decoding restores the original text."""

import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    get_query_plan,
    generate_text,
    collect_rows,
    read_sample_rows,
    with_extra_columns,
)
from tests.support.compare import assert_rows
from twotrack import storage
from twotrack.llm import queries
from twotrack.llm.bpe import BytePairCodec, decode_tokens, encode_texts
from twotrack.llm.transducer import START, MergeTransducer
from twotrack.llm.utf8 import Utf8StreamDecoder
from twotrack.llm.vocabularies import parse_ranks, tokenizer_file

# The published pre-tokenization regex for the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = tokenizer_file(queries.ENCODING_RANKS)
RANKS = parse_ranks(storage.read_bytes(RANKS_FILE))
REFERENCE_ENCODING = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
CODEC = BytePairCodec(storage.read_bytes(RANKS_FILE))
TRICKY_TEXTS = st.lists(
    st.sampled_from([*"  \n\t'sl1.é  \x85\x1c", "re"]) | st.text(max_size=2)
).map("".join)


def merged(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [bytes([byte]) for byte in data]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
    st.text("abc", max_size=60),
    st.integers(1, 99),
)
def test_transducer_matches_reference_bpe_for_arbitrary_ranks(
    tokens, text, max_transitions
):
    ranks = {token.encode(): rank for rank, token in enumerate([*"abc", *tokens])}
    transducer = MergeTransducer(ranks, max_transitions)
    assert transducer.encode(text.encode()) == merged(text.encode(), ranks)
    assert len(transducer) <= max_transitions


@pytest.mark.parametrize(
    "unit", [b"a", b" ", b"=", b"the", "語".encode(), random.Random(0).randbytes(300)]
)
def test_lookahead_and_transducer_size_stay_bounded_on_repeated_input(unit):
    transducer = MergeTransducer(RANKS)
    state = START
    sizes = []
    for _ in range(300):
        _, state = transducer.feed(state, unit)
        assert len(state) <= 3 * max(map(len, RANKS))
        sizes.append(len(transducer))
    assert sizes[150] == sizes[-1]


@settings(deadline=None, max_examples=500)
@given(st.lists(TRICKY_TEXTS, min_size=1, max_size=4))
def test_token_ids_match_tiktoken(texts):
    ids = CODEC.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(REFERENCE_ENCODING.encode_ordinary, texts))
    assert CODEC.decode(ids).to_pylist() == texts


def test_pretokenization_matches_tiktoken_across_unicode_planes():
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 3),
        *range(0xE000, 0x20000, 3),
        *range(0x20000, 0x110000, 211),
    ]
    texts = [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    actual = CODEC.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, actual)
        if ids != REFERENCE_ENCODING.encode_ordinary(text)
    ] == []


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join([*map(decoder.feed, chunks), decoder.finish()]) == b"".join(
        chunks
    ).decode(errors="replace")


def test_decode_stream_emits_character_on_its_last_token():
    ids = [[RANKS[bytes([byte])]] for byte in "a\U0001f600é".encode()[:-1]]
    assert list(CODEC.decode_stream(ids)) == ["a", "", "", "", "\U0001f600", "", "�"]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 250_000), "ab" * 5000]
    df = with_extra_columns(
        documents(spark, texts, [None] * len(texts)), "token_ids", "Decoded"
    )
    actual = collect_rows(
        decode_tokens(encode_texts(df, RANKS_FILE, packed), RANKS_FILE)
    )
    assert len(actual) == len(texts)
    for row in actual:
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"] or "")
        assert row["token_ids"] == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        )
        assert (row["n_tokens"], row["decoded"]) == (len(ids), row["text"] or "")
    assert_extra_columns_preserved(actual)
    assert encode_texts(documents(spark, []), RANKS_FILE, packed).collect() == []


def test_invalid_token_ids_decode_to_replacement_character(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([RANKS[b"a"], None, -7, 10**6],)], "token_ids array<int>"
    )
    assert_rows(
        decode_tokens(df, RANKS_FILE).select("decoded"),
        [(None,), ("",), ("a" + "�" * 3,)],
    )


def test_sample_corpus_is_encoded_in_one_pass(spark, sample_dir, capsys):
    digests_df = queries.bpe_round_trip(spark, sample_dir("sf0.001"))
    expected = []
    for row in read_sample_rows(sample_dir("sf0.001"), "documents"):
        ids = REFERENCE_ENCODING.encode_ordinary(row["text"])
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    plan = get_query_plan(digests_df, capsys)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert_rows(digests_df, expected)
