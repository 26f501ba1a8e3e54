"""Tests for reading and writing WARC files. All pages, URLs and corrupt files are synthetic test data."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource as ds

from tests.llm.support import get_query_plan, generate_text, with_extra_columns
from tests.support.compare import assert_rows
from tests.support.probes import read_folder_files, put_files
from twotrack.llm.warc import list_archived_pages, read_warc, write_warc
from twotrack.llm.warc_records import CorruptArchiveError, RecordReader, encode_record
from twotrack.llm.warc_source import WarcDataSource

PAGES_SCHEMA = "page_id long, url string, html string"
RANDOM_BYTES = random.Random(0).randbytes(50_000)
RECORDS = [
    ({"WARC-Type": "warcinfo"}, b""),
    (
        {"WARC-Type": "request", "WARC-Target-URI": "http://a.example/"},
        b"\r\nGET /\r\n\r\n",
    ),
    ({"WARC-Type": "resource", "WARC-Target-URI": "http://b.example/é"}, RANDOM_BYTES),
    (
        {"WARC-Type": "metadata", "Note": "x" * 5000},
        b"WARC/1.0\r\nContent-Length: 0\r\n\r\n",
    ),
    (
        {"WARC-Type": "response", "Content-Type": "application/http"},
        b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nend",
    ),
]
WITH_SKIP_LENGTHS = b"".join(encode_record(*record) for record in RECORDS)
UNCOMPRESSED = gzip.decompress(WITH_SKIP_LENGTHS)
LAYOUTS = {
    "skip lengths": WITH_SKIP_LENGTHS,
    "plain": UNCOMPRESSED,
    "member per record": b"".join(
        gzip.compress(gzip.decompress(encode_record(*record))) for record in RECORDS
    ),
    "one member": gzip.compress(UNCOMPRESSED),
    "members cut anywhere": b"".join(
        gzip.compress(UNCOMPRESSED[i : i + 37]) for i in range(0, len(UNCOMPRESSED), 37)
    ),
}


def scan(path, filters=(), **options) -> list[dict]:
    source = WarcDataSource({"path": str(path), **options})
    reader = source.reader(source.schema())
    assert reader.pushFilters(list(filters)) == []
    return [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_any_subset_of_blocks(layout):
    for mask in range(1 << len(RECORDS)):
        reader = RecordReader(io.BytesIO(LAYOUTS[layout]), len(LAYOUTS[layout]))
        actual = [
            (headers["warc-type"], mask >> i & 1 and reader.block())
            for i, headers in enumerate(reader)
        ]
        assert actual == [
            (headers["WARC-Type"], mask >> i & 1 and block)
            for i, (headers, block) in enumerate(RECORDS)
        ]


def test_reads_records_across_buffer_boundaries():
    blocks = [RANDOM_BYTES[:size] for size in range(940, 1040)]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    for parity in (0, 1):
        reader = RecordReader(io.BytesIO(archive), len(archive))
        assert [
            reader.block() for i, _ in enumerate(reader) if i % 2 == parity
        ] == blocks[parity::2]


def test_skipped_payloads_are_not_decompressed(tmp_path):
    corrupt_archive = bytearray(WITH_SKIP_LENGTHS)
    corrupt_archive[20_000:40_000] = bytes(20_000)
    put_files(tmp_path, {"a.warc.gz": corrupt_archive})
    responses = scan(tmp_path, [ds.EqualTo(("record_type",), "response")])
    assert [row["payload"] for row in responses] == [b"body\r\n\r\nend"]
    assert len(scan(tmp_path, payload="false")) == len(RECORDS)
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        scan(tmp_path)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_or_returns_complete_records(tmp_path, layout):
    put_files(
        tmp_path,
        {
            "cut.warc": LAYOUTS[layout][:30_000],
            "empty.warc": b"",
            "notes.txt": b"no archive",
        },
    )
    for payload in ("true", "false"):
        with pytest.raises(CorruptArchiveError):
            scan(tmp_path, payload=payload)
    assert [row["record_type"] for row in scan(tmp_path, ignoreDamaged="true")] == [
        "warcinfo",
        "request",
    ]


def test_files_are_packed_into_partitions_and_pruned_by_name(tmp_path):
    sizes = {
        "big.warc": 3 << 20,
        "x/a.warc": 10,
        "x/y/b.warc.gz": 10,
        "c.warc": 10,
        "x/.hidden.warc": 10,
    }
    source = WarcDataSource(
        {
            "path": put_files(
                tmp_path, {name: bytes(size) for name, size in sizes.items()}
            )
        }
    )
    reader = source.reader(source.schema())
    reader.partition_bytes = 1 << 20
    assert [len(partition.files) for partition in reader.partitions()] == [1, 3]
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters(
        [ds.StringContains(("file",), "/x/"), payload_filter]
    ) == [payload_filter]
    assert [len(partition.files) for partition in reader.partitions()] == [2]


def test_filter_pushdown_matches_sql_semantics(spark, tmp_path, capsys):
    folder = put_files(tmp_path, {"a.warc.gz": WITH_SKIP_LENGTHS})
    conditions = {
        "record_type IN ('request', 'resource') AND content_length < 100": ["request"],
        "NOT target_uri LIKE 'http://a%'": ["resource"],
        "target_uri IS NULL AND record_type != 'metadata'": ["warcinfo", "response"],
    }
    for condition, expected in conditions.items():
        records_df = read_warc(spark, folder, condition).select("record_type")
        assert "Filter " not in get_query_plan(records_df, capsys)
        assert_rows(records_df, zip(expected))


def test_pushed_filters_do_not_leak_between_queries(spark, tmp_path):
    records_df = read_warc(spark, put_files(tmp_path, {"a.warc": UNCOMPRESSED}))
    assert [
        records_df.filter("record_type = 'request'").count(),
        records_df.count(),
    ] == [1, len(RECORDS)]


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    long_text = generate_text(1, 300_000)
    pages = {
        (1, "http://a.example/", "same"): 7,
        (7, "http://a.example/\r\nWARC-Type: revisit", "same"): None,
        (None, None, "same"): 7,
        (2, "", None): 3,
        (3, "http://é.example/ x", ""): None,
        (4, "http://b.example/", "\r\n\r\nWARC/1.1\r\n\U0001f600"): None,
        (5, "http://c.example/", long_text): 6,
        (6, "http://c.example/", long_text): None,
    }
    rows = [*pages, *list(pages)[:2]]
    files_df = write_warc(
        with_extra_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA), "payload", "sha256"
        ),
        str(tmp_path),
    )
    assert sum(file.n_records for file in files_df.collect()) == len(rows)

    expected = []
    for row in rows:
        payload = (row[2] or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                row[0],
                len(payload),
                digest,
                "revisit" if pages[row] else "response",
                pages[row],
            )
        )
    assert_rows(list_archived_pages(spark, str(tmp_path)), expected)
    assert (
        sum(
            gzip.decompress(content).count(long_text.encode())
            for content in read_folder_files(tmp_path).values()
        )
        == 1
    )
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame(rows[:1], PAGES_SCHEMA), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "archives"))
    assert list_archived_pages(spark, str(tmp_path / "archives")).collect() == []
    with pytest.raises(FileNotFoundError):
        scan(tmp_path / "mistyped")
