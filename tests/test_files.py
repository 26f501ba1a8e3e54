"""Tests for writing, copying and downloading files. All URLs are fake, and no test uses the network."""

import hashlib
import io
import os
import uuid
from urllib.error import HTTPError

import pytest

from tests.support.compare import assert_rows
from tests.support.probes import read_folder_files, put_files
from twotrack import storage
from twotrack.plans.audio_files import download_corpus
from twotrack.sources.downloads import fetch_files
from twotrack.sources.files import copy_tree, list_files, write_files

FILE_TREE = {
    "top.wav": b"1",
    "a/.hidden": b"22",
    "a/_empty": b"",
    ".staging-1.wav": b"4",
    "a/b/c/d/e/deep %20+.gz": b"333",
}


def manifest(spark, entries):
    return spark.createDataFrame(entries, "file_name string, base_url string")


def test_failed_write_preserves_existing_file_and_cleans_up(tmp_path):
    storage.write_bytes(str(tmp_path / "call.wav"), b"old")
    with pytest.raises(InterruptedError), storage.publishing(
        f"file:{tmp_path}"
    ) as target:
        with target.create("call.wav") as file:
            file.write(b"half of the new")
            raise InterruptedError
    assert read_folder_files(tmp_path) == {"call.wav": b"old"}


def test_partial_files_are_staged_outside_target_folder(tmp_path):
    with storage.publishing(str(tmp_path / "out")) as target, target.create(
        "a/call.wav"
    ) as file:
        file.write(b"half")
        file.flush()
        assert read_folder_files(tmp_path) and not read_folder_files(tmp_path / "out")
    assert read_folder_files(tmp_path) == {"out/a/call.wav": b"half"}


def test_non_local_filesystems_treat_names_literally():
    storage.write_bytes("mock:///calls/a %20+.wav", b"audio")
    assert [entry.base_name for entry in storage.list_children("mock:/calls")] == [
        "a %20+.wav"
    ]
    assert storage.read_bytes("mock:/calls/a %20+.wav") == b"audio"
    assert storage.qualify_path("dbfs:/calls/a.wav") == "dbfs:/calls/a.wav"


@pytest.mark.parametrize("name", ["a", "../b", "/b", "c/../../b", "c//b", "", None])
def test_writes_nothing_if_any_name_is_invalid(spark, tmp_path, name):
    files_df = spark.createDataFrame(
        [("a", b"1"), (name, b"2")], "name string, content binary"
    )
    with pytest.raises(
        ValueError, match="is repeated" if name == "a" else "leaves the target folder"
    ):
        write_files(files_df, str(tmp_path / "out"))
    assert not read_folder_files(tmp_path)


def test_copy_tree_copies_all_files_then_only_changed_files(spark, tmp_path):
    source = put_files(tmp_path / "source", FILE_TREE)
    target = tmp_path / "target"
    listing_df = list_files(spark, source).drop("modification_time")
    assert_rows(
        listing_df, [(name, len(content)) for name, content in FILE_TREE.items()]
    )
    assert copy_tree(spark, source, str(target)) == len(FILE_TREE)
    put_files(tmp_path / "source", {"top.wav": b"9"})
    assert copy_tree(spark, source, str(target)) == 1
    assert read_folder_files(target) == FILE_TREE | {"top.wav": b"9"}


def test_worker_crash_during_write_leaves_no_partial_files(spark, tmp_path):
    crash_marker = tmp_path / "died"

    class CrashOnceResponse(io.BytesIO):
        def read(self, size=-1):
            if self.tell() and not crash_marker.exists():
                crash_marker.touch()
                os._exit(1)
            return super().read(2)

    manifest_df = manifest(spark, [("call.wav", "https://media.example/")])
    result_df = fetch_files(
        manifest_df,
        str(tmp_path / "landing"),
        lambda url: CrashOnceResponse(b"whole body"),
    )
    assert_rows(result_df.select("status"), [("stored",)])
    assert crash_marker.exists() and read_folder_files(tmp_path / "landing") == {
        "call.wav": b"whole body"
    }


def test_corpus_is_validated_downloaded_and_published(spark, tmp_path):
    hosted_files = {
        "call (1).wav": b"audio",
        "empty.wav": b"",
        "twice.wav": b"which?",
        ".staging-1.wav": b"hidden",
    }
    url = f"file://{put_files(tmp_path / 'host', hosted_files)}/"
    expected_statuses = {
        ("call (1).wav", url): "stored",
        ("empty.wav", url): "stored",
        (".staging-1.wav", url): "stored",
        ("empty.wav", None): "rejected",
        ("../host/empty.wav", url): "rejected",
        ("..", url): "rejected",
        (None, url): "rejected",
        ("twice.wav", url): "conflict",
        ("twice.wav", "file:///elsewhere/"): "conflict",
        ("gone.wav", url): "failed",
        ("odd.wav", "no scheme/"): "failed",
    }
    report_df = download_corpus(
        manifest(spark, [*expected_statuses] * 2),
        str(tmp_path / "landing"),
        str(tmp_path / "shared"),
    )
    expected_files = {
        name: hosted_files[name]
        for (name, _), status in expected_statuses.items()
        if status == "stored"
    }
    sizes_and_checksums = {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in expected_files.items()
    }
    assert_rows(
        report_df.select("file_name", "base_url", "status", "length", "sha256"),
        [
            (
                *entry,
                status,
                *(sizes_and_checksums[entry[0]] if status == "stored" else [None] * 2),
            )
            for entry, status in expected_statuses.items()
        ],
    )
    assert (
        read_folder_files(tmp_path / "landing")
        == read_folder_files(tmp_path / "shared")
        == expected_files
    )


def test_downloads_retry_transient_errors_and_skip_existing_files(spark, tmp_path):
    request_log_dir = tmp_path / "requests"
    request_log_dir.mkdir()

    def flaky_urlopen(url: str):
        name = url.rpartition("/")[2]
        is_first_attempt = not list(request_log_dir.glob(f"{name}.*"))
        (request_log_dir / f"{name}.{uuid.uuid4().hex}").touch()
        if name == "gone" or (name == "busy" and is_first_attempt):
            raise HTTPError(url, 404 if name == "gone" else 503, "no", {}, None)
        response = io.BytesIO(b"body")
        response.length = 100 if name == "cut" else 0
        return response

    manifest_df = manifest(
        spark,
        [(name, "https://media.example/") for name in ("fine", "busy", "gone", "cut")],
    )
    for _ in range(2):
        result_df = fetch_files(
            manifest_df, str(tmp_path / "landing"), flaky_urlopen, attempts=2
        ).select("file_name", "status")
        assert_rows(
            result_df,
            [
                ("fine", "stored"),
                ("busy", "stored"),
                ("gone", "failed"),
                ("cut", "failed"),
            ],
        )
    assert read_folder_files(tmp_path / "landing") == {"fine": b"body", "busy": b"body"}
    assert (
        sorted(path.stem for path in request_log_dir.iterdir())
        == ["busy"] * 2 + ["cut"] * 4 + ["fine"] + ["gone"] * 2
    )
