"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import twotrack
from tests.support.compare import assert_rows
from tests.support.probes import read_folder_files, put_files
from tests.support.sound import call
from twotrack.cli import main, get_reports

# Synthetic call recording for the tests.
CALL = call([(0, "hello")], [(100, "hi")])

# Test stubs for the optional dependencies. They decode tones and report the requested model name and device.
SPEECH_LIBRARY_STUBS = {
    "torch.py": b"import types\ncuda = types.SimpleNamespace(is_available=lambda: False)\n",
    "whisper.py": (
        b"from twotrack.models import ToneModel\n"
        b"def load_model(name, device):\n"
        b"    return ToneModel(language=f'{name} on {device}')\n"
    ),
}


def run(*args) -> None:
    main(list(map(str, args)))


def test_end_to_end_from_download_to_conversation(spark, tmp_path, capsys):
    source_dir = put_files(tmp_path / "host", {"one.wav": CALL})
    (tmp_path / "manifest.csv").write_text(
        f"file_name,base_url\none.wav,file://{source_dir}/\n"
    )
    run("download", tmp_path / "manifest.csv", tmp_path / "landing", tmp_path / "calls")
    run("save-model", tmp_path / "model", "--model", "tones")
    run(
        "transcribe",
        tmp_path / "calls",
        tmp_path / "results",
        "--model-uri",
        tmp_path / "model",
        "--any-format",
    )
    run("rebuild", tmp_path / "results", tmp_path / "conversation")
    run(
        "watch",
        tmp_path / "calls",
        tmp_path / "live",
        tmp_path / "checkpoint",
        "--model",
        "tones",
    )
    run("split", tmp_path / "calls", tmp_path / "split", tmp_path / "bad")
    assert "1 files matched" in capsys.readouterr().out
    assert set(read_folder_files(tmp_path / "split")) == {
        "one_left.wav",
        "one_right.wav",
        "one_trimmed.wav",
    }
    for table in ("conversation", "live/conversation"):
        assert_rows(
            spark.read.parquet(str(tmp_path / table)).select("seq", "text"),
            [(1, "hello"), (2, "hi")],
        )


def test_report_writes_parquet_output(spark, awkward_dir, tmp_path):
    run("report", "dead_air", awkward_dir, "--output", tmp_path)
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        get_reports()["dead_air"](spark, awkward_dir).toArrow(),
    )


def test_transcription_report_requires_model_option(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit, match="name a --model"):
        run("report", "transcribe_mix", awkward_dir)
    run("report", "transcribe_one_side", awkward_dir, "--model", "tones")
    assert "No, no!" in capsys.readouterr().out


def test_workers_receive_package_and_load_pretrained_model(tmp_path):
    put_files(tmp_path / "calls", {"one.wav": CALL})
    script = f"import sys; sys.path.append({str(Path(twotrack.__file__).parents[1])!r}); import twotrack.__main__"
    args = ["--master", "local[1]", "conversation", "calls", "out", "--model", "small"]
    env = os.environ | {
        "PYTHONPATH": put_files(tmp_path / "libraries", SPEECH_LIBRARY_STUBS)
    }
    subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=300,
    )
    ((left, _),) = pq.read_table(tmp_path / "out/results")["transcription"].to_pylist()
    assert left["language"] == "small on cpu"
    assert pq.read_table(tmp_path / "out/conversation").sort_by("seq")[
        "text"
    ].to_pylist() == ["hello", "hi"]
