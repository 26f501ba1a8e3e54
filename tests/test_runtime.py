"""Tests for Spark session requirements and empty input handling."""

from types import SimpleNamespace

import pytest

from tests.support.awkward_tables import write_tables
from tests.support.side_by_side import run_cases
from twotrack import storage
from twotrack.cli import get_reports
from twotrack.runtime import scratch_folder, scratch_tables, session_settings
from twotrack.session import TUNING_DEFAULTS, apply_tuning_defaults
from twotrack.sources.folders import scan_audio
from twotrack.sources.tables import load_table

REPORTS = get_reports(for_tones=True)


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_folder(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "work")


def test_tuning_defaults_preserve_session_overrides(spark):
    session = spark.newSession()
    overrides = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    with session_settings(session, overrides):
        apply_tuning_defaults(session)
        assert {
            key: session.conf.get(key) for key in TUNING_DEFAULTS
        } == TUNING_DEFAULTS | overrides


def test_readers_do_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    load_table(session, awkward_dir, "recordings")
    scan_audio(session, awkward_dir)
    assert session.conf.getAll == original_conf


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark, "job") as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert all(map(storage.is_file, files))
    assert not any(map(storage.is_file, files))


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"), {})
    return run_cases(request, lambda name: REPORTS[name](spark, empty_dir).collect())


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables_produce_empty_reports(empty_results, name):
    assert empty_results[name].result() == []
