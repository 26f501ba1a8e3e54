"""Tests that each report with a reference SQL query returns the same rows as that query."""

import sys

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.side_by_side import run_cases
from twotrack.cli import get_reports
from twotrack.operators.groups import MAX_GROUP_ROWS
from twotrack.runtime import session_settings

REPORTS = get_reports()
SQL = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(sys.modules[report.__module__], f"{name.upper()}_SQL", None))
}

TIMELINE_REPORTS = [
    "order_conversation",
    "conversation_turns",
    "export_dialog_text",
    "export_subtitles",
    "talk_time_by_call",
    "dead_air",
    "response_delay_by_line",
    "peak_concurrent_calls",
    "repetition_loops",
    "spot_phrases",
]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_cases(request, lambda name: REPORTS[name](spark, data_dir).toArrow())


@pytest.fixture(scope="module")
def sliced_results(request, spark, awkward_dir):
    """Run the reports with a row limit that most groups exceed and with automatic broadcast joins disabled."""
    with session_settings(
        spark, {MAX_GROUP_ROWS: "6", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return run_cases(
            request, lambda name: REPORTS[name](spark, awkward_dir).toArrow()
        )


@pytest.mark.parametrize("name", SQL)
def test_report_matches_reference_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), SQL[name], data_dir)


@pytest.mark.parametrize("name", TIMELINE_REPORTS)
def test_splitting_large_groups_preserves_results(sliced_results, awkward_dir, name):
    assert_matches_sql(sliced_results[name].result(), SQL[name], awkward_dir)
