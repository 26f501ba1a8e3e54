"""Tests that the call segment reports match hand-computed results for three synthetic calls."""

from datetime import UTC, date, datetime, timedelta

import pytest

from tests.support.awkward_tables import write_tables
from tests.support.compare import assert_rows
from tests.support.side_by_side import run_cases
from twotrack.cli import get_reports

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)
CALL_START_TIMES = {
    "a": NOON,
    "b": NOON + timedelta(seconds=10),
    "c": NOON + timedelta(seconds=13),
}
SEGMENT_ROWS = [
    (1, "a", "left", 0.0, 4.0, " Please cancel"),
    (2, "a", "right", 1.0, 2.0, " mm"),
    (2, "a", "right", 1.0, 2.0, " mm"),
    (3, "a", "left", 3.0, 5.0, " my order."),
    (4, "a", "right", 11.0, 12.0, " Done."),
    (5, "b", "left", 0.0, 2.0, " can you hear"),
    (6, "b", "right", 0.25, 3.0, " Can you HEAR?"),
    (7, "c", "left", 0.0, 1.0, " so"),
    (8, "c", "left", 1.0, 2.0, " So,"),
    (9, "c", "left", 2.0, 3.0, " so"),
]
EXPECTED = {
    "conversation_turns": [
        ("a", 1, "right", 1000, 2000, 1, " mm"),
        ("a", 2, "left", 0, 5000, 2, " Please cancel my order."),
        ("a", 3, "right", 11_000, 12_000, 1, " Done."),
        ("b", 1, "left", 0, 2000, 1, " can you hear"),
        ("b", 2, "right", 250, 3000, 1, " Can you HEAR?"),
        ("c", 1, "left", 0, 3000, 3, " so So, so"),
    ],
    "export_dialog_text": [
        ("a", 4, "right: mm\nleft: Please cancel\nleft: my order.\nright: Done."),
        ("b", 2, "left: can you hear\nright: Can you HEAR?"),
        ("c", 3, "left: so\nleft: So,\nleft: so"),
    ],
    "talk_time_by_call": [
        ("a", 12_000, 5000, 2000, 1000, 6000, 5 / 7),
        ("b", 3000, 2000, 2750, 1750, 0, 2000 / 4750),
        ("c", 3000, 3000, 0, 0, 0, 1.0),
    ],
    "interruptions": [
        ("a", 2, 1, "right", 1000, 1000, "interjection"),
        ("b", 6, 5, "right", 250, 1750, "takeover"),
    ],
    "dead_air": [("a", 5000, 11_000, 6000, "right")],
    "response_delay_by_line": [
        (1, "left", 1, 1000.0, 1000, 1000),
        (1, "right", 3, 1250 / 3, -1750, 6000),
    ],
    "repetition_loops": [("c", "left", 7, 3, 0, 3000, "so")],
    "channel_echo": [("b", 5, 6, 250, "right", 3)],
    "spot_phrases": [(1, "a", "left", 2, 0, 5000)],
    "peak_concurrent_calls": [(1, 3, 2, CALL_START_TIMES["b"])],
    "stitch_transferred_calls": [
        ("a", "a", 0, 0, False),
        ("b", "a", 1, 12_000, False),
        ("c", "a", 2, 15_000, False),
    ],
    "call_volume_rollup": [
        ("day", "north", 1, date(2025, 3, 1), 3, 9, 15_750),
        ("line", "north", 1, None, 3, 9, 15_750),
        ("site", "north", None, None, 3, 9, 15_750),
        ("all", None, None, None, 3, 9, 15_750),
    ],
}


@pytest.fixture(scope="module")
def small_results(request, spark, tmp_path_factory):
    segments = [
        (
            segment_id,
            path,
            1,
            CALL_START_TIMES[path],
            side,
            "en",
            {"start": start, "end": end, "text": text},
        )
        for segment_id, path, side, start, end, text in SEGMENT_ROWS
    ]
    tables = {
        "call_segments": segments,
        "call_log": [
            (path, previous_path, NOON, None, None)
            for path, previous_path in zip("abc", [None, "a", "b"])
        ],
        "phone_lines": [(1, "north", "en")],
        "watch_phrases": [(1, "Cancel my")],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("small"), tables)
    return run_cases(
        request, lambda name: get_reports()[name](spark, data_dir).toArrow()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(small_results, name):
    assert_rows(small_results[name].result(), EXPECTED[name])
