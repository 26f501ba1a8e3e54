"""Run the Spark jobs of parametrized test cases concurrently, since one small query underutilizes the machine."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``run_case(name)`` to completion for the ``name`` of each selected test that uses the requesting fixture."""
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_case, name)
            for name in {item.callspec.params["name"] for item in test_items}
        }
