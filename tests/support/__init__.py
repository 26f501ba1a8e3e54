"""Synthetic test data and independent brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
