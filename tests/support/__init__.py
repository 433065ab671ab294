"""Shared test data builders, assertion helpers and brute-force reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.brute_force", "tests.support.frames")
