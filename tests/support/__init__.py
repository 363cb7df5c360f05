"""Test data builders and non-Spark reference implementations used to verify results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.expectations")
