"""Library test suite. `TEST_DATA_DIR` must point to the directory containing the sample logs."""

import pytest

pytest.register_assert_rewrite("tests.support")
