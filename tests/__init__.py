"""Library test suite. Tests on generated tables run only if ``TEST_DATA_DIR`` points to their directory."""

import pytest

pytest.register_assert_rewrite("tests.support")
