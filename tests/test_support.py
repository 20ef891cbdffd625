import math

import pytest

from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("a", 1.0)] * 2,
        [("b", 1.0)],
        [("a", 1.00001)],
        [("a", None)],
        [("a", math.nan)],
        [("a",)],
    ],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
