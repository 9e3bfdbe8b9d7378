"""Tests for batch prefetching with a busy or stalled consumer."""

import time

import pytest

from windrow.llm.batches import prefetch_batches


@pytest.mark.parametrize(
    ("stall_seconds", "expected"), [(60, 2), (0.001, 10)], ids=["busy", "stuck"]
)
def test_prefetch_continues_only_while_consumer_is_stalled(stall_seconds, expected):
    fetched = []
    batches = prefetch_batches(
        (fetched.append(number) or number for number in range(10)), stall_seconds
    )
    assert next(batches) == 0
    time.sleep(1)
    assert len(fetched) == expected
    assert list(batches) == list(range(1, 10))


def test_input_error_propagates_to_consumer():
    with pytest.raises(ZeroDivisionError):
        list(prefetch_batches(1 / number for number in (1, 0)))
