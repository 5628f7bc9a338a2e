from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tidegate.llm.blocks import HashedWindows

WIDTH = 3


def get_request_counts(symbols, buckets):
    """Return the count per (bucket, key) in the lookup requests for a block of symbols."""
    starts = np.arange(max(len(symbols) - WIDTH + 1, 0))
    requests = HashedWindows(
        symbols, starts, WIDTH, np.ones(len(starts)), np.add
    ).questions(buckets)
    assert len(set(requests["bucket"])) == len(requests["bucket"])
    packed_requests = zip(
        requests["bucket"].tolist(),
        requests["keys"].to_pylist(),
        requests["values"].to_pylist(),
    )
    return {
        (bucket, key): count
        for bucket, keys, counts in packed_requests
        for key, count in zip(
            np.frombuffer(keys, np.int64).tolist(),
            np.frombuffer(counts, np.int64).tolist(),
        )
    }


@pytest.mark.parametrize("buckets", [1, 7, 10**12])
def test_window_bucket_assignment_is_consistent_across_blocks(buckets):
    rng = np.random.default_rng(0)
    symbols = rng.choice(rng.integers(2**64, size=6, dtype=np.uint64), 1000)
    window_counts = Counter(
        tuple(symbols[start : start + WIDTH])
        for start in range(len(symbols) - WIDTH + 1)
    )
    request_counts = get_request_counts(symbols, buckets)
    assert sorted(request_counts.values()) == sorted(window_counts.values())
    assert all(0 <= bucket < buckets for bucket, _ in request_counts)
    assert len({bucket for bucket, _ in request_counts}) == min(
        buckets, len(window_counts)
    )
    assert get_request_counts(symbols[400:500], buckets).keys() <= request_counts.keys()


def test_block_shorter_than_window_emits_no_requests():
    assert get_request_counts(np.ones(WIDTH - 1, np.uint64), 7) == {}
