from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlens.llm.inducedsort import sorted_suffixes


def prefixes_shared(text, order, cap):
    common = [0]
    for a, b in zip(order, order[1:]):
        k = 0
        while k < cap and text[a + k] == text[b + k]:
            k += 1
        common.append(k)
    return common


@pytest.mark.parametrize("limit", [10, 1_000_000])
def test_matches_sorted_slices(tmp_path, limit):
    """Texts over few and many symbols, with runs and repeated parts; a small limit makes the queue use files."""
    rng = random.Random(3)
    texts = [[], [1], [1, 1], [5] * 200, [1, 2] * 150, [2, 1] * 150, [3, 1, 2, 2] * 80]
    for symbols in (2, 3, 10, 500):
        for size in (2, 7, 40, 300, 900):
            part = [rng.randint(1, symbols) for _ in range(size)]
            texts += [part, part + part[size // 3:] + part[:size // 2]]
    for text in texts:
        order, common = sorted_suffixes(np.array(text + [0]), 50, str(tmp_path / "queue"), limit)
        text, order = text + [0], order.tolist()
        assert sorted(order) == list(range(len(text)))
        assert [text[i:i + 50] for i in order] == sorted(text[i:i + 50] for i in order)
        assert common.tolist() == prefixes_shared(text, order, 50)
    left = tmp_path / "queue"
    assert left.exists() == (limit == 10) and not (left.exists() and list(left.iterdir()))
