import random

import numpy as np
import pytest

from tidemark.llm import suffix_array as module
from tidemark.llm.suffix_array import permuted_common_prefixes, suffix_array


def shared(a, b):
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@pytest.mark.parametrize("induce", ["_induce_by_scan", "_induce_by_symbol"])
def test_order_and_common_prefixes_equal_plain_sorting(induce, monkeypatch):
    for name in ("_induce_by_scan", "_induce_by_symbol"):
        monkeypatch.setattr(module, name, getattr(module, induce))
    rng = random.Random(1)
    for _ in range(400):
        s = [rng.randint(1, rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 60))] + [0]
        want = sorted(range(len(s)), key=lambda i: s[i:])
        assert suffix_array(np.array(s)).tolist() == want
        prefixes = permuted_common_prefixes(np.array(s), np.array(want))
        assert [prefixes[i] for i in want] == [0] + [shared(s[a:], s[b:]) for a, b in zip(want, want[1:])]
