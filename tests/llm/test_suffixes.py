"""Sorting suffixes by hashes, against plain sorting of strings."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeworks.llm.suffixes import sort_suffixes


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab\0", max_size=12), min_size=1, max_size=9), min_size=1, max_size=4))
def test_sorts_within_groups(groups):
    texts = [text.encode() for group in groups for text in group]
    lengths = np.array([len(t) for t in texts])
    group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    data = np.frombuffer(b"".join(texts) + b"a", np.uint8)
    order, shared = sort_suffixes(data, np.cumsum(lengths) - lengths, lengths, group)
    expected = [text.encode() for members in groups for text in sorted(members)]
    assert [texts[i] for i in order] == expected
    for i, length in enumerate(shared):
        if i == 0 or group[i] != group[i - 1]:
            assert length == -1
        else:
            a, b = expected[i - 1], expected[i]
            assert a[:length] == b[:length] and a[length:length + 1] != b[length:length + 1] or a == b and length == len(a)


def test_many_copies_of_one_letter():
    data = np.full(3000, 97, np.uint8)
    starts = np.arange(2000)
    order, shared = sort_suffixes(data, starts, np.minimum(3000 - starts, 400), np.zeros(2000, int))
    assert order.tolist() == starts.tolist() and set(shared[1:]) == {400}
