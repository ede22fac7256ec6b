"""Suffix arrays by induced sorting, and permuted common prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``s`` in sorted order.

    ``s`` holds integers from 0 on, and ends with the only 0.  A suffix is S
    if it is smaller than the next one, else L; a leftmost S suffix follows an
    L suffix.  The substrings between neighbouring leftmost S suffixes are
    sorted and named by rank.  Where names repeat, the string of names, which
    is at most half as long, is sorted the same way; this puts the leftmost S
    suffixes in order, and all other suffixes are induced from them.
    """
    n = len(s)
    if n < 2:
        return np.zeros(n, np.int64)
    step = np.diff(s)
    changes = np.flatnonzero(step)
    is_s = np.ones(n, bool)
    is_s[:-1] = step[np.repeat(changes, np.diff(changes, prepend=-1))] > 0
    left_most = np.flatnonzero(is_s[1:] & ~is_s[:-1]) + 1
    names = _name_substrings(2 * s + is_s, left_most)
    order = np.argsort(names) if names.max() + 1 == len(names) else suffix_array(names)
    # Numpy handles one symbol's suffixes at a time; with many symbols, a plain scan is faster.
    induce = _induce_by_symbol if n > 100 * int(s.max()) else _induce_by_scan
    return induce(s, is_s, left_most[order])


def _name_substrings(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each substring's rank among the distinct ones; a substring ends where the next one starts.

    Symbols tell the types too, so that no substring is a prefix of another.
    They are compared as many at a time as fit into 63 bits.
    """
    width = int(symbols.max()).bit_length()
    at_once = 63 // width
    ends = np.append(starts[1:], starts[-1])
    rank = np.zeros(len(starts), np.int64)  # how many substrings are smaller
    left, done = np.arange(len(starts)), 0
    while len(left):
        key = np.zeros(len(left), np.int64)
        for i in range(done, done + at_once):
            at = starts[left] + i
            key = key << width | np.where(at <= ends[left], symbols[np.minimum(at, len(symbols) - 1)], 0)
        order = np.lexsort((key, rank[left])) if done else np.argsort(key)
        left, key = left[order], key[order]
        group = rank[left]
        new_group = np.diff(group, prepend=-1) != 0
        new = new_group | (np.diff(key, prepend=-1) != 0)
        place = np.arange(len(left))
        rank[left] = group + (np.maximum.accumulate(np.where(new, place, 0))
                              - np.maximum.accumulate(np.where(new_group, place, 0)))
        done += at_once
        alone = new & np.append(new[1:], True)
        left = left[~alone & (starts[left] + done <= ends[left])]
    used = np.zeros(len(starts), np.int64)
    used[rank] = 1
    return (np.cumsum(used) - 1)[rank]


def _induce_by_symbol(s: np.ndarray, is_s: np.ndarray, left_most: np.ndarray) -> np.ndarray:
    """All suffixes, in the order that follows from that of the leftmost S suffixes."""
    size = int(s.max()) + 1
    key = s.astype(np.uint16)

    def placed(wanted: np.ndarray, symbols: range, known: list[np.ndarray]) -> list[np.ndarray]:
        """The wanted suffixes by symbol: each is placed when the suffix after it is passed."""
        waiting: list[list[np.ndarray]] = [[] for _ in range(size)]
        found = [known[0][:0]] * size

        def put_those_before(at: np.ndarray) -> None:
            at = at[at > 0] - 1
            at = at[wanted[at]]
            if len(at):
                at = at[np.argsort(key[at], kind="stable")]
                own = key[at]
                for part in np.split(at, np.flatnonzero(own[1:] != own[:-1]) + 1):
                    waiting[key[part[0]]].append(part)

        for c in symbols:
            passed = []
            while waiting[c]:
                passed.append(np.concatenate(waiting[c]))
                waiting[c] = []
                put_those_before(passed[-1])
            if passed:
                found[c] = np.concatenate(passed)
            put_those_before(known[c])
        return found

    by_symbol = left_most[np.argsort(key[left_most], kind="stable")]
    known = np.split(by_symbol, np.searchsorted(key[by_symbol], np.arange(1, size)))
    of_l = placed(~is_s, range(size), known)
    of_s = placed(is_s, range(size - 1, -1, -1), [part[::-1] for part in of_l])
    of_s[0] = left_most[-1:] * 0 + len(s) - 1  # the end has no suffix after it
    return np.concatenate([part for c in range(size) for part in (of_l[c], of_s[c][::-1])])


def _induce_by_scan(s: np.ndarray, is_s: np.ndarray, left_most: np.ndarray) -> np.ndarray:
    """The same as ``_induce_by_symbol``, one suffix at a time."""
    ends = np.cumsum(np.bincount(s))
    before = np.concatenate([[-1], s[:-1]])
    l_before = np.where(np.concatenate([[True], is_s[:-1]]), -1, before).tolist()
    s_before = np.where(np.concatenate([[False], is_s[:-1]]), before, -1).tolist()
    order = [0] * len(s)  # suffix 0 has none before it, so it also stands for an empty place
    tail = ends.tolist()
    for at, c in zip(left_most[::-1].tolist(), s[left_most[::-1]].tolist()):
        tail[c] -= 1
        order[tail[c]] = at
    head = [0, *ends[:-1].tolist()]
    for at in order:  # also passes what it places
        c = l_before[at]
        if c >= 0:
            order[head[c]] = at - 1
            head[c] += 1
    tail = ends.tolist()
    for at in reversed(order):
        c = s_before[at]
        if c >= 0:
            tail[c] -= 1
            order[tail[c]] = at - 1
    return np.array(order, np.int64)


def permuted_common_prefixes(s: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, how many symbols it shares with the one before it in ``order``.

    If the symbols before both are the same, the value is one less than that of
    the suffix to the left; only the others are compared.
    """
    n = len(s)
    other = np.full(n, n - 1)
    other[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    compared = np.ones(n, bool)
    compared[1:] = (s[:-1] != s[other[1:] - 1]) | (other[1:] == 0)
    compared[order[0]] = True
    heads = np.flatnonzero(compared)
    left = heads[heads != order[0]]
    length = 0
    while len(left):  # the end is a symbol of its own, so no comparison passes it
        left = left[s[left + length] == s[other[left] + length]]
        length += 1
        shared[left] = length
    head_of = np.repeat(heads, np.diff(heads, append=n))
    return shared[head_of] - (np.arange(n) - head_of)
