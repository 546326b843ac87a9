"""Suffix arrays in numpy: sorting by refinement, and common prefixes of neighbours.

Texts are arrays of bytes below 255, as UTF-8 has them; 254 and 255 never occur in it, so
254 may separate texts.
"""

from __future__ import annotations

import numpy as np


def _first_eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, each plus one; past the end come zeros."""
    key = np.concatenate([text + np.uint8(1), np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        key = (key[:-width] << np.uint64(8 * width)) | key[width:]
    return key[:len(text)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start places of all suffixes in sorted order (Larsson and Sadakane).

    Suffixes are sorted by their first eight bytes, which puts equal ones into groups.  Each
    round sorts the groups by the rank of the suffix ``depth`` places further on, which doubles
    the depth; suffixes that are alone in their group are final and take no further part.
    """
    n = len(text)
    key = _first_eight(text)
    order = np.argsort(key)
    ordered = key[order]
    head = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if n else np.empty(0, bool)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    alone = head & np.concatenate([head[1:], [True]]) if n else head
    at = np.flatnonzero(~alone)  # places in ``order`` that are not final
    depth = 8
    while len(at):
        members = order[at]
        group = rank[members]
        pair = group * (n + 1) + rank[np.minimum(members + depth, n)] + 1
        by_pair = np.argsort(pair)
        members, pair, group = members[by_pair], pair[by_pair], group[by_pair]
        order[at] = members  # groups keep their places, so only their members are rearranged
        head = np.concatenate([[True], pair[1:] != pair[:-1]])
        rank[members] = np.maximum.accumulate(np.where(head, at, 0))
        at = at[~(head & np.concatenate([head[1:], [True]]))]
        depth *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each suffix in sorted order, how many bytes it shares with the one before it.

    Kasai's observation: if a suffix shares k bytes with its neighbour and both are preceded by
    the same byte, the suffix one place earlier shares k + 1.  So only suffixes whose
    neighbour has another byte before it are compared, and the others count down from there.
    Comparing also begins anew at ``starts``, and ends at ``most`` bytes: counts are exact for
    what lies between two starts if they are no more than ``most`` bytes apart.
    """
    n = len(text)
    neighbour = np.full(n, -1, np.int64)
    neighbour[order[1:]] = order[:-1]
    place = np.arange(n)
    compared = np.ones(n, bool)
    inner = (place > 0) & (neighbour > 0)
    compared[inner] = text[place[inner] - 1] != text[neighbour[inner] - 1]
    compared[starts] = True
    key = np.concatenate([_first_eight(text), np.zeros(1, np.uint64)])
    shared = np.zeros(n, np.int64)
    active = np.flatnonzero(compared & (neighbour >= 0))
    step = 0
    while len(active) and step < most:
        one, other = active + step, neighbour[active] + step
        inside = np.maximum(one, other) + 8 <= n
        differing = key[np.minimum(one, n)] ^ key[np.minimum(other, n)]
        same = inside & (differing == 0)
        ended = active[~same]
        left = np.minimum(n - np.maximum(one, other)[~same], 8)
        shared[ended] = step + np.minimum(_leading_equal_bytes(differing[~same]), left)
        active = active[same]
        step += 8
    shared[active] = step
    last = np.maximum.accumulate(np.where(compared, place, 0))
    shared = np.maximum(shared[last] - (place - last), 0)
    return shared[order]


def _leading_equal_bytes(differing: np.ndarray) -> np.ndarray:
    equal = np.zeros(len(differing), np.int64)
    for i in range(1, 9):
        equal += (differing >> np.uint64(64 - 8 * i)) == 0
    return equal
