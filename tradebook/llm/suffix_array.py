"""Suffix arrays by two-stage sorting, and the windows of a text that occur twice."""

from __future__ import annotations

import numpy as np

# Stands after each joined string, and sorts before every byte. UTF-8 never uses the last byte values,
# so all others move up by one.
END = 0
SHIFTED = bytes(min(b + 1, 255) for b in range(256))


def joined(strings: list[bytes]) -> np.ndarray:
    """The strings in one run, each followed by END."""
    return np.frombuffer(b"".join([part for s in strings for part in (s.translate(SHIFTED), b"\0")]), np.uint8)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly. A scan over
    the buckets of first bytes, from the smallest, puts each other suffix in place
    when it meets its successor.
    """
    size = len(text)
    change = np.append(text[1:] != text[:-1], True)
    run_end = np.minimum.accumulate(np.where(change, np.arange(size), size)[::-1])[::-1]
    follows = np.append(text, END)[run_end + 1]
    smaller = (text < follows) | (text == END)
    raw = text.tobytes()
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i:i + depth]), np.int64)
    direct_bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []

    def induce(suffixes: np.ndarray) -> None:
        before = suffixes[suffixes > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        for part in np.split(before, cuts) if len(before) else []:
            waiting[text[part[0]]].append(part)

    for byte in range(256):
        at = 0
        while at < len(waiting[byte]):  # a suffix may put one of the same bucket behind it
            result.append(waiting[byte][at])
            induce(waiting[byte][at])
            at += 1
        own = direct[direct_bounds[byte]:direct_bounds[byte + 1]]
        result.append(own)
        induce(own)
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in the array."""
    padded = np.append(text, np.zeros(length + 8, np.uint8)).astype(np.uint64)
    eight = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        eight |= padded[i:i + len(eight)] << np.uint64(8 * i)
    alike = np.zeros(len(suffixes), bool)
    left = np.arange(1, len(suffixes))
    for offset in [*range(0, length - 7, 8), length - 8]:
        left = left[eight[suffixes[left] + offset] == eight[suffixes[left - 1] + offset]]
    alike[left] = True
    return alike


def later_windows(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, the starts of its windows of ``length`` (8 or more) bytes that also start earlier.

    Earlier means in a string before it, or further up in the same one.
    """
    text = joined(strings)
    ends = np.cumsum([len(s) + 1 for s in strings])
    suffixes = suffix_array(text, length)
    owner = np.searchsorted(ends, suffixes, "right")
    whole = suffixes + length < ends[owner]
    suffixes = suffixes[whole]
    group = np.cumsum(~common_prefixes(text, suffixes, length)) - 1
    first = np.full(group[-1] + 1 if len(group) else 0, len(text))
    np.minimum.at(first, group, suffixes)
    later = np.sort(suffixes[suffixes != first[group]])
    starts = ends - [len(s) + 1 for s in strings]
    cuts = np.searchsorted(later, ends)
    return [later[a:b] - start for a, b, start in zip([0, *cuts], cuts, starts, strict=False)]
