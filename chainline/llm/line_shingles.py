"""Shingles, signatures and similarity of lines, a batch at a time.

A line is the set of its shingles of ten characters; one starts at every character that
has nine more after it, and a shorter line is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

from chainline.llm.near_dedup import LOW_BITS, minima, mixed

SHINGLE_CHARS = 10
#: Bands and the signature values in each: lines of similarity 0.8 share a band in 99.3 of 100 cases.
BANDS, BAND_VALUES = 7, 3
#: Low bits of each value that the signature keeps.
KEPT_BITS = 3
#: Values of the finer signature that tells similar lines from those that are just too different.
FINE_MINIMA = 256
#: Characters that are worked on at once, so that they stay in the processor's cache.
PART_CHARS = 2**15

SIGNATURE_TYPE = ", ".join(["bits long", *(f"band_{band} long" for band in range(BANDS))])

#: Stands after the end of a line; no character has this code.
_END = 0x110000
#: Factors of a hash that one, two or four characters follow.
_ONE, _TWO, _FOUR = (np.uint64(pow(0x9E3779B97F4A7C15, power, 2**64)) for power in (1, 2, 4))
_rng = np.random.default_rng(21)
_FACTORS = _rng.integers(1, 2**31, BANDS * BAND_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _rng.integers(0, 2**32, BANDS * BAND_VALUES, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(1, 2**62, (BAND_VALUES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all shingles, line after line, and where each line's begin."""
    lengths = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), dtype=np.uint32)
    span = SHINGLE_CHARS - 1
    padded = np.full(len(codes) + span * len(lines), _END, dtype=np.uint64)
    padded[np.arange(len(codes)) + span * np.repeat(np.arange(len(lines)), lengths)] = codes
    two = padded[:-1] * _ONE + padded[1:]
    four = two[:-2] * _TWO + two[2:]
    eight = four[:-4] * _FOUR + four[4:]
    ten = eight[:-2] * _TWO + two[8:]
    counts = np.maximum(lengths - span, 1)
    begins = np.cumsum(counts) - counts
    firsts = np.cumsum(lengths + span) - (lengths + span)
    return mixed(ten[np.arange(counts.sum()) + np.repeat(firsts - begins, counts)]), begins


def _parts(*columns: pd.Series) -> Iterator[list[list[str]]]:
    """The rows of some columns of lines, in runs of some ``PART_CHARS`` characters."""
    sizes = sum(column.str.len().to_numpy(dtype=np.int64) for column in columns).cumsum()
    begin = done = 0
    while begin < len(sizes):
        end = max(begin + 1, int(np.searchsorted(sizes, done + PART_CHARS)))
        yield [column.iloc[begin:end].to_list() for column in columns]
        begin, done = end, sizes[end - 1]


def signatures(lines: pd.Series) -> pd.DataFrame:
    """Each line's band keys, and the low bits of its signature values.

    A value is the least of the line's shingle hashes under one of several random
    orders.  Two sets agree in it as often as they are similar.
    """
    found = []
    with np.errstate(over="ignore"):
        for part, in _parts(lines):
            hashes, begins = shingle_hashes(part)
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            least = np.empty((len(_FACTORS), len(part)), dtype=np.uint64)
            for k, (factor, offset) in enumerate(zip(_FACTORS, _OFFSETS)):
                ordered = short * factor
                ordered += offset
                ordered ^= ordered >> np.uint32(15)
                least[k] = np.minimum.reduceat(ordered, begins)
            places = KEPT_BITS * np.arange(len(_FACTORS), dtype=np.uint64)[:, None]
            bits = np.bitwise_or.reduce((least & np.uint64(2**KEPT_BITS - 1)) << places, axis=0)
            keys = (least.reshape(BANDS, BAND_VALUES, -1) * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)
            found.append(np.vstack([bits, mixed(keys + np.arange(BANDS, dtype=np.uint64)[:, None])]))
    rows = np.hstack(found) if found else np.empty((BANDS + 1, 0), dtype=np.uint64)
    return pd.DataFrame(dict(zip(["bits", *(f"band_{band}" for band in range(BANDS))], rows.view(np.int64))))


def fine_bits(lines: pd.Series) -> pd.Series:
    """Four low bits of each value of every line's finer signature."""
    found = []
    for part, in _parts(lines):
        hashes, begins = shingle_hashes(part)
        for shingles in np.split(hashes, begins[1:]):
            low = (minima(shingles, FINE_MINIMA) & np.uint32(2**LOW_BITS - 1)).astype(np.uint8)
            found.append((low[::2] << LOW_BITS | low[1::2]).tobytes())
    return pd.Series(found, dtype=object)


def _numbered_sets(lines: list[str]) -> np.ndarray:
    """The distinct shingles of each line, 48 bits of their hashes after the line's number."""
    hashes, begins = shingle_hashes(lines)
    number = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(np.append(begins, len(hashes))))
    keys = np.sort(number << np.uint64(48) | hashes >> np.uint64(16))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def shared_part(lines: pd.Series, others: pd.Series) -> pd.Series:
    """Which part of the distinct shingles of two lines both have."""
    found = [np.empty(0)]
    for ones, twos in _parts(lines, others):
        keys = np.sort(np.concatenate([_numbered_sets(ones), _numbered_sets(twos)]))
        numbers = (keys >> np.uint64(48)).astype(np.int64)
        shared = np.bincount(numbers[1:][keys[1:] == keys[:-1]], minlength=len(ones))
        found.append(shared / (np.bincount(numbers, minlength=len(ones)) - shared))
    return pd.Series(np.concatenate(found))
