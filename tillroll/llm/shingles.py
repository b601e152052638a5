"""Hashes of the words of many texts at once, and of runs of words."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; what is held beyond a text and its hashes is a multiple of this.
BLOCK_BYTES = 1 << 20
#: Bytes that separate words: blanks, tabs and line breaks.
BLANKS = bytes([*range(0x09, 0x0E), 0x20])
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=4)
def _codes(fold_case: bool, separators: bytes) -> np.ndarray:
    """A fixed random number for each byte, 0 for separators; ``fold_case`` reads A-Z as a-z."""
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    codes[list(separators)] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=2)
def _powers(inverse: bool) -> np.ndarray:
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    factors = np.full(BLOCK_BYTES, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; one to one."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_hashes(texts: pa.Array, fold_case: bool = True, separators: bytes = BLANKS) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin (one more entry than texts).

    A word is a run of bytes other than ``separators``. ``texts`` holds strings and no
    nulls. Long texts, and words longer than a block, are hashed block by block.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = (offsets - offsets[0]).astype(np.int64)
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    sums, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    open_word = False
    for at in range(0, len(data), BLOCK_BYTES):
        codes = _codes(fold_case, separators)[data[at : at + BLOCK_BYTES]]
        inside = codes != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = first[np.searchsorted(first, at) : np.searchsorted(first, at + len(codes))] - at
        begins[heads] = inside[heads]
        own = np.flatnonzero(begins)
        if len(own):
            codes *= _powers(False)[: len(codes)]
            part = np.add.reduceat(codes, own) * _powers(True)[own]
            if open_word and own[0] == 0 and not (len(heads) and heads[0] == 0):
                # the word goes on from the block before
                sums[-1][-1:] += part[:1] * np.uint64(pow(_BASE, at - int(starts[-1][-1]), 1 << 64))
                part, own = part[1:], own[1:]
            if len(own):
                sums.append(part)
                starts.append(own + at)
        open_word = bool(inside[-1])
    return mixed(np.concatenate(sums)), np.searchsorted(np.concatenate(starts), offsets)


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """The hash of each run of ``k`` words, by its first word."""
    n = len(words) - k + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(k if n > 0 else 0):
        total *= np.uint64(_BASE)
        total += words[i : i + n]
    return mixed(total)


def text_blocks(texts: pa.Array):
    """Slices of ``texts`` of about ``BLOCK_BYTES`` each, with their first row."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, int(offsets[at]) + BLOCK_BYTES, "right")) - 1)
        yield at, texts.slice(at, end - at)
        at = end
