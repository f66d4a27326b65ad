"""Word shingles of whole texts as sets of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text hashed at a time; a longer text is hashed on its own.
BLOCK_BYTES = 1 << 19


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * STEP)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z


def byte_class(members: bytes) -> np.ndarray:
    """Whether each of the 256 bytes is one of ``members``."""
    return np.isin(np.arange(256), list(members))


_SPACE = byte_class(b"\t\n\v\f\r ")
_powers = _inverses = np.ones(1, np.uint64)


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``STEP`` and of its inverse modulo 2**64, ``size`` of them at least."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(STEP), -1, 1 << 64))
        first = np.ones(1, np.uint64)
        _powers = np.cumprod(np.append(first, np.full(size, STEP)))
        _inverses = np.cumprod(np.append(first, np.full(size, inverse)))
    return _powers, _inverses


def hash_words(data: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of the bytes ``data`` starts and stops, and its hash; ``gap`` tells which of the 256 bytes part words."""
    edges = np.flatnonzero(np.diff(gap[data], prepend=True, append=True))
    starts, stops = edges[0::2], edges[1::2]
    powers, inverses = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[:len(data)], out=sums[1:])
    return starts, stops, mix((sums[stops] - sums[starts]) * inverses[starts])


def _hash_block(texts: list[bytes]) -> list[np.ndarray]:
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    starts, _, words = hash_words(data, _SPACE)
    bounds = np.searchsorted(starts, np.append(0, ends)).tolist()
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * STEP + words[i:i + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[first:last - SHINGLE_WORDS + 1]))
        else:  # fewer words make one shingle, or none
            whole = 0
            for word in words[first:last].tolist():
                whole = (whole * int(STEP) + word) % (1 << 64)
            sets.append(mix(np.array([whole] * (last > first), np.uint64) + np.uint64(last - first)))
    return sets


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; none for null and for texts without words."""
    sets: list[np.ndarray] = []
    block: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if block and size + len(data) > BLOCK_BYTES:
            sets += _hash_block(block)
            block, size = [], 0
        block.append(data)
        size += len(data)
    return sets + (_hash_block(block) if block else [])


def signature(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set, the same for equal sets."""
    total = mix(shingles ^ STEP).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total])).view(np.int64)[0])
