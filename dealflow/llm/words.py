"""Words of Arrow text columns, found and hashed with numpy, a block of texts at a time.

A word is identified by a 64-bit hash of its bytes with A-Z lower-cased, so a
word costs eight bytes whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes, which keeps the work
# arrays small; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_BYTES = np.arange(256)
# Runs of anything but ASCII white space.
SPACED = (_BYTES != 0x20) & ((_BYTES < 0x09) | (_BYTES > 0x0D))
# Runs of ASCII letters and digits and all other characters outside ASCII.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]


class _Cache(dict):
    """Arrays by base; each process fills its own."""

    def __reduce__(self):
        return _Cache, ()


_powers = _Cache()


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64; kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Block:
    """Texts ``first`` to ``last`` (exclusive) of a column, with their words.

    Text i of the block has the words ``pointers[i]:pointers[i + 1]`` and the
    bytes ``bounds[i]:bounds[i + 1]`` of ``data``.
    """

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    pointers: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.pointers)

    def sums(self, values: np.ndarray, pointers: np.ndarray | None = None) -> np.ndarray:
        """Sum of per-word values for each text."""
        total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
        pointers = self.pointers if pointers is None else pointers
        return total[pointers[1:]] - total[pointers[:-1]]


def _words(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    if not len(data):
        empty = np.zeros(0, np.int64)
        return empty, empty, np.zeros(0, np.uint64)
    on = inside[data]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    before = np.concatenate(([False], on[:-1]))
    before[cuts] = False
    after = np.concatenate((on[1:], [False]))
    after[cuts - 1] = False
    starts, ends = np.flatnonzero(on & ~before), np.flatnonzero(on & ~after) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers_of(_BASE, len(data)), out=sums[1:])
    return starts, ends, mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(data))[starts])


def grams(block: Block, length: int, inside: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` bytes within words, and the place of each."""
    count = len(block.data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    outside = np.concatenate(([0], np.cumsum(~inside[block.data], dtype=np.int32)))
    whole = outside[length:] == outside[:count]
    cuts = block.bounds[1:-1]
    for back in range(1, length):
        places = cuts - back
        whole[places[(places >= 0) & (places < count)]] = False
    at = np.flatnonzero(whole)
    values = codes[block.data]
    total = np.zeros(len(at), np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + values[at + i]
    return mix(total), at


def blocks(column: pa.Array, inside: np.ndarray = SPACED) -> Iterator[Block]:
    """All texts of an Arrow string column in blocks, null texts as empty ones."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, payload = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    payload = np.frombuffer(payload, np.uint8) if payload is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        data = payload[offsets[first] : offsets[last]]
        bounds = offsets[first : last + 1] - offsets[first]
        starts, ends, hashes = _words(data, bounds, inside)
        yield Block(first, last, data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))
        first = last


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each wanted value in the sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted
