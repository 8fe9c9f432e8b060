"""Texts of an Arrow batch as byte arrays, and hashes of their words.

Spark hands a task its rows in Arrow batches. The operators here read the text
column's bytes in place, a few megabytes at a time, and work on all of a block's
words or bytes at once with numpy. A block always holds whole texts, so memory
follows the block size or the longest single text, whichever is greater.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 2048

#: Bytes that separate words: space, and tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Lower case for A-Z only.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class Block:
    """Some consecutive texts of a batch: ``data[bounds[i]:bounds[i + 1]]`` is text i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def _release_memory() -> None:
    """Give freed memory back to the system: Spark keeps idle Python workers next to busy ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A step over a task's batches that leaves no freed memory with its worker when it ends."""

    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        _release_memory()  # the step's own variables are gone by now

    return run


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS) -> Iterator[Block]:
    """Split a text column into blocks of whole texts; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
    _release_memory()


def word_spans(block: Block, breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of every run of bytes not in ``breaks``; none crosses texts."""
    solid = ~breaks[block.data]
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = block.bounds[(block.bounds > 0) & (block.bounds < len(solid))]
    starts[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(block.bounds, starts, "right") - 1


def lines_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, text number) of every line; an empty text has one."""
    breaks = np.flatnonzero(block.data == 10)
    doc = np.searchsorted(block.bounds, breaks, "right") - 1
    starts = np.concatenate([block.bounds[:-1], breaks + 1])
    ends = np.concatenate([block.bounds[1:], breaks])
    doc = np.concatenate([np.arange(len(block)), doc])
    # The k-th start of a text belongs to its k-th end, once both are in order.
    by_start, by_end = np.lexsort((starts, doc)), np.lexsort((ends, doc))
    return starts[by_start], ends[by_end], doc[by_start]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``, equal for equal bytes wherever they stand."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mix(out)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches ordered by ``key``; no key's rows are split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            held.append(batch.slice(first, rows))
            if sum(b.num_rows for b in held) < rows:
                continue
            table = pa.Table.from_batches(held)
            whole = int(np.searchsorted(table[key].to_numpy(), table[key][-1].as_py()))  # the last key may go on
            if whole:
                yield table.slice(0, whole)
                held = table.slice(whole).to_batches()
    if held:
        yield pa.Table.from_batches(held)
