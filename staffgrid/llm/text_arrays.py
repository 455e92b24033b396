"""Words and lines of many texts at once, as NumPy arrays over Arrow string columns.

Operators that need every word of a corpus work on slices of about a megabyte of text: word borders, word
hashes and hashes of word windows are array operations, with no Python step per word. A word is a run of
bytes other than space, tab, line feed, vertical tab, form feed and carriage return. NULL texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_U64 = np.uint64
_BYTE_VALUES = np.random.default_rng(0x5EED).integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_BASE = 0x9E3779B97F4A7C15
_WINDOW_BASE = 0xD6E8FEB86659FD93
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    h = h ^ (h >> _U64(30))
    h = h * _U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U64(27))
    h = h * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


def _power_arrays(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, for positions up to ``size``."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit content hash of each byte span ``data[start:end]``, equal for equal bytes anywhere."""
    up, down = _power_arrays(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like :func:`hash_spans`, over ranges of 64-bit values instead of bytes."""
    up, down = _power_arrays(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values, by the position where it starts."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    last = len(hashes) - size + 1
    total = hashes[:last].copy()
    for k in range(1, size):
        total = total * _U64(_WINDOW_BASE) + hashes[k : k + last]
    return mix(total)


def latin_letters(raw: np.ndarray) -> np.ndarray:
    """Positions of the first byte of each two-byte Latin-1 letter (À to ÿ without × and ÷)."""
    lead = np.flatnonzero(raw[:-1] == 0xC3)
    return lead[(raw[lead + 1] != 0x97) & (raw[lead + 1] != 0xB7)]


def lower_latin(raw: np.ndarray) -> np.ndarray:
    """A copy of UTF-8 bytes with ASCII and Latin-1 capitals in lower case; other letters stay."""
    data = ASCII_LOWER[raw]
    second = latin_letters(raw) + 1
    data[second[raw[second] <= 0x9E]] += 0x20
    return data


@dataclass
class TextSlice:
    """Some consecutive rows of a text column: their bytes back to back, and where each text begins."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of marked bytes that stay within one text: starts, ends, and the first run of each text."""
        return runs_within(inside, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all words, and for each text (and the end) the index of its first word."""
        return self.spans(~SPACE[self.data])


def runs_within(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """See :meth:`TextSlice.spans`."""
    border = np.zeros(len(inside) + 1, bool)
    border[offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= border[1:-1] | ~inside[:-1]
    closes[:-1] &= border[1:-1] | ~inside[1:]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``max_bytes``; a longer text is a slice of its own."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def per_text(counts_before: np.ndarray) -> np.ndarray:
    """For each item of a slice, the text it lies in, from the texts' first item indexes."""
    return np.repeat(np.arange(len(counts_before) - 1), np.diff(counts_before))


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that hold every group of equal ``keys`` completely.

    The rows must arrive sorted by the keys. A table holds at least one group and about one batch of rows, so
    memory follows the largest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held and same_as_before(pa.Table.from_batches([held[-1].slice(held[-1].num_rows - 1), batch.slice(0, 1)]),
                                   keys)[1] == 0:
            yield pa.Table.from_batches(held)
            held = []
        borders = np.flatnonzero(same_as_before(pa.Table.from_batches([batch]), keys) == 0)
        last = int(borders[-1])
        if last > 0:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def same_as_before(table: pa.Table, keys: list[str]) -> np.ndarray:
    """1 where a row's keys equal those of the row before it, else 0; the first row has 0."""
    same = np.ones(table.num_rows, np.int8)
    same[:1] = 0
    for key in keys:
        column = table.column(key).combine_chunks()
        values = pc.equal(column.slice(1), column.slice(0, len(column) - 1)) if len(column) > 1 else pa.array([], pa.bool_())
        same[1:] &= np.asarray(pc.fill_null(values, False)).astype(np.int8)
    return same


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row indexes where groups of a sorted table begin, and its number of rows."""
    return np.append(np.flatnonzero(same_as_before(table, keys) == 0), table.num_rows)
