"""Stand-ins for personal values: same shape, other characters, chosen by a secret key.

A stand-in has a digit for every digit, a letter of the same case for every letter A-Z or a-z, and a character outside
ASCII for every such character (white space for white space). All else stays. Two values are equal without spaces and
regardless of the case of A-Z exactly if their stand-ins are, so joins, duplicate searches and format checks give what
they gave before. A value has the same stand-in in every run and table with the same key.

The characters of a value are dealt to two sides in turn. Each round adds to one side, character by character within its
alphabet, numbers drawn from a keyed hash of the other side. Every round can be undone with the key, so no two values
meet, and after a few rounds every character depends on all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np

#: White space outside ASCII, which format checks tell from other characters.
_WIDE_SPACE = np.array([0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
#: A character is replaced by one of the same alphabet. Surrogates, which only broken escapes give, stay.
_ALPHABETS = [np.arange(ord("0"), ord("9") + 1), np.arange(ord("a"), ord("z") + 1), _WIDE_SPACE,
              np.setdiff1d(np.arange(0x80, 0xD800), _WIDE_SPACE), np.arange(0xE000, 0x10000), np.arange(0x10000, 0x110000)]
_MEMBERS = np.concatenate(_ALPHABETS).astype(np.uint32)
_SIZES = np.array([len(a) for a in _ALPHABETS])
_STARTS = np.cumsum(_SIZES) - _SIZES
_PLACES = np.full(0x110000, -1)
_PLACES[_MEMBERS] = np.arange(len(_MEMBERS))
_ROUNDS = 8


def _slices(data: bytes, counts: np.ndarray) -> list[bytes]:
    """``data``, four bytes an item, cut into pieces of so many items."""
    ends = 4 * np.cumsum(counts)
    return [data[start:end] for start, end in zip((ends - 4 * counts).tolist(), ends.tolist())]


def stand_ins(values: Sequence[str], key: str) -> list[str]:
    """The stand-in of every value. A value without letters, digits and characters outside ASCII stays."""
    many = len(values)
    lengths = np.fromiter(map(len, values), np.int64, many)
    text = np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), "<u4").copy()
    owner = np.repeat(np.arange(many), lengths)
    capital = (text >= ord("A")) & (text <= ord("Z"))
    text[capital] += 32

    places = _PLACES[text]
    turned = np.flatnonzero(places >= 0)
    alphabet = np.searchsorted(_STARTS, places[turned], "right") - 1
    numbers, sizes, of = places[turned] - _STARTS[alphabet], _SIZES[alphabet], owner[turned]

    # What stays, and which alphabet stands where, takes part in the hash: another mark changes all other characters.
    shape = text.copy()
    shape[turned] = _MEMBERS[_STARTS[alphabet]]
    inked = text != ord(" ")
    secret = hashlib.blake2b(key.encode()).digest()
    shapes = [hashlib.blake2b(s, key=secret, digest_size=32).digest()
              for s in _slices(shape[inked].tobytes(), np.bincount(owner[inked], minlength=many))]

    nth = np.arange(len(of)) - np.searchsorted(of, of)
    sides = [np.flatnonzero(nth % 2 == side) for side in (0, 1)]
    counts = [np.bincount(of[side], minlength=many) for side in sides]
    for turn in range(_ROUNDS):
        read, moved = turn % 2, 1 - turn % 2
        seen = _slices(numbers[sides[read]].astype("<u4").tobytes(), counts[read])
        drawn = b"".join([hashlib.shake_256(bytes([turn]) + s + other).digest(8 * count) for s, other, count in zip(
            shapes, seen, counts[moved].tolist()) if count])
        at = sides[moved]
        added = np.frombuffer(drawn, "<u8") % sizes[at].astype("<u8")
        numbers[at] = (numbers[at] + added.astype(np.int64)) % sizes[at]

    text[turned] = _MEMBERS[_STARTS[alphabet] + numbers]
    text[capital] -= 32
    joined, ends = text.tobytes().decode("utf-32-le", "surrogatepass"), np.cumsum(lengths)
    return [joined[start:end] for start, end in zip((ends - lengths).tolist(), ends.tolist())]
