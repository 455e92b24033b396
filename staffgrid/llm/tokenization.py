"""Token ids of whole texts, with the units of a text encoded once per worker.

Encoding word by word equals encoding the text for tokenizers that drop white space and close every word with an
end mark. For those, texts are cut into units (runs of letters, single digits, runs of signs), and only units
that a worker has not met before go through the tokenizer. Words with characters outside ASCII and the Latin-1
letters, with an apostrophe or with ``<`` go through it whole, so that its own rules for them hold. Other
tokenizers get whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from staffgrid.llm.text_arrays import SPACE, TextSlice, hash_spans, latin_letters, lower_latin, runs_within, text_slices

_GAP, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[33:127] = _SIGN
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[ord("'"), ord("<")]] = _OTHER
_KIND[SPACE] = _GAP

#: Units a worker remembers before it starts afresh; about 40 MB.
REMEMBERED_UNITS = 1_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(path: str) -> "TextEncoder":
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes slices of texts to token ids, remembering the ids of units across slices."""

    def __init__(self, path: str, remembered: int = REMEMBERED_UNITS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        model = json.loads(self.tokenizer.to_str())["model"]
        mark = model.get("end_of_word_suffix")
        self.by_unit = bool(mark)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.known_start = self.known_length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice back to back, and where each text's ids begin (with the end)."""
        if not self.by_unit:
            encoded = self.tokenizer.encode_batch_fast(
                [texts.data[a:b].tobytes().decode() for a, b in zip(texts.offsets, texts.offsets[1:])],
                add_special_tokens=False)
            lists = [np.array(e.ids, np.uint32) for e in encoded]
            return np.concatenate(lists), np.cumsum([0, *map(len, lists)])
        data, starts, ends, whole, firsts = _units(texts)
        hashes, where, back = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        slots = self._slots(hashes, data, starts[where], ends[where], whole[where])[back]
        lengths = self.known_length[slots]
        after = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.known_start[slots] - after[:-1], lengths) + np.arange(after[-1])]
        return ids, after[firsts]

    def _slots(self, hashes, data, starts, ends, whole) -> np.ndarray:
        """Positions of the units in the remembered table, after encoding those it lacks."""
        if len(self.known) > self.remembered:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        found = at < len(self.known)
        found[found] = self.known[at[found]] == hashes[found]
        new = np.flatnonzero(~found)
        if not len(new):
            return at
        spelled = [data[a:b].tobytes().decode() for a, b in zip(starts[new], ends[new])]
        lengths = np.zeros(len(new), np.int64)
        pieces = []
        plain = np.flatnonzero(~whole[new])
        if len(plain):
            ids = np.array(self.tokenizer.encode_batch_fast(
                [" ".join(spelled[i] for i in plain)], add_special_tokens=False)[0].ids, np.uint32)
            lengths[plain] = np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)
            pieces.append(ids)
        rest = np.flatnonzero(whole[new])
        if len(rest):
            for i, e in zip(rest, self.tokenizer.encode_batch_fast([spelled[i] for i in rest],
                                                                   add_special_tokens=False)):
                lengths[i] = len(e.ids)
                pieces.append(np.array(e.ids, np.uint32))
        order = np.concatenate((plain, rest))
        begins = np.empty(len(new), np.int64)
        begins[order] = len(self.ids) + np.concatenate(([0], np.cumsum(lengths[order])[:-1]))
        self.ids = np.concatenate((self.ids, *pieces))
        known = np.concatenate((self.known, hashes[new]))
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.known_start = np.concatenate((self.known_start, begins))[order]
        self.known_length = np.concatenate((self.known_length, lengths))[order]
        return np.searchsorted(self.known, hashes)


def _units(texts: TextSlice):
    """Lower-cased bytes, unit starts and ends, which units are whole words left as they are, first units."""
    raw = texts.data
    kind, data, lead = _KIND[raw], lower_latin(raw), latin_letters(raw)
    kind[lead] = kind[lead + 1] = _LETTER
    if (kind == _OTHER).any():
        starts, ends, _ = texts.words()
        odd = np.concatenate(([0], np.cumsum(kind == _OTHER)))
        mixed = odd[ends] > odd[starts]
        change = np.zeros(len(raw) + 1, np.int8)
        change[starts[mixed]] += 1
        change[ends[mixed]] -= 1
        inside = np.cumsum(change[:-1], dtype=np.int8) > 0
        kind[inside] = _OTHER
        data[inside] = raw[inside]
    borders = np.flatnonzero((kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)) + 1
    starts, ends, _ = runs_within(kind != _GAP, np.concatenate((texts.offsets, borders)))
    return data, starts, ends, kind[starts] == _OTHER, np.searchsorted(starts, texts.offsets)


def encoded_texts(column: pa.Array, path: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of a text column: the first row, all ids with ``end_id`` after each text, and texts' id offsets."""
    encode = encoder(path).encode
    for texts in text_slices(column):
        ids, firsts = encode(texts)
        yield texts.first_row, np.insert(ids, firsts[1:], end_id), firsts + np.arange(len(firsts))
