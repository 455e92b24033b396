"""Quality rules: repetition and length guards, then how far a text's make-up lies from its language's.

Every text has two histograms: characters by class, and its common words. The same histograms over all documents
of a language are that language's reference. A text is kept if both lie within a limit of the reference by
Jensen-Shannon distance; short texts get a wider limit, because their histograms are noisier.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staffgrid.llm.text_arrays import ASCII_LOWER, TextSlice, hash_spans, hash_windows, mix, per_text, text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COMMON_WORDS = 40
#: Largest distance of a very long text from its reference, by histogram; ``SHORT_TEXT_MARGIN / sqrt(words)`` is
#: added, as the noise of a histogram falls with the root of its size.
MAX_CLASS_DISTANCE = 0.17
MAX_WORD_DISTANCE = 0.25
SHORT_TEXT_MARGIN = 1.05

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CLASSES = ("lower", "capital", "digit", "space", "line end", "mark", "symbol", "other letter")
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[[9, 32]], _CLASS[[10, 13]] = 0, 1, 2, 3, 4
_CLASS[_SYMBOLS] = 6
_CLASS[128:] = 7
#: Words are counted in this many hash buckets; a language's fullest buckets are its common words.
_WORD_BUCKETS = 2048


@dataclass
class Measures:
    """Per text of a slice: base counts and both histograms."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    classes: np.ndarray
    word_buckets: np.ndarray
    word_owner: np.ndarray

    @property
    def base_failed(self) -> np.ndarray:
        return (self.n_words < MIN_WORDS) | (100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words)


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their text, and which of them are not the first."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    later[order[1:][same]] = True
    return repeated, later


def measure(texts: TextSlice) -> Measures:
    """All counts of a slice of texts."""
    data, size = texts.data, len(texts)
    starts, ends, firsts = texts.words()
    owner, byte_owner = per_text(firsts), per_text(texts.offsets)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    windows = hash_windows(hash_spans(data, starts, ends), 3)
    whole = owner[: len(windows)] == owner[2:] if len(windows) else np.zeros(0, bool)
    places = np.flatnonzero(whole)
    repeated = places[_repeats(windows[places], owner[places])[0]]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[repeated + k] = True
    line_starts, line_ends, line_firsts = texts.spans(data != 10)
    word_before = np.searchsorted(starts, line_starts)
    with_word = np.searchsorted(starts, line_ends) > word_before
    line_starts, line_ends, line_owner = line_starts[with_word], line_ends[with_word], per_text(line_firsts)[with_word]
    later = _repeats(hash_spans(data, line_starts, line_ends), line_owner)[1]
    return Measures(
        n_words=np.diff(firsts), word_chars=np.bincount(owner, chars[ends] - chars[starts], size).astype(np.int64),
        n_symbols=np.bincount(byte_owner[_SYMBOLS[data]], minlength=size),
        n_dup_lines=np.bincount(line_owner[later], minlength=size),
        n_repeat_words=np.bincount(owner[covered], minlength=size),
        classes=np.bincount(byte_owner * len(_CLASSES) + _CLASS[data], minlength=size * len(_CLASSES))
        .reshape(size, -1),
        word_buckets=(hash_spans(ASCII_LOWER[data], starts, ends) % np.uint64(_WORD_BUCKETS)).astype(np.int64),
        word_owner=owner)


@dataclass
class Reference:
    """A language's make-up: shares of character classes, its common word buckets and their shares."""

    classes: np.ndarray
    common: np.ndarray
    words: np.ndarray


def language_references(docs: DataFrame) -> dict[str | None, Reference]:
    """References of every ``lang`` value from all its texts that pass the base rules; NULL holds all languages.

    Every task sums its own texts, so what is shuffled depends on tasks and languages, not on text.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(_CLASSES) + _WORD_BUCKETS
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            names = batch.column("lang")
            for texts in text_slices(batch.column("text")):
                m = measure(texts)
                langs = names.slice(texts.first_row, len(texts)).dictionary_encode()
                code = np.asarray(langs.indices.fill_null(len(langs.dictionary)))
                code = np.where(m.base_failed, -1, code)
                for k, name in enumerate([*langs.dictionary.to_pylist(), None]):
                    total = sums.setdefault(name, np.zeros(width, np.int64))
                    total[: len(_CLASSES)] += m.classes[code == k].sum(axis=0)
                    total[len(_CLASSES):] += np.bincount(m.word_buckets[code[m.word_owner] == k],
                                                         minlength=_WORD_BUCKETS)
        for name, total in sums.items():
            used = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([name] * len(used), pa.string()), "item": pa.array(used),
                                   "times": pa.array(total[used])})

    rows = (docs.select(F.col("lang").cast("string").alias("lang"), "text")
            .mapInArrow(count, "lang string, item long, times long")
            .groupBy("lang", "item").agg(F.sum("times").alias("times")).collect())
    totals: dict[str | None, np.ndarray] = {None: np.zeros(len(_CLASSES) + _WORD_BUCKETS)}
    for row in rows:
        for name in {row["lang"], None}:
            totals.setdefault(name, np.zeros_like(totals[None]))[row["item"]] += row["times"]
    return {name: _reference(total) for name, total in totals.items()}


def _reference(total: np.ndarray) -> Reference:
    classes, words = total[: len(_CLASSES)], total[len(_CLASSES):]
    common = np.argsort(-words, kind="stable")[:COMMON_WORDS]
    shares = np.append(words[common], words.sum() - words[common].sum())
    return Reference(classes / max(classes.sum(), 1), common, shares / max(words.sum(), 1))


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from a reference distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2

    def divergence(x: np.ndarray) -> np.ndarray:
        ratio = np.divide(x, middle, out=np.ones_like(middle), where=x > 0)
        return (x * np.log2(ratio)).sum(axis=1)

    return np.sqrt(np.clip((divergence(p) + divergence(np.broadcast_to(reference, p.shape))) / 2, 0, 1))


def distances(m: Measures, reference: Reference) -> tuple[np.ndarray, np.ndarray]:
    """Each text's character-class and common-word distance from a reference."""
    column = np.full(_WORD_BUCKETS, len(reference.common))
    column[reference.common] = np.arange(len(reference.common))
    width = len(reference.common) + 1
    words = np.bincount(m.word_owner * width + column[m.word_buckets], minlength=len(m.n_words) * width)
    return distance(m.classes, reference.classes), distance(words.reshape(-1, width), reference.words)


def judge_quality(docs: DataFrame, references: dict[str | None, Reference]) -> DataFrame:
    """Measure and judge every text: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``class_distance``, ``word_distance`` and ``kept``.

    A text is compared with the reference of its ``lang``; if that is NULL or has no reference, with all
    languages' together. A NULL or empty text has no words and fails the base rules. Other columns are ignored.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            for texts in text_slices(batch.column("text")):
                m, rows = measure(texts), slice(texts.first_row, texts.first_row + len(texts))
                langs = [name if name in references else None for name in names[rows]]
                by_class, by_word = np.zeros(len(texts)), np.zeros(len(texts))
                for name in set(langs):
                    own = np.array([x == name for x in langs])
                    found = distances(m, references[name])
                    by_class[own], by_word[own] = found[0][own], found[1][own]
                margin = SHORT_TEXT_MARGIN / np.sqrt(np.maximum(m.n_words, 1))
                near = (by_class <= MAX_CLASS_DISTANCE + margin) & (by_word <= MAX_WORD_DISTANCE + margin)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id")[rows], "n_words": pa.array(m.n_words),
                    "word_chars": pa.array(m.word_chars), "n_symbols": pa.array(m.n_symbols),
                    "n_dup_lines": pa.array(m.n_dup_lines), "n_repeat_words": pa.array(m.n_repeat_words),
                    "base_failed": pa.array(m.base_failed), "class_distance": pa.array(by_class),
                    "word_distance": pa.array(by_word), "kept": pa.array(near & ~m.base_failed)})

    return docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text").mapInArrow(
        judge, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "base_failed boolean, class_distance double, word_distance double, kept boolean")
