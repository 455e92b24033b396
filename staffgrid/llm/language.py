"""Language identification by cross-parsing.

For each language a bounded sample of labelled text is indexed in a suffix automaton. A text is parsed greedily
into the longest phrases that occur in the sample; text of the same language needs the fewest phrases. Phrase
counts are weighted by the bits it takes to point into the sample, and the language with the smallest cost wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from staffgrid.llm.text_arrays import lower_latin, per_text, text_slices

UNDETERMINED = "und"

#: The labelled sample: at most this many documents per language, and this many characters from each.
SAMPLE_DOCUMENTS = 48
SAMPLE_CHARS = 700
#: Folded bytes of a language's sample that are indexed; keeps the automaton's states within 16 bits.
_INDEXED_BYTES = 32_000
#: Texts are parsed in stretches of this many letters, all at once; a phrase ends at the end of its stretch.
_STRETCH = 128

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LETTER[128:] = True


def labelled_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> dict[str, str]:
    """A sample of each language's text from rows with ``doc_id``, ``text`` and ``lang``.

    Rows of a language are dealt to ``documents`` slots by a hash of ``doc_id``; the lowest id of a slot is taken,
    with ``chars`` characters from the middle of its text. Rows with a NULL in any of the three are not used.
    """
    rows = labelled.where("doc_id is not null and lang is not null and length(text) > 0")
    slots = rows.groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(documents)).alias("slot"))
    chosen = [r["doc_id"] for r in slots.agg(F.min("doc_id").alias("doc_id")).collect()]
    begin = F.greatest(F.lit(1), F.floor((F.length("text") - chars) / 2) + 1).cast("int")
    excerpts = (rows.where(F.col("doc_id").isin(chosen))
                .select("lang", "doc_id", F.substring("text", begin, F.lit(chars)).alias("text")).collect())
    samples: dict[str, str] = {}
    for row in sorted(excerpts):
        samples[row["lang"]] = samples.get(row["lang"], "") + row["text"] + "\n"
    return samples


def _folded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with each run of other characters as one space, and the texts' new offsets."""
    data = lower_latin(data)
    letter = _LETTER[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    places = np.concatenate(([0], np.cumsum(kept)))
    return np.where(letter, data, 32)[kept].astype(np.uint8), places[offsets]


@dataclass
class SampleIndex:
    """All substrings of a sample: ``moves[state, symbol]`` is the state after one more symbol, 0 if there is none."""

    moves: np.ndarray
    symbols: np.ndarray
    bits: float


def index_sample(text: str) -> SampleIndex:
    """Build the suffix automaton of a sample."""
    raw = np.frombuffer(text.encode(), np.uint8)
    sample = _folded(raw, np.array([0, len(raw)]))[0][:_INDEXED_BYTES]
    alphabet = np.unique(sample)
    symbols = np.zeros(256, np.uint8)
    symbols[alphabet] = np.arange(1, len(alphabet) + 1)
    edges: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in symbols[sample].tolist():
        state = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, state
        while at != -1 and symbol not in edges[at]:
            edges[at][symbol] = state
            at = link[at]
        if at == -1:
            continue
        target = edges[at][symbol]
        if length[target] > length[at] + 1:
            copy = len(edges)
            edges.append(dict(edges[target]))
            length.append(length[at] + 1)
            link.append(link[target])
            link[target] = copy
            while at != -1 and edges[at].get(symbol) == target:
                edges[at][symbol] = copy
                at = link[at]
            target = copy
        link[state] = target
    moves = np.zeros((len(edges), len(alphabet) + 1), np.uint16)
    for state, out in enumerate(edges):
        for symbol, target in out.items():
            moves[state, symbol] = target
    return SampleIndex(moves, symbols, float(np.log2(len(sample) + 2)))


@lru_cache(maxsize=4)
def _indexes(samples: tuple[tuple[str, str], ...]) -> list[SampleIndex]:
    return [index_sample(text) for _, text in samples]


def count_phrases(index: SampleIndex, stretches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases of each row of folded bytes, of which the first ``lengths`` count, parsed greedily and in step.

    Rows must come longest first, so that those that have ended leave the front part to go on alone.
    """
    moves, width = index.moves.ravel(), index.moves.shape[1]
    stretches = index.symbols[stretches]
    state = np.zeros(len(stretches), np.int64)
    phrases = np.zeros(len(stretches), np.int64)
    going = np.searchsorted(-lengths, -np.arange(stretches.shape[1]), "left")
    for step in range(stretches.shape[1]):
        n = going[step]
        symbol = stretches[:n, step]
        after = moves[state[:n] * width + symbol]
        # A symbol that the sample lacks is a phrase of its own and leaves the state at the root.
        phrases[:n] += (after == 0) | (state[:n] == 0)
        state[:n] = np.where(after == 0, moves[symbol], after)
    return phrases


def _costs(indexes: list[SampleIndex], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text and language, the bits its phrases take."""
    folded, offsets = _folded(data, offsets)
    sizes = np.diff(offsets)
    pieces = -(-sizes // _STRETCH)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    inside = _STRETCH * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    lengths = np.minimum(_STRETCH, sizes[owner] - inside)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, owner = (offsets[owner] + inside)[order], lengths[order], owner[order]
    padded = np.concatenate((folded, np.zeros(_STRETCH, np.uint8)))
    stretches = np.lib.stride_tricks.sliding_window_view(padded, _STRETCH)[starts]
    return np.column_stack([np.bincount(owner, count_phrases(i, stretches, lengths), len(sizes)) * i.bits
                            for i in indexes])


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row, from ``text`` alone.

    A text without letters, a NULL text and any text when there are no samples is ``und`` with score 0. The score
    is the share by which the winner undercuts the second-best language; ties go to the first language by name.
    Columns of those two names are replaced.
    """
    names = sorted(samples)
    frozen = tuple((name, samples[name]) for name in names)

    def predict(column: pa.Array) -> tuple[list[str], np.ndarray]:
        indexes, labels, scores = _indexes(frozen), [], []
        for texts in text_slices(column):
            letters = _LETTER[lower_latin(texts.data)]
            some = np.bincount(per_text(texts.offsets)[letters], minlength=len(texts)) > 0
            plain = _LETTER[:128][np.minimum(lower_latin(texts.data), 127)] & (texts.data < 128)
            unsure = some & (np.bincount(per_text(texts.offsets)[plain], minlength=len(texts)) == 0)
            for i in np.flatnonzero(unsure):
                some[i] = any(c.isalpha() for c in texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes().decode())
            cost = _costs(indexes, texts.data, texts.offsets)
            best = np.sort(cost, axis=1)
            margin = 1 - best[:, 0] / np.maximum(best[:, 1], 1e-9) if len(names) > 1 else np.ones(len(texts))
            labels += [names[k] if ok else UNDETERMINED for k, ok in zip(cost.argmin(axis=1), some)]
            scores.append(np.where(some, margin, 0.0))
        return labels, np.concatenate(scores) if scores else np.zeros(0)

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "lang_score")]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    if not names:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, scores = predict(batch.column("text"))
            yield batch.append_column("lang_pred", pa.array(labels, pa.string())).append_column(
                "lang_score", pa.array(scores, pa.float64()))

    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)
