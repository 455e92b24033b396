"""Every operator against a plain-Python version of what it computes, on small rows with odd cases."""

from __future__ import annotations

import hashlib
import random
import re
import uuid
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from staffgrid.llm import (fingerprints, language, line_dedup, mixing, packing, quality, sharding, similarity_join,
                           substring_dedup, token_files)
from staffgrid.llm.tokenization import tokenizer_path
from staffgrid.operators.components import connected_components
from tests.llm.rows import SCHEMA, documents

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ids_of(text):
    encoded = Tokenizer.from_file(tokenizer_path(TOKENIZER)).encode(text or "", add_special_tokens=False).ids
    return np.array([*encoded, 2], "<u4")


def test_passages_match_counting_every_window(docs, texts, monkeypatch):
    size = substring_dedup.WINDOW
    split = {i: words(t) for i, t in texts.items()}
    seen = Counter(tuple(w[i:i + size]) for w in split.values() for i in range(len(w) - size + 1))
    for large in (20_000, 2):
        monkeypatch.setattr(substring_dedup, "LARGE_BUCKET", large)
        found = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
        assert found.keys() == texts.keys()
        for i, w in split.items():
            gone = {k for a in range(len(w) - size + 1) if seen[tuple(w[a:a + size])] > 1 for k in range(a, a + size)}
            kept = " ".join(x for k, x in enumerate(w) if k not in gone)
            assert (found[i].n_words, found[i].n_removed, found[i].kept_text) == (len(w), len(gone), kept)
            assert found[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert sum(r.n_removed for r in found.values()) > 0


def test_similar_documents_match_all_pairs(docs, texts, monkeypatch):
    sets = {}
    for i, text in texts.items():
        w = words(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    for members in (2_000, 2):
        monkeypatch.setattr(similarity_join, "TILE_MEMBERS", members)
        found = similarity_join.similar_documents(docs).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    assert any(i != r for i, r in root.items())


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 if i < 100 else 100 for i in [*range(41), *range(100, 130)]}


def without_repeats(texts):
    """Lay every line beside each earlier place of it, extend the match both ways, and delete the run if it counts."""
    places, split, kept = {}, {}, {}
    for i in sorted(i for i, t in texts.items() if t is not None):
        split[i] = re.split(r"\n(?=[^\n]*\S)", texts[i])
        for k, line in enumerate(split[i]):
            places.setdefault(line.strip(), []).append((i, k))
    same = lambda i, k, j, m: (0 <= k < len(split[i]) and 0 <= m < len(split[j])
                               and split[i][k].strip() == split[j][m].strip())
    for i, lines in split.items():
        gone = set()
        for k, line in enumerate(lines):
            own = places[line.strip()]
            for j, m in own[:own.index((i, k))]:
                if not same(i, k - 1, j, m - 1):
                    end = next(n for n in range(1, len(lines) + 1) if not same(i, k + n, j, m + n))
                    if sum(len(x.strip()) for x in lines[k:k + end]) >= line_dedup.RUN_CHARS:
                        gone |= set(range(k, k + end))
        kept[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone), sum(lines[k].count("\n") + 1 for k in gone)
    return kept


def test_lines_match_extending_every_pair(docs, texts):
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == without_repeats(texts) | {i: (None, 0) for i, t in texts.items() if t is None}
    assert sum(n for _, n in found.values()) > 0


def test_repeated_runs_go_whole_whatever_their_lines(spark):
    # Made up for the test: letters stand for lines, long ones in capitals.
    line = {c: c * 9 for c in "abcdefgh"} | {c: c * 190 for c in "PQR"} | {"-": "", "z": "All rights reserved."}
    plans = ["aPbc", "dPbce", "QR", "fQRg", "gz", "hz"]
    texts = {i: "\n".join(line[c] for c in plan) for i, plan in enumerate(plans)}
    run = lambda texts: {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    found = run(texts)
    assert found[1] == (f"{line['d']}\n{line['e']}", 3) and found[3] == (f"{line['f']}\n{line['g']}", 2)
    assert found[5] == (texts[5], 0)
    assert all(n == 0 for _, n in run({i: f"{i}\n{line['z']}" for i in range(50)}).values())
    rng = random.Random(3)
    plans = {i: "\n".join(line[rng.choice("abcdefghPQ-")] for _ in range(rng.randint(1, 12))) for i in range(60)}
    found = run(plans)
    assert found == without_repeats(plans)
    # Documents that come later change nothing before them.
    assert {i: r for i, r in run(plans | {i: plans[i % 60] for i in range(60, 400)}).items() if i < 60} == found


def test_line_dedup_keeps_columns_whatever_their_names(spark):
    names = ["lines", "document", "row", "gone_lines", "gone_id", "fingerprint", "a.b"]
    rows = [(i, "one line that is long enough to count as a run", *names) for i in (1, 2)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    found = sorted(line_dedup.drop_repeated_lines(docs).collect())
    assert [tuple(r) for r in found] == [(*rows[0], 0), (2, "", *names, 1)]


def test_token_files_give_back_every_document(spark, docs, texts, tmp_path):
    path = str(tmp_path / uuid.uuid4().hex)
    token_files.write_token_files(docs, path, tokenizer_path(TOKENIZER), 2, frame_ids=500, file_ids=2000)
    found, start = {r.doc_id: r for r in token_files.token_file_digests(spark, path).collect()}, 0
    for i in sorted(texts):
        ids = ids_of(texts[i])
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    chosen = token_files.read_token_files(spark, path, [1004, 3]).collect()
    assert {r.doc_id: r.ids for r in chosen} == {i: ids_of(texts[i]).tolist() for i in (1004, 3)}


def test_a_damaged_frame_is_noticed():
    writer = token_files._FileWriter(0, 0, 4)
    import pyarrow as pa
    writer.add(pa.scalar(1), np.arange(9, dtype=np.uint32))
    content = bytearray(writer.finish().column("content")[0].as_py() + token_files._LAST_BYTES)
    file = token_files.TokenFile(bytes(content))
    assert next(file.documents())[1].tolist() == list(range(9))
    file.checks = file.checks ^ 1
    with pytest.raises(ValueError, match="damaged"):
        list(file.documents())


def test_packing_places_every_id_once(docs, texts):
    packed = packing.pack_documents(docs, tokenizer_path(TOKENIZER), 2, 512)
    rows = packing.piece_checksums(packed).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    for i, text in texts.items():
        ids, end = ids_of(text), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == end and r.ids_crc32 == zlib.crc32(ids[end:end + r.length].tobytes())
            end += r.length
        assert end == len(ids) == pieces[i][0].doc_tokens


def test_sequences_can_be_built_where_ids_repeat(spark, docs, texts):
    again = docs.where("doc_id < 60").withColumn("doc_id", F.lit(7).cast("long"))
    sequences = {}
    for r in corpus_pipeline.pack_sequences(spark, again, "").collect():
        assert len(r.ids) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.ids))
    built = [i for parts in sequences.values() for _, ids in sorted(parts) for i in ids]
    documents = Counter(" ".join(map(str, ids_of(t)[:-1])) for i, t in texts.items() if i < 60)
    assert Counter(x.strip() for x in f" {' '.join(map(str, built))} ".split(" 2 ")[:-1]) == documents


def test_histogram_packing_uses_every_length():
    counts = {7: 3, 5: 4, 3: 9, 1: 2}
    used = Counter()
    for pattern, copies in packing.pack_histogram(counts, 8):
        assert sum(pattern) <= 8
        for length in pattern:
            used[length] += copies
    assert used == counts


def test_languages_are_told_apart(docs):
    samples = language.labelled_samples(docs.where("doc_id % 2 = 0"))
    rows = language.identify_languages(docs, samples).collect()
    # Documents with the shared English passage are in two languages.
    longer = [r for r in rows if r.doc_id < 1000 and r.doc_id % 2 and len(words(r.text)) >= 20 and r.doc_id % 7 != 3]
    assert sum(r.lang_pred == r.lang for r in longer) >= 0.9 * len(longer) > 0
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {1000, 1001, 1002, 1003}
    assert all(0 <= r.lang_score <= 1 for r in rows)


def test_sample_index_parses_into_longest_phrases():
    text, other = "abracadabra banana", "banabracad nan xa"
    index = language.index_sample(text)
    phrases, at = 0, 0
    while at < len(other):
        end = at + 1
        while end < len(other) and other[at:end + 1] in text:
            end += 1
        phrases, at = phrases + 1, end
    row = np.frombuffer(other.encode(), np.uint8)[None, :]
    assert language.count_phrases(index, row, np.array([len(other)])).tolist() == [phrases]


def test_fingerprints_follow_the_next_document(docs, texts):
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in fingerprints.fingerprint_with_next(docs).collect()}
    by_text = {}
    for i, j in zip(order, order[1:] + order[:1]):
        edited = fingerprints.edit_with_next(texts[i] or "", texts[j] or "")
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(texts[i] or "") and 0 <= found[i].near_next <= 1
        assert by_text.setdefault(texts[i] or "", found[i].fingerprint) == found[i].fingerprint


def shard_places(docs, folder, shards, **settings):
    written = sharding.write_shards(docs, str(folder / uuid.uuid4().hex), shards, **settings)
    return sharding.shard_places(written, shards)


def test_shards_are_gapless_and_grow_into_the_new_one_only(docs, texts, tmp_path):
    rows = shard_places(docs, tmp_path, 5, bucket_bytes=20_000).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for shard in range(5):
        own = sorted(r.slot for r in rows if r.shard == shard)
        assert own == list(range(len(own)))
    assert all(r.grown_shard in (r.shard, 5) and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode())
               for r in rows)
    assert sorted(rows) == sorted(shard_places(docs.repartition(7), tmp_path, 5, bucket_bytes=20_000).collect())


@pytest.mark.parametrize("at_once", [4000, 5])
def test_written_shards_hold_every_row_in_order(spark, docs, tmp_path, at_once):
    rows = docs.union(docs.where("doc_id < 30")).union(docs.where("doc_id < 9").withColumn("doc_id", F.lit(None)))
    path = tmp_path / "shards"
    written = sharding.write_shards(rows, str(path), 3, bucket_bytes=20_000, buckets_at_once=at_once)
    own = [c for c in docs.columns if c != "shard"]
    assert Counter(written.select(own).collect()) == Counter(rows.select(own).collect())
    for folder in path.glob("shard=*"):
        slots = [r.slot for file in sorted(folder.rglob("part-*")) for r in spark.read.parquet(str(file)).collect()]
        assert slots == list(range(len(slots)))


def test_mix_meets_its_targets(docs, texts):
    planned, pieces = mixing.mix_sources(docs, block_words=16)
    rows = mixing.taken_words(planned, pieces).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert all(r["size"] == len(words(texts[r.doc_id])) and r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(len(words(t)) for t in texts.values()))
    mixed = mixing.mixed_texts(docs, pieces)
    assert mixed.columns == docs.columns
    assert sum(len(words(r.text)) for r in mixed.collect()) == sum(taken.values())


def test_permutation_hits_every_index_once():
    for size in (1, 2, 3, 17, 256, 1000):
        every = np.arange(size)
        found = mixing.permuted(every, np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(found) == every.tolist()


def test_quality_keeps_prose_and_drops_symbols(spark, docs):
    junk = " ".join(f"{'#%&'[i % 3] * 3}{i}ZZ" for i in range(200))  # made up for the test
    both = docs.unionByName(spark.createDataFrame([(2000, junk, "en", "s1", 1, 1, "x", 2)], SCHEMA))
    rows = {r.doc_id: r for r in quality.judge_quality(both, quality.language_references(both)).collect()}
    assert not rows[2000].base_failed and not rows[2000].kept
    assert rows[1000].base_failed and rows[1001].n_words == 0
    # Documents with the shared English passage are in two languages. Words here are drawn evenly, unlike in real
    # prose, so that only longer texts have a steady histogram.
    good = [r for r in rows.values() if r.doc_id < 1000 and r.doc_id % 7 != 3 and r.n_words >= 150]
    assert sum(r.kept for r in good) >= 0.9 * len(good) > 0


def test_empty_tables_and_repeated_rows(spark, docs, tmp_path):
    empty, path = docs.limit(0), str(tmp_path / "none")
    twice = docs.where("doc_id < 40").union(docs.where("doc_id < 40")).union(
        docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    token_files.write_token_files(empty, path, tokenizer_path(TOKENIZER), 2)
    assert token_files.token_file_digests(spark, path).count() == 0
    for run in (substring_dedup.remove_repeated_passages, similarity_join.similar_documents,
                line_dedup.drop_repeated_lines, fingerprints.fingerprint_with_next,
                lambda d: language.identify_languages(d, language.labelled_samples(d)),
                lambda d: quality.judge_quality(d, quality.language_references(d)),
                lambda d: shard_places(d, tmp_path, 4),
                lambda d: packing.pack_documents(d, tokenizer_path(TOKENIZER), 2)):
        assert run(empty).count() == 0
        assert run(twice).count() == twice.count()
    assert mixing.taken_words(*mixing.mix_sources(empty)).count() == 0
    assert mixing.taken_words(*mixing.mix_sources(twice)).count() == twice.distinct().count()
