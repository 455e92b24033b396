"""Ranked search, nearest vectors and the prefix tree against plain-Python versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffgrid.llm import prefix_tree, ranked_search, vector_search
from tests.llm.rows import documents


def terms(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def best_by_hand(docs, items, top):
    """Score every document for every item; repeated item ids are one item."""
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    many, total = len(counts), sum(c.total() for _, c in counts)
    held_by = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    found = []
    for item, own in wanted.items():
        scores = []
        for doc, c in counts:
            length = 50 + 50 * c.total() * many // total
            score = sum(math.floor(1000 * math.log((2 * many + 2) / (2 * held_by[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * length)) for t in own if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return Counter(found)


@pytest.mark.parametrize("at_once, sums", [(1_000, 1 << 21), (3, 500)])
def test_best_documents_equal_scoring_every_pair(spark, monkeypatch, at_once, sums):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", at_once)
    monkeypatch.setattr(ranked_search, "_SUMS", sums)
    nameless = spark.createDataFrame([(None, "river stone walks"), (9, "River river"), (9, "River river")], "doc_id long, text string")
    docs = documents(spark).unionByName(nameless, allowMissingColumns=True).withColumn("rank", F.lit("x"))
    items = [(1, "the river walks under morning light"), (2, "The RIVER walks, der Fluss"), (3, None), (4, " ?! "),
             (5, "unheard: qqq"), (6, "das lied noch einmal hört é 日本語"), (7, "river"), (None, "stone light"),
             (7, "song"), (2, "The RIVER walks, der Fluss")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    found = Counter(tuple(r) for r in ranked_search.best_documents(docs, frame, top=7).collect())
    assert found == best_by_hand([(r.doc_id, r.text) for r in docs.collect()], items, 7)
    assert {r[0] for r in found} == {1, 2, 6, 7, None}


def test_ranked_search_without_rows_finds_nothing(spark):
    docs, items = documents(spark), spark.createDataFrame([(1, "river")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0)), (docs, items.select("item_id", F.lit(None).cast("string").alias("text")))):
        assert ranked_search.best_documents(d, i).columns == ["item_id", "rank", "doc_id", "score"]
        assert ranked_search.best_documents(d, i).count() == 0


def test_shared_terms_are_added_once():
    items = [np.array(x) for x in ([0, 1, 2, 3], [0, 1, 2, 4], [0, 1], [5])]
    plan = ranked_search.plan_scores(items, 6)
    values = np.arange(1, 7)[:, None] * np.array([[1, 10]])
    sums = np.vstack([values, np.zeros((sum(map(len, plan.rounds)), 2), int)])
    assert plan.totals(sums).tolist() == [[10, 100], [11, 110], [3, 30], [6, 60]]
    assert sum(map(len, plan.rounds)) + len(plan.parts) - len(items) < sum(len(i) - 1 for i in items)


def test_nearest_vectors_equal_comparing_every_pair(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, [float(rng.choice([0, 0, 0, 0.3, -0.7, 1.1])) for _ in range(12)]) for i in range(700)]
    rows += [(i, rows[5][1]) for i in range(700, 760)]
    rows += [(800, None), (820, [1.0, None]), (840, [float("nan")]), (860, [float("inf")]), (880, []), (900, [2.0]),
             (None, [1.0]), (3, [0.3] * 12), (920, [1e9, -1e9])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, block int")
    vectors = frame.select("vec_id", "block", vector_search.whole_components(F.col("embedding"), 64).alias("vector"))
    whole = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for i, v in whole:
        if i % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in whole if j != i)[:9]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores, 1)]
    for size in (vector_search.BLOCK_ROWS, 100):
        monkeypatch.setattr(vector_search, "BLOCK_ROWS", size)
        found = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, top=9)
        assert Counter(tuple(r) for r in found.collect()) == Counter(want)
    assert vector_search.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_search.nearest_vectors(vectors, F.lit(False)).count() == 0


def tree_by_hand(conversations):
    """Every beginning of every conversation, with its members, children and sums."""
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for name, turns in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((name, depth == len(turns)))
    for start in members:
        children[start[:-1]] += bool(start)
    for start, own in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not children[start]
            saved[start[:depth]] += (len(own) - 1) * len(start[-1][1]) if start else 0
    digest = lambda own: hashlib.sha256(",".join(str(i) for i, ends in sorted(own) if ends).encode()).hexdigest()
    return Counter((min(own)[0], len(start), min(members[start[:-1]])[0] if start else None, len(own), children[start],
                    leaves[start], saved[start], digest(own)) for start, own in members.items())


def test_prefix_tree_equals_listing_every_beginning(spark, monkeypatch):
    # Made-up turns, some with the same text in another role.
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "bot", None]), rng.choice(["hi", "é日", "", None, "more words"]))
    rows = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 3, 5]))]) for i in range(-40, 200)]
    rows += [(i, [("user", "hello"), ("bot", "yes")]) for i in range(1000, 1200)]
    rows += [(i, [("user", "on"), ("bot", "and on")] * 35 + [("user", str(i % 3))]) for i in range(2000, 2009)]
    rows += [(5000, None), (1000, [("user", "hello"), ("bot", "yes")])]
    schema = "conv_id long, turns array<struct<role string, text string>>, depth int, part string"
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in [*rows, (None, [("user", "hi")])]], schema)
    for columns in (32, 3):
        monkeypatch.setattr(prefix_tree, "_COLUMNS", columns)
        assert Counter(tuple(r) for r in prefix_tree.prefix_tree(frame).collect()) == tree_by_hand(rows)
    assert prefix_tree.prefix_tree(frame.limit(0)).count() == 0
