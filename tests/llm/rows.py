"""Small made-up documents for the operator tests, with the odd rows that real tables hold."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, block string, tile int"
WORDS = {"en": "the and of river stone walks under morning light when nobody hears that song again",
         "de": "der und von fluss stein geht unter morgen licht wenn niemand das lied noch einmal hört"}


def prose(rng: random.Random, lang: str, words: int) -> str:
    """Random words of a language in lines of about twelve."""
    own = WORDS[lang].split()
    parts = [rng.choice(own) + rng.choice(["", "", "s", "er", "ing" if lang == "en" else "ung"]) for _ in range(words)]
    return "\n".join(" ".join(parts[i:i + 12]) for i in range(0, words, 12))


def documents(spark, count: int = 60):
    """Prose with exact and near copies, shared passages, NULLs, empty and long texts; the last columns clash with
    names that operators use inside."""
    rng = random.Random(5)
    passage = prose(rng, "en", 60)
    rows = []
    for i in range(count):
        lang = "de" if i % 3 == 0 else "en"
        text = prose(rng, lang, rng.choice([3, 20, 80, 200]))
        if i % 7 == 1:
            text += "\n" + passage + "\n" + prose(rng, lang, 10)
        if i % 11 == 5:
            text, lang = rows[i - 2][1:3]
        if i % 11 == 6:
            text, lang = " ".join(["changed", *rows[i - 3][1].split(" ")[1:]]), rows[i - 3][2]
        rows.append((i * 3, text, lang, f"s{i % 4}", None, 1, "x", 2))
    rows += [(1000, None, "en", "s1", 0, 1, "x", 2), (1001, "", None, None, 0, None, None, None),
             (1002, " \n\t \n", "en", None, 5, 1, "x", 2), (1003, "123 456 !", "de", "s1", 9, 1, "x", 2),
             (1004, "É'a <|x|> don't 日本語 ß", None, "s2", 1, 1, "x", 2),
             (1005, prose(rng, "en", 30_000), "en", "s0", 1, 1, "x", 2)]
    return spark.createDataFrame(rows, SCHEMA)
