"""Small documents built by hand for the text-preparation tests."""

from __future__ import annotations

import random

DDL = "doc_id long, text string, lang string, source string, n_chars long, spans string, kind string"


def prose(words: int, seed: int) -> str:
    """Made-up prose with hardly any repeated phrase."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "sun", "ve", "dro", "pil", "an", "est", "qui", "or"]
    out = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w.capitalize() + "." if i % 11 == 10 else w for i, w in enumerate(out))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, repeated rows and ids."""
    shared = prose(60, 1)
    return [
        (1, shared, "en", "a", None, "x", "y"),
        (1, shared, "en", "a", None, "x", "y"),
        (2, shared, None, None, 5, None, None),
        (None, shared, "en", None, 5, None, None),
        (None, None, None, None, None, None, None),
        (3, "", "en", "a", 0, None, None),
        (4, " \n\t ", "en", "a", 4, None, None),
        (5, prose(30_000, 2), "de", "b", 1, None, None),
        (6, "été ½ 漢字 \U0001f600 \x00 end", "fr", "b", 1, None, None),
        (7, "one", "en", "a", 3, None, None),
    ]


def documents(spark, texts):
    """Documents 1, 2, ... with the given texts, one language and source."""
    rows = [(i, t, "en", "web", len(t or ""), None, None) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, DDL)
