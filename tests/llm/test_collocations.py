"""Phrases and their scores against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tallykit.llm.collocations import collocations
from tests.llm.data import DDL, odd_rows


def phrases_by_brute_force(texts, least, top):
    total, counts = Counter(), defaultdict(Counter)
    for lang, text in texts:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and a >= often[p[i:j]]
        }
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("budget", [20, 1_000_000])
def test_phrases_match_brute_force(spark, budget):
    rng = random.Random(9)
    words = ["la", "La", "casa", "del", "rey", "é", "x\x01", "x", "½", "x."]
    weights = [9, 1, 5, 5, 4, 1, 1, 1, 1, 1]
    texts = [(rng.choice(["es", None, "en"]), rng.choice([" ", "\t ", "\r"]).join(rng.choices(words, weights, k=40))) for _ in range(60)]
    texts += [("en", "of the people by the people, for the people")] * 30 + [("en", None), ("fr", ""), (None, " ; ")]
    df = spark.createDataFrame(texts, "lang string, text string")
    got = collocations(df, least=4, top=50, budget=budget).collect()
    assert sorted(map(tuple, got)) == sorted(phrases_by_brute_force(texts, 4, 50))


def test_odd_and_empty_tables(spark):
    rows = odd_rows()
    got = collocations(spark.createDataFrame(rows, DDL), least=2, top=9999).collect()
    assert sorted(map(tuple, got)) == sorted(phrases_by_brute_force([(r[2], r[1]) for r in rows], 2, 9999))
    assert collocations(spark.createDataFrame([], DDL)).count() == 0
