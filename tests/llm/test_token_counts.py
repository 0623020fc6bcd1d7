"""Chunked token counts against the tokenizer's own count of the whole text."""

from __future__ import annotations

import random

import pytest

from tallykit.llm.segmentation import default_model
from tallykit.llm.token_counts import ChunkCounter, count_tokens
from tests.llm.data import DDL, documents, odd_rows, prose

#: Made up for this test: runs without safe places, marks of the model, characters it lacks.
PARTS = ["a" * 50, " ", "  ", "\n", "▁", "é", "漢字", "𐍈", "\U0001f600", "the", "of", "\x00", "<s>", "<0x0A>", " " * 40, "\t"]


@pytest.mark.parametrize("size, overlap", [(7, 1), (64, 4), (300, 16)])
def test_chunks_add_up_to_the_whole(size, overlap):
    counter = ChunkCounter(default_model())
    rng = random.Random(size)
    for i in range(300):
        text = "".join(rng.choices(PARTS, k=i % 60)) if i % 2 else prose(i, i)
        assert sum(counter.count_between(*c) for c in counter.chunks(text, size, overlap)) == counter.count([text])[0]


def test_huge_and_ordinary_texts_and_copies(spark):
    texts = [prose(3000, 1), None, "", "one two", "x" * 9000, "ñ" * 5000 + " end"]
    df = documents(spark, texts)
    df = df.unionByName(df)
    counter = ChunkCounter(default_model())
    got = sorted(map(tuple, count_tokens(df, default_model(), 1000, 10).collect()))
    want = [(i, len((t or "").encode()), counter.count([t or ""])[0]) for i, t in enumerate(texts, 1)]
    assert got == sorted(want * 2)


def test_odd_and_empty_tables(spark):
    rows = odd_rows()
    got = count_tokens(spark.createDataFrame(rows, DDL), default_model()).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in rows)
    assert count_tokens(spark.createDataFrame([], DDL), default_model()).count() == 0
