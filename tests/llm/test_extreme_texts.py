"""Very long numbers and words neither stop the operators nor take much time."""

from __future__ import annotations

import time

import numpy as np

from tallykit.llm import personal_data, segmentation, span_tagger
from tests.llm.data import documents, prose


def test_long_digit_runs():
    # addresses and numbers are made up for this test
    assert personal_data.pattern_spans("0" * 5000 + ".1.1.1") == [(0, 5006, "ip")]
    assert personal_data.pattern_spans("9" * 5000 + ".1.1.1") == []
    began = time.monotonic()
    assert personal_data.pattern_spans("7" * 1_000_000) == []
    assert personal_data.pattern_spans("1.2.3 " * 100_000) == []
    assert time.monotonic() - began < 20


def test_tables_of_numbers_are_cut_into_windows_in_linear_time():
    text = "row of some table 10.0.0.1 +1 (275) 555-7228 77\n" * 110_000  # 5 MB, made up for this test
    began = time.monotonic()
    assert sum(1 for _ in personal_data._windows(text)) > 10_000
    assert time.monotonic() - began < 60


def test_long_stretches_are_tagged_like_short_ones(monkeypatch):
    tagger = span_tagger.SpanTagger(personal_data.KINDS)
    text = prose(300, 5) + " 12 34 56"
    whole = tagger.find(text, range(len(text)))
    monkeypatch.setattr(span_tagger, "_TOGETHER", 3)
    assert tagger.find(text, range(len(text))) == whole


def test_sample_of_windows_is_whole_and_bounded(spark):
    texts = [f"call {i} at 10.0.0.{i % 256} now" for i in range(400)] * 2 + ["no hint", None]
    df = documents(spark, texts)
    assert personal_data.labelled_windows(df).count() == 400
    some = {r["text"] for r in personal_data.labelled_windows(df, 50).collect()}
    assert len(some) == 50
    assert some == {r["text"] for r in personal_data.labelled_windows(df.repartition(7), 50).collect()}


def test_endless_word_is_segmented():
    lattice = segmentation.PieceLattice(segmentation.default_model())
    word = "abcdefghij" * 10_000
    found = lattice.words(word)
    lattice.learn(set(found))
    ids, _, others = lattice.encode(found)
    assert lattice.decode(ids) == word and len(others) == segmentation.N_BEST - 1
    assert lattice.decode(np.array(segmentation.changed(ids.tolist(), others[0]["changes"]))) == word
