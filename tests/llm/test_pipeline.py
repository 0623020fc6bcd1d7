"""The corpus pipeline: what every stage drops or changes, on planted documents and on odd and empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tallykit.llm import segmentation
from tests.llm.data import DDL, odd_rows, prose

ITEM = prose(40, 900)
COPY, JUNK, SHORT, LEAK, PERSONAL = 1000, 1001, 1002, 1003, 1004


def table(spark, folder, rows, ddl, name):
    spark.createDataFrame(rows, ddl).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_each_stage_takes_effect(spark, scratch):
    texts = {i: prose(80, i) for i in range(60)}
    # the address is made up for this test
    planted = {
        COPY: texts[7],
        JUNK: "la " * 50,
        SHORT: "too short",
        LEAK: f"{prose(30, 901)} {ITEM} {prose(30, 902)}",
        PERSONAL: f"{prose(40, 903)} write to jo.doe@mail-box.org soon {prose(40, 904)}",
    }
    rows = [(i, t, "en", "web", len(t), "s", "k") for i, t in (texts | planted).items()]
    table(spark, scratch, rows, DDL, "documents")
    table(spark, scratch, [(1, ITEM)], "item_id long, text string", "benchmark")

    docs = spark.read.parquet(os.path.join(scratch, "documents.parquet"))
    columns, dropped = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"]: r["text"] for r in docs.collect()}
        docs = corpus_pipeline.saved(stage(spark, docs, scratch), "test-stage")
        assert docs.columns == columns
        after = {r["doc_id"]: r["text"] for r in docs.collect()}
        dropped.append(before.keys() - after.keys())
    assert dropped[0] == {JUNK, SHORT}
    assert len(dropped[1]) == 1 and dropped[1] < {7, COPY}
    assert dropped[2:] == [{LEAK}, set()]
    assert "jo.doe" in before[PERSONAL] and "jo.doe" not in after[PERSONAL]
    assert all(r["n_chars"] == len(r["text"]) for r in docs.collect())

    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.columns == segmentation.segmented(docs, segmentation.default_model()).columns
    assert {r["doc_id"] for r in encoded.collect()} == after.keys()


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_odd_and_empty_tables_pass_through(spark, scratch, rows):
    table(spark, scratch, rows, DDL, "documents")
    table(spark, scratch, [(None, None), (2, "")] if rows else [], "item_id long, text string", "benchmark")
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()]
    assert set(kept) <= {r[0] for r in rows} and bool(kept) == bool(rows)
