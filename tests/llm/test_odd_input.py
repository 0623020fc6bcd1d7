"""Every operator gives a row per document, or no false finding, on odd and on empty input."""

from __future__ import annotations

import os

import pytest

from tallykit.llm import (
    decontamination, license_scan, personal_data, quality_rules, repeated_text, secret_scan, segmentation, simhash,
    token_files,
)
from tests.llm.data import DDL, odd_rows

MODEL = segmentation.default_model


def _token_files(df):
    path = token_files.new_folder(df.sparkSession, "test-tokens")
    token_files.write_token_files(df, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read_token_files(df.sparkSession, path)


PER_DOCUMENT = {
    "near duplicates": simhash.near_duplicates,
    "personal data": lambda df: personal_data.find_personal_data(df, personal_data.trained_on(df)),
    "licences": license_scan.find_notices,
    "repeats": repeated_text.without_repeats,
    "segmentation": lambda df: segmentation.segmented(df, MODEL()),
    "token files": _token_files,
    "secrets": secret_scan.find_secrets,
    "masking": personal_data.without_personal_data,
}


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_one_row_per_document(spark, name):
    rows = odd_rows()
    got = PER_DOCUMENT[name](spark.createDataFrame(rows, DDL)).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(r[0]) for r in rows)


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_empty_table(spark, name):
    assert PER_DOCUMENT[name](spark.createDataFrame([], DDL)).count() == 0


def test_filters_keep_columns_on_odd_and_empty_input(spark):
    items = spark.createDataFrame([(1, None), (None, "  "), (2, "")], "item_id long, text string")
    filters = [
        quality_rules.good_documents,
        simhash.without_near_duplicates,
        lambda df: decontamination.without_benchmark_items(df, items),
    ]
    for rows in (odd_rows(), []):
        for keep in filters:
            df = spark.createDataFrame(rows, DDL)
            kept = keep(df)
            assert kept.columns == df.columns
            assert kept.count() <= len(rows)
    assert filters[2](spark.createDataFrame(odd_rows(), DDL)).count() == len(odd_rows())
