"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import os

from tallykit.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("movies_rated_above_three", "top_words_per_book", "streaming_movie_averages", "batch_gcd"):
        assert name in found
    assert "parse_once" not in found


def test_run_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "gcd")
    assert main(["run", "integer_pair_gcd", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf0001, "int_pairs.parquet")).count()
