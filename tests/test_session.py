"""Shared folders come from the session's checkpoint setting."""

from __future__ import annotations

from tallykit.session import new_folder, shared_folder


def test_shared_folder_is_the_checkpoint_setting(spark):
    base = shared_folder(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        assert base == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_new_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_folder(spark, "job"), new_folder(spark, "job")
    assert a != b
    assert a.startswith(shared_folder(spark) + "/tallykit/job-")
