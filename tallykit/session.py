"""Where jobs keep their outputs, checkpoints and stored tables.

Every executor must see these folders, so they live under the cluster's
``spark.checkpoint.dir``.  Only when that is unset on a local master (tests,
a laptop) does the library pick a private folder and set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set locally if missing."""
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; point it at a folder every executor shares"
            )
        base = tempfile.mkdtemp(prefix="tallykit-")
        spark.sparkContext.setCheckpointDir(base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path for one run of a job."""
    return f"{shared_folder(spark)}/tallykit/{name}-{uuid.uuid4().hex}"
