"""Stored tables that batches are merged into, safe to read at any time.

A store holds its rows in parts by a hash of their key, and a small batch
rewrites only the parts it touches.  A table that has outgrown its parts gets
more of them at the next merge; a large part is written by several tasks.  A
merge writes to a folder of its own and then commits one small file that says
where every part now lives.  Readers follow the newest commit alone, so
half-written and abandoned folders are never seen, and a merge that failed can
simply be run again.  Folders no commit names any more may be deleted by the
owner of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT = "version long, writer string, parts int, part int, folder string, n_rows long"


@dataclass(frozen=True)
class _Version:
    """A commit: who wrote it, into how many parts keys are dealt, and (folder, rows) of each part."""

    number: int
    writer: str | None
    parts: int
    placed: dict[int, tuple[str, int]]


class ConcurrentMergeError(RuntimeError):
    """Another merge committed first; run this one again."""


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Parquet rows with a known schema; none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Store:
    """A stored table with columns ``schema`` (DDL) and one row per ``keys``.

    It starts with ``parts`` parts, doubled as often as they hold more than
    ``part_rows`` rows on average.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    parts: int = 16
    part_rows: int = 20_000_000

    def _newest(self) -> _Version:
        commits = read_parquet(self.spark, _COMMIT, f"{self.path}/commits")
        version = commits.agg(F.max("version")).first()[0]
        if version is None:
            return _Version(0, None, self.parts, {})
        rows = commits.where(F.col("version") == version).collect()  # one per part
        writer = min(r["writer"] for r in rows)
        rows = [r for r in rows if r["writer"] == writer]
        placed = {r["part"]: (r["folder"], r["n_rows"]) for r in rows if r["part"] is not None}
        return _Version(version, writer, rows[0]["parts"], placed)

    def _read(self, placed: dict[int, tuple[str, int]]) -> DataFrame:
        return read_parquet(self.spark, self.schema, *[f"{folder}/part={part}" for part, (folder, _) in placed.items()])

    def read(self) -> DataFrame:
        """The current rows."""
        return self._read(self._newest().placed)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows of all keys in ``batch`` by ``combine(old rows and batch rows)``.

        ``combine`` gets the stored rows of the touched parts together with the
        batch and returns one row per key.
        """
        old = self._newest()
        parts = old.parts
        while sum(n for _, n in old.placed.values()) > parts * self.part_rows:
            parts *= 2
        part = F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int")
        stale = old.placed
        if stale and parts == old.parts:
            touched = {r[0] for r in batch.select(part).distinct().collect()}
            stale = {p: place for p, place in stale.items() if p in touched}
        if stale:
            batch = self._read(stale).unionByName(batch)
        folder, writer = f"{self.path}/data/{uuid.uuid4().hex}", uuid.uuid4().hex
        # Rebalancing keeps a small part in one file and splits a large one over tasks.
        combine(batch).withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        written = read_parquet(self.spark, f"{self.schema}, part int", folder).groupBy("part").count().collect()
        placed = {p: place for p, place in old.placed.items() if p not in stale}
        placed |= {r["part"]: (folder, r["count"]) for r in written}
        number = old.number + 1
        rows = [(number, writer, parts, p, f, n) for p, (f, n) in placed.items()] or [(number, writer, parts, None, None, None)]
        self.spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        newest = self._newest()
        if (newest.number, newest.writer) != (number, writer):
            raise ConcurrentMergeError(self.path)

    def replace(self, batch: DataFrame) -> None:
        """Put the rows of ``batch`` in place of those with the same keys."""
        columns = [c for c in batch.columns if c not in self.keys]

        def newest(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*self.keys).agg(*[F.max_by(c, "_new").alias(c) for c in columns])

        stored = Store(self.spark, self.path, f"{self.schema}, _new int", self.keys, self.parts, self.part_rows)
        stored.merge(
            batch.withColumn("_new", F.lit(1)),
            lambda rows: newest(rows.withColumn("_new", F.coalesce("_new", F.lit(0)))),
        )
